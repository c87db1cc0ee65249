"""Writers for late readings and published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_late_readings(split: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Side table of the readings a late-data split marked late."""
    split.where("late").write.mode(mode).parquet(path)


def publish_messages(messages: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Publish key/value messages to a folder (Parquet) or, with producer options, to a Kafka topic.

    The Kafka options should come from streaming.jobs.kafka_sink_options (all
    acknowledgements, five retries).
    """
    out = messages.select("key", F.col("value").cast("binary").alias("value"))
    if kafka is not None:
        out.write.format("kafka").options(**kafka).save()
    elif path is not None:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give a folder or Kafka options")
