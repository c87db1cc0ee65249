"""Committed-only streams that show a transaction whole or not at all.

A transaction's messages lie in several partitions and may arrive in several
micro-batches. They are held until every partition has been read past the
transaction's end; then those of a committed transaction come out in one batch and
those of an aborted one are dropped. A batch writes its output and what it still
holds, and then one small record that makes both count. A reader therefore sees all
of a batch or nothing, and a replayed batch finds its record and does nothing.
Outcomes are kept for a while after the end, for messages that arrive out of order.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorline.functions import fs
from sensorline.functions.time import MS_PER_DAY, US_PER_MS
from sensorline.schemas import TX_ENVELOPE, TX_MARKERS
from sensorline.sources.topics import stream_table

RECORDS = "_batches"  # named after the batch and its folder, with what the next batch must know
HELD_DDL = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
            "producer_id bigint, txn_id bigint, marker string")
MESSAGE = [field.name for field in TX_ENVELOPE.fields]


def _records(spark: SparkSession, table: str) -> dict[int, str]:
    """The record name of each finished batch."""
    return {int(name.partition("-")[0]): name for name in fs.list_names(spark, os.path.join(table, RECORDS)) if name[0].isdigit()}


def read_released(spark: SparkSession, table: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The output of all finished batches; transform as in start_release."""
    folders = [os.path.join(table, f"released={name}") for name in _records(spark, table).values()]
    schema = transform(spark.createDataFrame([], TX_ENVELOPE)).schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def held_messages(spark: SparkSession, table: str) -> DataFrame:
    """Messages of transactions not yet ended or not yet read whole, and the outcomes still remembered."""
    done = _records(spark, table)
    if not done:
        return spark.createDataFrame([], HELD_DDL)
    return spark.read.schema(HELD_DDL).parquet(os.path.join(table, f"held={done[max(done)]}"))


def release_batch(rows: DataFrame, batch_id: int, table: str, transform: Callable[[DataFrame], DataFrame], closed: bool = False,
                  late_ms: int = MS_PER_DAY) -> None:
    """Release what the rows of one batch (messages, and markers with marker set) complete.

    closed says that the capture ends here, so no partition has more to come.
    """
    spark, done = rows.sparkSession, _records(rows.sparkSession, table)
    if batch_id in done:
        return
    before = [n for n in done if n < batch_id]
    read_to = json.loads(fs.read_text(spark, os.path.join(table, RECORDS, done[max(before)]))) if before else {}
    everything = rows.select(*MESSAGE, "marker").unionByName(held_messages(spark, table)).dropDuplicates(["topic", "partition", "offset"]).persist()
    try:
        ends = everything.groupBy("topic", "partition").agg(F.max(F.when(F.col("marker").isNull(), F.unix_micros("timestamp"))).alias("t"))
        for topic, partition, latest in ends.collect():  # one row per topic partition
            name = f"{topic}/{partition}"
            read_to[name] = max(filter(None, (latest, read_to.get(name))), default=None)
        low = None if None in read_to.values() else min(read_to.values(), default=None)  # every partition is read up to here
        outcomes = everything.where(F.col("marker").isNotNull()).groupBy("txn_id").agg(
            F.max(F.unix_micros("timestamp")).alias("_ended"), F.max(F.col("marker") == "COMMIT").alias("_committed"))
        passed = F.lit(True) if closed else F.coalesce(F.col("_ended") < F.lit(low).cast("long"), F.lit(False))
        inside = everything.where(F.col("txn_id").isNotNull()).join(outcomes, on="txn_id", how="left").withColumn(
            "_whole", F.col("_ended").isNotNull() & passed)
        message = F.col("marker").isNull()
        released = everything.where(message & F.col("txn_id").isNull()).select(*MESSAGE).unionByName(
            inside.where(message & F.col("_whole") & F.col("_committed")).select(*MESSAGE))
        remembered = F.lit(True) if low is None else F.col("_ended") >= low - late_ms * US_PER_MS
        held = inside.where(F.when(message, ~F.col("_whole")).otherwise(~F.col("_whole") | remembered)).select(*MESSAGE, "marker")
        name = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        transform(released).write.parquet(os.path.join(table, f"released={name}"))
        held.write.parquet(os.path.join(table, f"held={name}"))
    finally:
        everything.unpersist()
    fs.write_text(spark, os.path.join(table, RECORDS, name), json.dumps(read_to))


def start_release(spark: SparkSession, source: str, marker_source: str, table: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame], name: str, interval: str, available_now: bool = False,
                  closed: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Put the committed messages of a captured topic, through transform, into a table that shows transactions whole."""
    messages = stream_table(spark, source, TX_ENVELOPE, max_files_per_trigger).withColumn("marker", F.lit(None).cast("string"))
    markers = stream_table(spark, marker_source, TX_MARKERS, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        release_batch(batch, batch_id, table, transform, closed)

    writer = messages.unionByName(markers, allowMissingColumns=True).writeStream.foreachBatch(apply).queryName(name) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
