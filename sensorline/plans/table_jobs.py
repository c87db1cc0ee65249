"""Jobs that keep stored tables of the readings topic and return what is read back from them.

Each call fills fresh tables under the session's work folder, or those at `folder`,
where a repeated call changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import hourly, repartition, stored
from sensorline.plans.common import raw
from sensorline.session import new_run_dir


def stored_readings_layout(spark: SparkSession, base: str, folder: str | None = None, keep_days: int | None = 14) -> DataFrame:
    """What the readings and quarantine tables hold per broker day, of the last keep_days days (None: of all)."""
    folder = folder or new_run_dir(spark, "stored_readings")
    stored.store_messages(raw(spark, base), folder, keep_days)
    return stored.stored_days(spark, folder)


def quarantine_repair(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Readings recovered from the quarantine, spoiled only by dict literals or quoted numbers."""
    folder = folder or new_run_dir(spark, "repaired_readings")
    stored.store_messages(raw(spark, base), folder)
    return stored.repair_stored(spark, folder).select(
        "partition", "offset", "deviceId", "temperature", "humidity", "timestamp", "repair")


def topic_repartition(spark: SparkSession, base: str, table: str | None = None, partitions: int = 12) -> DataFrame:
    """The readings topic copied to another number of partitions, with each message's old and new position."""
    return repartition.repartition_topic(raw(spark, base), table or new_run_dir(spark, "repartitioned"), partitions)


def late_hour_corrections(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Every change that a broker day made to hours of the hourly device table published before it."""
    table = table or new_run_dir(spark, "hourly_devices")
    hourly.add_days(raw(spark, base), table)
    return hourly.corrections(spark, table)
