"""Device state table: each device's latest reading, kept up to date by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorline.operators.alerts import alert_status


def latest_state(readings: DataFrame) -> DataFrame:
    """One row per device: the reading with the greatest (timestamp, partition, offset) and a count.

    max_by over an ordering key makes the result independent of arrival order,
    so merging a new batch into an old state gives the same table.
    """
    r = readings.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    g = r.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.max_by(F.struct("timestamp", "temperature", "humidity", "partition", "offset"), order).alias("l"),
        F.count(F.lit(1)).alias("readings"),
    )
    return g.select(
        "device_id",
        F.col("l.timestamp").alias("last_reading_ms"),
        F.col("l.temperature").alias("temperature"),
        F.col("l.humidity").alias("humidity"),
        alert_status(F.col("l.temperature")).alias("alert_status"),
        F.col("l.partition").alias("last_partition"),
        F.col("l.offset").alias("last_offset"),
        "readings",
    )


STATE_DDL = ("device_id string, last_reading_ms bigint, temperature float, humidity float, alert_status string, "
             "last_partition int, last_offset bigint, readings bigint")


def merge_state(both: DataFrame) -> DataFrame:
    """Upsert: one row per device from the rows of a stored state table and those of a new batch."""
    order = F.struct("last_reading_ms", "last_partition", "last_offset")
    g = both.groupBy("device_id").agg(
        F.max_by(F.struct("last_reading_ms", "temperature", "humidity", "alert_status", "last_partition",
                          "last_offset"), order).alias("l"),
        F.sum("readings").alias("readings"),
    )
    return g.select("device_id", "l.last_reading_ms", "l.temperature", "l.humidity", "l.alert_status",
                    "l.last_partition", "l.last_offset", F.col("readings").cast("long").alias("readings"))
