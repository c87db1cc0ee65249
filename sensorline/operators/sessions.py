"""Reporting sessions: a device's readings without a longer silence between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import MS_PER_HOUR
from sensorline.operators.alerts import is_alert
from sensorline.operators.sequences import device_series, time_bucket

GAP_MS = 1_800_000


def joined_sessions(parts: DataFrame, gap_ms: int = GAP_MS, within: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Sessions or parts of them, those joined that are at most gap_ms apart.

    Joining is associative, so parts of a session may come in any order and be joined step by step.
    """
    order = Window.partitionBy(*within).orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.try_subtract("start_ms", reached) > gap_ms, F.lit(True))  # null: the first, or too far apart for a number
    begun = parts.withColumn("_begins", apart.cast("int"))
    numbered = begun.withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts")).select("device_id", "start_ms", "end_ms", "readings", "alerts")


def device_sessions(readings: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Each device's sessions: first and last time, readings and alerts.

    Readings are first joined per hour, so no task needs all readings of a busy device.
    """
    moments = device_series(readings).groupBy("device_id", F.col("reading_ms").alias("start_ms")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"))
    moments = moments.withColumn("end_ms", F.col("start_ms")).withColumn("_bucket", time_bucket("start_ms", bucket_ms))
    return joined_sessions(joined_sessions(moments, gap_ms, ("device_id", "_bucket")), gap_ms)
