"""The published hourly device table, kept right as late readings arrive.

What each broker day adds to a device's hour is stored as one row. The table is
the sum of these rows, so a late reading changes its hour without touching what
was stored before, the table can be read as of any day, and its corrections are
the rows that add to an hour of an earlier day. A day that comes again replaces
its own rows only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorline.functions.time import MS_PER_HOUR, trunc_ts_of_ms, utc_day_of_ts
from sensorline.operators import ingest
from sensorline.operators.alerts import is_alert
from sensorline.operators.backfill import current_days, next_version, write_days

ADDED_DDL = ("device_id string, window_start timestamp, readings bigint, alerts bigint, min_temperature float, "
             "max_temperature float, broker_day date, version int")


def add_days(messages: DataFrame, table: str) -> None:
    """Bring in all messages of one or more broker days; days brought in before are replaced."""
    readings = ingest.device_readings(messages).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    added = readings.groupBy(
        F.col("deviceId").alias("device_id"), trunc_ts_of_ms(F.col("timestamp"), MS_PER_HOUR).alias("window_start"),
        utc_day_of_ts(F.col("broker_time")).alias("broker_day"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"),
          F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    days = [day for day, in messages.select(utc_day_of_ts(F.col("timestamp"))).distinct().collect()]
    rows = added.select(*[field.split()[0] for field in ADDED_DDL.split(", ")[:-1]])
    write_days(rows.repartition("broker_day"), table, ADDED_DDL, next_version(messages.sparkSession, table, ADDED_DDL), days)


def hourly_table(spark: SparkSession, table: str, as_of: date | None = None) -> DataFrame:
    """The hourly device table after all broker days, or after the given one."""
    added = current_days(spark, table, ADDED_DDL)
    if as_of:
        added = added.where(F.col("broker_day") <= F.lit(as_of))
    return added.groupBy("device_id", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts"),
        F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature"))


def corrections(spark: SparkSession, table: str) -> DataFrame:
    """Each change of an hour that an earlier broker day had already put into the table, with its counts before and after."""
    so_far = Window.partitionBy("device_id", "window_start").orderBy("broker_day").rowsBetween(Window.unboundedPreceding, 0)
    sums = current_days(spark, table, ADDED_DDL).select(
        "device_id", "window_start", "broker_day", "readings", "alerts",
        F.sum("readings").over(so_far).alias("readings_after"), F.sum("alerts").over(so_far).alias("alerts_after"))
    return sums.where(F.col("readings_after") > F.col("readings")).select(
        "device_id", "window_start", "broker_day", (F.col("readings_after") - F.col("readings")).alias("readings_before"),
        (F.col("alerts_after") - F.col("alerts")).alias("alerts_before"), "readings_after", "alerts_after")
