"""Recompute alert records for a broker-time range and replace exactly that range in a table.

The processed table is stored by broker day, each day in numbered versions
(`broker_day=D/version=N`). A backfill writes a new version of only the days
the range touches: rows of those days outside the range are carried over
unchanged and rows inside it are recomputed. Readers take the highest version
of each day, so rows outside the range never change, a repeated backfill gives
the same content, and no existing file is overwritten or removed: superseded
versions stay in place until the owner's retention removes them. Which versions
count is recorded beside the data once they are written, so a day can also
become empty, and a backfill that fails half-way changes nothing.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorline.functions import fs
from sensorline.functions.time import utc_day_of_ts
from sensorline.operators import alerts, ingest

PROCESSED_COLUMNS = ["partition", "offset", "originalDeviceId", "readingTemperature", "readingHumidity",
                     "originalTimestamp", "processedTimestamp", "alertStatus"]
STORED_COLUMNS = PROCESSED_COLUMNS + ["broker_time", "broker_day", "version"]
STORED_DDL = ("partition int, offset bigint, originalDeviceId string, readingTemperature float, readingHumidity float, "
              "originalTimestamp bigint, processedTimestamp bigint, alertStatus string, broker_time timestamp, "
              "broker_day date, version int")
QUARANTINE_DDL = ("partition int, offset bigint, key binary, value binary, reason string, broker_time timestamp, "
                  "broker_day date, version int")
DAYS_DDL = "broker_day date, version int"
DAYS_FOLDER = "_days"  # readers of the table's own files pass over names with an underscore


def _in_range(ts, start: datetime, end: datetime):
    return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))


def range_messages(messages: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Messages whose broker time lies in [start, end); the filter reaches the Parquet scan."""
    return messages.where(_in_range(F.col("timestamp"), start, end))


def processed_for_range(messages: DataFrame, start: datetime, end: datetime,
                        clock_ms: int | None = alerts.REPLAY_CLOCK_MS) -> DataFrame:
    """Alert records of the range, with broker_time and broker_day for storage."""
    readings = ingest.device_readings(range_messages(messages, start, end))
    processed = alerts.processed_readings(readings, clock_ms, keep=("broker_time",))
    return processed.withColumn("broker_day", utc_day_of_ts(F.col("broker_time")))


def quarantine_for_range(messages: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Malformed messages of the range, each with its reason, with broker_time and broker_day for storage."""
    rejected = ingest.quarantine(range_messages(messages, start, end), keep_time=True)
    return rejected.withColumn("broker_day", utc_day_of_ts(F.col("broker_time")))


def write_days(rows: DataFrame, table: str, ddl: str, version: int, days: list[date] | None = None) -> None:
    """Add a version of the given days (none: those of rows), then record it, which makes readers see it."""
    spark = rows.sparkSession
    (rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("broker_day", "version").parquet(table))
    if days is None:
        written = _all_versions(spark, table, ddl).select("broker_day", "version").distinct()
    else:
        written = spark.createDataFrame([(day, version) for day in days], DAYS_DDL)
    written.coalesce(1).write.mode("append").parquet(os.path.join(table, DAYS_FOLDER))  # one row for each day


def _all_versions(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """Every version of every day; the given schema also reads a table without rows."""
    return spark.read.schema(ddl).parquet(table)


def _recorded(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAYS_DDL).parquet(os.path.join(table, DAYS_FOLDER))


def current_days(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The highest recorded version of each day."""
    latest = _recorded(spark, table).groupBy("broker_day").agg(F.max("version").alias("version"))
    return _all_versions(spark, table, ddl).join(latest, on=["broker_day", "version"], how="left_semi")


def write_processed(processed_with_time: DataFrame, table: str) -> None:
    """First load of the processed table: version 0 of every broker day."""
    if fs.exists(processed_with_time.sparkSession, table):
        raise FileExistsError(f"{table} already exists; use replace_range")
    write_days(processed_with_time.select(*STORED_COLUMNS[:-1]), table, STORED_DDL, 0)


def read_processed(spark: SparkSession, table: str) -> DataFrame:
    """The current processed table: the highest recorded version of each broker day."""
    return current_days(spark, table, STORED_DDL)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The current malformed messages of the backfilled ranges."""
    return current_days(spark, table, QUARANTINE_DDL)


def next_version(spark: SparkSession, table: str, ddl: str) -> int:
    """The version that a new write of any day gets; 0 for a new table."""
    if not fs.exists(spark, os.path.join(table, DAYS_FOLDER)):
        return 0
    used = _all_versions(spark, table, ddl).select("version").unionByName(_recorded(spark, table).select("version"))
    return used.agg(F.max("version")).first()[0] + 1


def _replace(new: DataFrame, table: str, ddl: str, start: datetime, end: datetime) -> None:
    spark = new.sparkSession
    first, last = (t.astimezone(timezone.utc).date() for t in (start, end))
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]  # UTC days the range touches
    version = next_version(spark, table, ddl)
    if version:
        kept = current_days(spark, table, ddl).where(F.col("broker_day").isin(days)).where(~_in_range(F.col("broker_time"), start, end))
        new = new.unionByName(kept.select(*new.columns))
    write_days(new, table, ddl, version, days)


def replace_range(spark: SparkSession, table: str, messages: DataFrame, start: datetime, end: datetime,
                  clock_ms: int | None = alerts.REPLAY_CLOCK_MS, quarantine: str | None = None) -> None:
    """Replace the rows of [start, end) in the processed table at `table` with recomputed ones.

    A day left without rows reads as empty. quarantine names a second table,
    kept in the same way, for the range's malformed messages.
    """
    if quarantine:
        _replace(quarantine_for_range(messages, start, end), quarantine, QUARANTINE_DDL, start, end)
    _replace(processed_for_range(messages, start, end, clock_ms).select(*STORED_COLUMNS[:-1]), table, STORED_DDL, start, end)
