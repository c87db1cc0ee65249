"""The stored readings topic: typed readings and the quarantine, each in one folder per broker day.

Messages are added once: a position that a table holds already is passed over, so
storing the same messages again, or again after a failure, changes nothing.
Retention hides whole days. Readers skip their folders, which the owner of the
storage may then delete; the library itself deletes nothing.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorline.functions import fs
from sensorline.functions.time import utc_day_of_ts
from sensorline.operators import ingest
from sensorline.operators.repair import repaired

READINGS, QUARANTINE = "readings", "quarantine"
COLUMNS = {
    READINGS: "partition int, offset bigint, deviceId string, temperature float, humidity float, timestamp bigint, "
              "broker_time timestamp, repair string, broker_day date",
    QUARANTINE: "partition int, offset bigint, key binary, value binary, reason string, broker_time timestamp, broker_day date",
}
RETENTION = "_kept_from"  # readers of a table's own files pass over names with an underscore


def kept_from(spark: SparkSession, folder: str) -> date | None:
    """The first day that readers see; none if all are kept."""
    days = fs.list_names(spark, os.path.join(folder, RETENTION))
    return date.fromisoformat(max(days)) if days else None


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored readings or quarantine, without expired days; no rows before the first write."""
    path, first = os.path.join(folder, name), kept_from(spark, folder)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], COLUMNS[name])
    rows = spark.read.schema(COLUMNS[name]).parquet(path)
    return rows if first is None else rows.where(F.col("broker_day") >= F.lit(first))


def open_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages that no repair has turned into readings."""
    repairs = read_stored(spark, folder, READINGS).where(F.col("repair").isNotNull()).select("partition", "offset")
    return read_stored(spark, folder, QUARANTINE).join(repairs, on=["partition", "offset"], how="left_anti")


def add_once(rows: DataFrame, folder: str, name: str) -> None:
    """Add the rows whose position the table doesn't hold yet; only the days of rows are looked at."""
    spark, path = rows.sparkSession, os.path.join(folder, name)
    if fs.exists(spark, path):
        days = [day for day, in rows.select("broker_day").distinct().collect()]
        held = spark.read.schema(COLUMNS[name]).parquet(path).where(F.col("broker_day").isin(days))
        rows = rows.join(held.select("partition", "offset"), on=["partition", "offset"], how="left_anti")
    fields = [field.split()[0] for field in COLUMNS[name].split(", ")]
    rows.select(*fields).repartition("broker_day", F.pmod(F.xxhash64("partition", "offset"), F.lit(8))) \
        .write.mode("append").partitionBy("broker_day").parquet(path)


def store_messages(messages: DataFrame, folder: str, keep_days: int | None = None,
                   names: tuple[str, ...] = (READINGS, QUARANTINE)) -> None:
    """Add readings-topic messages to the tables under folder (both, or those named), parsed once.

    keep_days keeps only that many calendar days, up to the latest broker day seen; later readers
    no longer see older ones, and they aren't parsed.
    """
    spark = messages.sparkSession
    if keep_days is not None:
        latest = messages.agg(F.max(utc_day_of_ts(F.col("timestamp")))).first()[0]
        if latest is None:
            return
        first = max(filter(None, [latest - timedelta(days=keep_days - 1), kept_from(spark, folder)]))
        if first != kept_from(spark, folder):
            fs.write_text(spark, os.path.join(folder, RETENTION, first.isoformat()), "")
        messages = messages.where(F.col("timestamp") >= F.lit(f"{first.isoformat()} 00:00:00+00:00").cast("timestamp"))
    bad = F.col("reason").isNotNull()
    rows = ingest.readings_and_rejects(messages).withColumn("broker_day", utc_day_of_ts(F.col("broker_time"))).persist(StorageLevel.DISK_ONLY)
    try:
        if READINGS in names:
            add_once(rows.where(~bad).withColumn("repair", F.lit(None).cast("string")), folder, READINGS)
        if QUARANTINE in names:
            add_once(rows.where(bad), folder, QUARANTINE)
    finally:
        rows.unpersist()


def repair_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Add what can be recovered from the quarantine to the stored readings; returns all readings so recovered."""
    found = repaired(open_quarantine(spark, folder)).withColumn("broker_day", utc_day_of_ts(F.col("broker_time")))
    add_once(found, folder, READINGS)
    return read_stored(spark, folder, READINGS).where(F.col("repair").isNotNull())


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table and day with its folder, rows and range of broker times."""
    tables = [read_stored(spark, folder, name).select(F.lit(name).alias("table_name"), "broker_day", "broker_time")
              for name in (READINGS, QUARANTINE)]
    return tables[0].unionByName(tables[1]).groupBy("table_name", "broker_day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_time").alias("first_broker_time"), F.max("broker_time").alias("last_broker_time"),
    ).select("table_name", "broker_day", F.concat("table_name", F.lit("/broker_day="), F.col("broker_day").cast("string")).alias("folder"),
             "messages", "first_broker_time", "last_broker_time")
