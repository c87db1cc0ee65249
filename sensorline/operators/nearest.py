"""Joining two feeds on time: for each row of one, the nearest row of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import MS_PER_DAY, US_PER_MS


def nearest_in_time(asking: DataFrame, offered: DataFrame, key: str, time: str, order: list[str], name: str,
                    bucket_us: int = MS_PER_DAY * US_PER_MS) -> DataFrame:
    """asking with one more column, name: the row of offered with the same key that is nearest in time.

    time is a timestamp column of both. Rows before and after count alike, at any distance; of two
    equally near the earlier one is taken, and among rows of one time the least by order. Without a
    match the column is null. Keys and times must not be null. Rows are never paired: both tables are sorted
    together per (key, time bucket), and the buckets exchange one row in each direction.
    """
    at = F.unix_micros(F.col(time))
    offers = offered.select(key, at.alias("_at"), F.struct(*order, *[c for c in offered.columns if c not in order]).alias("_row")) \
        .groupBy(key, "_at").agg(F.min("_row").alias("_row")).select(key, "_at", F.struct("_at", "_row").alias("_offer"))
    questions = asking.select(key, at.alias("_at"), F.struct(*asking.columns).alias("_ask"))
    both = questions.unionByName(offers, allowMissingColumns=True) \
        .withColumn("_bucket", F.floor(F.col("_at") / bucket_us)).withColumn("_asks", F.col("_ask").isNotNull())
    part = Window.partitionBy(key, "_bucket")
    seen = (Window.unboundedPreceding, 0)
    # An offer of the same time sorts before the question in one direction and after it in the other.
    within = both.select(
        "*", F.last("_offer", ignorenulls=True).over(part.orderBy("_at", "_asks").rowsBetween(*seen)).alias("_before"),
        F.last("_offer", ignorenulls=True).over(part.orderBy(F.desc("_at"), F.desc("_asks")).rowsBetween(*seen)).alias("_after"))
    others = Window.partitionBy(key)
    outside = both.groupBy(key, "_bucket").agg(F.min("_offer").alias("_first"), F.max("_offer").alias("_last")).select(
        key, "_bucket",
        F.last("_last", ignorenulls=True).over(others.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(others.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    found = within.where("_asks").join(outside, on=[key, "_bucket"]).select(
        "_ask", "_at", F.coalesce("_before", "_earlier").alias("_before"), F.coalesce("_after", "_later").alias("_after"))
    take_before = F.col("_after").isNull() | (F.col("_at") - F.col("_before._at") <= F.col("_after._at") - F.col("_at"))
    return found.select("_ask.*", F.when(take_before, F.col("_before._row")).otherwise(F.col("_after._row")).alias(name))


def feed_cross_check(unified: DataFrame) -> DataFrame:
    """Each sensor reading with the same device's nearest device reading in time and their temperature difference.

    unified has the readings of both feeds (source 'device' or 'sensor') in common units.
    """
    timed = unified.where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    sensors, devices = (timed.where(F.col("source") == source).select("partition", "offset", "device_id", "reading_time", "temperature")
                        for source in ("sensor", "device"))
    matched = nearest_in_time(sensors, devices, "device_id", "reading_time", ["partition", "offset"], "_match")
    gap = F.abs(F.unix_micros("reading_time") - F.unix_micros("_match.reading_time"))
    return matched.select(
        "partition", "offset", "device_id", F.col("temperature").alias("sensor_temperature"),
        F.col("_match.partition").alias("device_partition"), F.col("_match.offset").alias("device_offset"),
        F.col("_match.temperature").alias("device_temperature"), gap.alias("gap_us"),
        (F.col("temperature") - F.col("_match.temperature")).alias("temperature_difference"))
