"""Aggregates over device readings: time windows, statistics, sketches and rankings.

All of these are hash aggregates with map-side partial aggregation, so a
device that sends a large share of the readings costs one partial row per
task and group, not one task for all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import (
    MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, floor_ms, trunc_ts_of_ms, utc_day_of_ms, utc_day_of_ts,
)
from sensorline.operators.alerts import is_alert
from sensorline.operators.sequences import READING_ORDER, device_series, with_neighbours

GRID_BLOCK = 10_000  # slots made at a time


def hourly_device_alerts(readings: DataFrame) -> DataFrame:
    """Tumbling one-hour event-time windows per device: readings, alerts, temperature range."""
    s = device_series(readings)
    return s.groupBy("device_id", trunc_ts_of_ms(F.col("reading_ms"), MS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def sliding_temperature_average(readings: DataFrame, size_ms: int = 600_000, slide_ms: int = 300_000) -> DataFrame:
    """Sliding event-time windows [s, s + size) on the slide grid: readings and mean temperature."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    s = device_series(readings)
    k = size_ms // slide_ms
    last_start = floor_ms(F.col("reading_ms"), slide_ms)
    starts = F.sequence(last_start - F.lit((k - 1) * slide_ms), last_start, F.lit(slide_ms))
    exploded = s.select("device_id", "temperature", F.explode(starts).alias("_start"))
    return exploded.groupBy("device_id", "_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
    ).select(
        "device_id",
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        "readings", "mean_temperature",
    )


def minute_downsample(readings: DataFrame) -> DataFrame:
    """One row per device and UTC minute: count, means and the latest temperature."""
    s = device_series(readings)
    return s.groupBy("device_id", trunc_ts_of_ms(F.col("reading_ms"), MS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
        F.max_by("temperature", F.struct(*READING_ORDER)).alias("last_temperature"),
    )


def write_minute_downsample(downsampled: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the downsampled table partitioned by UTC day."""
    (downsampled.withColumn("day", utc_day_of_ts(F.col("minute")))
     .write.mode(mode).partitionBy("day").parquet(path))


def regular_grid_fill(readings: DataFrame, slot_ms: int = 15 * MS_PER_MINUTE) -> DataFrame:
    """Each device on a regular UTC grid from its first to last slot, last value carried forward.

    Each slot with readings gives its own row and those of the empty slots up to the
    next one, so the grid is never sorted or held: its rows stream out in blocks,
    however far apart two readings are.
    """
    s = device_series(readings).withColumn("_slot", floor_ms(F.col("reading_ms"), slot_ms))
    observed = s.groupBy("device_id", "_slot").agg(
        F.count(F.lit(1)).alias("observed"), F.avg(F.col("temperature").cast("double")).alias("_mean")
    )
    spans = with_neighbours(observed.where(F.col("_slot").isNotNull()), ["device_id"], ["_slot"], ["_slot"], MS_PER_DAY, prev=False)
    last, block = F.coalesce(F.col("next__slot") - slot_ms, F.col("_slot")), slot_ms * GRID_BLOCK
    blocks = spans.select("*", last.alias("_last"), F.explode(F.sequence("_slot", last, F.lit(block))).alias("_block"))
    grid = blocks.select("*", F.explode(F.sequence("_block", F.least(F.col("_block") + block - slot_ms, "_last"), F.lit(slot_ms))).alias("_at"))
    filled = F.col("_at") != F.col("_slot")
    return grid.select(
        "device_id",
        F.timestamp_millis("_at").alias("slot_start"),
        F.when(filled, 0).otherwise(F.col("observed")).cast("long").alias("observed"),
        F.col("_mean").alias("temperature"),
        filled.alias("filled"),
    )


def daily_device_stats(readings: DataFrame) -> DataFrame:
    """Daily temperature and humidity statistics per device (UTC days)."""
    s = device_series(readings).withColumn("t", F.col("temperature").cast("double"))
    return s.groupBy("device_id", utc_day_of_ms(F.col("reading_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
        F.avg("t").alias("mean_temperature"),
        F.stddev_samp("t").alias("stddev_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
        F.sum(F.col("humidity").isNull().cast("long")).alias("null_humidity"),
    )


def approx_distinct_devices_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per event-time hour."""
    s = device_series(readings)
    return s.groupBy(trunc_ts_of_ms(F.col("reading_ms"), MS_PER_HOUR).alias("hour")).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices")
    )


def humidity_temperature_correlation(readings: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Pearson correlation of humidity and temperature per device (null for zero variance)."""
    s = readings.where(F.col("deviceId").isNotNull() & F.col("humidity").isNotNull()).select(
        F.col("deviceId").alias("device_id"),
        F.col("temperature").cast("double").alias("t"),
        F.col("humidity").cast("double").alias("h"),
    )
    g = s.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("t", "h").alias("_c"),
        F.stddev_pop("t").alias("_st"), F.stddev_pop("h").alias("_sh"),
    )
    # Spark's own corr fails for a constant series, as it divides by zero.
    return g.where(F.col("pairs") >= min_pairs).select(
        "device_id", "pairs", F.try_divide(F.try_divide("_c", "_st"), "_sh").alias("correlation"))


def temperature_zscore_anomalies(readings: DataFrame, threshold: float = 4.0, min_readings: int = 30) -> DataFrame:
    """Readings whose temperature is |z| >= threshold from the device's whole-history mean."""
    s = device_series(readings).withColumn("t", F.col("temperature").cast("double"))
    stats = s.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("m"), F.stddev_pop("t").alias("sd")
    ).where((F.col("n") >= min_readings) & (F.col("sd") > 0))
    z = (F.col("t") - F.col("m")) / F.col("sd")
    return s.join(stats, on="device_id", how="inner").select(
        "partition", "offset", "device_id", F.col("t").alias("temperature"), z.alias("z")
    ).where(F.abs(F.col("z")) >= threshold)


def clock_skew_estimate(readings: DataFrame) -> DataFrame:
    """Per device: median, range and sign of (broker time - device time) in ms.

    The exact median counts lag values per (device, value) across the cluster,
    so a device with a large share of the readings is never gathered into one task.
    """
    from sensorline.functions.time import epoch_ms
    from sensorline.operators.quantiles import exact_median

    s = readings.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("deviceId").alias("device_id"),
        (epoch_ms(F.col("broker_time")) - F.col("timestamp")).alias("d"),
    )
    stats = s.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("d").alias("min_lag_ms"),
        F.max("d").alias("max_lag_ms"),
        F.sum((F.col("d") < 0).cast("long")).alias("ahead_readings"),
    )
    med = exact_median(s, ["device_id"], "d", "median_lag_ms")
    return stats.join(med, on="device_id", how="inner").select(
        "device_id", "readings", "median_lag_ms", "min_lag_ms", "max_lag_ms", "ahead_readings")


def event_lag_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition and broker day: approximate p50/p99 arrival lag, exact count and max."""
    from sensorline.functions.time import epoch_ms

    s = readings.where(F.col("timestamp").isNotNull()).select(
        "partition",
        utc_day_of_ms(epoch_ms(F.col("broker_time"))).alias("day"),
        (epoch_ms(F.col("broker_time")) - F.col("timestamp")).alias("lag_ms"),
    )
    return s.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("_q"),
        F.max("lag_ms").alias("max_lag_ms"),
    ).select("partition", "day", "readings",
             F.col("_q")[0].cast("long").alias("p50_lag_ms"),
             F.col("_q")[1].cast("long").alias("p99_lag_ms"), "max_lag_ms")


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, salt_buckets: int = 32,
                    rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, ranked 1..k.

    Two passes: first within (group, salt) so a hot group is spread over
    salt_buckets tasks and cut to k rows per bucket, then across the at most
    k * salt_buckets survivors of each group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    staged = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)


def reading_sample_per_device(readings: DataFrame, seed: int = 17, per_device: int = 100) -> DataFrame:
    """A uniform random sample of up to per_device readings of each device, repeatable by seed.

    Every reading gets a pseudo-random key from a hash of the seed and its
    position; the sample is the per_device smallest keys of each device, so
    every subset of that size is equally likely.
    """
    r = readings.where(F.col("deviceId").isNotNull()).select(
        "partition", "offset", "deviceId", "temperature", "humidity", "timestamp"
    ).withColumn("_key", F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset")))
    top = top_k_per_group(r, ["deviceId"], [F.col("_key"), F.col("partition"), F.col("offset")], per_device,
                          rank_name="_rank")
    return top.drop("_key", "_rank")


def heavy_hitter_devices(messages: DataFrame, top: int = 20) -> DataFrame:
    """The devices with the most messages and their share of all keyed messages."""
    from sensorline.sources.topics import distinct_positions

    m = distinct_positions(messages.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key"))
    counts = m.groupBy(F.col("key").cast("string").alias("device")).agg(F.count(F.lit(1)).alias("messages"))
    total = m.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    ranked = counts.orderBy(F.col("messages").desc(), F.col("device").asc()).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("device").asc())  # at most `top` rows
    return ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), on="_one").select(
        F.row_number().over(w).cast("int").alias("rank"), "device", "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )
