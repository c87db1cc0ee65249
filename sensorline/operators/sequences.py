"""Order-dependent work per device: neighbours, running values, runs and recurrences.

A window partitioned by device alone would put all of a device's readings in
one task, and one device may carry a large share of the topic. Every operator
here therefore windows over (key, time bucket) and stitches the buckets
together through a small per-bucket summary: one row per key and bucket,
whose own window per key is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.kernels import ship_by_value
from sensorline.functions.time import MS_PER_DAY, MS_PER_HOUR, floor_ms, utc_day_of_ms
from sensorline.operators.alerts import alert_status, is_alert

DEFAULT_BUCKET_MS = MS_PER_HOUR
READING_ORDER = ["reading_ms", "partition", "offset"]


def device_series(readings: DataFrame) -> DataFrame:
    """Readings with a device and a time: device_id, reading_ms, partition, offset, temperature, humidity."""
    return readings.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("deviceId").alias("device_id"),
        F.col("timestamp").alias("reading_ms"),
        "partition", "offset", "temperature", "humidity",
    )


def time_bucket(order_col: str, bucket_ms: int) -> Column:
    """Number of the time range that a row falls in; it never decreases with time."""
    return F.floor(F.col(order_col) / F.lit(bucket_ms)).cast("long")


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                    bucket_ms: int = DEFAULT_BUCKET_MS, prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add prev_<c> / next_<c> for each carried column: the neighbouring row in key order.

    order[0] must be a numeric time column; buckets are ranges of it.
    """
    b = "_bucket"
    staged = df.withColumn(b, time_bucket(order[0], bucket_ms)).withColumn("_rec", F.struct(*carry))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    if prev:
        staged = staged.withColumn("_prev_in", F.lag("_rec").over(w))
    if nxt:
        staged = staged.withColumn("_next_in", F.lead("_rec").over(w))
    ordkey = F.struct(*order)
    summary = staged.groupBy(*keys, b).agg(
        F.min_by("_rec", ordkey).alias("_first"), F.max_by("_rec", ordkey).alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy(b)
    sel = [*keys, b]
    if prev:
        sel.append(F.lag("_last").over(ws).alias("_prev_b"))
    if nxt:
        sel.append(F.lead("_first").over(ws).alias("_next_b"))
    summary = summary.select(*sel)
    out = staged.join(summary, on=[*keys, b], how="inner")
    for c in carry:
        if prev:
            p = F.when(F.col("_prev_in").isNull(), F.col("_prev_b")).otherwise(F.col("_prev_in"))
            out = out.withColumn(f"prev_{c}", p[c])
        if nxt:
            n = F.when(F.col("_next_in").isNull(), F.col("_next_b")).otherwise(F.col("_next_in"))
            out = out.withColumn(f"next_{c}", n[c])
    drop = [b, "_rec", "_prev_in", "_next_in", "_prev_b", "_next_b"]
    return out.drop(*[d for d in drop if d in out.columns])


def with_running(df: DataFrame, keys: list[str], order: list[str], value: str, how: str, name: str,
                 bucket_col: Column, include_current: bool) -> DataFrame:
    """Running max or sum of value per key in order, computed bucket by bucket.

    bucket_col must not decrease along the order.
    """
    b = "_bucket"
    agg = {"max": F.max, "sum": F.sum}[how]
    staged = df.withColumn(b, bucket_col)
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    staged = staged.withColumn("_local", agg(value).over(w))
    summary = staged.groupBy(*keys, b).agg(agg(value).alias("_bval"))
    ws = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, agg("_bval").over(ws).alias("_carry"))
    out = staged.join(summary, on=[*keys, b], how="inner")
    if how == "max":
        combined = F.greatest("_local", "_carry")
    else:
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return out.withColumn(name, combined).drop(b, "_local", "_carry")


def alert_transitions(readings: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each change of a device's status between NORMAL and ALERT, in event-time order."""
    s = device_series(readings).withColumn("status", alert_status(F.col("temperature")))
    n = with_neighbours(s, ["device_id"], READING_ORDER, ["status"], bucket_ms, nxt=False)
    return n.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))).select(
        "device_id", "partition", "offset", "reading_ms",
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"),
    )


def alert_episodes(readings: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Maximal runs of consecutive ALERT readings per device: start, end, length and peak."""
    s = device_series(readings).withColumn("alert", is_alert(F.col("temperature")))
    n = with_neighbours(s, ["device_id"], READING_ORDER, ["alert"], bucket_ms, nxt=False)
    starts = n.withColumn(
        "_start", (F.col("alert") & F.coalesce(~F.col("prev_alert"), F.lit(True))).cast("long")
    )
    numbered = with_running(starts, ["device_id"], READING_ORDER, "_start", "sum", "episode",
                            time_bucket("reading_ms", bucket_ms), include_current=True)
    order = F.struct(*READING_ORDER)
    first = F.min_by(F.struct("partition", "offset", "reading_ms"), order)
    return numbered.where("alert").groupBy("device_id", "episode").agg(
        first.alias("_f"),
        F.max("reading_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("peak_temperature"),
    ).select(
        "device_id",
        F.col("_f.partition").alias("start_partition"),
        F.col("_f.offset").alias("start_offset"),
        F.col("_f.reading_ms").alias("start_ms"),
        "end_ms", "readings", F.col("peak_temperature").cast("float").alias("peak_temperature"),
    )


def alert_storms(readings: DataFrame, window_ms: int = 600_000, min_alerts: int = 5,
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Alert readings with at least min_alerts alerts of the device in (t - window, t].

    Each alert near the end of a bucket is also copied into the next bucket as
    context, so every window can be counted within one (device, bucket) task.
    """
    if window_ms > bucket_ms:
        raise ValueError("window must not be longer than the bucket")
    a = device_series(readings).where(is_alert(F.col("temperature"))).select(
        "device_id", "partition", "offset", "reading_ms"
    ).withColumn("_b", time_bucket("reading_ms", bucket_ms))
    own = a.withColumn("_own", F.lit(True))
    halo = a.where(F.col("reading_ms") >= (F.col("_b") + 1) * bucket_ms - window_ms + 1).withColumn(
        "_b", F.col("_b") + 1
    ).withColumn("_own", F.lit(False))
    both = own.unionByName(halo)
    w = Window.partitionBy("device_id", "_b").orderBy("reading_ms").rangeBetween(-(window_ms - 1), 0)
    counted = both.withColumn("alerts_in_window", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_own") & (F.col("alerts_in_window") >= min_alerts)).select(
        "device_id", "partition", "offset", "reading_ms", "alerts_in_window"
    )


def time_in_alert(readings: DataFrame, max_hold_ms: int = 900_000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per device and UTC day, time held in ALERT versus all held time.

    Each reading holds its status until the next reading of the device, at most
    max_hold_ms; the last reading holds nothing. Held time is split at midnight.
    """
    s = device_series(readings).withColumn("alert", is_alert(F.col("temperature")))
    n = with_neighbours(s, ["device_id"], READING_ORDER, ["reading_ms"], bucket_ms, prev=False)
    held = F.when(F.col("next_reading_ms").isNull(), F.lit(0)).otherwise(
        F.least(F.col("next_reading_ms") - F.col("reading_ms"), F.lit(max_hold_ms))
    )
    t = n.select("device_id", "reading_ms", "alert", held.alias("held"))
    midnight = floor_ms(F.col("reading_ms"), MS_PER_DAY) + MS_PER_DAY
    first_part = F.least(F.col("held"), midnight - F.col("reading_ms"))
    parts = t.select(
        "device_id", "alert",
        F.explode(F.array(
            F.struct(utc_day_of_ms(F.col("reading_ms")).alias("day"), first_part.alias("ms")),
            F.struct(F.date_add(utc_day_of_ms(F.col("reading_ms")), 1).alias("day"), (F.col("held") - first_part).alias("ms")),
        )).alias("p"),
    ).select("device_id", "alert", "p.day", "p.ms").where(F.col("ms") > 0)
    daily = parts.groupBy("device_id", "day").agg(
        F.sum("ms").cast("long").alias("held_ms"),
        F.sum(F.when(F.col("alert"), F.col("ms")).otherwise(0)).cast("long").alias("alert_ms"),
    )
    return daily.where(F.col("held_ms") > 0).withColumn("alert_share", F.col("alert_ms") / F.col("held_ms"))


def reading_gaps(readings: DataFrame, min_gap_ms: int = 1_800_000, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Silences longer than min_gap_ms between consecutive distinct reading times of a device."""
    points = device_series(readings).select("device_id", "reading_ms").distinct()
    n = with_neighbours(points, ["device_id"], ["reading_ms"], ["reading_ms"], bucket_ms, nxt=False)
    gap = F.col("reading_ms") - F.col("prev_reading_ms")
    return n.where(gap > min_gap_ms).select(
        "device_id",
        F.col("prev_reading_ms").alias("gap_start_ms"),
        F.col("reading_ms").alias("gap_end_ms"),
        (gap / F.lit(60000.0)).alias("gap_minutes"),
    )


def first_daily_alert(readings: DataFrame) -> DataFrame:
    """The first ALERT reading of each device on each UTC day, with that day's alert count."""
    a = device_series(readings).where(is_alert(F.col("temperature"))).withColumn(
        "day", utc_day_of_ms(F.col("reading_ms"))
    )
    first = F.min_by(F.struct("partition", "offset", "reading_ms", "temperature"), F.struct(*READING_ORDER))
    return a.groupBy("device_id", "day").agg(first.alias("f"), F.count(F.lit(1)).alias("alerts_that_day")).select(
        "device_id", "day", "f.partition", "f.offset", "f.reading_ms", "f.temperature", "alerts_that_day"
    )


OFFSET_BUCKET = 1 << 16


def out_of_order_readings(readings: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Readings older than an earlier message of the same device in the same partition."""
    s = device_series(readings)
    r = with_running(s, ["partition", "device_id"], ["offset"], "reading_ms", "max", "max_earlier_ms",
                     F.floor(F.col("offset") / offset_bucket), include_current=False)
    return r.where(F.col("reading_ms") < F.col("max_earlier_ms")).select(
        "partition", "offset", "device_id", "reading_ms", "max_earlier_ms",
        (F.col("max_earlier_ms") - F.col("reading_ms")).alias("behind_ms"),
    )


def late_reading_split(readings: DataFrame, allowance_ms: int = 600_000, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Mark readings that arrive more than allowance_ms behind their partition's event-time mark.

    The mark is the greatest reading time seen at smaller offsets of the same
    partition, i.e. an event-time watermark over arrival order.
    """
    s = readings.where(F.col("timestamp").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("reading_ms")
    )
    r = with_running(s, ["partition"], ["offset"], "reading_ms", "max", "mark",
                     F.floor(F.col("offset") / offset_bucket), include_current=False)
    late = F.col("mark").isNotNull() & (F.col("reading_ms") < F.col("mark") - allowance_ms)
    return r.select(
        "partition", "offset", "reading_ms", late.alias("late"),
        F.when(late, F.col("mark") - F.col("reading_ms")).alias("lateness_ms"),
    )


EWMA_ALPHA = 0.2


_BLOCK = 64


def _ewma_block_local(values: np.ndarray, starts: np.ndarray, alpha: float) -> np.ndarray:
    """e_i = alpha*t_i + (1-alpha)*e_{i-1}, restarting from e = 0 where starts is True.

    Solved block by block: within a block of _BLOCK rows the recurrence is a
    product with a lower-triangular decay matrix masked to each run of rows
    between restarts; the value at a block's end is carried into the next.
    """
    decay = 1.0 - alpha
    n = len(values)
    out = np.empty(n)
    seg = np.cumsum(starts)
    idx = np.arange(_BLOCK)
    powers = decay ** np.clip(idx[:, None] - idx[None, :], 0, None)
    lower = idx[:, None] >= idx[None, :]
    carry = 0.0
    for b in range(0, n, _BLOCK):
        e = min(b + _BLOCK, n)
        m = e - b
        sg = seg[b:e]
        mask = lower[:m, :m] & (sg[:, None] == sg[None, :])
        # Masked before the sum, so an infinite value never meets the rows of another run.
        local = np.where(mask, powers[:m, :m] * (alpha * values[b:e]), 0.0).sum(axis=1)
        if b > 0 and not starts[b]:
            cont = sg == sg[0]
            local = local + np.where(cont, decay ** (idx[:m] + 1) * carry, 0.0)
        out[b:e] = local
        carry = local[-1]
    return out


def _ewma_partition(batches):
    # Rows arrive sorted by (device, bucket, time); the recurrence restarts from 0 at each new
    # (device, bucket), which may continue from the previous Arrow batch.
    prev_key, prev_acc, prev_k = None, 0.0, 0
    decay = 1.0 - EWMA_ALPHA
    for pdf in batches:
        if pdf.empty:
            continue
        dev = pdf["device_id"].to_numpy(dtype=object)
        bkt = pdf["_bucket"].to_numpy()
        starts = np.r_[True, (dev[1:] != dev[:-1]) | (bkt[1:] != bkt[:-1])]
        local = _ewma_block_local(pdf["temperature"].to_numpy(dtype="float64"), starts, EWMA_ALPHA)
        seg = np.cumsum(starts)
        pos = pdf.groupby(seg).cumcount().to_numpy()
        if (dev[0], bkt[0]) == prev_key:
            first = seg == seg[0]
            local = local + np.where(first, decay ** (pos + 1) * prev_acc, 0.0)
            pos = pos + np.where(first, prev_k, 0)
        prev_key, prev_acc, prev_k = (dev[-1], bkt[-1]), float(local[-1]), int(pos[-1]) + 1
        yield pdf.assign(local=local, k=pos)


def _carried(batches):
    """The average that each (device, bucket) starts from; rows arrive sorted by device and bucket."""
    device, carry = None, 0.0
    for pdf in batches:
        carries = []
        for dev, first_t, end_local, n in zip(pdf["device_id"], pdf["first_t"], pdf["end_local"], pdf["n"]):
            if dev != device:
                device, carry = dev, first_t
            carries.append(carry)
            carry = (1.0 - EWMA_ALPHA) ** n * carry + end_local
        yield pdf[["device_id", "_bucket"]].assign(carry_in=carries)


def ewma_temperature(readings: DataFrame, alpha: float = EWMA_ALPHA, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Exponentially weighted moving average of each device's temperature, reading by reading.

    Each (device, bucket) runs the recurrence from zero in a Python worker,
    vectorised with numpy over rows sorted within hash partitions of
    (device, bucket); the carry
    between buckets is one running value per device over its bucket summaries,
    added back as carry * (1 - alpha)^(k + 1).
    """
    if alpha != EWMA_ALPHA:
        raise ValueError("only the standard smoothing factor is supported")
    s = device_series(readings).select(
        "device_id", "partition", "offset", "reading_ms", F.col("temperature").cast("double").alias("temperature")
    ).withColumn("_bucket", time_bucket("reading_ms", bucket_ms))
    ordered = s.repartition("device_id", "_bucket").sortWithinPartitions(
        "device_id", "_bucket", "reading_ms", "partition", "offset"
    )
    local = ordered.mapInPandas(
        _ewma_partition,
        "device_id string, partition int, offset long, reading_ms long, temperature double, _bucket long, "
        "local double, k long",
    )
    decay = 1.0 - alpha
    summary = local.groupBy("device_id", "_bucket").agg(
        F.max_by("local", "k").alias("end_local"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("temperature", "k").alias("first_t"),
    )
    summary = summary.repartition("device_id").sortWithinPartitions("device_id", "_bucket").mapInPandas(
        _carried, "device_id string, _bucket long, carry_in double")
    out = local.join(summary, on=["device_id", "_bucket"], how="inner")
    ewma = F.col("local") + F.pow(F.lit(decay), F.col("k") + 1) * F.col("carry_in")
    return out.select("partition", "offset", "device_id", "reading_ms", ewma.alias("ewma"))


ship_by_value(__name__)
