"""Delivery checks over topic envelopes and producer send reports."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.kernels import ship_by_value
from sensorline.functions.time import MS_PER_HOUR, ms_between, trunc_ts, utc_day_of_ts
from sensorline.operators.sequences import with_neighbours
from sensorline.sources.topics import distinct_positions


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages landed, null keys, tombstones, offset and time ranges."""
    m = distinct_positions(messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNull().alias("_nk"), F.col("value").isNull().alias("_nv"),
    ))
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.col("_nk").cast("long")).alias("null_key_count"),
        F.sum(F.col("_nv").cast("long")).alias("tombstone_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_broker_time"),
        F.max("timestamp").alias("last_broker_time"),
    )


OFFSET_BUCKET = 1 << 16


def partition_offset_gaps(messages: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Holes in each partition's offset sequence between its first and last captured message.

    A topic has few partitions, so the ordering is done per (partition, offset
    range) and stitched, rather than in one task per partition.
    """
    m = distinct_positions(messages.select("topic", "partition", "offset", "timestamp"))
    n = with_neighbours(m, ["topic", "partition"], ["offset"], ["offset", "timestamp"], offset_bucket, nxt=False)
    gap = F.col("offset") - F.col("prev_offset")
    return n.where(gap > 1).select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (gap - 1).alias("missing"),
        F.col("prev_timestamp").alias("before_time"),
        F.col("timestamp").alias("after_time"),
    )


def compacted_topic(messages: DataFrame) -> DataFrame:
    """Log compaction: the latest message per (partition, key); keys whose latest is a tombstone vanish."""
    m = messages.where(F.col("key").isNotNull()).select("partition", "key", "offset", "value", "timestamp")
    latest = m.groupBy("partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), F.col("offset")).alias("l")
    )
    return latest.where(F.col("l.value").isNotNull()).select(
        "partition", "key", F.col("l.value").alias("value"), F.col("l.offset").alias("offset"),
        F.col("l.timestamp").alias("timestamp"),
    )


def _originals(width: int):
    """Search of each copy's original, for copies in order of offset, group by group.

    Earlier copies of the same time bucket can only be too late, and those of the
    bucket before only too early. So a copy is forgotten once a newer one of its
    bucket suits every retry that it suits itself.
    """
    def run(batches):
        for pdf in batches:
            found = []
            for first, own, partition, offset, at in pdf.itertuples(index=False, name=None):
                if first:
                    here, before, before_times = [], [], []  # before_times: negated, so that they ascend
                if not own:
                    while before and before_times[-1] >= -at:
                        before.pop(), before_times.pop()
                    before.append((offset, at))
                    before_times.append(-at)
                    continue
                while here and here[-1][1] > at:
                    here.pop()
                recent = bisect_right(before_times, width - at)
                if originals := here[-1:] + before[max(recent - 1, 0):recent]:
                    original, sent = max(originals)
                    found.append((partition, offset, original, (at - sent) // 1000))
                here.append((offset, at))
            yield pd.DataFrame(found, columns=["partition", "offset", "original_offset", "delay_ms"])
    return run


def retry_duplicates(messages: DataFrame, within_ms: int = 60_000) -> DataFrame:
    """Retry copies: the same key and payload again in the same partition within a minute.

    The original is the copy with the greatest earlier offset whose broker time
    is at most within_ms before, and not after, that of the retry. Copies of one
    payload are compared within broker-time buckets as wide as the retry window;
    each bucket also holds the previous bucket's copies as context. Only payloads
    with several copies there are searched, in one pass in order of offset.
    """
    width = within_ms * 1000
    payload = F.sha2(F.concat(F.encode(F.octet_length("key").cast("string"), "UTF-8"), F.lit(b":"), "key", "value"), 256)
    sent = messages.where(F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("timestamp").isNotNull()).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("_t"), payload.alias("_copy"))
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("long")
    group = ["topic", "partition", "_copy", "_b"]
    # Copies of a position are identical, so they share a group and are dropped there.
    copies = sent.select("*", F.explode(F.array(F.struct(bucket.alias("_b"), F.lit(True).alias("_own")),
                                                F.struct((bucket + 1).alias("_b"), F.lit(False).alias("_own")))).alias("_in")) \
        .select("topic", "partition", "_copy", "_in.*", "offset", "_t").repartition(*group).dropDuplicates([*group, "offset"])
    w = Window.partitionBy(*group).orderBy("offset")
    several = copies.select("*", F.lag("offset").over(w).isNull().alias("_first"), F.lead("offset").over(w).isNull().alias("_last")) \
        .where(~(F.col("_first") & F.col("_last")))
    return several.sortWithinPartitions(*group, "offset").select("_first", "_own", "partition", "offset", "_t") \
        .mapInPandas(_originals(width), "partition int, offset long, original_offset long, delay_ms long")


def _successful_reports(send_log: DataFrame) -> DataFrame:
    return send_log.dropDuplicates().where(
        F.col("error").isNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    )


def send_reconciliation(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Acknowledged sends missing from the topic, or whose position holds another key."""
    reports = _successful_reports(send_log).groupBy("topic", "partition", "offset").agg(
        F.min("key").alias("reported_key"),
        F.count_distinct("attempt_id").alias("report_count"),
    )
    landed = distinct_positions(messages.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("topic_key")
    )).withColumn("_present", F.lit(True))
    j = reports.join(landed, on=["topic", "partition", "offset"], how="left")
    status = (
        F.when(F.col("_present").isNull(), F.lit("missing"))
        .when(~F.col("reported_key").eqNullSafe(F.col("topic_key")), F.lit("key_mismatch"))
    )
    return j.select("topic", "partition", "offset", status.alias("status"), "reported_key", "topic_key",
                    "report_count").where(F.col("status").isNotNull())


def error_kind(error) -> F.Column:
    """Normalised error kind: text before the first colon, trimmed, upper-cased, spaces to '_'."""
    head = F.substring_index(error, ":", 1)
    trimmed = F.regexp_replace(head, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), " +", "_")


def delivery_error_summary(send_log: DataFrame) -> DataFrame:
    """Failed send attempts per producer host, UTC hour and normalised error kind."""
    failed = send_log.dropDuplicates().where(F.col("error").isNotNull())
    return failed.groupBy(
        "client_host", trunc_ts(F.col("sent_at"), MS_PER_HOUR).alias("hour"), error_kind(F.col("error")).alias("error_kind")
    ).agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("key").alias("distinct_keys"))


def _ack_ms():
    return (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / F.lit(1000.0)


def producer_daily_health(send_log: DataFrame) -> DataFrame:
    """Daily send health per producer: attempts, failures, retried sends and ack latency."""
    s = send_log.dropDuplicates()
    ack = F.when(F.col("acked_at").isNotNull() & F.col("sent_at").isNotNull(), _ack_ms())
    return s.groupBy("producer_id", utc_day_of_ts(F.col("sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.col("error").isNotNull().cast("long")).alias("failures"),
        F.sum((F.col("error").isNull() & (F.col("attempt") > 1)).cast("long")).alias("retried_sends"),
        F.avg(ack).alias("mean_ack_ms"),
        F.max(ack).alias("max_ack_ms"),
    )


def send_latency_quantiles(send_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 acknowledgement latency per producer host."""
    s = send_log.dropDuplicates().where(F.col("sent_at").isNotNull() & F.col("acked_at").isNotNull())
    return s.groupBy("client_host").agg(
        F.count(F.lit(1)).alias("acks"),
        F.percentile_approx(_ack_ms(), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("client_host", "acks", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
             F.col("_q")[2].alias("p99_ms"))


# Misra-Gries summaries: at most `counters` keys per summary; any key's count is
# under-estimated by at most N / (counters + 1), and summaries merge exactly so.
def _mg_reduce(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False, kind="mergesort")
    cut = ordered.iloc[counters]  # the (counters+1)-th largest count
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def _mg_partition(counters: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["device"].value_counts()
            summary = _mg_reduce(summary.add(batch, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"device": summary.index.astype(str), "estimated_messages": summary.values.astype("int64")})
    return run


def summarise_keys(devices: DataFrame, counters: int) -> DataFrame:
    """Per-task Misra-Gries summaries of the `device` column (at most `counters` rows per task)."""
    return devices.mapInPandas(_mg_partition(counters), "device string, estimated_messages long")


def merge_key_summaries(summaries: DataFrame, counters: int) -> DataFrame:
    """Merge summaries: sum per key across the cluster, then cut once more to `counters` keys.

    Only the counters + 1 largest sums meet in one task, however many summaries there were.
    """
    merged = summaries.groupBy("device").agg(F.sum("estimated_messages").alias("_n"))
    top = merged.orderBy(F.desc("_n"), "device").limit(counters + 1)
    everything = Window.partitionBy(F.lit(0))
    cut = F.when(F.count(F.lit(1)).over(everything) > counters, F.min("_n").over(everything)).otherwise(F.lit(0))
    return top.select("device", (F.col("_n") - cut).alias("estimated_messages")).where(F.col("estimated_messages") > 0)


def approx_heavy_hitters(messages: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys carrying at least `share` of the keyed messages, from bounded-size summaries.

    Each task keeps a Misra-Gries summary of at most `counters` keys; the
    summaries are merged by one more reduction of bounded size. Keys whose
    estimate reaches 0.75 * share of all messages are reported, which with
    2000 counters reports every key at or above `share` and none under half of it.
    """
    from sensorline.sources.topics import distinct_positions as dp

    m = dp(messages.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key")).select(
        F.col("key").cast("string").alias("device")
    )
    merged = merge_key_summaries(summarise_keys(m, counters), counters)
    total = m.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return merged.withColumn("_one", F.lit(1)).join(F.broadcast(total), on="_one").where(
        F.col("estimated_messages") >= F.col("_n") * (0.75 * share)
    ).select("device", "estimated_messages")


ship_by_value(__name__)
