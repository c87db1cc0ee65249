"""Transaction bookkeeping of the transactional topic: outcomes, sizes, leaks and resends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import MS_PER_HOUR, ms_between, trunc_ts
from sensorline.sources.topics import read_committed, transaction_status


def transaction_outcomes(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Transactions and their messages per producer and outcome (COMMIT, ABORT or OPEN)."""
    tx_msgs = messages.where(F.col("txn_id").isNotNull())
    per_txn_msgs = tx_msgs.groupBy("txn_id").agg(
        F.first("producer_id", ignorenulls=True).alias("_mp"),
        F.count(F.lit(1)).alias("_messages"),
        F.count_distinct("partition").alias("_parts"),
    )
    status = transaction_status(markers)
    txns = per_txn_msgs.join(status, on="txn_id", how="full")
    t = txns.select(
        F.coalesce(F.col("producer_id"), F.col("_mp")).alias("producer_id"),
        F.coalesce(F.col("outcome"), F.lit("OPEN")).alias("outcome"),
        F.coalesce(F.col("_messages"), F.lit(0)).alias("_messages"),
        F.coalesce(F.col("_parts"), F.lit(0)).alias("_parts"),
    )
    return t.groupBy("producer_id", "outcome").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("_messages").cast("long").alias("messages"),
        F.sum("_parts").cast("long").alias("partitions_touched"),
    )


def transaction_sizes(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Each ended transaction: outcome, messages, partitions and time from first message to last marker."""
    ended = markers.groupBy("txn_id").agg(
        F.first("producer_id", ignorenulls=True).alias("producer_id"),
        F.max("marker").alias("outcome"),
        F.count_distinct("partition").alias("partitions"),
        F.max("timestamp").alias("ended_at"),
    )
    msgs = messages.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_message_time")
    )
    j = ended.join(msgs, on="txn_id", how="left")
    return j.select(
        "txn_id", "producer_id", "outcome",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        F.col("partitions").cast("long").alias("partitions"),
        "first_message_time", "ended_at",
        ms_between(F.col("ended_at"), F.col("first_message_time")).alias("duration_ms"),
    )


def aborted_leakage(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """What a reader ignoring transactions would wrongly see: messages of aborted or open transactions."""
    status = transaction_status(markers).select("txn_id", "outcome")
    j = messages.where(F.col("txn_id").isNotNull()).join(status, on="txn_id", how="left")
    leaked = j.where(F.col("outcome").isNull() | (F.col("outcome") != "COMMIT"))
    return leaked.select(
        "partition", "offset", "txn_id",
        F.when(F.col("outcome") == "ABORT", F.lit("ABORT")).otherwise(F.lit("OPEN")).alias("status"),
        F.col("value").cast("string").alias("value_text"),
    )


def open_transactions(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Transactions with messages but no marker: they block a committed-only reader."""
    marked = markers.select("txn_id").distinct()
    m = messages.where(F.col("txn_id").isNotNull()).join(marked, on="txn_id", how="left_anti")
    return m.groupBy("txn_id").agg(
        F.first("producer_id", ignorenulls=True).alias("producer_id"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_message_time"),
        F.max("timestamp").alias("last_message_time"),
    )


def _payload_digest() -> Column:
    """Equal exactly for messages with the same key and value, nulls included."""
    def sized(name: str) -> list[Column]:
        size = F.coalesce(F.octet_length(name), F.lit(-1)).cast("string")
        return [F.encode(F.concat(size, F.lit(":")), "UTF-8"), F.coalesce(F.col(name), F.lit(b""))]

    return F.sha2(F.concat(*sized("key"), *sized("value")), 256)


def aborted_resends(messages: DataFrame, markers: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """For each aborted message, the earliest later committed message with the same key and value.

    Aborted and committed messages of one payload are ordered together by
    (broker time, partition, offset), from the last to the first, and each
    aborted row takes the committed row seen last. This runs per bucket of broker
    time, so a payload written again and again is many small sorts; what follows
    a bucket comes from one summary row for each later bucket.
    """
    aborted_ids = markers.where(F.col("marker") == "ABORT").select("txn_id").distinct()
    aborted = messages.join(aborted_ids, on="txn_id", how="left_semi").withColumn("_aborted", F.lit(True))
    committed = read_committed(messages, markers).withColumn("_aborted", F.lit(False))
    at = F.struct("timestamp", "partition", "offset")
    both = aborted.unionByName(committed, allowMissingColumns=True).select(
        "partition", "offset", "txn_id", "timestamp", "_aborted", _payload_digest().alias("_copy"),
        F.coalesce(F.floor(F.unix_micros("timestamp") / F.lit(bucket_ms * 1000)), F.lit(-(1 << 62))).alias("_b"),
        F.when(~F.col("_aborted"), at).alias("_sent"))
    backwards = Window.partitionBy("_copy", "_b").orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    later_buckets = Window.partitionBy("_copy").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    after = both.groupBy("_copy", "_b").agg(F.min("_sent").alias("_first")).select(
        "_copy", "_b", F.last("_first", ignorenulls=True).over(later_buckets).alias("_after"))
    within = F.last("_sent", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("_within", within).where("_aborted").join(after, ["_copy", "_b"], "left")
    resent = F.coalesce("_within", "_after")
    return found.select("partition", "offset", "txn_id", resent["partition"].alias("resent_partition"),
                        resent["offset"].alias("resent_offset"))


def transaction_latency(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Time from a transaction's first message to its last marker, per producer and hour of that message.

    Committed and aborted transactions count alike, since both hold a
    committed-only reader up; unfinished ones are left out. The median is exact
    over the transactions that one producer began in one hour.
    """
    first = messages.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "producer_id")).alias("_first"))
    ended = markers.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.max("timestamp").alias("_ended"), F.max(F.col("marker") == "COMMIT").alias("_committed"))
    begun = F.col("_first.timestamp")
    t = first.join(ended, "txn_id").select(
        F.col("_first.producer_id").alias("producer_id"), trunc_ts(begun, MS_PER_HOUR).alias("hour"), "_committed",
        ((F.unix_micros("_ended") - F.unix_micros(begun)) / F.lit(1000.0)).alias("_ms"))
    return t.groupBy("producer_id", "hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(~F.col("_committed")).alias("aborted"),
        F.avg("_ms").alias("mean_ms"),
        F.median("_ms").alias("median_ms"),
        F.max("_ms").alias("max_ms"),
    )


def committed_read_delay(messages: DataFrame, markers: DataFrame, offset_bucket: int = 1 << 16) -> DataFrame:
    """When each committed message became readable for a committed-only reader, and what held it up.

    Such a reader waits at the first message of a transaction that hasn't ended.
    In each topic partition, the blocker of a message is the transaction that
    began at or before it and ends last, if that end lies behind the message.
    The running maximum is taken per offset range and stitched, as a partition's
    messages are too many for one task.
    """
    place = ["topic", "partition"]
    inside = F.col("txn_id").isNotNull()
    begun = messages.where(inside).groupBy(*place, "txn_id").agg(F.min("offset").alias("offset"))
    ended = markers.where(inside).groupBy(*place, "txn_id").agg(F.max(F.struct("offset", "timestamp")).alias("_e"))
    holds = begun.join(ended, [*place, "txn_id"]).select(
        *place, "offset", F.struct(F.col("_e.offset").alias("end"), F.col("_e.timestamp").alias("time"), "txn_id").alias("_hold"))
    read = read_committed(messages, markers).select(*place, "offset", "timestamp", "txn_id", F.lit(True).alias("_message"))
    rows = read.unionByName(holds, allowMissingColumns=True).withColumn("_b", F.floor(F.col("offset") / offset_bucket))
    so_far = Window.partitionBy(*place, "_b").orderBy("offset").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = Window.partitionBy(*place).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*place, "_b").agg(F.max("_hold").alias("_most")).select(
        *place, "_b", F.max("_most").over(buckets).alias("_before"))
    last = F.greatest("_within", "_before")
    found = rows.withColumn("_within", F.max("_hold").over(so_far)).where("_message").join(before, [*place, "_b"]) \
        .withColumn("_last", last).withColumn("_by", F.when(F.col("_last.end") > F.col("offset"), F.col("_last")))
    readable = F.coalesce("_by.time", "timestamp")
    return found.select(
        *place, "offset", F.col("_by.txn_id").alias("blocking_txn_id"), readable.alias("readable_at"),
        ms_between(readable, F.col("timestamp")).alias("delay_ms"),
        (F.col("_by").isNotNull() & ~F.col("_by.txn_id").eqNullSafe(F.col("txn_id"))).alias("held_by_other"))
