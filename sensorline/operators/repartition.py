"""Copying a topic to one with another number of partitions, each key's messages together and in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorline.operators.sequences import with_running
from sensorline.session import new_run_dir
from sensorline.sources.topics import first_per_position
from sensorline.streaming.batch_table import add_batch, batch_folders, read_batches

SOURCE = ["partition", "offset"]
COPIED = "partition int, offset bigint, target_offset bigint, key binary, value binary, target_partition int"
OFFSETS_PER_BUCKET = 1_000_000
# 32-bit MurmurHash2 as message producers use it to choose a key's partition.
SEED, FACTOR, LOW_32 = 0x9747B28C, 0x5BD1E995, 0xFFFFFFFF


def murmur2(data: Column) -> Column:
    """32-bit MurmurHash2 of binary data, as a long from 0."""
    def scaled(x: Column) -> Column:
        return (x * F.lit(FACTOR)).bitwiseAND(F.lit(LOW_32))

    def folded(x: Column, bits: int) -> Column:
        return x.bitwiseXOR(F.shiftrightunsigned(x, bits))

    def word(i: Column) -> Column:  # four bytes, or those left, lowest first
        digits = [F.hex(F.substring(data, i * 4 + at, 1)) for at in (4, 3, 2, 1)]
        return F.conv(F.concat(*digits), 16, 10).cast("long")

    size = F.octet_length(data)
    whole = F.floor(size / 4).cast("int")
    words = F.transform(F.filter(F.sequence(F.lit(0), whole), lambda i: i < whole), word)

    def finished(h: Column) -> Column:
        h = F.when(size % 4 > 0, scaled(h.bitwiseXOR(word(whole)))).otherwise(h)
        return folded(scaled(folded(h, 13)), 15)

    return F.aggregate(words, size.cast("long").bitwiseXOR(F.lit(SEED)),
                       lambda h, k: scaled(h).bitwiseXOR(scaled(folded(scaled(k), 24))), finished)


def target_partition(key: Column, source: Column, partitions: int) -> Column:
    """The partition of a key; messages without one follow their source partition."""
    return F.when(key.isNull(), source % partitions).otherwise(
        murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")


def target_places(messages: DataFrame, partitions: int, held: DataFrame) -> DataFrame:
    """(partition, offset, target_partition, target_offset) of each message that held doesn't have yet.

    Order is by append time, which never runs back within a source partition. Rows are range-partitioned
    on the whole order, so no target, however hot, is one task; each range then needs only the number of
    rows before it. The ranges are written down, as another sample would cut them elsewhere.
    """
    spark = messages.sparkSession
    row = F.struct(F.unix_micros("timestamp").alias("_us"), target_partition(F.col("key"), F.col("partition"), partitions).alias("target_partition"))
    rows = first_per_position(messages, row, "_m", SOURCE).select(*SOURCE, "_m.*")
    rows = with_running(rows, ["partition"], ["offset"], "_us", "max", "append_us",
                        F.floor(F.col("offset") / OFFSETS_PER_BUCKET), include_current=True)
    order = ["target_partition", "append_us", *SOURCE]
    path = new_run_dir(spark, "topic_order")
    rows.join(held.select(*SOURCE), SOURCE, "left_anti").select(*order).repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.partitionBy("target_partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    used = held.groupBy("target_partition").agg((F.max("target_offset") + 1).alias("_used"))
    starts = placed.groupBy("target_partition", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(used, "target_partition", "left")
    return placed.join(F.broadcast(starts), ["target_partition", "_range"]).select(  # one row per range and target
        *SOURCE, "target_partition",
        (F.col("_at") - F.col("_first") + F.col("_before") + F.coalesce("_used", F.lit(0))).alias("target_offset"))


def repartition_topic(messages: DataFrame, table: str, partitions: int) -> DataFrame:
    """Copy a topic's messages to `table`, one folder per target partition, and return the whole copy.

    A later call adds only messages that the copy lacks, behind those that it has.
    """
    spark = messages.sparkSession
    held = read_batches(spark, table, COPIED)
    payload = first_per_position(messages, F.struct("key", "value"), "_m", SOURCE).select(*SOURCE, "_m.*")
    place = ["target_partition", "target_offset"]
    copy = target_places(messages, partitions, held).join(payload, SOURCE).repartitionByRange(*place).sortWithinPartitions(*place)
    add_batch(copy, table, max(batch_folders(spark, table), default=-1) + 1, ("target_partition",))
    return read_batches(spark, table, COPIED).select(*SOURCE, *place, "key", "value")
