"""Splitting a corpus into shards of nearly equal bytes, by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie together. A
size-weighted sample of those keys gives quantile boundaries for many more
ranges than there are shards, ranges that hold too much are subdivided by
document, and the ranges are dealt to the shards by size. Rows pass only through
DataFrame functions; the boundaries and the ranges' totals reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sensorline.llm.common import staged
from sensorline.session import table_path

SHARDS = 24
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 64
OVERFULL = 3  # times the mean range
#: Keys are whole numbers below 2**52, which doubles hold exactly: 36 bits of the text's hash, 16 of the document's.
TEXT_BITS, DOC_BITS = 36, 16
WHOLE_TEXT, TOP = float(1 << DOC_BITS), float(1 << (TEXT_BITS + DOC_BITS))


def sized(docs: DataFrame) -> DataFrame:
    """row_id, doc_id, size, text_crc32 and the ordering key of each row of docs."""
    text = F.coalesce("text", F.lit(""))
    text_part = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    doc_part = F.shiftrightunsigned(F.xxhash64("doc_id", "row_id"), 64 - DOC_BITS)
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id")).select(
        "row_id", "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftleft(text_part, DOC_BITS) + doc_part).cast("double").alias("key"))


def quantile_keys(rows: DataFrame, ranges: int) -> list[float]:
    """Keys that cut rows into ranges of about equal weight, from a sample in proportion to it."""
    total = rows.agg(F.sum("weight")).first()[0] or 1
    chance = F.col("weight") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.shiftrightunsigned(F.xxhash64("row_id", F.lit("draw")), 11) / float(1 << 53)
    sample = rows.filter(draw < chance)
    found = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(found or []))


def range_starts(keys: set[float]) -> list[float]:
    return [-1.0, *sorted({0.0, *keys} - {TOP})]  # keys start at 0


def in_ranges(rows: DataFrame, keys: set[float]) -> DataFrame:
    return Bucketizer(splits=[*range_starts(keys), TOP], inputCol="key", outputCol="range").transform(rows)


def shard_places(totals: list[tuple[float, int, int]], keys: set[float], shards: int) -> list[tuple[float, int, int]]:
    """(range, shard, first slot) from each range's (range, bytes, rows): the largest first, each to the emptiest shard.

    The ranges of one text move together, unless the text alone fills more than a shard.
    """
    starts, texts = range_starts(keys), {}
    for found in totals:
        texts.setdefault(starts[int(found[0])] // WHOLE_TEXT, []).append(found)
    full = sum(size for _, size, _ in totals) / shards
    units = []
    for ranges in texts.values():
        units += [ranges] if sum(size for _, size, _ in ranges) <= full else [[r] for r in ranges]
    units.sort(key=lambda unit: (-sum(size for _, size, _ in unit), unit))
    held, slots, places = [(0, shard) for shard in range(shards)], [0] * shards, []
    for unit in units:
        size, shard = held[0]
        heapq.heapreplace(held, (size + sum(size for _, size, _ in unit), shard))
        for found, _, n in unit:
            places.append((found, shard, slots[shard]))
            slots[shard] += n
    return places


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of docs: doc_id, size, text_crc32, shard, slot.

    docs needs doc_id and text. size is the text's UTF-8 bytes (null: none) plus
    8, and shards get nearly equal sums of it, as far as single texts allow.
    Equal texts share a shard unless they fill more than one. Ranges are cut by
    bytes and rows alike, so neither a very long text nor very many short ones
    make a hot range. slot counts the rows of a shard from 0. Repeated rows each get a slot.
    """
    rows = staged(sized(docs), "sized-rows")
    total, n = rows.agg(F.sum("size"), F.count("*")).first()
    rows = rows.withColumn("weight", F.col("size") + (total or 0) / max(n, 1))
    ranges = shards * RANGES_PER_SHARD
    keys = {key // WHOLE_TEXT * WHOLE_TEXT for key in quantile_keys(rows, ranges)}
    held = in_ranges(rows, keys).groupBy("range").agg(F.sum("weight").alias("weight"))
    mean = 2 * (total or 0) / ranges or 1
    overfull = held.filter(F.col("weight") > OVERFULL * mean).select("range")
    dense = in_ranges(rows, keys).join(F.broadcast(overfull), "range").drop("range")  # at most ranges / OVERFULL rows
    dense_weight = dense.agg(F.sum("weight")).first()[0]
    for key in quantile_keys(dense, max(2, round(dense_weight / mean))) if dense_weight else []:
        text = key // WHOLE_TEXT * WHOLE_TEXT
        keys |= {text, key, text + WHOLE_TEXT}  # a text that is cut has ranges of its own
    placed = in_ranges(rows, keys)
    totals = placed.groupBy("range").agg(F.sum("size"), F.count("*")).collect()  # bounded by the number of ranges
    places = docs.sparkSession.createDataFrame(shard_places([tuple(r) for r in totals], keys, shards),
                                               "range double, shard int, first_slot long")
    within = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id", "row_id"))
    return (
        placed.withColumn("place", within).join(F.broadcast(places), "range")  # one row for each range
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal bytes."""
    return sharded(spark.read.parquet(table_path(base_dir, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
