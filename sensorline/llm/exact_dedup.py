"""Exact deduplication through content-defined chunk recipes.

Each text is cut at content-defined points. Chunks are deduplicated across the
corpus to identifiers verified by length and SHA-256, and a document becomes
the ordered list of its chunk identifiers. Two texts are equal when their lists
are. Only chunk hashes and lists move between executors, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sensorline.llm.common import keep_rows, small_batches, staged
from sensorline.session import table_path

MIN_CHUNK = 1 << 10
MEAN_BITS = 12  # a cut point about every 4096 bytes beyond the minimum
MAX_CHUNK = 1 << 16
BLOCK = 1 << 20

RECIPE = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("text_sha256", pa.string()),
    ("recipe", pa.list_(pa.struct([("hash", pa.int64()), ("n_bytes", pa.int32()), ("sha", pa.binary())]))),
])
RECIPE_DDL = ("doc_id bigint, text_key bigint, text_sha256 string, "
              "recipe array<struct<hash: bigint, n_bytes: int, sha: binary>>")

_GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_candidates(data: np.ndarray, bits: int = MEAN_BITS) -> np.ndarray:
    """Ends of 32-byte windows whose gear hash has its top bits clear (positions after the window)."""
    found = []
    for start in range(0, len(data), BLOCK):
        low = max(0, start - 31)
        h = _GEAR[data[low:start + BLOCK]]
        for width in (1, 2, 4, 8, 16):  # doubles the window: 2, 4, 8, 16 and 32 bytes
            h[width:] += h[:-width] << np.uint32(width)
        ends = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + low + 1
        found.append(ends[ends > start])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunk_ends(candidates: np.ndarray, start: int, end: int) -> list[int]:
    """Chunk ends of the text at [start, end): the first candidate past the minimum, or the maximum."""
    ends = []
    while start < end:
        i = np.searchsorted(candidates, start + MIN_CHUNK)
        cut = int(candidates[i]) if i < len(candidates) else end
        start = min(cut, start + MAX_CHUNK, end)
        ends.append(start)
    return ends or [end]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = [t.encode() for t in batch["text"].to_pylist()]
        data = b"".join(texts)
        candidates = cut_candidates(np.frombuffer(data, np.uint8))
        shas, recipes, start = [], [], 0
        for text in texts:
            end, recipe = start + len(text), []
            for cut in chunk_ends(candidates, start, end):
                chunk = data[start:cut]
                recipe.append({"hash": xxhash.xxh64_intdigest(chunk) - (1 << 63), "n_bytes": len(chunk),
                               "sha": hashlib.sha256(chunk).digest()})
                start = cut
            recipes.append(recipe)
            shas.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(shas), pa.array(recipes, RECIPE.field("recipe").type)],
            schema=RECIPE)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, text_key, keep_id, group_size, kept, text_sha256.

    docs needs doc_id (bigint) and text. Of equal texts the row with the largest
    doc_id stays. A null text counts as empty. Rows that repeat doc_id and text
    are copies like any other, and one of them can stay; a null doc_id stays only
    when its whole group has none (keep_id is then null). Empty input, empty result.
    """
    recipes = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("text_key", F.xxhash64("text"))
        .mapInArrow(_recipes, RECIPE_DDL),
        "recipes")
    chunks = recipes.select("doc_id", "text_sha256", "text_key", F.posexplode("recipe").alias("pos", "chunk")) \
        .select("doc_id", "text_sha256", "text_key", "pos", "chunk.*")
    # Different chunks that share a 64-bit hash get different ranks, so (hash, rank) names one content.
    identifiers = chunks.select("hash", "n_bytes", "sha").distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("hash").orderBy("n_bytes", "sha")))
    lists = (
        chunks.join(identifiers, ["hash", "n_bytes", "sha"])
        .groupBy("doc_id", "text_key", "text_sha256")
        .agg(F.sort_array(F.collect_set(F.struct("pos", "hash", "rank"))).alias("ids"),
             F.count_if(F.col("pos") == 0).alias("copies"))
    )
    lists = staged(lists, "chunk-lists")
    groups = lists.groupBy("ids").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        lists.join(groups, "ids")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "text_key", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """docs, all columns, with one row left of each group of equal texts."""
    return keep_rows(docs, exact_groups(docs).filter("kept"), once=True)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts: which row stays, and how many there are."""
    return exact_groups(spark.read.parquet(table_path(base_dir, "documents"))).drop("text_key")
