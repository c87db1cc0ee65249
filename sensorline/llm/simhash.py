"""Near-duplicate groups by SimHash fingerprints, compared in bit-sliced form.

A document's fingerprint holds the majority bits of its shingle hashes. Two
fingerprints within the radius must agree on some choice of whole blocks of
bits, so each such choice deals the distinct fingerprints into buckets and
every link is found inside a bucket. There the fingerprints are stored as bit
planes, 64 of them to a machine word, and one pass over the planes updates 64
distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorline.llm.common import keep_rows, small_batches, staged
from sensorline.llm.components import connected_components
from sensorline.session import table_path

SEED = 42
BLOCKS = 5
SLAB = 1 << 16  # rows compared together
PART = 1 << 15  # a bucket with more fingerprints is compared in parts of about this many
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words of text; 0 if it has none."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces[shingle - 1:].tolist(), len(joined)] if len(starts) >= shingle else [len(joined)]
    pieces = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLAB):
        bits = np.unpackbits(hashes[i:i + SLAB].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, print) of every document; print is the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_key", "print"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, text_key bigint, print bigint")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """planes[t, b]: bit b of the 64 fingerprints of tile t, one per lane."""
    tiles = -(-len(prints) // 64)
    padded = np.zeros(tiles * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(tiles, 64, 64)
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).reshape(tiles, 512).view(np.uint64)


def lanes_within(planes: np.ndarray, tile: np.ndarray, query: np.ndarray, valid: np.ndarray, radius: int):
    """(which, lanes): for comparisons of query[i] with tile[i], the valid lanes within radius bits.

    The counters start so that they overflow at radius + 1. Comparisons whose
    lanes have all overflowed are abandoned after every eighth plane.
    """
    depth = radius.bit_length()
    start = (1 << depth) - 1 - radius
    which, over = np.arange(len(query)), ~valid
    counters = [np.full(len(query), FULL if start >> k & 1 else 0, np.uint64) for k in range(depth)]
    for b in range(64):
        carry = planes[tile, b] ^ (np.uint64(0) - (query >> np.uint64(b) & np.uint64(1)))
        for c in counters:
            sum_bit = c ^ carry
            carry &= c
            c[:] = sum_bit
        over |= carry
        if b % 8 == 7:
            live = over != FULL
            if not live.all():
                which, tile, query, over = which[live], tile[live], query[live], over[live]
                counters = [c[live] for c in counters]
    return which, ~over


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is the smallest index of its group."""
    while len(a):
        la, lb = label[a], label[b]
        differ = la != lb
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]
    return label


def grouped_within(prints: np.ndarray, bucket_end: np.ndarray, radius: int) -> np.ndarray:
    """Group label of each fingerprint, linking those of one bucket within radius bits.

    Buckets are consecutive; bucket_end[i] is where the bucket of i ends.
    """
    label, planes = np.arange(len(prints)), bit_planes(prints)
    row, step = np.arange(len(prints)), 0
    while len(row):
        tile = row // 64 + step
        row, tile = row[tile * 64 < bucket_end[row]], tile[tile * 64 < bucket_end[row]]
        for i in range(0, len(row), 8192):
            r, t = row[i:i + 8192], tile[i:i + 8192]
            low = np.clip(r + 1 - t * 64, 0, 64)
            high = np.clip(bucket_end[r] - t * 64, 0, 64)
            some = low < high
            r, t, low, high = r[some], t[some], low[some].astype(np.uint64), high[some].astype(np.uint64)
            valid = (FULL >> (np.uint64(64) - high)) & (FULL << low)
            which, lanes = lanes_within(planes, t, prints[r], valid, radius)
            hits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            q, lane = np.nonzero(hits)
            label = merge_labels(label, r[which[q]], t[which[q]] * 64 + lane)
        step += 1
    return label


def near_links(prints: DataFrame, radius: int, blocks: int = BLOCKS, part: int = PART) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within radius bits, directly or by a path.

    prints has one column, print, without repeats. Each bucket gives at most one
    link per fingerprint, however many pairs are near. A bucket above `part`
    fingerprints is cut into parts, and each two parts are compared in a group of
    their own, so every pair still meets and no task holds a whole large bucket.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch[c].to_numpy() for c in ("choice", "bits", "parts", "print")])], axis=1)
            if held.shape[1] >= SLAB:
                last = np.flatnonzero((held[:3] != held[:3, -1:]).any(axis=0))
                whole = int(last[-1]) + 1 if len(last) else 0
                yield from links_of(held[:, :whole])
                held = held[:, whole:]
        yield from links_of(held)

    def links_of(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        ends = np.append(np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1, rows.shape[1])
        sizes = np.diff(ends, prepend=0)
        crowded = np.repeat(sizes > 1, sizes)
        if not crowded.any():
            return
        found, sizes = np.ascontiguousarray(rows[3, crowded]), sizes[sizes > 1]
        label = grouped_within(found.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius)
        moved = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[label[moved]])], names=["a", "b"])

    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("choice", "bits"))
    keys = ["choice", "bits"]
    large = staged(keyed.groupBy(*keys).count().filter(F.col("count") > part)
                   .select(*keys, F.ceil(F.col("count") / part).alias("n")), "large-buckets")
    own = F.pmod(F.xxhash64("print"), F.col("n"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda other: F.least(own, other) * F.col("n") + F.greatest(own, other))
    grouped = keyed.join(large, keys, "left").withColumn("parts", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("bigint")))))
    keys.append("parts")
    return (
        grouped.select(F.col("choice").cast("bigint"), "bits", "parts", "print")
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(linked, "a bigint, b bigint")
    )


def near_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of docs: doc_id, text_key, print (long), component_id.

    docs needs doc_id (bigint) and text. Documents whose fingerprints differ in
    at most radius bits are linked; component_id is the smallest doc_id that
    links reach. A null text counts as empty, and texts without words share
    fingerprint zero. Repeated rows get the same group; a null doc_id is ignored
    when others are in the group, else component_id is null.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("print"), radius))
    rooted = staged(
        distinct.join(roots, distinct["print"] == roots["node"], "left")
        .select("print", "first_id", F.coalesce("root", "print").alias("root")),
        "fingerprint-roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("print", "component_id"), "print") \
        .select("doc_id", "text_key", "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """docs, all columns, with one row left of each group of near-duplicates (the smallest doc_id)."""
    first = near_groups(docs, shingle, radius).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_rows(docs, first, once=True)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint (hexadecimal) and group of near-duplicates."""
    groups = near_groups(spark.read.parquet(table_path(base_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
