"""Helpers shared by the corpus operators: staging, row identity, worker caches, shared files."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sensorline.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """df written as a Parquet table in the shared work folder and read back.

    Cuts the lineage: later stages restart from files that every executor
    reaches, and an expensive step used twice runs once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """64-bit key that tells apart rows of one doc_id with different texts (null counts as empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of docs, all columns, whose (doc_id, text_key) is in kept.

    Rows that repeat both doc_id and text all stay, or one of them if once is set.
    """
    keyed = docs.withColumn("__text_key", text_key(F.col("text")))
    wanted = kept.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    rows = keyed.join(
        wanted,
        (F.col("__text_key") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")),
        "left_semi",
    )
    if once:
        rows = rows.dropDuplicates(["__text_key", "doc_id"])
    return rows.drop("__text_key")


HEAVY = 4096


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count: str) -> DataFrame:
    """rows joined with counted, which has one row for each of the keys and, in count, how many of rows have it.

    Keys that over one HEAVYth of all rows have are joined by broadcast, so they make no hot task.
    There are fewer than HEAVY of them.
    """
    least = (counted.agg(F.sum(count)).first()[0] or 0) / HEAVY
    heavy, others = F.broadcast(counted.filter(F.col(count) > least)), counted.filter(F.col(count) <= least)
    return rows.join(heavy, keys).unionByName(rows.join(heavy.select(keys), keys, "left_anti").join(others, keys)).drop(count)


def worker_cached(name: str, make: Callable):
    """make()'s result, kept by name for all tasks that one Python worker process runs."""
    store = sys.modules.setdefault("_sensorline_worker", types.ModuleType("_sensorline_worker")).__dict__
    if name not in store:
        store[name] = make()
    return store[name]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about limit bytes of the text column, at least one row each."""
    for batch in batches:
        start, held = 0, 0
        for i, size in enumerate(pa.compute.binary_length(batch[column]).to_pylist()):
            if i > start and held + (size or 0) > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def filesystem(uri: str):
    """(file system, path) of a shared folder given as a URI or an absolute local path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def attempt_name(prefix: str, suffix: str) -> str:
    """A file name no other task attempt uses; only names that a finished task returned are ever read."""
    from pyspark import TaskContext

    return f"{prefix}-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
