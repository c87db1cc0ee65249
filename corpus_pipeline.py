"""The corpus pipeline: quality rules, exact dedup, near dedup, packing, in this order.

Each stage takes (spark, docs, base_dir) and returns a DataFrame that is written
as Parquet and read again as the docs of the next. All but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorline.llm.common import staged
from sensorline.llm.exact_dedup import drop_exact_copies
from sensorline.llm.packing import pack_sequences
from sensorline.llm.quality import keep_good_documents
from sensorline.llm.simhash import drop_near_copies
from sensorline.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the quality rules keep, without the lines frequent on their host."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of training sequences that hold the documents."""
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stages applied to the documents table, each one's result written before the next reads it."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
