"""Tables that a stream keeps up to date by key, one micro-batch at a time.

Rows are dealt to buckets by a hash of their key. A batch reads and writes only the
buckets that hold its keys, and then records, in one small file named after the
batch, which folder holds each bucket now. A replayed batch finds that file and does
nothing, so no batch counts twice. Nothing is overwritten or removed: folders that no
record names any more are left to the owner of the storage.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorline.functions import fs
from sensorline.streaming.batch_table import pass_over

BUCKETS = 64
RECORDS = "_buckets"


def _recorded(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str]:
    """The folder of each bucket after the latest recorded batch (before the given one)."""
    done = [int(n) for n in fs.list_names(spark, os.path.join(table, RECORDS)) if n.isdigit()]
    done = [n for n in done if before is None or n < before]
    return json.loads(fs.read_text(spark, os.path.join(table, RECORDS, str(max(done))))) if done else {}


def _read(spark: SparkSession, table: str, folders: dict[str, str], schema) -> DataFrame:
    paths = [os.path.join(table, folder, f"bucket={bucket}") for bucket, folder in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's rows as of the latest finished batch."""
    return _read(spark, table, _recorded(spark, table), schema)


def apply_batch(update: DataFrame, batch_id: int, table: str, key: str, merge: Callable[[DataFrame], DataFrame],
                buckets: int = BUCKETS) -> None:
    """Merge a batch's rows into the buckets that hold their keys; a batch that was applied before is skipped."""
    spark = update.sparkSession
    if fs.exists(spark, os.path.join(table, RECORDS, str(batch_id))):
        pass_over(update)
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    update = update.persist()
    try:
        touched = [str(b) for b, in update.select(bucket).distinct().collect()]
        folders = _recorded(spark, table, batch_id)
        held = _read(spark, table, {b: folders[b] for b in touched if b in folders}, update.schema)
        folder = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        merge(held.unionByName(update)).withColumn("bucket", bucket).repartition("bucket") \
            .write.partitionBy("bucket").parquet(os.path.join(table, folder))
    finally:
        update.unpersist()
    fs.write_text(spark, os.path.join(table, RECORDS, str(batch_id)), json.dumps(folders | dict.fromkeys(touched, folder)))


def start_keyed_table(stream: DataFrame, table: str, checkpoint: str, key: str, summarise: Callable[[DataFrame], DataFrame],
                      merge: Callable[[DataFrame], DataFrame], name: str, interval: str, available_now: bool = False,
                      buckets: int = BUCKETS) -> StreamingQuery:
    """Keep a table up to date from a stream.

    summarise turns a batch into rows of the table; merge combines stored rows and those of a
    batch, and must give the same table however the input is split.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(summarise(batch), batch_id, table, key, merge, buckets)

    writer = stream.writeStream.foreachBatch(apply).queryName(name).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
