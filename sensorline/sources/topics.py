"""Reading captured topics: envelopes exactly once, replays and committed-only reads.

A topic capture may hold the same message more than once (physical copies of
one envelope). A message is identified by its position (topic, partition,
offset); copies of a position are identical in every column, so keeping one
row per position is the exactly-once view of the topic.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorline.schemas import ENVELOPE, POSITION, TX_ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def distinct_positions(df: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """One row per message position.

    Partial aggregation drops co-located copies before the shuffle, and
    positions hash evenly, so no single device or partition of the topic
    becomes a hot task.
    """
    return df.dropDuplicates(position)


def first_per_position(df: DataFrame, value, name: str, position: list[str] = POSITION,
                       dedup_horizon: str | None = None) -> DataFrame:
    """One row per position holding `value` (a column, null to drop the position).

    Copies of a position are identical, so any non-null copy is the value.
    Rows whose value is null everywhere are removed after the aggregate; a
    filter placed there is not pushed below the projection that computes the
    value, so an expensive value (a parsed payload) is computed once per row.
    """
    if df.isStreaming and dedup_horizon:
        # State bounded by broker time: copies arriving more than the horizon apart are not matched.
        g = (df.select(*position, "timestamp", value.alias(name)).withWatermark("timestamp", dedup_horizon)
             .dropDuplicatesWithinWatermark(position).drop("timestamp"))
    elif df.isStreaming:
        # Streaming deduplication keeps every seen position in the state store.
        g = df.select(*position, value.alias(name)).dropDuplicates(position)
    else:
        g = df.groupBy(*position).agg(F.first(value, ignorenulls=True).alias(name))
    return g.where(F.col(name).isNotNull())


def topic_scan(messages: DataFrame) -> DataFrame:
    """Every message of a captured topic exactly once, envelope columns unchanged."""
    return distinct_positions(messages.select(*ENVELOPE_COLUMNS))


def offset_ranges_frame(spark: SparkSession, ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
    rows = [(int(p), int(lo), int(hi)) for p, (lo, hi) in ranges.items()]
    return spark.createDataFrame(rows, "partition int, from_offset bigint, to_offset bigint")


def replay_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset lies in [from_offset, to_offset) of their partition.

    ranges has one row per partition. They become literal filters, so the scan
    skips the row groups and files outside them.
    """
    wanted = [f"(`partition` = {p} AND `offset` >= {lo} AND `offset` < {hi})"
              for p, lo, hi in ranges.select("partition", "from_offset", "to_offset").dropna().collect()]
    return distinct_positions(messages.select(*ENVELOPE_COLUMNS[:-1]).where(" OR ".join(wanted) or "false"))


def middle_offset_ranges(messages: DataFrame) -> DataFrame:
    """A replay window per partition: the middle half of its captured offsets.

    Used as the default incident window; computed by one aggregate per
    partition, so its size is the topic's partition count.
    """
    bounds = messages.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    span = F.col("hi") - F.col("lo")
    return bounds.select(
        "partition",
        (F.col("lo") + F.floor(span / 4)).cast("long").alias("from_offset"),
        (F.col("lo") + F.floor(span * 3 / 4)).cast("long").alias("to_offset"),
    )


def messages_since(messages: DataFrame, start: datetime | Column) -> DataFrame:
    """Per partition, everything from the first offset appended at or after start.

    Like seeking a consumer by time: the start offset is the smallest offset
    whose broker time is >= start; later offsets are returned even when their
    own broker time is earlier. The start offsets, one for each topic partition,
    become literal filters of the scan.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    m = messages.select("key", "value", "topic", "partition", "offset", "timestamp")
    starts = (
        m.where(F.col("timestamp") >= start_col)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    ).dropna().collect()
    first: dict[str, list[str]] = {}
    for topic, partition, offset in starts:
        first.setdefault(topic, []).append(f"(`partition` = {partition} AND `offset` >= {offset})")
    wanted = F.lit(False)
    for topic, parts in first.items():
        wanted = wanted | ((F.col("topic") == topic) & F.expr(" OR ".join(parts)))
    return distinct_positions(m.where(wanted))


def capture_span(messages: DataFrame) -> tuple[datetime, datetime, datetime]:
    """(first, middle, last) broker time of a capture, from one aggregate row.

    The middle is the midpoint, rounded down to the microsecond.
    """
    from datetime import timedelta, timezone

    row = messages.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).first()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    lo, hi = (epoch + timedelta(microseconds=row[k]) for k in ("lo", "hi"))
    return lo, epoch + timedelta(microseconds=(row["lo"] + row["hi"]) // 2), hi


def committed_transactions(markers: DataFrame) -> DataFrame:
    """Distinct ids of transactions with a COMMIT marker."""
    return markers.where(F.col("marker") == "COMMIT").select("txn_id").distinct()


def read_committed(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """The transactional topic as a committed-only reader sees it.

    Keeps messages written outside a transaction and those of committed
    transactions. Aborted transactions, and ones that never ended, are hidden.
    Messages without a transaction bypass the join (null keys would all hash
    to one task); the rest are semi-joined with the committed ids, whose set
    grows with the topic and is left to the planner (broadcast only under its
    size threshold, else a shuffle join).
    """
    cols = [f.name for f in TX_ENVELOPE.fields]
    m = messages.select(*cols)
    outside = m.where(F.col("txn_id").isNull())
    inside = m.where(F.col("txn_id").isNotNull()).join(committed_transactions(markers), on="txn_id", how="left_semi")
    return outside.unionByName(inside.select(*cols))


def transaction_status(markers: DataFrame) -> DataFrame:
    """One row per ended transaction: txn_id, producer_id and its outcome."""
    return markers.groupBy("txn_id").agg(
        F.first("producer_id", ignorenulls=True).alias("producer_id"),
        F.max("marker").alias("outcome"),  # COMMIT > ABORT if both were ever written
    )


def stream_table(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic as a stream of envelopes from a Parquet file or folder.

    A capture held in one file arrives as one split per micro-batch, so it is
    spread round-robin over the default parallelism before any parsing.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single_file = _is_file(spark, location)
    stream = reader.parquet(_glob_of(location) if single_file else location)
    if single_file:
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isFile())


def _glob_of(location: str) -> str:
    # The file source lists folders; a single Parquet file is addressed by a glob of itself.
    return location[:-1] + "[" + location[-1] + "]"


def kafka_stream(spark: SparkSession, bootstrap: str, topic: str, committed_only: bool = False,
                 starting: str = "earliest") -> DataFrame:
    """A live topic as a stream of envelopes, for any job that takes a captured topic's stream.

    Needs Spark's Kafka connector on the class path. committed_only leaves
    messages of open and aborted transactions to the broker to hide.
    """
    options = kafka_source_options(bootstrap, topic, committed_only, starting)
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def kafka_source_options(bootstrap: str, topic: str, committed_only: bool = False, starting: str = "earliest") -> dict[str, str]:
    """Options for Spark's Kafka source reading one topic from its earliest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    return opts
