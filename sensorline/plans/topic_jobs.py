"""Jobs that read topics as envelopes: scans, replays, audits and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import delivery
from sensorline.plans.common import raw
from sensorline.sources import topics

def topic_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the readings topic exactly once, as envelopes."""
    return topics.topic_scan(raw(spark, base))


TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM raw_messages
"""


def offset_range_replay(spark: SparkSession, base: str, ranges: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Re-read [from, to) offset ranges per partition; by default the middle half of each partition."""
    m = raw(spark, base)
    frame = topics.middle_offset_ranges(m) if ranges is None else topics.offset_ranges_frame(spark, ranges)
    return topics.replay_offset_ranges(m, frame)


OFFSET_RANGE_REPLAY_SQL = """
WITH b AS (SELECT "partition", min("offset") AS lo, max("offset") AS hi FROM raw_messages GROUP BY 1),
r AS (SELECT "partition", lo + floor((hi - lo) / 4) AS f, lo + floor((hi - lo) * 3 / 4) AS t FROM b)
SELECT DISTINCT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM raw_messages m JOIN r ON m."partition" = r."partition" AND m."offset" >= r.f AND m."offset" < r.t
"""


def messages_since_time(spark: SparkSession, base: str, start: datetime | None = None) -> DataFrame:
    """Each partition from its first message appended at or after start (default: mid-capture)."""
    m = raw(spark, base)
    if start is None:
        start = topics.capture_span(m)[1]
    return topics.messages_since(m, start)


MESSAGES_SINCE_TIME_SQL = """
WITH mid AS (SELECT make_timestamptz((min(epoch_us("timestamp")) + max(epoch_us("timestamp"))) // 2) AS t FROM raw_messages),
s AS (SELECT topic, "partition", min("offset") AS so FROM raw_messages, mid
           WHERE "timestamp" >= mid.t GROUP BY 1, 2)
SELECT DISTINCT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM raw_messages m JOIN s ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.so
"""


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: messages, null keys, tombstones, offset and time ranges."""
    return delivery.delivery_audit(raw(spark, base))


DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL AS nk, value IS NULL AS nv FROM raw_messages)
SELECT topic, "partition", count(*) AS message_count, sum(nk::int) AS null_key_count, sum(nv::int) AS tombstone_count,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_broker_time,
       max("timestamp") AS last_broker_time
FROM d GROUP BY 1, 2
"""


def partition_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes in each partition's captured offset sequence."""
    return delivery.partition_offset_gaps(raw(spark, base))


PARTITION_OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM raw_messages),
l AS (SELECT *, lag("offset") OVER w AS po, lag("timestamp") OVER w AS pt FROM d
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT "partition", po + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - po - 1 AS missing,
       pt AS before_time, "timestamp" AS after_time
FROM l WHERE "offset" - po > 1
"""


def compacted_topic(spark: SparkSession, base: str) -> DataFrame:
    """The latest message per (partition, key), tombstoned keys removed."""
    return delivery.compacted_topic(raw(spark, base))


COMPACTED_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT "partition", key, value, "offset", "timestamp" FROM raw_messages WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM d)
SELECT "partition", key, value, "offset", "timestamp" FROM l WHERE rn = 1 AND value IS NOT NULL
"""


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Producer retry copies: same key and payload again in the partition within a minute."""
    return delivery.retry_duplicates(raw(spark, base))


RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM raw_messages
           WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT a."partition", a."offset", max(b."offset") AS original_offset,
       arg_max(floor((epoch_us(a."timestamp") - epoch_us(b."timestamp")) / 1000)::BIGINT, b."offset") AS delay_ms
FROM d a JOIN d b ON a.topic = b.topic AND a."partition" = b."partition" AND a.key = b.key AND a.value = b.value
  AND b."offset" < a."offset" AND epoch_us(a."timestamp") - epoch_us(b."timestamp") BETWEEN 0 AND 60000000
GROUP BY 1, 2
"""


def heavy_hitter_devices(spark: SparkSession, base: str) -> DataFrame:
    """The twenty busiest message keys and their share of keyed messages."""
    from sensorline.operators.analytics import heavy_hitter_devices as hh

    return hh(raw(spark, base))


HEAVY_HITTER_DEVICES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM raw_messages WHERE key IS NOT NULL),
c AS (SELECT decode(key) AS device, count(*) AS messages FROM d GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY messages DESC, device) AS rank, device, messages,
             messages / (SELECT count(*) FROM d) AS share FROM c)
SELECT rank::INTEGER AS rank, device, messages, share FROM r WHERE rank <= 20
"""


def approx_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Keys with at least 1% of keyed messages, from bounded-memory summaries."""
    return delivery.approx_heavy_hitters(raw(spark, base))
