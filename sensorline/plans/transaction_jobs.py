"""Jobs over the transactional topic and its markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorline.functions.time import ts_of_ms
from sensorline.operators import alerts, ingest, nearest, transactions
from sensorline.plans.common import tx
from sensorline.sources import topics


def read_committed_scan(spark: SparkSession, base: str) -> DataFrame:
    """The transactional topic as a committed-only reader sees it."""
    return topics.read_committed(*tx(spark, base))


READ_COMMITTED_SCAN_SQL = """
SELECT m.* FROM tx_messages m
WHERE m.txn_id IS NULL OR m.txn_id IN (SELECT txn_id FROM tx_markers WHERE marker = 'COMMIT')
"""


def sensor_reading_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed sensor readings of committed messages, from JSON or dict-literal payloads."""
    committed = topics.read_committed(*tx(spark, base))
    return ingest.sensor_readings(committed).where(F.col("reason").isNull()).drop("reason")


def sensor_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Committed transactional messages whose payload is not a sensor reading, with a reason."""
    committed = topics.read_committed(*tx(spark, base))
    return ingest.sensor_readings(committed).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def temperature_feed(spark: SparkSession, base: str) -> DataFrame:
    """'Temperature: x' lines of committed sensor readings (batch form of the monitor)."""
    return alerts.temperature_feed(sensor_reading_ingest(spark, base))


def committed_feed(spark: SparkSession, base: str) -> DataFrame:
    """'Received (committed) message: <payload>' lines (batch form)."""
    return alerts.feed_lines(alerts.committed_feed(topics.read_committed(*tx(spark, base))))


def atomic_publish_frame(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings as keyed JSON messages, as published in all-or-nothing batches."""
    return alerts.keyed_sensor_messages(sensor_reading_ingest(spark, base))


def transaction_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and messages per producer and outcome, open ones included."""
    return transactions.transaction_outcomes(*tx(spark, base))


TRANSACTION_OUTCOMES_SQL = """
WITH st AS (SELECT txn_id, any_value(producer_id) AS producer_id, max(marker) AS outcome FROM tx_markers GROUP BY 1),
mt AS (SELECT txn_id, any_value(producer_id) AS mp, count(*) AS n, count(DISTINCT "partition") AS p FROM tx_messages
       WHERE txn_id IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce(st.producer_id, mt.mp) AS producer_id, coalesce(st.outcome, 'OPEN') AS outcome,
             coalesce(mt.n, 0) AS n, coalesce(mt.p, 0) AS p
      FROM st FULL OUTER JOIN mt ON st.txn_id = mt.txn_id)
SELECT producer_id, outcome, count(*) AS transactions, sum(n)::BIGINT AS messages, sum(p)::BIGINT AS partitions_touched
FROM t GROUP BY 1, 2
"""


def transaction_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size and duration of each ended transaction."""
    return transactions.transaction_sizes(*tx(spark, base))


TRANSACTION_SIZES_SQL = """
WITH e AS (SELECT txn_id, any_value(producer_id) AS producer_id, max(marker) AS outcome,
                  count(DISTINCT "partition") AS partitions, max("timestamp") AS ended_at FROM tx_markers GROUP BY 1),
m AS (SELECT txn_id, count(*) AS n, min("timestamp") AS f FROM tx_messages WHERE txn_id IS NOT NULL GROUP BY 1)
SELECT e.txn_id, e.producer_id, e.outcome, coalesce(m.n, 0) AS messages, e.partitions, m.f AS first_message_time,
       e.ended_at, floor((epoch_us(e.ended_at) - epoch_us(m.f)) / 1000)::BIGINT AS duration_ms
FROM e LEFT JOIN m ON e.txn_id = m.txn_id
"""


def aborted_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Messages a reader ignoring transactions would wrongly see."""
    return transactions.aborted_leakage(*tx(spark, base))


ABORTED_LEAKAGE_SQL = """
WITH st AS (SELECT txn_id, max(marker) AS outcome FROM tx_markers GROUP BY 1)
SELECT m."partition", m."offset", m.txn_id, CASE WHEN st.outcome = 'ABORT' THEN 'ABORT' ELSE 'OPEN' END AS status,
       decode(m.value) AS value_text
FROM tx_messages m LEFT JOIN st ON m.txn_id = st.txn_id
WHERE m.txn_id IS NOT NULL AND (st.outcome IS NULL OR st.outcome <> 'COMMIT')
"""


def open_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions still open at the end of the capture."""
    return transactions.open_transactions(*tx(spark, base))


OPEN_TRANSACTIONS_SQL = """
SELECT txn_id, any_value(producer_id) AS producer_id, count(*) AS messages, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_message_time, max("timestamp") AS last_message_time
FROM tx_messages WHERE txn_id IS NOT NULL AND txn_id NOT IN (SELECT txn_id FROM tx_markers) GROUP BY 1
"""


def aborted_resends(spark: SparkSession, base: str) -> DataFrame:
    """For each aborted message, the committed resend of the same payload, if any."""
    return transactions.aborted_resends(*tx(spark, base))


ABORTED_RESENDS_SQL = """
WITH c AS (SELECT * FROM tx_messages WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM tx_markers WHERE marker = 'COMMIT')),
a AS (SELECT * FROM tx_messages WHERE txn_id IN (SELECT txn_id FROM tx_markers WHERE marker = 'ABORT')),
j AS (SELECT a."partition", a."offset", a.txn_id, c."partition" AS cp, c."offset" AS co,
             row_number() OVER (PARTITION BY a."partition", a."offset" ORDER BY c."timestamp", c."partition", c."offset") AS rn
      FROM a LEFT JOIN c ON a.key IS NOT DISTINCT FROM c.key AND a.value IS NOT DISTINCT FROM c.value
        AND (c."timestamp", c."partition", c."offset") > (a."timestamp", a."partition", a."offset"))
SELECT "partition", "offset", txn_id, cp AS resent_partition, co AS resent_offset FROM j WHERE rn = 1
"""


def unified_readings(spark: SparkSession, base: str) -> DataFrame:
    """Device readings and committed sensor readings in one table with common units."""
    from sensorline.plans.common import readings

    dev = readings(spark, base).select(
        F.lit("device").alias("source"), "partition", "offset", F.col("deviceId").alias("device_id"),
        ts_of_ms(F.col("timestamp")).alias("reading_time"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("humidity").cast("double").alias("humidity"),
    )
    sen = sensor_reading_ingest(spark, base).select(
        F.lit("sensor").alias("source"), "partition", "offset", F.col("sensor_id").alias("device_id"),
        F.timestamp_micros(F.round(F.col("timestamp") * 1e6).cast("long")).alias("reading_time"),
        "temperature", "humidity",
    )
    return dev.unionByName(sen)


def feed_cross_check(spark: SparkSession, base: str) -> DataFrame:
    """Each committed sensor reading beside the same device's nearest device reading in time."""
    return nearest.feed_cross_check(unified_readings(spark, base))


def transaction_latency(spark: SparkSession, base: str) -> DataFrame:
    """Time from a transaction's first message to its marker, per producer and hour."""
    return transactions.transaction_latency(*tx(spark, base))


TRANSACTION_LATENCY_SQL = """
WITH f AS (SELECT txn_id, min("timestamp") AS t, arg_min(producer_id, ("timestamp", "partition", "offset")) AS producer_id
           FROM tx_messages WHERE txn_id IS NOT NULL GROUP BY 1),
e AS (SELECT txn_id, max("timestamp") AS t, bool_or(marker = 'COMMIT') AS ok FROM tx_markers GROUP BY 1),
l AS (SELECT producer_id, date_trunc('hour', f.t) AS hour, ok, (epoch_us(e.t) - epoch_us(f.t)) / 1000.0 AS ms
      FROM f JOIN e USING (txn_id))
SELECT producer_id, hour, count(*) AS transactions, count(*) FILTER (NOT ok) AS aborted,
       avg(ms) AS mean_ms, median(ms) AS median_ms, max(ms) AS max_ms
FROM l GROUP BY 1, 2
"""


def committed_read_delay(spark: SparkSession, base: str) -> DataFrame:
    """When each committed message became readable, and the transaction that held it up."""
    return transactions.committed_read_delay(*tx(spark, base))


COMMITTED_READ_DELAY_SQL = """
WITH s AS (SELECT topic, "partition", txn_id, min("offset") AS lo FROM tx_messages WHERE txn_id IS NOT NULL GROUP BY ALL),
e AS (SELECT topic, "partition", txn_id, max("offset") AS hi, arg_max("timestamp", "offset") AS t FROM tx_markers GROUP BY ALL),
h AS (SELECT * FROM s JOIN e USING (topic, "partition", txn_id)),
m AS (SELECT topic, "partition", "offset", "timestamp", txn_id, row_number() OVER () AS r FROM tx_messages
      WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM tx_markers WHERE marker = 'COMMIT')),
b AS (SELECT m.topic, m."partition", m."offset", m.r, m.txn_id, m."timestamp" AS sent,
             arg_max(h.txn_id, h.hi) AS by_txn, arg_max(h.t, h.hi) AS until
      FROM m LEFT JOIN h ON h.topic = m.topic AND h."partition" = m."partition" AND h.lo <= m."offset" AND m."offset" < h.hi
      GROUP BY ALL)
SELECT topic, "partition", "offset", by_txn AS blocking_txn_id, coalesce(until, sent) AS readable_at,
       CAST(floor((epoch_us(coalesce(until, sent)) - epoch_us(sent)) / 1000) AS BIGINT) AS delay_ms,
       by_txn IS NOT NULL AND by_txn IS DISTINCT FROM txn_id AS held_by_other
FROM b
"""
