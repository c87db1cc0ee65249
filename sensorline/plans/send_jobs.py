"""Jobs over the producers' delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import delivery
from sensorline.plans.common import raw, send_log


def send_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Acknowledged sends missing from the topic or holding another key there."""
    return delivery.send_reconciliation(send_log(spark, base), raw(spark, base))


SEND_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM send_log WHERE error IS NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL),
r AS (SELECT topic, "partition", "offset", min(key) AS reported_key, count(DISTINCT attempt_id) AS report_count FROM s GROUP BY 1, 2, 3),
m AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS topic_key FROM raw_messages)
SELECT r.topic, r."partition", r."offset",
       CASE WHEN m."offset" IS NULL THEN 'missing' ELSE 'key_mismatch' END AS status,
       r.reported_key, m.topic_key, r.report_count
FROM r LEFT JOIN m ON r.topic = m.topic AND r."partition" = m."partition" AND r."offset" = m."offset"
WHERE m."offset" IS NULL OR r.reported_key IS DISTINCT FROM m.topic_key
"""


def delivery_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failed send attempts per producer host, hour and normalised error kind."""
    return delivery.delivery_error_summary(send_log(spark, base))


DELIVERY_ERROR_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM send_log WHERE error IS NOT NULL)
SELECT client_host, to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS hour,
       regexp_replace(upper(trim(split_part(error, ':', 1), E' \\t\\n\\r')), ' +', '_', 'g') AS error_kind,
       count(*) AS failures, count(DISTINCT key) AS distinct_keys
FROM f GROUP BY 1, 2, 3
"""


def producer_daily_health(spark: SparkSession, base: str) -> DataFrame:
    """Daily send health per producer: attempts, failures, retries, acknowledgement latency."""
    return delivery.producer_daily_health(send_log(spark, base))


PRODUCER_DAILY_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM send_log)
SELECT producer_id, (sent_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS attempts,
       count(*) FILTER (WHERE error IS NOT NULL) AS failures,
       count(*) FILTER (WHERE error IS NULL AND attempt > 1) AS retried_sends,
       avg((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS mean_ack_ms,
       max((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS max_ack_ms
FROM s GROUP BY 1, 2
"""


def send_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate acknowledgement-latency percentiles per producer host."""
    return delivery.send_latency_quantiles(send_log(spark, base))
