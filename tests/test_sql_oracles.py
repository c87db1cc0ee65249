"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_rows_equal
from sensorline.plans import registry_jobs, send_jobs, topic_jobs, transaction_jobs

TABLES = ["raw_messages", "tx_messages", "tx_markers", "send_log", "devices", "sites", "maintenance_log"]

CASES = [
    ("topic_scan", topic_jobs.topic_scan, topic_jobs.TOPIC_SCAN_SQL, ["topic", "partition", "offset"]),
    ("offset_range_replay", topic_jobs.offset_range_replay, topic_jobs.OFFSET_RANGE_REPLAY_SQL, ["topic", "partition", "offset"]),
    ("messages_since_time", topic_jobs.messages_since_time, topic_jobs.MESSAGES_SINCE_TIME_SQL, ["topic", "partition", "offset"]),
    ("delivery_audit", topic_jobs.delivery_audit, topic_jobs.DELIVERY_AUDIT_SQL, ["topic", "partition"]),
    ("partition_offset_gaps", topic_jobs.partition_offset_gaps, topic_jobs.PARTITION_OFFSET_GAPS_SQL, ["partition", "gap_start"]),
    ("compacted_topic", topic_jobs.compacted_topic, topic_jobs.COMPACTED_TOPIC_SQL, ["partition", "key"]),
    ("retry_duplicates", topic_jobs.retry_duplicates, topic_jobs.RETRY_DUPLICATES_SQL, ["partition", "offset"]),
    ("heavy_hitter_devices", topic_jobs.heavy_hitter_devices, topic_jobs.HEAVY_HITTER_DEVICES_SQL, ["rank"]),
    ("read_committed_scan", transaction_jobs.read_committed_scan, transaction_jobs.READ_COMMITTED_SCAN_SQL, ["topic", "partition", "offset"]),
    ("transaction_outcomes", transaction_jobs.transaction_outcomes, transaction_jobs.TRANSACTION_OUTCOMES_SQL, ["producer_id", "outcome"]),
    ("transaction_sizes", transaction_jobs.transaction_sizes, transaction_jobs.TRANSACTION_SIZES_SQL, ["txn_id"]),
    ("aborted_leakage", transaction_jobs.aborted_leakage, transaction_jobs.ABORTED_LEAKAGE_SQL, ["partition", "offset"]),
    ("open_transactions", transaction_jobs.open_transactions, transaction_jobs.OPEN_TRANSACTIONS_SQL, ["txn_id"]),
    ("aborted_resends", transaction_jobs.aborted_resends, transaction_jobs.ABORTED_RESENDS_SQL, ["partition", "offset"]),
    ("transaction_latency", transaction_jobs.transaction_latency, transaction_jobs.TRANSACTION_LATENCY_SQL, ["producer_id", "hour"]),
    ("committed_read_delay", transaction_jobs.committed_read_delay, transaction_jobs.COMMITTED_READ_DELAY_SQL, ["topic", "partition", "offset"]),
    ("send_reconciliation", send_jobs.send_reconciliation, send_jobs.SEND_RECONCILIATION_SQL, ["topic", "partition", "offset"]),
    ("delivery_error_summary", send_jobs.delivery_error_summary, send_jobs.DELIVERY_ERROR_SUMMARY_SQL, ["client_host", "hour", "error_kind"]),
    ("producer_daily_health", send_jobs.producer_daily_health, send_jobs.PRODUCER_DAILY_HEALTH_SQL, ["producer_id", "day"]),
    ("mean_time_between_faults", registry_jobs.mean_time_between_faults, registry_jobs.MEAN_TIME_BETWEEN_FAULTS_SQL, ["model"]),
    ("ticket_resolution_times", registry_jobs.ticket_resolution_times, registry_jobs.TICKET_RESOLUTION_TIMES_SQL, ["fault_code"]),
    ("open_ticket_backlog", registry_jobs.open_ticket_backlog, registry_jobs.OPEN_TICKET_BACKLOG_SQL, ["day"]),
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, base, name, job, sql, key):
    df = job(spark, base)
    cols = df.columns
    con = duck(base)
    expected = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_rows_equal(actual, expected, cols, key, label=name)
