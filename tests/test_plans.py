"""Plan checks: JVM-only pipelines, pushed-down scans, option maps for Kafka."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sensorline import session
from sensorline.operators import backfill
from sensorline.plans import reading_jobs
from sensorline.session import load
from sensorline.sources.topics import kafka_source_options


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_range_reaches_the_scan(spark, sf_small):
    raw = load(spark, sf_small, "raw_messages")
    start, end = datetime(2025, 3, 8, tzinfo=timezone.utc), datetime(2025, 3, 9, tzinfo=timezone.utc)
    text = plan_text(backfill.processed_for_range(raw, start, end))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_ingest_reads_only_needed_columns(spark, sf_small):
    text = plan_text(reading_jobs.device_reading_ingest(spark, sf_small))
    assert "timestampType" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_per_device_windows_are_bucketed(spark, sf_small):
    for job in (reading_jobs.alert_transitions, reading_jobs.alert_episodes, reading_jobs.time_in_alert,
                reading_jobs.reading_gaps, reading_jobs.alert_storms):
        text = plan_text(job(spark, sf_small))
        for spec in text.split("windowspecdefinition(")[1:]:
            head = spec.split(",")[0]
            assert head.startswith("device_id"), head
            assert "_bucket" in spec.split("specifiedwindowframe")[0] or "_b#" in spec.split("specifiedwindowframe")[0]


def test_partition_level_orderings_are_split_by_offset_range(spark, sf_small):
    for job in (reading_jobs.late_reading_split, reading_jobs.out_of_order_readings):
        text = plan_text(job(spark, sf_small))
        windows = text.split("windowspecdefinition(")[1:]
        assert windows
        assert any("_bucket" in w.split("specifiedwindowframe")[0] for w in windows)


def test_large_row_groups_are_spread_over_small_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    raw = load(spark, sf_small, "raw_messages")
    sizes = raw.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == spark.read.parquet(f"{sf_small}/raw_messages.parquet").count() and sizes.max() < 200
