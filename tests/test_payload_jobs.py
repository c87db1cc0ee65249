"""Jobs that judge payload text, checked against Python's json module."""

from __future__ import annotations

import collections
import json
import os

import pytest

import brute
import brute_tables
from compare import assert_rows_equal
from sensorline.plans import reading_jobs, transaction_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _text(v):
    try:
        return v.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_ingest_and_quarantine_partition_the_positions(spark, base):
    readings, rejects = brute_tables.device_readings(base)
    got = spark_rows = reading_jobs.message_quarantine(spark, base).collect()
    expected = [(p, o, k, v, reason) for p, o, k, v, reason, _ in rejects]
    assert_rows_equal([tuple(r) for r in got], expected, ["partition", "offset", "key", "value", "reason"],
                      ["partition", "offset"], label="quarantine")
    good = {(r.partition, r.offset) for r in reading_jobs.device_reading_ingest(spark, base).collect()}
    bad = {(r.partition, r.offset) for r in spark_rows}
    assert not good & bad
    assert len(good | bad) == len(brute_tables.distinct_messages(base))


def test_schemaless_readback(spark, base):
    expected = []
    for r in brute_tables.distinct_messages(base):
        t = None if r["value"] is None else _text(r["value"])
        if t is None:
            continue
        try:
            obj = brute.only_json_value(t)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        dev = obj.get("deviceId")
        temp = obj.get("temperature")
        expected.append((r["partition"], r["offset"], None if r["key"] is None else r["key"].decode("utf-8", "replace"),
                         sorted(obj), dev if isinstance(dev, str) else None,
                         float(temp) if isinstance(temp, (int, float)) and not isinstance(temp, bool) else None))
    got = reading_jobs.schemaless_readback(spark, base).collect()
    cols = ["partition", "offset", "key_text", "field_names", "device_id", "temperature"]
    assert_rows_equal([tuple(r) for r in got], expected, cols, ["partition", "offset"], label="schemaless")


def test_payload_schema_profile(spark, base):
    kinds = collections.defaultdict(lambda: [0, None])
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    for r in brute_tables.distinct_messages(base):
        t = None if r["value"] is None else _text(r["value"])
        if t is None:
            continue
        try:
            obj = brute.only_json_value(t)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            e = kinds[(k, names[type(v)])]
            e[0] += 1
            e[1] = r["timestamp"] if e[1] is None else min(e[1], r["timestamp"])
    expected = [(k, t, n, ts) for (k, t), (n, ts) in kinds.items()]
    got = reading_jobs.payload_schema_profile(spark, base).collect()
    assert_rows_equal([tuple(r) for r in got], expected, ["field_name", "json_type", "messages", "first_offset_time"],
                      ["field_name", "json_type"], label="profile")


def test_field_quality_profile(spark, base):
    import datetime as dt

    counts = collections.Counter()
    for r in brute_tables.distinct_messages(base):
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        reason = brute.device_reason(r["value"])
        if reason:
            counts[(day, "rejected:" + reason)] += 1
            continue
        counts[(day, "accepted")] += 1
        dev, _, hum, ts = brute.device_fields(r["value"])
        counts[(day, "null_device_id")] += dev is None
        counts[(day, "null_humidity")] += hum is None
        counts[(day, "null_timestamp")] += ts is None
    expected = [(d, m, n) for (d, m), n in counts.items() if n > 0]
    got = reading_jobs.field_quality_profile(spark, base).collect()
    assert_rows_equal([tuple(r) for r in got], expected, ["day", "metric", "value"], ["day", "metric"], label="quality")


def test_unified_readings_values(spark, base):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1)
    readings, _ = brute_tables.device_readings(base)
    expected = []
    for r in readings.to_pylist():
        ts = None if r["timestamp"] is None else epoch + dt.timedelta(microseconds=r["timestamp"] * 1000)
        expected.append(("device", r["partition"], r["offset"], r["deviceId"], ts, r["temperature"], r["humidity"]))
    for r in brute_tables.committed_messages(base):
        f = brute_tables.sensor_payload(r["value"])
        if f is None:
            continue
        ts = None if f[1] is None else epoch + dt.timedelta(microseconds=int(round(f[1] * 1e6)))
        expected.append(("sensor", r["partition"], r["offset"], f[0], ts, f[2], f[3]))
    got = [tuple(r) for r in transaction_jobs.unified_readings(spark, base).collect()]
    assert_rows_equal(got, expected, ["source", "partition", "offset", "device_id", "reading_time", "temperature", "humidity"],
                      ["source", "partition", "offset"], label="unified")


def test_sensor_rejects_and_readings_cover_committed_messages(spark, base):
    committed = len(brute_tables.committed_messages(base))
    ok = transaction_jobs.sensor_reading_ingest(spark, base).count()
    bad = transaction_jobs.sensor_rejects(spark, base)
    assert ok + bad.count() == committed
    assert bad.where("reason IS NULL").count() == 0
