"""Sketches within their error bounds, samples, recurrences and grids, against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import numpy as np
import pytest

import brute_tables
from compare import assert_rows_equal
from sensorline.plans import reading_jobs, registry_jobs, send_jobs, topic_jobs, transaction_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, brute_tables.connect(base)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    assert got in values or any(math.isclose(got, v) for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_heavy_hitters_bounds(spark, case):
    base, con = case
    counts = dict(con.execute("""SELECT decode(key), count(*) FROM (SELECT DISTINCT topic, "partition", "offset", key
        FROM raw_messages WHERE key IS NOT NULL) GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r.device: r.estimated_messages for r in topic_jobs.approx_heavy_hitters(spark, base).collect()}
    for k, f in counts.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.005 * n:
            assert k not in got
    for k, e in got.items():
        assert counts[k] - 0.001 * n <= e <= counts[k] + 0.001 * n


def test_approx_distinct_devices_hourly_bounds(spark, case):
    base, con = case
    exact = dict(con.execute("""SELECT make_timestamp((floor(reading_ms / 3600000) * 3600000)::BIGINT * 1000),
        count(DISTINCT device_id) FROM series GROUP BY 1""").fetchall())
    got = {r.hour: r.approx_devices for r in reading_jobs.approx_distinct_devices_hourly(spark, base).collect()}
    assert set(got) == set(exact)
    for h, d in exact.items():
        assert abs(got[h] - d) <= 0.05 * d + 1


def test_quantile_jobs_rank_bounds(spark, case):
    base, con = case
    per_site = collections.defaultdict(list)
    for site, t in con.execute("""SELECT d.site_id, r.temperature::DOUBLE FROM readings r JOIN devices d
        ON r.deviceId = d.device_id WHERE d.site_id IS NOT NULL""").fetchall():
        per_site[site].append(t)
    for r in registry_jobs.temperature_quantiles_per_site(spark, base).collect():
        assert r.readings == len(per_site[r.site_id])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(per_site[r.site_id], v, q)
    lags = collections.defaultdict(list)
    for p, day, lag in con.execute("""SELECT "partition", (broker_time AT TIME ZONE 'UTC')::DATE,
        floor(epoch_us(broker_time) / 1000)::BIGINT - timestamp FROM readings WHERE timestamp IS NOT NULL""").fetchall():
        lags[(p, day)].append(lag)
    for r in reading_jobs.event_lag_quantiles(spark, base).collect():
        vals = lags[(r.partition, r.day)]
        assert r.readings == len(vals) and r.max_lag_ms == max(vals)
        assert _rank_ok(vals, r.p50_lag_ms, 0.5) and _rank_ok(vals, r.p99_lag_ms, 0.99)
    acks = collections.defaultdict(list)
    for host, ms in con.execute("""SELECT client_host, (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 FROM
        (SELECT DISTINCT * FROM send_log) WHERE sent_at IS NOT NULL AND acked_at IS NOT NULL""").fetchall():
        acks[host].append(ms)
    for r in send_jobs.send_latency_quantiles(spark, base).collect():
        assert r.acks == len(acks[r.client_host])
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(acks[r.client_host], v, q)


def test_reading_sample_per_device(spark, case):
    base, con = case
    per_dev = collections.defaultdict(set)
    for d, p, o in con.execute('SELECT deviceId, "partition", "offset" FROM readings WHERE deviceId IS NOT NULL').fetchall():
        per_dev[d].add((p, o))
    a = reading_jobs.reading_sample_per_device(spark, base, seed=3).collect()
    b = reading_jobs.reading_sample_per_device(spark, base, seed=3).collect()
    c = reading_jobs.reading_sample_per_device(spark, base, seed=4).collect()
    got = collections.defaultdict(set)
    for r in a:
        got[r.deviceId].add((r.partition, r.offset))
    assert set(got) == set(per_dev)
    for d, s in got.items():
        assert len(s) == min(100, len(per_dev[d])) and s <= per_dev[d]
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c)) or all(len(v) <= 100 for v in per_dev.values())


def test_ewma_temperature(spark, case):
    base, con = case
    rows = con.execute("""SELECT device_id, "partition", "offset", reading_ms, temperature::DOUBLE FROM series
        ORDER BY device_id, reading_ms, "partition", "offset" """).fetchall()
    expected, prev_dev, e = [], None, 0.0
    for d, p, o, ms, t in rows:
        e = t if d != prev_dev else 0.2 * t + 0.8 * e
        prev_dev = d
        expected.append((p, o, d, ms, e))
    got = [tuple(r) for r in reading_jobs.ewma_temperature(spark, base).collect()]
    assert_rows_equal(got, expected, ["partition", "offset", "device_id", "reading_ms", "ewma"], ["partition", "offset"],
                      rel=1e-9, label="ewma")


def test_time_in_alert(spark, case):
    base, con = case
    rows = con.execute("""SELECT device_id, reading_ms, temperature > 30.0::REAL AND NOT isnan(temperature) FROM series
        ORDER BY device_id, reading_ms, "partition", "offset" """).fetchall()
    held = collections.defaultdict(lambda: [0, 0])
    for i, (d, ms, alert) in enumerate(rows):
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == d else None
        h = 0 if nxt is None else min(nxt[1] - ms, 900000)
        while h > 0:
            day = ms // 86400000
            part = min(h, (day + 1) * 86400000 - ms)
            k = (d, dt.date(1970, 1, 1) + dt.timedelta(days=day))
            held[k][0] += part
            held[k][1] += part if alert else 0
            ms, h = ms + part, h - part
    expected = [(d, day, h, a, a / h) for (d, day), (h, a) in held.items() if h > 0]
    got = [tuple(r) for r in reading_jobs.time_in_alert(spark, base).collect()]
    assert_rows_equal(got, expected, ["device_id", "day", "held_ms", "alert_ms", "alert_share"], ["device_id", "day"],
                      label="time_in_alert")


def test_regular_grid_fill(spark, case):
    base, con = case
    slots = collections.defaultdict(list)
    for d, s, t in con.execute("""SELECT device_id, floor(reading_ms / 900000)::BIGINT * 900000, temperature::DOUBLE
        FROM series""").fetchall():
        slots[(d, s)].append(t)
    by_dev = collections.defaultdict(list)
    for (d, s) in slots:
        by_dev[d].append(s)
    expected = []
    for d, ss in by_dev.items():
        last = None
        for s in range(min(ss), max(ss) + 1, 900000):
            vals = slots.get((d, s))
            if vals:
                last = sum(vals) / len(vals)
            expected.append((d, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=s), len(vals or []), last, not vals))
    got = [tuple(r) for r in reading_jobs.regular_grid_fill(spark, base).collect()]
    assert_rows_equal(got, expected, ["device_id", "slot_start", "observed", "temperature", "filled"],
                      ["device_id", "slot_start"], label="grid")


def test_unified_readings(spark, case):
    base, con = case
    got = transaction_jobs.unified_readings(spark, base)
    dev = con.execute("SELECT count(*) FROM readings").fetchall()[0][0]
    counts = dict((r.source, r["count"]) for r in got.groupBy("source").count().collect())
    assert counts["device"] == dev
    assert counts.get("sensor", 0) == transaction_jobs.sensor_reading_ingest(spark, base).count()


def test_ewma_kernel_carries_groups_across_batches():
    import pandas as pd

    from sensorline.operators.sequences import _ewma_partition

    rng = np.random.default_rng(3)
    n = 500
    pdf = pd.DataFrame({
        "device_id": np.repeat(["a", "b", "c"], [170, 200, 130]),
        "partition": 0, "offset": np.arange(n), "reading_ms": np.arange(n),
        "temperature": rng.uniform(10, 40, n), "_bucket": np.repeat([1, 2, 1, 1, 2], [100, 70, 200, 60, 70]),
    })
    batches = [pdf.iloc[i:i + 37].reset_index(drop=True) for i in range(0, n, 37)]
    got = pd.concat(list(_ewma_partition(iter(batches))), ignore_index=True)
    keys = list(zip(pdf.device_id, pdf._bucket))
    acc, k, prev = 0.0, 0, None
    for i, t in enumerate(pdf.temperature):
        if keys[i] != prev:
            acc, k, prev = 0.0, 0, keys[i]
        acc = 0.2 * t + 0.8 * acc
        assert math.isclose(got.local[i], acc, rel_tol=1e-12) and got.k[i] == k
        k += 1
