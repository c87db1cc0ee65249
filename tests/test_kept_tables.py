"""Notifications, nearest readings, repairs, sessions and stored tables against brute force."""

from __future__ import annotations

import ast
import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_rows_equal
from sensorline.operators import hourly, repair, sessions, stored
from sensorline.plans import reading_jobs, table_jobs, transaction_jobs
from sensorline.schemas import ENVELOPE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def device_rows(spark, base):
    """(partition, offset, deviceId, temperature, humidity, timestamp) of all typed readings."""
    return [tuple(r) for r in reading_jobs.device_reading_ingest(spark, base).collect()]


def _series(device_rows):
    found = defaultdict(list)
    for partition, offset, device, temperature, _, ms in device_rows:
        if device is not None and ms is not None:
            found[device].append((ms, partition, offset, temperature))
    return {device: sorted(rows, key=lambda r: r[:3]) for device, rows in found.items()}


def _notified(series, quiet_ms):
    rows = []
    for device, readings in series.items():
        for ms, partition, offset, temperature in readings:
            if not temperature > 30.0:
                continue
            if rows and rows[-1][0] == device and ms < rows[-1][3] + quiet_ms:
                rows[-1][5] += 1
            else:
                rows.append([device, partition, offset, ms, temperature, 0])
    return rows


NOTIFIED = ["device_id", "partition", "offset", "alert_ms", "temperature", "held_back"]


def test_alert_notifications(spark, base, device_rows):
    got = reading_jobs.alert_notifications(spark, base).select(*NOTIFIED).collect()
    assert_rows_equal(got, _notified(_series(device_rows), 3_600_000), NOTIFIED, ["partition", "offset"])


def test_feed_cross_check(spark, base):
    unified = transaction_jobs.unified_readings(spark, base).withColumn("us", F.unix_micros("reading_time")).collect()
    offered = defaultdict(list)
    for r in unified:
        if r.source == "device" and r.device_id is not None and r.us is not None:
            offered[r.device_id].append(r)
    want = []
    for r in unified:
        if r.source == "sensor" and r.device_id is not None and r.us is not None:
            m = min(offered[r.device_id], key=lambda x: (abs(x.us - r.us), x.us, x.partition, x.offset), default=None)
            match = (None,) * 5 if m is None else (m.partition, m.offset, m.temperature, abs(m.us - r.us),
                                                   None if r.temperature is None else r.temperature - m.temperature)
            want.append((r.partition, r.offset, r.device_id, r.temperature, *match))
    columns = ["partition", "offset", "device_id", "sensor_temperature", "device_partition", "device_offset", "device_temperature",
               "gap_us", "temperature_difference"]
    assert_rows_equal(transaction_jobs.feed_cross_check(spark, base).select(*columns).collect(), want, columns, ["partition", "offset"])


def test_nearest_of_equally_near_readings(spark):
    """Ties go to the earlier time, then the smaller position; matches reach over empty days."""
    day = 86_400_000_000
    rows = [("device", 0, 1, "a", 10), ("device", 1, 0, "a", 20), ("device", 0, 5, "a", 20), ("sensor", 0, 100, "a", 15),
            ("sensor", 0, 101, "a", 20), ("sensor", 0, 102, "a", 16), ("sensor", 0, 103, "a", 40 * day), ("sensor", 0, 104, "b", 15),
            ("device", 2, 0, "c", 30 * day), ("sensor", 0, 105, "c", -5)]
    unified = spark.createDataFrame(rows, "source string, partition int, offset long, device_id string, us long").select(
        "source", "partition", "offset", "device_id", F.timestamp_micros("us").alias("reading_time"), F.lit(1.0).alias("temperature"))
    got = {r.offset: (r.device_partition, r.device_offset) for r in transaction_jobs.nearest.feed_cross_check(unified).collect()}
    assert got == {100: (0, 1), 101: (0, 5), 102: (0, 5), 103: (0, 5), 104: (None, None), 105: (2, 0)}


#: Made-up payloads and what a repair makes of them.
PAYLOADS = [
    ("{'deviceId': 'd', 'temperature': 21.5, 'humidity': None, 'timestamp': 5}", "dict_literal"),
    ("{'deviceId': \"it's\", 'temperature': 1, 'more': {'a': [True, None, 'x, }']}} None", "dict_literal"),
    (r"{'deviceId': 'a\'b\x41\\', 'temperature': 1e3}", "dict_literal"),
    ('{"deviceId": "d", "temperature": "21.5", "humidity": "-3e-1"}', "quoted_number"),
    ("{'deviceId': 'd', 'temperature': '21.5'}", "both"),
    ("{'temperature': 1, 'inner': {'temperature': '2'}}", "dict_literal"),
    ('{"temperature": " 21.5"}', None), ('{"temperature": "021"}', None), ('{"temperature": "NaN"}', None),
    ("{'temperature': nan}", None), ("{'temperature': None}", None), ("{'temperature': 1, 'a': null}", None), ("{'temperature': 1", None),
    ('{"temperature": 1, "humidity": None}', None), ("{'temperature': __import__('os').getpid()}", None), ("['temperature']", None),
    ("{'temperature': 1, 'deviceId': 7}", None), ('{"deviceId": 5, "temperature": "1"}', None), ("'{", None), ("", None),
]


def test_repaired_payloads(spark):
    times = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame([(None, text.encode(), "t", 0, i, times, 0) for i, (text, _) in enumerate(PAYLOADS)], ENVELOPE)
    bad = stored.ingest.quarantine(messages, keep_time=True)
    got = {r.offset: r for r in repair.repaired(bad).collect()}
    assert {i: r["repair"] for i, r in got.items()} == {i: want for i, (_, want) in enumerate(PAYLOADS) if want}
    assert got[1].deviceId == "it's" and got[2].deviceId == "a'bA\\" and got[3].humidity == pytest.approx(-0.3)


def test_quarantine_repair_keeps_every_message(spark, base, tmp_path):
    folder = str(tmp_path / "topic")
    for _ in range(2):  # a second run changes nothing
        got = table_jobs.quarantine_repair(spark, base, folder).collect()
        left = {(r.partition, r.offset) for r in stored.open_quarantine(spark, folder).collect()}
        quarantine = {(r.partition, r.offset): bytes(r.value or b"").decode("utf-8", "replace")
                      for r in reading_jobs.message_quarantine(spark, base).collect()}
        recovered = {(r.partition, r.offset): r for r in got}
        assert len(recovered) == len(got) and left.isdisjoint(recovered) and left | recovered.keys() == quarantine.keys()
        for position, row in recovered.items():
            payload = ast.literal_eval(quarantine[position]) if row["repair"] != "quoted_number" else brute.only_json_value(quarantine[position])
            assert row.deviceId == payload.get("deviceId") and row.temperature == brute.float32(float(payload["temperature"]))
    everything = reading_jobs.device_reading_ingest(spark, base).count() + len(got)
    assert stored.read_stored(spark, folder, stored.READINGS).count() == everything


def test_stored_days(spark, base, tmp_path):
    folder = str(tmp_path / "topic")
    first = sorted(map(tuple, table_jobs.stored_readings_layout(spark, base, folder, 14).collect()))
    times = {(r.partition, r.offset): r.timestamp for r in spark.read.parquet(f"{base}/raw_messages.parquet").collect()}
    last = max(times.values()).date()
    want = Counter()
    for name, job in (("readings", reading_jobs.device_reading_ingest), ("quarantine", reading_jobs.message_quarantine)):
        for r in job(spark, base).select("partition", "offset").collect():
            day = times[r.partition, r.offset].date()
            if day > last - dt.timedelta(days=14):
                want[name, day, f"{name}/broker_day={day}"] += 1
    assert {row[:3]: row[3] for row in first} == want
    assert {name for name in os.listdir(f"{folder}/readings") if "=" in name} == {f"broker_day={day}" for name, day, _ in want if name == "readings"}
    assert sorted(map(tuple, table_jobs.stored_readings_layout(spark, base, folder, 14).collect())) == first
    fewer = table_jobs.stored_readings_layout(spark, base, folder, 3).collect()
    assert sorted(map(tuple, fewer)) == [row for row in first if row[1] > last - dt.timedelta(days=3)]


def test_late_hours_end_in_the_hourly_table(spark, base, device_rows, tmp_path):
    table = str(tmp_path / "hours")
    messages = spark.read.parquet(f"{base}/raw_messages.parquet")
    days = sorted(r.d for r in messages.select(F.to_date("timestamp").alias("d")).distinct().collect())
    early = messages.where(F.to_date("timestamp") <= F.lit(days[2]))
    for part in (early, messages.where(F.to_date("timestamp") > F.lit(days[2])), early):  # the first days come twice
        hourly.add_days(part, table)
    hours = reading_jobs.hourly_device_alerts(spark, base)
    assert_rows_equal(hourly.hourly_table(spark, table).select(*hours.columns).collect(), hours.collect(), hours.columns,
                      ["device_id", "window_start"])
    arrived = {(r.partition, r.offset): r.timestamp.date() for r in messages.collect()}
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for device, rows in _series(device_rows).items():
        for ms, partition, offset, temperature in rows:
            if abs(ms) < 2**53:
                count = counts[device, ms // 3_600_000][arrived[partition, offset]]
                count[0] += 1
                count[1] += temperature > 30.0
    want = []
    for (device, hour), by_day in counts.items():
        before = [0, 0]
        for day in sorted(by_day):
            after = [a + b for a, b in zip(before, by_day[day])]
            if before[0]:
                want.append((device, hour, day, *before, *after))
            before = after
    columns = ["device_id", "hour", "broker_day", "readings_before", "alerts_before", "readings_after", "alerts_after"]
    hour = F.floor(F.unix_seconds("window_start") / 3600).alias("hour")
    assert_rows_equal(hourly.corrections(spark, table).select(*columns[:1], hour, *columns[2:]).collect(), want, columns, columns[:3])
    assert_rows_equal(table_jobs.late_hour_corrections(spark, base).select(*columns[:1], hour, *columns[2:]).collect(), want, columns, columns[:3])


def _sessions(series, gap_ms):
    rows = []
    for device, readings in series.items():
        for ms, _, _, temperature in readings:
            if rows and rows[-1][0] == device and ms - rows[-1][2] <= gap_ms:
                rows[-1][2], rows[-1][3], rows[-1][4] = ms, rows[-1][3] + 1, rows[-1][4] + (temperature > 30.0)
            else:
                rows.append([device, ms, ms, 1, int(temperature > 30.0)])
    return rows


SESSION = ["device_id", "start_ms", "end_ms", "readings", "alerts"]


def test_a_batch_writes_only_its_own_buckets(spark, tmp_path):
    from sensorline.streaming import keyed_table

    table, schema = str(tmp_path / "table"), "k string, n bigint"

    def add(rows, batch_id):
        keyed_table.apply_batch(spark.createDataFrame(rows, schema), batch_id, table, "k",
                                lambda both: both.groupBy("k").agg(F.sum("n").alias("n")))

    add([(f"k{i}", 1) for i in range(200)], 0)
    for _ in range(2):  # applied once, however often it is replayed
        add([("k7", 5)], 1)
    folders = [name for name in os.listdir(table) if name.startswith("batch=1-")]
    assert len(folders) == 1 and len([n for n in os.listdir(f"{table}/{folders[0]}") if n.startswith("bucket=")]) == 1
    got = {r.k: r.n for r in keyed_table.read_keyed_table(spark, table, schema).collect()}
    assert got == {f"k{i}": 6 if i == 7 else 1 for i in range(200)}


def test_grid_over_a_far_future_reading(spark):
    """A time in microseconds instead of milliseconds leaves a gap of many slots, which stream out in blocks."""
    from sensorline.operators import analytics

    start, far = 1_741_000_000_000 // 900_000, 1_741_000_000_000 // 900_000 + 30_000_000
    rows = [("d", 20.0, 1.0, slot * 900_000 + 5, 0, i) for i, slot in enumerate([start, start + 2, far])]
    readings = spark.createDataFrame(rows, "deviceId string, temperature float, humidity float, timestamp long, partition int, offset long")
    got = analytics.regular_grid_fill(readings).agg(F.count("*"), F.sum("observed"), F.max("slot_start").cast("long")).first()
    assert tuple(got) == (far - start + 1, 3, far * 900)
