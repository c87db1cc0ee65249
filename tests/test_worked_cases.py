"""Small cases whose results are worked out by hand. All messages here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorline.functions import time as T
from sensorline.operators import alerts, ingest, sequences
from sensorline.schemas import ENVELOPE

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
DEDUP_HORIZON = "10 minutes"


def envelopes(spark, values, start=0, schema=ENVELOPE):
    rows = [{"key": b"k", "value": v, "topic": "t", "partition": 0, "offset": start + i,
             "timestamp": START + timedelta(seconds=start + i), "timestampType": 0} for i, v in enumerate(values)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("payload, valid", [
    ("{'sensor_id': 'a', 'temperature': 1.5}", True),
    ('{"sensor_id": "a", "temperature": null}', True),
    ('{"sensor_id": "a", "temperature": 1.5}  ', True),
    ("{'sensor_id': 'null', 'temperature': 1.5}", True),
    ("{'sensor_id': 'a', 'temperature': null}", False),
    ("{'sensor_id': 'a', 'temperature': 1.5} tail", False),
    ('{"sensor_id": "a"}}', False),
])
def test_sensor_payload_forms(spark, payload, valid):
    row = ingest.sensor_readings(envelopes(spark, [payload.encode()])).first()
    assert (row["reason"] is None) == valid, row


def test_infinite_temperature_reads_back(spark):
    messages = envelopes(spark, [b'{"deviceId":"a","temperature":1e999,"humidity":-1e999,"timestamp":5}'])
    readings = ingest.device_readings(messages)
    published = alerts.keyed_messages(readings)
    again = ingest.device_readings(envelopes(spark, [published.first()["value"].encode()]))
    fields = ["deviceId", "temperature", "humidity", "timestamp"]
    assert readings.select(fields).first() == again.select(fields).first()


def test_times_beyond_timestamps_are_null(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (90_000_000,)], "ms long").select(
        T.utc_day_of_ms(F.col("ms")).cast("string"), T.trunc_ts_of_ms(F.col("ms"), T.MS_PER_HOUR).isNull(),
        T.floor_ms(F.col("ms"), T.MS_PER_HOUR))
    assert [tuple(r) for r in df.collect()] == [(None, True, None), (None, True, None), ("1970-01-02", False, 90_000_000)]


def test_infinite_reading_stays_with_its_device(spark):
    rows = [("a", 1, 10.0), ("b", 1, float("inf")), ("c", 1, 20.0), ("a", 86_400_001, 20.0), ("c", 2, 30.0)]
    readings = spark.createDataFrame(
        [(0, i, d, t, 0.0, ms) for i, (d, ms, t) in enumerate(rows)],
        "partition int, offset long, deviceId string, temperature double, humidity double, timestamp long").coalesce(1)
    got = {r["offset"]: r["ewma"] for r in sequences.ewma_temperature(readings).collect()}
    assert got[0] == pytest.approx(10.0) and got[3] == pytest.approx(12.0)  # carried into the next day
    assert got[2] == pytest.approx(20.0) and got[4] == pytest.approx(22.0)
    assert got[1] == float("inf")


def _tx(spark, rows, schema):
    """Messages (txn, partition, offset, second) or markers (with an outcome) of a made-up topic, as one file."""
    value = lambda offset: json.dumps({"sensor_id": "a", "temperature": offset}).encode()
    made = [{"txn_id": r[0], "topic": "t", "partition": r[1], "offset": r[2], "timestamp": START + timedelta(seconds=r[3]), "value": value(r[2]),
             "marker": r[4] if len(r) > 4 else None} for r in rows]
    names = set(schema.names)
    return spark.createDataFrame([{k: v for k, v in row.items() if k in names} for row in made], schema).coalesce(1)
