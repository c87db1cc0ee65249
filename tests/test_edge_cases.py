"""Edge cases of ingest, alerting and feeds on small hand-made messages.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sensorline.operators import alerts, analytics, ingest
from sensorline.schemas import ENVELOPE, TX_ENVELOPE


def envelopes(spark, payloads, keys=None):
    rows = []
    for i, p in enumerate(payloads):
        v = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        k = None if keys is None else keys[i]
        rows.append((k, v, "readings", 0, i, None, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def reading(temp, **extra):
    obj = {"deviceId": "dev-1", "temperature": temp, "humidity": 50.0, "timestamp": 1740787478957}
    obj.update(extra)
    return json.dumps(obj)


def status_of(spark, texts):
    m = envelopes(spark, texts)
    out = alerts.processed_readings(ingest.device_readings(m)).orderBy("offset").collect()
    return [r.alertStatus for r in out]


def test_threshold_is_strict_and_in_float(spark):
    normal = ['{"deviceId":"d","temperature":15.0}', '{"deviceId":"d","temperature":29.99}',
              '{"deviceId":"d","temperature":30.0}', '{"deviceId":"d","temperature":30.0000001}']
    alert = ['{"deviceId":"d","temperature":30.000001}', '{"deviceId":"d","temperature":30.01}',
             '{"deviceId":"d","temperature":31}', '{"deviceId":"d","temperature":40.0}']
    assert status_of(spark, normal) == ["NORMAL"] * 4
    assert status_of(spark, alert) == ["ALERT"] * 4


def test_custom_threshold_and_nan(spark):
    df = spark.createDataFrame([(30.1,), (float("nan"),), (30.2,)], "t float")
    got = [r.s for r in df.select(alerts.alert_status(F.col("t"), 30.1).alias("s")).collect()]
    assert got == ["NORMAL", "NORMAL", "ALERT"]


REASON_CASES = [
    (None, "null_value"),
    (b"", "empty_value"),
    (b'{"deviceId": "d", "temperature": 2\xff\xfe}', "invalid_utf8"),
    ("{bad", "not_json"),
    ('{"deviceId":"d","temperature":NaN}', "not_json"),
    ("{'deviceId': 'd', 'temperature': 31.5}", "not_json"),
    ('{"deviceId":"d","temperature":31.5', "not_json"),
    ("   ", "not_json"),
    ("null", "not_object"),
    ('[{"deviceId":"d","temperature":31.5}]', "not_object"),
    ('"text"', "not_object"),
    ('{"deviceId":"d","temperature":"31.5"}', "bad_field_type"),
    ('{"deviceId":7,"temperature":31.5}', "bad_field_type"),
    ('{"deviceId":"d","temperature":true}', "bad_field_type"),
    ('{"deviceId":"d","temperature":31.5,"humidity":"x"}', "bad_field_type"),
    ('{"deviceId":"d","temperature":31.5,"timestamp":1.5}', "bad_field_type"),
    ('{"deviceId":"d","temperature":31.5,"timestamp":9223372036854775808}', "bad_field_type"),
    ('{"deviceId":7}', "bad_field_type"),
    ('{"deviceId":"d","temperature":null}', "missing_temperature"),
    ('{"deviceId":"d"}', "missing_temperature"),
]


def test_quarantine_reasons(spark):
    m = envelopes(spark, [p for p, _ in REASON_CASES])
    got = {r.offset: r.reason for r in ingest.quarantine(m).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REASON_CASES)}
    assert ingest.device_readings(m).count() == 0


def test_accepted_shapes_keep_nulls_and_ignore_extras(spark):
    texts = [
        '{"deviceId":"d","temperature":20.5,"humidity":null,"timestamp":null}',
        '{"temperature":20.5}',
        '{"deviceId":null,"temperature":20.5,"battery":3.1,"diag":{"x":[1,2]}}',
        '{"deviceId":" D-1 ","temperature":20.5} trailing text',
        '{"deviceId":"d","temperature":20.5,"timestamp":9223372036854775807}',
        '{"deviceId":"d","temperature":20.5,"timestamp":-5}',
    ]
    rows = {r.offset: r for r in ingest.device_readings(envelopes(spark, texts)).collect()}
    assert len(rows) == 6
    assert rows[0].humidity is None and rows[0].timestamp is None
    assert rows[1].deviceId is None
    assert rows[3].deviceId == " D-1 "
    assert rows[4].timestamp == 2**63 - 1


def test_fail_mode_raises(spark):
    m = envelopes(spark, ['{"deviceId":"d","temperature":20.5}', "{bad"])
    with pytest.raises(Exception, match="malformed device reading"):
        ingest.device_readings(m, on_error="fail").collect()


def test_repeated_payloads_stay_separate_and_copies_collapse(spark):
    text = '{"deviceId":"d","temperature":20.5}'.encode()
    rows = [(None, text, "t", 0, 1, None, 0), (None, text, "t", 0, 2, None, 0), (None, text, "t", 0, 2, None, 0)]
    m = spark.createDataFrame(rows, ENVELOPE)
    assert sorted(r.offset for r in ingest.device_readings(m).collect()) == [1, 2]


def test_processed_json_keeps_all_fields(spark):
    m = envelopes(spark, ['{"deviceId":"d","temperature":30.01}', '{"temperature":31}'])
    p = alerts.processed_messages(alerts.processed_readings(ingest.device_readings(m))).orderBy("offset").collect()
    first = json.loads(p[0].value)
    assert list(first) == alerts.PROCESSED_FIELDS
    assert first["readingTemperature"] == 30.01 and first["alertStatus"] == "ALERT"
    assert first["processedTimestamp"] == alerts.REPLAY_CLOCK_MS
    assert json.loads(p[1].value)["originalDeviceId"] is None
    assert p[0].key is None


def test_keyed_messages_null_key_for_empty_id(spark):
    m = envelopes(spark, ['{"deviceId":"","temperature":20}', '{"deviceId":"d","temperature":30.01}'])
    out = alerts.keyed_messages(ingest.device_readings(m)).orderBy("offset").collect()
    assert out[0].key is None
    assert bytes(out[1].key) == b"d" and '"temperature":30.01' in out[1].value


def tx_envelopes(spark, payloads):
    rows = [(b"s", None if p is None else p.encode(), "tx", 0, i, None, 0, 1, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TX_ENVELOPE)


def test_sensor_ingest_reads_json_and_dict_literals(spark):
    texts = [
        "{'sensor_id': 'sensor-1', 'timestamp': 1704067207.179575, 'temperature': 25.0, 'humidity': 50.0}",
        '{"sensor_id": "sensor-2", "timestamp": 1704067207.5, "temperature": null}',
        "{'sensor_id': 'sensor-3', 'timestamp': 1.0, 'temperature': None, 'humidity': 50.0}",
        "{'sensor_id': 'sensor-4', 'timestamp': 1.0, 'temperature': nan, 'humidity': 50.0}",
        "{'sensor_id': 'sensor-5', 'timest",
        '{"sensor_id": 5, "temperature": 20.0}',
        '{"sensor_id": "sensor-6", "temperature": "20.0"}',
        "__import__('os')",
    ]
    out = ingest.sensor_readings(tx_envelopes(spark, texts))
    ok = {r.offset: r for r in out.where("reason IS NULL").collect()}
    assert set(ok) == {0, 1}
    assert ok[0].sensor_id == "sensor-1" and ok[0].timestamp == 1704067207.179575 and ok[0].temperature == 25.0
    assert ok[1].temperature is None and ok[1].humidity is None
    lines = [r.line for r in alerts.temperature_feed(out.where("reason IS NULL")).orderBy("offset").collect()]
    assert lines == ["Temperature: 25.0", "Temperature: None"]


def test_temperature_text_matches_python(spark):
    values = [25.5, 25.0, -3.25, 0.1 + 0.2, 1e-3, 123456.789, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "temperature double")
    got = [r.t for r in df.select(alerts.python_float_text(F.col("temperature")).alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_schemaless_requires_whole_text(spark):
    texts = ['{"b":1,"a":"x","a":2}', '{"deviceId":"d","temperature":"30"} x', '{"deviceId":"d","temperature":30}  ',
             '[1]', '{"temperature":NaN}']
    got = {r.offset: r for r in ingest.schemaless_readback(envelopes(spark, texts)).collect()}
    assert set(got) == {0, 2}
    assert got[0].field_names == ["a", "b"]
    assert got[2].device_id == "d" and got[2].temperature == 30.0


def test_results_feed_accepts_any_json_value(spark):
    texts = ["NaN", "[1, 2]", "null", '{"a":1} x', '"s"', "", '{"a": -Infinity}  ']
    got = {r.offset: r.line for r in alerts.results_feed(envelopes(spark, texts, keys=[b"k"] * 7)).collect()}
    assert set(got) == {0, 1, 2, 4, 6}
    assert got[1] == "Received: Offset=1, Key=k, Value=[1, 2]"


def test_payload_profile_counts_last_type_of_repeated_name(spark):
    texts = ['{"a":1,"a":"x"}', '{"a":true,"b":[1]}', '{"c":null} junk']
    got = {(r.field_name, r.json_type): r.messages for r in ingest.payload_schema_profile(envelopes(spark, texts)).collect()}
    assert got == {("a", "string"): 1, ("a", "boolean"): 1, ("b", "array"): 1}


def test_correlation_is_null_for_a_constant_series(spark):
    rows = [("still", 20.0 + i, 50.0) for i in range(12)] + [("falling", 20.0 + i, 50.0 - i) for i in range(12)]
    readings = spark.createDataFrame(rows, "deviceId string, temperature float, humidity float")
    got = {r.device_id: r.correlation for r in analytics.humidity_temperature_correlation(readings).collect()}
    assert got == {"still": None, "falling": pytest.approx(-1.0)}
