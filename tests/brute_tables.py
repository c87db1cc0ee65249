"""Brute-force readings tables built in plain Python, loaded into DuckDB for checks."""

from __future__ import annotations

import ast
import json
import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import brute


def _raw_rows(base: str, name: str):
    t = pq.read_table(os.path.join(base, name + ".parquet"))
    return t.to_pylist()


def distinct_messages(base: str, name: str = "raw_messages"):
    seen = {}
    for r in _raw_rows(base, name):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


READINGS_SCHEMA = pa.schema([
    ("partition", pa.int32()), ("offset", pa.int64()), ("deviceId", pa.string()),
    ("temperature", pa.float32()), ("humidity", pa.float32()), ("timestamp", pa.int64()),
    ("broker_time", pa.timestamp("us", tz="UTC")), ("key", pa.binary()),
])


def device_readings(base: str):
    rows, rejects = [], []
    for r in distinct_messages(base):
        v = r["value"]
        reason = brute.device_reason(v)
        if reason:
            rejects.append((r["partition"], r["offset"], r["key"], v, reason, r["timestamp"]))
            continue
        dev, t, h, ts = brute.device_fields(v)
        rows.append({
            "partition": r["partition"], "offset": r["offset"], "deviceId": dev,
            "temperature": None if t is None else float(np.float32(t)),
            "humidity": None if h is None else float(np.float32(h)),
            "timestamp": ts, "broker_time": r["timestamp"], "key": r["key"],
        })
    return pa.Table.from_pylist(rows, schema=READINGS_SCHEMA), rejects


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def sensor_payload(value: bytes | None):
    """Fields of a sensor payload (JSON object or single-quoted dict literal), or None if rejected."""
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    obj = None
    try:
        obj, _ = brute.first_json_value(text)
        if not isinstance(obj, dict):
            return None
    except ValueError:
        try:
            obj = ast.literal_eval(text.strip())  # literal parsing only; nothing is executed
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
        if not isinstance(obj, dict) or any(v is None for v in obj.values()):
            return None
        if any(isinstance(v, float) and math.isnan(v) for v in obj.values()):
            return None
    sid = obj.get("sensor_id")
    if sid is not None and not isinstance(sid, str):
        return None
    out = [sid]
    for f in ("timestamp", "temperature", "humidity"):
        v = obj.get(f)
        if v is not None and not _is_num(v):
            return None
        out.append(None if v is None else float(v))
    return out


def committed_messages(base: str):
    markers = _raw_rows(base, "tx_markers")
    committed = {m["txn_id"] for m in markers if m["marker"] == "COMMIT"}
    return [r for r in _raw_rows(base, "tx_messages") if r["txn_id"] is None or r["txn_id"] in committed]


def connect(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["raw_messages", "tx_messages", "tx_markers", "send_log", "devices", "sites", "maintenance_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    readings, _ = device_readings(base)
    con.register("readings_arrow", readings)
    con.execute("CREATE TABLE readings AS SELECT * FROM readings_arrow")
    con.execute("""CREATE VIEW series AS SELECT deviceId AS device_id, timestamp AS reading_ms, "partition", "offset",
                   temperature, humidity, broker_time, key FROM readings
                   WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL""")
    return con


def dumps(v):
    return json.dumps(v)
