"""Backfill of a broker-time range: same rows as the full job, idempotent, other rows untouched."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from sensorline.operators import backfill
from sensorline.schemas import ENVELOPE
from sensorline.session import load


def test_emptied_day_and_quarantine(spark, tmp_path):
    # Made-up messages: one reading on each of two days, one malformed message on the second.
    day = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    rows = [(b"d", value, "t", 0, i, day + timedelta(days=i > 0), 0)
            for i, value in enumerate((b'{"deviceId":"d","temperature":20}', b'{"deviceId":"d","temperature":40}', b"oops"))]
    table, bad = str(tmp_path / "processed"), str(tmp_path / "bad")
    start, end = day, day + timedelta(days=2)
    for expected, messages in (([0, 1], rows), ([0], [rows[0], rows[2]]), ([], rows[2:])):
        for _ in range(2):
            backfill.replace_range(spark, table, spark.createDataFrame(messages, ENVELOPE), start, end, quarantine=bad)
            assert sorted(r.offset for r in backfill.read_processed(spark, table).collect()) == expected
            assert [(r.offset, r.reason) for r in backfill.read_quarantine(spark, bad).collect()] == [(2, "not_json")]
