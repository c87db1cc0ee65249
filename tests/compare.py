"""Row-set comparison with tolerance for floating-point columns."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual, expected, columns, key=None, rel=1e-9, label=""):
    """actual/expected: iterables of tuples in `columns` order. Compares as multisets keyed by key columns."""
    key = key or columns
    kidx = [columns.index(k) for k in key]
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in kidx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"
