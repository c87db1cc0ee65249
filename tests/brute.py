"""Plain-Python restatements of the ingest rules, used as independent checks.

They run on the driver over small tables only; the library never uses them.
"""

from __future__ import annotations

import json
import math

_WS = " \t\n\r"
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _no_constants(name):
    raise ValueError(name)


_STRICT = json.JSONDecoder(parse_constant=_no_constants)
_LENIENT = json.JSONDecoder()


def first_json_value(text: str, decoder=_STRICT):
    """(value, end) of the first JSON value after leading white space; raises if none."""
    start = len(text) - len(text.lstrip(_WS))
    return decoder.raw_decode(text, start)


def only_json_value(text: str, decoder=_STRICT):
    value, end = first_json_value(text, decoder)
    if text[end:].strip(_WS):
        raise ValueError("extra data")
    return value


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def device_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj, _ = first_json_value(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    dev = obj.get("deviceId")
    if dev is not None and not isinstance(dev, str):
        return "bad_field_type"
    for name in ("temperature", "humidity"):
        v = obj.get(name)
        if v is not None and not _is_number(v):
            return "bad_field_type"
    ts = obj.get("timestamp")
    if ts is not None and not (isinstance(ts, int) and not isinstance(ts, bool) and INT64_MIN <= ts <= INT64_MAX):
        return "bad_field_type"
    if obj.get("temperature") is None:
        return "missing_temperature"
    return None


def device_fields(value: bytes):
    obj, _ = first_json_value(value.decode("utf-8"))
    return obj.get("deviceId"), obj.get("temperature"), obj.get("humidity"), obj.get("timestamp")


def float32(x):
    import numpy as np

    return None if x is None else float(np.float32(x))


def python_repr_line(temp):
    return "Temperature: None" if temp is None else f"Temperature: {float(temp)!r}"


def is_any_json(text: str) -> bool:
    try:
        only_json_value(text, _LENIENT)
        return True
    except ValueError:
        return False


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
