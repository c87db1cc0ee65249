"""Ingest: turn topic messages into typed readings, setting bad messages aside.

Everything is built from JVM-side expressions (from_json, variant functions),
so parsing stays inside Spark's tasks with no Python worker. Each message is
parsed once on the fast path; the second, slower classification of a
rejected message runs only for the few rows that failed (CASE WHEN branches
are evaluated lazily per row).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorline.functions import json as J
from sensorline.sources.topics import distinct_positions, first_per_position

# Quarantine reasons, in the order the checks are applied.
REASONS = [
    "null_value",
    "empty_value",
    "invalid_utf8",
    "not_json",
    "not_object",
    "bad_field_type",
    "missing_temperature",
]

# Spark writes a non-string JSON value read into a string field as its JSON text, which always
# starts like a number, a literal, an object or an array. Only such ids are parsed a second time,
# with deviceId as a variant, to learn whether the payload held a string.
DEVICE_PARSE_DDL = "deviceId string, temperature float, humidity float, timestamp bigint"
DEVICE_ID_VARIANT_DDL = "deviceId variant"
MAYBE_NOT_STRING = r"^(-|[0-9]|true$|false$|null$|\{|\[)"
DEVICE_LOOSE_DDL = "deviceId string, temperature string, humidity string, timestamp string"
SENSOR_PARSE_DDL = "sensor_id variant, timestamp double, temperature double, humidity double"


def _device_id_is_string(text: Column, parsed: Column) -> Column:
    """False when the payload's deviceId is present and neither a string nor null."""
    dev = parsed["deviceId"]
    recheck = J.parse_with_corrupt(text, DEVICE_ID_VARIANT_DDL)["deviceId"]
    return F.when(dev.isNull() | ~dev.rlike(MAYBE_NOT_STRING), F.lit(True)).otherwise(
        J.variant_type(recheck).isin("STRING", "VOID"))


def _device_reason(value: Column, text: Column, parsed: Column) -> Column:
    device_bad = ~_device_id_is_string(text, parsed)
    # Only for records the typed parse rejected: was it an object with a wrong field type,
    # some other JSON value, or no JSON at all?
    loose = J.parse_with_corrupt(text, DEVICE_LOOSE_DDL)
    corrupt_reason = (
        F.when(loose.isNotNull() & loose[J.CORRUPT].isNull(), F.lit("bad_field_type"))
        .when(J.starts_with_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.octet_length(value) == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(value), F.lit("invalid_utf8"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(parsed[J.CORRUPT].isNotNull(), corrupt_reason)
        .when(device_bad, F.lit("bad_field_type"))
        .when(parsed["temperature"].isNull(), F.lit("missing_temperature"))
    )


def classify_device_messages(messages: DataFrame) -> DataFrame:
    """Parse every readings-topic message (copies included) and give each a reason or none.

    Output keeps the envelope columns and adds deviceId, temperature, humidity,
    reading_ms (the payload timestamp, epoch ms) and reason (null when valid).
    """
    text = J.utf8_text(F.col("value"))
    parsed = J.parse_with_corrupt(text, DEVICE_PARSE_DDL)
    staged = messages.withColumn("_p", parsed)
    p = F.col("_p")
    reason = _device_reason(F.col("value"), F.col("value").cast("string"), p)
    return staged.select(
        *[c for c in messages.columns],
        p["deviceId"].alias("deviceId"),
        p["temperature"].alias("temperature"),
        p["humidity"].alias("humidity"),
        p["timestamp"].alias("reading_ms"),
        reason.alias("reason"),
    )


def _checked_reason(on_error: str) -> Column:
    """The reason of a classified message; with "fail", any reason stops the job."""
    reason = F.col("reason")
    if on_error == "fail":
        return F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("malformed device reading ("), reason, F.lit(") at partition "),
                                   F.col("partition").cast("string"), F.lit(" offset "), F.col("offset").cast("string"))),
        )
    if on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    return reason


def readings_and_rejects(messages: DataFrame, on_error: str = "reject", dedup_horizon: str | None = None) -> DataFrame:
    """Every message position once, parsed once: a typed reading, or a rejected message with key, value and reason.

    Columns: topic, partition, offset, key, value, reason (the three null for readings), deviceId,
    temperature, humidity, timestamp (epoch ms), broker_time. on_error and dedup_horizon as in device_readings.
    """
    classified = classify_device_messages(messages.select("key", "value", "topic", "partition", "offset", "timestamp"))
    reason = _checked_reason(on_error)
    row = F.struct(F.when(reason.isNotNull(), F.col("key")).alias("key"), F.when(reason.isNotNull(), F.col("value")).alias("value"),
                   reason.alias("reason"), "deviceId", "temperature", "humidity", F.col("reading_ms").alias("timestamp"),
                   F.col("timestamp").alias("broker_time"))
    return first_per_position(classified, row, "_m", dedup_horizon=dedup_horizon).select("topic", "partition", "offset", "_m.*")


def device_readings(messages: DataFrame, on_error: str = "reject", dedup_horizon: str | None = None) -> DataFrame:
    """Valid device readings, one per message position, with the envelope kept.

    Columns: topic, partition, offset, key, broker_time, deviceId, temperature,
    humidity, timestamp (epoch ms). on_error="fail" stops the job at the first
    malformed message instead of setting it aside. For a stream, dedup_horizon
    (e.g. "1 hour") bounds the deduplication state by broker time.
    """
    classified = classify_device_messages(
        messages.select("key", "value", "topic", "partition", "offset", "timestamp")
    )
    reason = _checked_reason(on_error)
    reading = F.when(reason.isNull(), F.struct(
        "key", F.col("timestamp").alias("broker_time"), "deviceId", "temperature", "humidity",
        F.col("reading_ms").alias("timestamp"),
    ))
    valid = first_per_position(classified, reading, "_r", dedup_horizon=dedup_horizon)
    return valid.select("topic", "partition", "offset", "_r.*")


def readings_with_field(messages: DataFrame, name: str, convert: Callable[[Column], Column]) -> DataFrame:
    """Valid readings of known devices with one more top-level payload field, which not every device sends.

    Columns: partition, offset, broker_time, deviceId and the field under its
    name. convert (such as variant_double) turns the field's variant into a
    value, null for other types. Of a repeated field the last value counts.
    """
    classified = classify_device_messages(messages.select("key", "value", "topic", "partition", "offset", "timestamp"))
    field = F.from_json(F.col("value").cast("string"), f"`{name}` variant", J.STRICT)[name]
    reading = F.when(F.col("reason").isNull() & F.col("deviceId").isNotNull(), F.struct(
        F.col("timestamp").alias("broker_time"), "deviceId", convert(field).alias(name)))
    return first_per_position(classified, reading, "_r").select("partition", "offset", "_r.*")


def quarantine(messages: DataFrame, dedup_horizon: str | None = None, keep_time: bool = False) -> DataFrame:
    """Rejected readings-topic messages, one per position, with the first failing check.

    keep_time adds their broker_time.

    For a stream, dedup_horizon bounds the deduplication state by broker time.
    """
    classified = classify_device_messages(
        messages.select("key", "value", "topic", "partition", "offset", "timestamp")
    )
    rejected = F.when(F.col("reason").isNotNull(), F.struct(
        "key", "value", "reason", *[F.col("timestamp").alias("broker_time")] * keep_time))
    bad = first_per_position(classified, rejected, "_q", dedup_horizon=dedup_horizon)
    return bad.select("partition", "offset", "_q.*")


def sensor_readings(messages: DataFrame) -> DataFrame:
    """Typed sensor readings from JSON objects or Python dict literals, never evaluated.

    Returns partition, offset, sensor_id, timestamp, temperature, humidity plus a
    reason column (null when valid) so callers can report rejected payloads.
    """
    text = J.utf8_text(F.col("value"))
    parsed = J.parse_with_corrupt(text, SENSOR_PARSE_DDL, J.DICT_LITERAL)
    staged = messages.withColumn("_p", parsed)
    p = F.col("_p")
    sid = p["sensor_id"]
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.octet_length("value") == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(F.col("value")), F.lit("invalid_utf8"))
        .when(p.isNull() | p[J.CORRUPT].isNotNull(), F.lit("not_parsed"))
        # Where the first closing brace ends the text, nothing can follow the object, and no other check is needed.
        .when((F.instr(text, "}") != F.length(F.rtrim(text))) & ~J.only_whitespace_after_value(text, J.DICT_LITERAL), F.lit("trailing_text"))
        # JSON's null belongs to JSON: a literal with single-quoted strings would say None.
        .when(F.contains(text, F.lit("null")) & ~J.is_json_object(text) & J.outside_quotes(text).rlike(r"\bnull\b"), F.lit("not_parsed"))
        .when(sid.isNotNull() & ~J.variant_type(sid).isin("STRING", "VOID"), F.lit("bad_field_type"))
    )
    return staged.select(
        "partition", "offset",
        F.when(J.variant_is_string(sid), F.variant_get(sid, "$", "string")).alias("sensor_id"),
        p["timestamp"].alias("timestamp"),
        p["temperature"].alias("temperature"),
        p["humidity"].alias("humidity"),
        reason.alias("reason"),
    )


def schemaless_readback(messages: DataFrame) -> DataFrame:
    """Position, key and top-level view of every message holding exactly one JSON object.

    Payloads are parsed where they are read; only the small per-message view
    is shuffled to keep one row per position.
    """
    text = J.utf8_text(F.col("value"))
    staged = messages.select("topic", "partition", "offset", "key", text.alias("_t")).withColumn(
        "_p", J.parse_with_corrupt(F.col("_t"), "deviceId variant, temperature variant")
    )
    p = F.col("_p")
    ok = p.isNotNull() & p[J.CORRUPT].isNull() & J.only_whitespace_after_value(F.col("_t"))
    view = F.when(ok, F.struct(
        F.col("key").cast("string").alias("key_text"),
        J.top_level_fields(F.col("_t")).alias("field_names"),
        J.variant_string(p["deviceId"]).alias("device_id"),
        J.variant_double(p["temperature"]).alias("temperature"),
    ))
    return first_per_position(staged, view, "_v").select("partition", "offset", "_v.*")


JSON_TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _json_type(v: Column) -> Column:
    vt = F.regexp_extract(J.variant_type(v), r"^([A-Z]+)", 1)
    out = F.when(vt.rlike(J.NUMERIC_VARIANT), F.lit("number"))
    for k, name in JSON_TYPE_NAMES.items():
        out = out.when(vt == k, F.lit(name))
    return out


def payload_schema_profile(messages: DataFrame) -> DataFrame:
    """Which top-level fields and JSON types occur in the payloads, and since when.

    Each object is read as a map from field name to variant, so every field is
    seen with its JSON type; a repeated name counts once, with its last value.
    The per-message (name, type) list, not the payload, is what gets shuffled
    to keep one row per position.
    """
    staged = messages.select("topic", "partition", "offset", "timestamp", J.utf8_text(F.col("value")).alias("_t"))
    valid = J.is_json_object(F.col("_t")) & J.only_whitespace_after_value(F.col("_t"))
    entries = F.map_entries(F.from_json(F.col("_t"), "map<string, variant>", J.STRICT))
    # A name written twice keeps only its last occurrence.
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))), lambda x: x["key"] == e["key"]))
    fields = F.transform(last, lambda e: F.struct(e["key"].alias("field_name"), _json_type(e["value"]).alias("json_type")))
    per_message = F.when(valid, F.struct(F.col("timestamp").alias("ts"), fields.alias("fields")))
    unique = first_per_position(staged, per_message, "_m")
    exploded = unique.select(F.col("_m.ts").alias("ts"), F.inline("_m.fields"))
    return exploded.groupBy("field_name", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_offset_time")
    )


def field_quality_profile(messages: DataFrame) -> DataFrame:
    """Daily counts of accepted messages, rejections by reason and null fields (by broker day)."""
    from sensorline.functions.time import utc_day_of_ts

    classified = classify_device_messages(
        messages.select("key", "value", "topic", "partition", "offset", "timestamp")
    ).select("topic", "partition", "offset", "timestamp", "deviceId", "humidity", "reading_ms", "reason")
    c = distinct_positions(classified).withColumn("day", utc_day_of_ts(F.col("timestamp")))
    ok = F.col("reason").isNull()
    metrics = [F.sum(F.when(ok, 1).otherwise(0)).alias("accepted")]
    metrics += [F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).alias(f"rejected:{r}") for r in REASONS]
    metrics += [
        F.sum(F.when(ok & F.col("deviceId").isNull(), 1).otherwise(0)).alias("null_device_id"),
        F.sum(F.when(ok & F.col("humidity").isNull(), 1).otherwise(0)).alias("null_humidity"),
        F.sum(F.when(ok & F.col("reading_ms").isNull(), 1).otherwise(0)).alias("null_timestamp"),
    ]
    daily = c.groupBy("day").agg(*metrics)
    names = [n for n in daily.columns if n != "day"]
    stacked = daily.select(
        "day",
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("long").alias("value")) for n in names])).alias("m"),
    ).select("day", "m.metric", "m.value")
    return stacked.where(F.col("value") > 0)
