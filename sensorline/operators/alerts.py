"""Alert classification, processed records and the text feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorline.functions.time import ts_of_ms
from sensorline.schemas import PROCESSED_READING

ALERT_THRESHOLD = 30.0
# Processing clock used when a run must be reproducible (2024-02-01 00:00 UTC, epoch ms).
REPLAY_CLOCK_MS = 1706745600000


def alert_status(temperature: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    """'ALERT' when the temperature is strictly above the threshold, else 'NORMAL'.

    The threshold is cast to the column's own type, so a float reading of 30.0000001
    (which is 30.0 as a float) is NORMAL. NaN is never an alert.
    """
    t = temperature
    limit = F.lit(threshold).cast("float")
    return F.when((t > limit) & ~F.isnan(t), F.lit("ALERT")).otherwise(F.lit("NORMAL"))


def is_alert(temperature: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    return (temperature > F.lit(threshold).cast("float")) & ~F.isnan(temperature)


def processing_clock(clock_ms: int | None) -> Column:
    """Epoch ms of the processing time: a fixed value, or the query's current time."""
    if clock_ms is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(int(clock_ms)).cast("long")


def processed_readings(readings: DataFrame, clock_ms: int | None = REPLAY_CLOCK_MS,
                       threshold: float = ALERT_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Device readings as processed records, one per reading, source position (and `keep` columns) kept."""
    return readings.select(
        "partition", "offset", *keep,
        F.col("deviceId").alias("originalDeviceId"),
        F.col("temperature").cast("float").alias("readingTemperature"),
        F.col("humidity").cast("float").alias("readingHumidity"),
        F.col("timestamp").cast("long").alias("originalTimestamp"),
        processing_clock(clock_ms).alias("processedTimestamp"),
        alert_status(F.col("temperature"), threshold).alias("alertStatus"),
    )


PROCESSED_FIELDS = ["originalDeviceId", "readingTemperature", "readingHumidity",
                    "originalTimestamp", "processedTimestamp", "alertStatus"]

_KEEP_NULLS = {"ignoreNullFields": "false"}


def processed_messages(processed: DataFrame) -> DataFrame:
    """Processed records as unkeyed JSON messages with all six fields (nulls written)."""
    return processed.select(
        "partition", "offset",
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*PROCESSED_FIELDS), _KEEP_NULLS).alias("value"),
    )


SOURCE_HEADERS = {"source-topic": "string", "source-partition": "int", "source-offset": "bigint"}


def messages_with_source(processed: DataFrame) -> DataFrame:
    """Processed records (with their topic) as unkeyed JSON messages whose headers name the source position."""
    def header(name: str) -> Column:
        return F.struct(F.lit(name).alias("key"), F.encode(F.col(name.removeprefix("source-")).cast("string"), "UTF-8").alias("value"))

    return processed.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(F.struct(*PROCESSED_FIELDS), _KEEP_NULLS), "UTF-8").alias("value"),
        F.array(*map(header, SOURCE_HEADERS)).alias("headers"),
    )


def records_once(messages: DataFrame) -> DataFrame:
    """Published records read back, one for each source position however often its message landed."""
    headers = F.map_from_entries("headers")
    source = [headers[name].cast("string").cast(kind).alias(name.replace("-", "_")) for name, kind in SOURCE_HEADERS.items()]
    record = F.from_json(F.col("value").cast("string"), PROCESSED_READING)
    return messages.select(*source, record.alias("_r")).dropDuplicates([n.replace("-", "_") for n in SOURCE_HEADERS]) \
        .select(*[n.replace("-", "_") for n in SOURCE_HEADERS], "_r.*")


def event_clock(device_ms: Column, broker_time: Column, ahead: str = "1 hour") -> Column:
    """The event time that watermarks may trust: the device's, or the broker's if the device is too far ahead.

    One device with a clock in the future would otherwise close every open window.
    """
    device_time = ts_of_ms(device_ms)
    return F.when(device_time <= broker_time + F.expr(f"INTERVAL {ahead}"), device_time).otherwise(broker_time)


def _numbers_as_json(value: Column) -> Column:
    """Infinite readings as a JSON number too large for a double, which readers take as infinite again."""
    return F.regexp_replace(value, r'"(temperature|humidity)":"(-?)Infinity"', '"$1":$21e999')


def keyed_messages(readings: DataFrame) -> DataFrame:
    """Device readings as JSON messages keyed by device id; an empty id gives a null key."""
    return readings.select(
        "partition", "offset",
        F.encode(F.nullif(F.col("deviceId"), F.lit("")), "UTF-8").alias("key"),
        _numbers_as_json(F.to_json(F.struct("deviceId", "temperature", "humidity", "timestamp"), _KEEP_NULLS)).alias("value"),
    )


def keyed_sensor_messages(readings: DataFrame) -> DataFrame:
    """Sensor readings as JSON messages keyed by sensor id."""
    return readings.select(
        "partition", "offset",
        F.encode(F.nullif(F.col("sensor_id"), F.lit("")), "UTF-8").alias("key"),
        _numbers_as_json(F.to_json(F.struct("sensor_id", "timestamp", "temperature", "humidity"), _KEEP_NULLS)).alias("value"),
    )


def python_float_text(x: Column) -> Column:
    """A double as Python prints it: shortest round-trip digits, '.0' kept, 'None' for null."""
    return F.coalesce(x.cast("double").cast("string"), F.lit("None"))


def temperature_feed(readings: DataFrame, label: str = "Processed Temperature") -> DataFrame:
    """'Temperature: x' lines under a print label, one per sensor reading."""
    return readings.select(
        "partition", "offset",
        F.lit(label).alias("label"),
        F.concat(F.lit("Temperature: "), python_float_text(F.col("temperature"))).alias("line"),
    )


def committed_feed(messages: DataFrame) -> DataFrame:
    """'Received (committed) message: <payload>' for each message; one whose payload isn't text has a problem instead of a line."""
    bad = ~F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(True))
    line = F.concat(F.lit("Received (committed) message: "), F.coalesce(F.col("value").cast("string"), F.lit("None")))
    return messages.select("partition", "offset", F.when(~bad, line).alias("line"), F.when(bad, "invalid_utf8").alias("problem"))


def feed_lines(feed: DataFrame) -> DataFrame:
    """The lines of a committed feed, without the messages that it reports as bad."""
    return feed.where(F.col("problem").isNull()).drop("problem")


def results_feed(messages: DataFrame) -> DataFrame:
    """'Received: Offset=o, Key=k, Value=v' for each message holding exactly one JSON value."""
    from sensorline.functions import json as J

    text = J.utf8_text(F.col("value"))
    staged = messages.withColumn("_t", text)
    ok = (F.octet_length("value") > 0) & F.col("_t").isNotNull() & J.only_whitespace_after_value(
        F.col("_t"), J.WITH_NON_NUMERIC
    )
    return staged.where(ok).select(
        "partition", "offset",
        F.concat(
            F.lit("Received: Offset="), F.col("offset").cast("string"),
            F.lit(", Key="), F.coalesce(F.col("key").cast("string"), F.lit("None")),
            F.lit(", Value="), F.col("_t"),
        ).alias("line"),
    )
