"""Jobs over typed device readings: ingest, alerts, windows, sequences and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import alerts, analytics, ingest, notifications, sequences, stored, tables
from sensorline.plans.common import raw, readings
from sensorline.session import new_run_dir


def device_reading_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Typed device readings with their source position, read back from the stored table.

    Malformed messages go to the quarantine table beside it. Without a folder, fresh tables are
    filled; in an old one only new messages are added.
    """
    folder = folder or new_run_dir(spark, "reading_ingest")
    stored.store_messages(raw(spark, base), folder)
    return stored.read_stored(spark, folder, stored.READINGS).where("repair is null").drop("repair", "broker_time", "broker_day")


def message_quarantine(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Readings-topic messages that are not valid device readings, with one reason each, read back from the stored quarantine."""
    folder = folder or new_run_dir(spark, "message_quarantine")
    stored.store_messages(raw(spark, base), folder, names=(stored.QUARANTINE,))
    return stored.read_stored(spark, folder, stored.QUARANTINE).drop("broker_time", "broker_day")


def schemaless_readback(spark: SparkSession, base: str) -> DataFrame:
    """Key, top-level field names and a few values of every JSON-object message."""
    return ingest.schemaless_readback(raw(spark, base))


def payload_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top-level fields and JSON types found in payloads, with first-seen broker time."""
    return ingest.payload_schema_profile(raw(spark, base))


def field_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily accepted, rejected-by-reason and null-field counts of the readings topic."""
    return ingest.field_quality_profile(raw(spark, base))


def keyed_reading_publish(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings as JSON messages keyed by device id, published to a folder and read back."""
    topic = new_run_dir(spark, "keyed_readings")
    messages = alerts.keyed_messages(readings(spark, base))
    tables.publish_messages(messages, topic)
    return spark.read.schema(messages.schema).parquet(topic)


def results_feed(spark: SparkSession, base: str) -> DataFrame:
    """'Received: Offset=o, Key=k, Value=v' lines for every JSON message (batch form)."""
    from sensorline.sources.topics import topic_scan

    return alerts.results_feed(topic_scan(raw(spark, base)))


def key_payload_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose message key differs from the payload's device id."""
    from sensorline.operators.registry import key_payload_mismatch as kpm

    return kpm(readings(spark, base))


def hourly_device_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Tumbling one-hour event-time windows per device: readings, alerts and temperature range."""
    return analytics.hourly_device_alerts(readings(spark, base))


def sliding_temperature_average(spark: SparkSession, base: str) -> DataFrame:
    """Ten-minute windows advancing every five minutes: readings and mean temperature per device."""
    return analytics.sliding_temperature_average(readings(spark, base))


def minute_downsample(spark: SparkSession, base: str) -> DataFrame:
    """One row per device and UTC minute for dashboards and long-term storage, stored by day and read back."""
    table, minutes = new_run_dir(spark, "minutes"), analytics.minute_downsample(readings(spark, base))
    analytics.write_minute_downsample(minutes, table)
    return spark.read.schema(minutes.schema).parquet(table).select(*minutes.columns)


def regular_grid_fill(spark: SparkSession, base: str) -> DataFrame:
    """Each device on a 15-minute grid between its first and last reading, last value carried forward."""
    return analytics.regular_grid_fill(readings(spark, base))


def daily_device_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily temperature and humidity statistics per device."""
    return analytics.daily_device_stats(readings(spark, base))


def approx_distinct_devices_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct reporting devices per event-time hour (HyperLogLog++)."""
    return analytics.approx_distinct_devices_hourly(readings(spark, base))


def humidity_temperature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of humidity and temperature per device."""
    return analytics.humidity_temperature_correlation(readings(spark, base))


def temperature_zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings at least four standard deviations from their device's mean temperature."""
    return analytics.temperature_zscore_anomalies(readings(spark, base))


def clock_skew_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Per device: median, range and sign of broker time minus device time."""
    return analytics.clock_skew_estimate(readings(spark, base))


def event_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate arrival-lag percentiles per topic partition and broker day."""
    return analytics.event_lag_quantiles(readings(spark, base))


def reading_sample_per_device(spark: SparkSession, base: str, seed: int = 17) -> DataFrame:
    """A repeatable uniform sample of up to 100 readings per device."""
    return analytics.reading_sample_per_device(readings(spark, base), seed)


def alert_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Each change of a device's status between NORMAL and ALERT in event-time order."""
    return sequences.alert_transitions(readings(spark, base))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive ALERT readings per device with start, end, length and peak."""
    return sequences.alert_episodes(readings(spark, base))


def alert_notifications(spark: SparkSession, base: str, quiet_ms: int = 3_600_000) -> DataFrame:
    """Alerts that notify someone: a device's first, then the first after each hour of quiet, with the alerts held back."""
    return notifications.alert_notifications(readings(spark, base), quiet_ms)


def alert_storms(spark: SparkSession, base: str) -> DataFrame:
    """Alert readings with at least five alerts of the device in the preceding ten minutes."""
    return sequences.alert_storms(readings(spark, base))


def time_in_alert(spark: SparkSession, base: str) -> DataFrame:
    """Share of each UTC day a device spent in ALERT, weighting readings by time held."""
    return sequences.time_in_alert(readings(spark, base))


def first_daily_alert(spark: SparkSession, base: str) -> DataFrame:
    """The first ALERT reading of each device on each UTC day."""
    return sequences.first_daily_alert(readings(spark, base))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silences longer than 30 minutes between consecutive readings of a device."""
    return sequences.reading_gaps(readings(spark, base))


def out_of_order_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings older than an earlier message of the same device in the same partition."""
    return sequences.out_of_order_readings(readings(spark, base))


def late_reading_split(spark: SparkSession, base: str) -> DataFrame:
    """Readings marked on time or late against a ten-minute event-time allowance per partition."""
    return sequences.late_reading_split(readings(spark, base))


def ewma_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially weighted moving average of temperature per device, reading by reading."""
    return sequences.ewma_temperature(readings(spark, base))


def device_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each device's latest reading and alert status (the final state table)."""
    from sensorline.operators.state import latest_state

    return latest_state(readings(spark, base))
