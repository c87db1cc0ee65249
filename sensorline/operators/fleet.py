"""Condition of the devices, from payload fields that only some of them send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorline.functions import json as J
from sensorline.functions.time import utc_day_of_ts
from sensorline.operators.ingest import readings_with_field

US_PER_DAY = 86_400_000_000
LEVEL_VOLTS_PER_DAY = 0.0001  # a slope closer to zero is level


def battery_health(messages: DataFrame, silent_hours: int = 24) -> DataFrame:
    """Battery trend of each device that reports a voltage, and whether it fell before the device went silent.

    A device is silent when its latest reading is more than silent_hours before
    the newest message of the topic. The trend is a least-squares line over
    broker time: null with one point in time, 0 if all voltages are equal.
    """
    newest = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    time = F.unix_micros("broker_time")
    days = F.when(F.col("battery").isNotNull(), (time - F.lit(newest)) / F.lit(US_PER_DAY))
    g = readings_with_field(messages, "battery", J.variant_double).withColumn("_days", days).groupBy("deviceId").agg(
        F.count("battery").alias("battery_readings"),
        F.max(F.when(F.col("battery").isNotNull(), F.struct("broker_time", "partition", "offset", "battery")))["battery"]
        .alias("last_voltage"),
        F.when(F.min("_days") == F.max("_days"), F.lit(None)).when(F.min("battery") == F.max("battery"), F.lit(0.0))
        .otherwise(F.regr_slope("battery", "_days")).alias("volts_per_day"),
        F.max("broker_time").alias("last_seen"),
    ).where("battery_readings > 0")
    silent = F.unix_micros("last_seen") < newest - silent_hours * US_PER_DAY // 24
    fell = silent & F.coalesce(F.col("volts_per_day") < -LEVEL_VOLTS_PER_DAY, F.lit(False))
    return g.select(F.col("deviceId").alias("device_id"), "battery_readings", "last_voltage", "volts_per_day", "last_seen",
                    silent.alias("silent"), fell.alias("fell_before_silence"))


def firmware_field_drift(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Firmware versions in a device's payloads against the registry's, per device and UTC day.

    Versions are compared as written. Where the registry has none, the number of
    differing readings is null.
    """
    reported = readings_with_field(messages, "fw", J.variant_string).where(F.col("fw").isNotNull())
    daily = reported.groupBy("deviceId", utc_day_of_ts(F.col("broker_time")).alias("day"), "fw").agg(F.count("*").alias("n"))
    known = devices.select(F.col("device_id").alias("deviceId"), F.col("firmware").alias("registry_firmware"))
    return daily.join(known, "deviceId").groupBy(F.col("deviceId").alias("device_id"), "day", "registry_firmware").agg(
        F.sum("n").alias("readings"),
        F.array_sort(F.collect_list("fw")).alias("reported_firmware"),
        F.sum(F.when(F.col("registry_firmware").isNotNull(),
                     F.when(F.col("fw") != F.col("registry_firmware"), F.col("n")).otherwise(0))).alias("differing_readings"),
    ).select("device_id", "day", "readings", "reported_firmware", "registry_firmware", "differing_readings")
