"""Alerts that several devices share, and what other alert thresholds would have announced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorline.functions.time import MS_PER_DAY, MS_PER_HOUR
from sensorline.operators.alerts import is_alert
from sensorline.operators.sequences import device_series, time_bucket, with_neighbours, with_running

LATEST = 2**63 - 1
HALF_DEGREES = tuple(20 + i / 2 for i in range(41))


def site_heat_incidents(readings: DataFrame, devices: DataFrame, hold_ms: int = MS_PER_HOUR, min_devices: int = 3,
                        bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Unbroken times in which at least min_devices devices of a site are hot.

    An alert makes its device hot for hold_ms. A device's alerts become spells, a site's spells a
    running count of hot devices, and each crossing of min_devices begins or ends an incident.
    """
    sites = devices.where(F.col("site_id").isNotNull()).select("device_id", "site_id")
    cool = F.when(F.col("reading_ms") > LATEST - hold_ms, LATEST).otherwise(
        F.least("reading_ms", F.lit(LATEST - hold_ms)) + F.lit(hold_ms))
    hot = device_series(readings).where(is_alert(F.col("temperature"))).select("device_id", "reading_ms").distinct() \
        .join(sites, "device_id").withColumn("cool_ms", cool)
    alerts = with_neighbours(hot, ["device_id"], ["reading_ms"], ["reading_ms", "cool_ms"], bucket_ms)
    begins = F.coalesce(F.col("prev_cool_ms") < F.col("reading_ms"), F.lit(True))
    ends = F.coalesce(F.col("next_reading_ms") > F.col("cool_ms"), F.lit(True))
    changes = alerts.select("site_id", F.explode(F.array_compact(F.array(
        F.when(begins, F.struct(F.col("reading_ms").alias("ms"), F.lit(1).alias("change"), F.col("prev_cool_ms").alias("cool_since"))),
        F.when(ends, F.struct(F.col("cool_ms").alias("ms"), F.lit(-1).alias("change"), F.lit(None).cast("long").alias("cool_since"))),
    ))).alias("_c")).select("site_id", "_c.*")

    day = time_bucket("ms", bucket_ms)
    moments = changes.groupBy("site_id", "ms").agg(F.sum("change").alias("change"))
    moments = with_running(moments, ["site_id"], ["ms"], "change", "sum", "hot", day, include_current=True)
    enough, before = F.col("hot") >= min_devices, F.col("hot") - F.col("change") >= min_devices
    moments = moments.select("site_id", "ms", "hot", enough.alias("within"), (before & ~enough).alias("closes"),
                             F.when(enough & ~before, F.col("ms")).alias("_opens"))
    moments = with_running(moments, ["site_id"], ["ms"], "_opens", "max", "start_ms", day, include_current=True) \
        .where("within or closes")
    incidents = moments.groupBy("site_id", "start_ms").agg(
        F.max(F.when(F.col("closes"), F.col("ms"))).alias("end_ms"), F.max("hot").alias("peak_devices"),
        F.max(F.when(F.col("ms") == F.col("start_ms"), F.col("hot"))).alias("_first"))
    # A device that becomes hot later counts unless it was hot earlier in the same incident.
    joined = changes.where("change = 1").join(moments.where("within and ms > start_ms"), ["site_id", "ms"]) \
        .where("cool_since is null or cool_since <= start_ms").groupBy("site_id", "start_ms").agg(F.count(F.lit(1)).alias("_later"))
    return incidents.join(joined, ["site_id", "start_ms"], "left").select(
        "site_id", "start_ms", "end_ms", (F.col("_first") + F.coalesce("_later", F.lit(0))).alias("devices"), "peak_devices")


def passed_thresholds(temperature: Column, thresholds: Sequence[float]) -> Column:
    """How many of the thresholds a temperature is strictly above."""
    above = F.size(F.filter(F.array(*[F.lit(t).cast("float") for t in thresholds]), lambda t: t < temperature))
    return F.when(F.isnan(temperature), 0).otherwise(above)


def alert_threshold_tuning(readings: DataFrame, tickets: DataFrame, thresholds: Sequence[float] = HALF_DEGREES,
                           ahead_ms: int = MS_PER_DAY, fault: str = "OVERHEAT") -> DataFrame:
    """For each threshold: its alerts, and the tickets of a fault that an alert announced at most ahead_ms before.

    A reading's level is the number of thresholds that it passes, so one pass serves all thresholds.
    Readings meet only tickets of their device and day.
    """
    thresholds = sorted(thresholds)
    levels = device_series(readings).select("device_id", "reading_ms", passed_thresholds(F.col("temperature"), thresholds).alias("level")) \
        .where("level > 0").groupBy("device_id", "reading_ms", "level").agg(F.count(F.lit(1)).alias("n"))
    opened_us = F.unix_micros("opened_at")
    wanted = tickets.where(F.col("fault_code") == fault).select(
        "ticket_id", "device_id", F.floor(opened_us / 1000).alias("until"), (F.ceil(opened_us / 1000) - ahead_ms).alias("since"))
    day = time_bucket("reading_ms", MS_PER_DAY)
    near = wanted.withColumn("_day", F.explode(F.sequence(time_bucket("since", MS_PER_DAY), time_bucket("until", MS_PER_DAY))))
    met = levels.withColumn("_day", day).join(near, ["device_id", "_day"]).where("reading_ms between since and until")

    def counted(rows: DataFrame, name: str, n: Column = F.lit(1)) -> DataFrame:
        return rows.groupBy("level").agg(F.sum(n).alias(name))

    parts = [
        counted(levels, "alerts", F.col("n")),
        counted(levels.groupBy("device_id").agg(F.max("level").alias("level")), "alerting_devices"),
        wanted.agg(F.count(F.lit(1)).alias("tickets")).withColumn("level", F.lit(len(thresholds))),  # the same for every threshold
        counted(met.groupBy("ticket_id").agg(F.max("level").alias("level")), "announced_tickets"),
        counted(met.dropDuplicates(["device_id", "reading_ms", "level"]), "announcing_alerts", F.col("n")),
    ]
    names = ["alerts", "alerting_devices", "tickets", "announced_tickets", "announcing_alerts"]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    return found.select(F.explode(F.sequence(F.lit(1), "level")).alias("_place"), *names).groupBy("_place").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
    ).select(F.element_at(F.array(*[F.lit(float(t)) for t in thresholds]), F.col("_place")).alias("threshold"), *names)
