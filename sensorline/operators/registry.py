"""Readings against the device registry and the site list.

The registry grows with the fleet, so joins with it are left to the planner,
which broadcasts it only under its size threshold and otherwise shuffles both
sides (with adaptive skew-join splitting for hot devices). So are joins with the
site list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import epoch_ms, local_hour_of_ms, utc_day_of_ms
from sensorline.operators.alerts import is_alert


def trimmed(c) -> F.Column:
    """Text with leading and trailing white space removed (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trimmed_lower(c) -> F.Column:
    return F.lower(trimmed(c))


def normalised_model(model) -> F.Column:
    return F.upper(trimmed(model))


def with_registry(readings: DataFrame, devices: DataFrame, how: str = "inner") -> DataFrame:
    d = devices.select(F.col("device_id").alias("deviceId"), "site_id", "model", "firmware", "retired_at")
    return readings.join(d, on="deviceId", how=how)


def daily_site_alert_rate(readings: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily alert rate per site; readings without a known site count under 'unassigned'."""
    r = readings.where(F.col("timestamp").isNotNull())
    # Readings without a device id cannot match the registry; they skip the join rather than
    # all hashing to one task.
    no_id = r.where(F.col("deviceId").isNull()).withColumn("site_id", F.lit(None).cast("string"))
    with_id = with_registry(r.where(F.col("deviceId").isNotNull()), devices, "left").select(*no_id.columns)
    j = with_id.unionByName(no_id).join(
        sites.select("site_id", F.lit(True).alias("_site_known")), on="site_id", how="left"
    )
    site = F.when(F.col("_site_known").isNotNull(), F.col("site_id")).otherwise(F.lit("unassigned"))
    g = j.groupBy(site.alias("site_id"), utc_day_of_ms(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"),
        F.count_distinct("deviceId").alias("devices"),
    )
    return g.select("site_id", "day", "readings", "alerts", (F.col("alerts") / F.col("readings")).alias("alert_rate"), "devices")


def site_model_rollup(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Alert counts by site and model, with per-site subtotals and a grand total."""
    j = with_registry(readings, devices, "inner").withColumn("model_n", normalised_model(F.col("model")))
    g = j.rollup("site_id", "model_n").agg(
        F.grouping("site_id").alias("_gs"), F.grouping("model_n").alias("_gm"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"),
    )
    return g.select(
        "site_id", F.col("model_n").alias("model"),
        (F.col("_gs") == 1).alias("site_total"), (F.col("_gm") == 1).alias("model_total"),
        "readings", "alerts",
    )


def firmware_alert_rate(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Alert rate and temperature level per firmware version of registered devices."""
    j = with_registry(readings, devices, "inner")
    g = j.groupBy("firmware").agg(
        F.count_distinct("deviceId").alias("devices"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(is_alert(F.col("temperature")).cast("long")).alias("alerts"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
    )
    return g.select("firmware", "devices", "readings", "alerts", (F.col("alerts") / F.col("readings")).alias("alert_rate"),
                    "mean_temperature")


def site_hour_of_day_profile(readings: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean and max temperature per site and local hour of day (site time zone, DST aware)."""
    r = readings.where(F.col("timestamp").isNotNull())
    j = with_registry(r, devices, "inner").join(sites.select("site_id", "timezone"), on="site_id", how="inner")
    t = F.col("temperature").cast("double")
    return j.groupBy("site_id", local_hour_of_ms(F.col("timestamp"), F.col("timezone")).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(t).alias("mean_temperature"), F.max(t).alias("max_temperature")
    )


def temperature_quantiles_per_site(readings: DataFrame, devices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 temperature per site (rank error under 1/accuracy)."""
    j = with_registry(readings, devices, "inner").where(F.col("site_id").isNotNull())
    return j.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(F.col("temperature").cast("double"), [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("site_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def top_hot_readings_per_site(readings: DataFrame, devices: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest readings of each site (ties: earlier time, then position)."""
    from sensorline.operators.analytics import top_k_per_group

    j = with_registry(readings, devices, "inner").where(F.col("site_id").isNotNull()).select(
        "site_id", "partition", "offset", F.col("deviceId").alias("device_id"), "temperature", "timestamp"
    )
    order = [F.col("temperature").desc(), F.col("timestamp").asc_nulls_last(), F.col("partition").asc(), F.col("offset").asc()]
    top = top_k_per_group(j, ["site_id"], order, k)
    return top.select("site_id", F.col("rank").cast("int").alias("rank"), "partition", "offset", "device_id", "temperature")


def retired_device_traffic(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose message reached the broker after the device's retirement."""
    j = with_registry(readings, devices.where(F.col("retired_at").isNotNull()), "inner")
    return j.where(F.col("broker_time") > F.col("retired_at")).select(
        "partition", "offset", F.col("deviceId").alias("device_id"), "retired_at", F.col("broker_time")
    )


def unknown_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Device ids that send readings but are missing from the registry, with a near match."""
    r = readings.where(F.col("deviceId").isNotNull())
    ids = devices.select(F.col("device_id").alias("deviceId"))
    unknown = r.join(ids, on="deviceId", how="left_anti").groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    norm = trimmed_lower
    near = devices.select(norm(F.col("device_id")).alias("_n"), F.col("device_id").alias("near_match")).groupBy("_n").agg(
        F.min("near_match").alias("near_match")
    )
    return unknown.withColumn("_n", norm(F.col("deviceId"))).join(near, on="_n", how="left").select(
        F.col("deviceId").alias("device_id"), "readings", "first_seen", "last_seen", "near_match"
    )


def silent_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered, unretired devices with no valid reading in the captured period."""
    seen = readings.where(F.col("deviceId").isNotNull()).select(F.col("deviceId").alias("device_id")).distinct()
    return devices.where(F.col("retired_at").isNull()).join(seen, on="device_id", how="left_anti").select(
        "device_id", "site_id", "model", "installed_at"
    )


def key_payload_mismatch(readings: DataFrame) -> DataFrame:
    """Readings whose message key differs from the device id in the payload."""
    k = F.col("key").cast("string")
    d = F.col("deviceId")
    norm = trimmed_lower
    kind = (
        F.when(k.isNull(), F.lit("null_key"))
        .when(d.isNull(), F.lit("null_id"))
        .when(norm(k) == norm(d), F.lit("case_or_space"))
        .otherwise(F.lit("different"))
    )
    return readings.where(~k.eqNullSafe(d)).select(
        "partition", "offset", k.alias("key_text"), d.alias("device_id"), kind.alias("kind")
    )


def enrich_processed(processed: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Processed readings with registry and site attributes; unregistered devices kept."""
    d = devices.select(F.col("device_id").alias("originalDeviceId"), "site_id", "model", "firmware")
    s = sites.select("site_id", "site_name", "timezone")
    # Records without a device id skip the registry join instead of all hashing to one task.
    known = processed.where(F.col("originalDeviceId").isNotNull()).join(d, on="originalDeviceId", how="left")
    unknown = processed.where(F.col("originalDeviceId").isNull()).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("site_id", "model", "firmware")])
    j = known.unionByName(unknown).join(s, on="site_id", how="left")
    return j.select("partition", "offset", "originalDeviceId", "readingTemperature", "originalTimestamp",
                    "alertStatus", "site_id", "model", "firmware", "site_name", "timezone")


def pre_fault_readings(readings: DataFrame, tickets: DataFrame, window_ms: int = 86_400_000) -> DataFrame:
    """Per fault ticket: the device's readings in the 24 hours before the ticket was opened.

    The range join is keyed by (device, UTC day): each ticket is matched to the
    days its window touches, so a device's readings are only paired with the
    tickets of the same days.
    """
    from sensorline.functions.time import MS_PER_DAY

    t = tickets.where(F.col("fault_code").isNotNull()).select(
        "ticket_id", "device_id", "fault_code", epoch_ms(F.col("opened_at")).alias("_open_ms"),
        F.unix_micros("opened_at").alias("_open_us"),
    )
    days = F.sequence(F.floor((F.col("_open_ms") - window_ms) / MS_PER_DAY), F.floor((F.col("_open_ms")) / MS_PER_DAY))
    tk = t.select("*", F.explode(days).alias("_day"))
    r = readings.where(F.col("timestamp").isNotNull()).select(
        F.col("deviceId").alias("device_id"), "timestamp", "temperature",
        F.floor(F.col("timestamp") / MS_PER_DAY).alias("_day"),
    )
    cond = [tk["device_id"] == r["device_id"], tk["_day"] == r["_day"],
            r["timestamp"] * 1000 >= tk["_open_us"] - window_ms * 1000, r["timestamp"] * 1000 < tk["_open_us"]]
    j = tk.join(r, on=cond, how="left").select(tk["ticket_id"], tk["device_id"], tk["fault_code"], r["timestamp"], r["temperature"])
    tt = F.col("temperature").cast("double")
    return j.groupBy("ticket_id", "device_id", "fault_code").agg(
        F.count("timestamp").alias("readings"),
        F.sum(F.when(F.col("timestamp").isNotNull(), is_alert(F.col("temperature")).cast("long")).otherwise(0)).alias("alerts"),
        F.max(tt).alias("max_temperature"),
        F.avg(tt).alias("mean_temperature"),
    )


def site_peer_deviation(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's daily mean temperature against the median of the other devices at its site.

    daily has one row per device_id and day. A site's devices are ranked by
    their mean once a day; without the device itself, the middle ranks are those
    of the whole site moved by one for devices at or below the middle.
    """
    placed = devices.where(F.col("site_id").isNotNull()).select("device_id", "site_id")
    rows = daily.select("device_id", "day", "mean_temperature").join(placed, "device_id")
    site = Window.partitionBy("site_id", "day")
    ranked = rows.withColumn("_rank", F.row_number().over(site.orderBy("mean_temperature", "device_id"))) \
        .withColumn("peers", F.count(F.lit(1)).over(site) - 1)
    low, high = F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1  # middle ranks among the peers

    def at(rank) -> F.Column:
        return F.max(F.when(F.col("_rank") == rank, F.col("mean_temperature"))).over(site)

    def peer(rank) -> F.Column:
        return F.when(rank < F.col("_rank"), at(rank)).otherwise(at(rank + 1))

    median = F.when(F.col("peers") > 0, (peer(low) + peer(high)) / 2)
    return ranked.withColumn("peer_median", median).select(
        "device_id", "day", "site_id", "mean_temperature", "peers", "peer_median",
        (F.col("mean_temperature") - F.col("peer_median")).alias("deviation"))
