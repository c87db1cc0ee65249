"""Jobs joining readings with the device registry, the site list and tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorline.operators import analytics, fleet, incidents, registry
from sensorline.plans.common import devices, raw, readings, sites, tickets


def daily_site_alert_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert rate per site, unknown sites counted as 'unassigned'."""
    return registry.daily_site_alert_rate(readings(spark, base), devices(spark, base), sites(spark, base))


def site_peer_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean temperature of each device against the median of its site's other devices."""
    return registry.site_peer_deviation(analytics.daily_device_stats(readings(spark, base)), devices(spark, base))


def site_heat_incidents(spark: SparkSession, base: str, hold_ms: int = 3_600_000, min_devices: int = 3) -> DataFrame:
    """Times when at least min_devices devices of one site were in alert together."""
    return incidents.site_heat_incidents(readings(spark, base), devices(spark, base), hold_ms, min_devices)


def alert_threshold_tuning(spark: SparkSession, base: str, thresholds: Sequence[float] = incidents.HALF_DEGREES) -> DataFrame:
    """Alerts and announced overheating tickets at each candidate for the alert threshold."""
    return incidents.alert_threshold_tuning(readings(spark, base), tickets(spark, base), thresholds)


def site_model_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts by site and model with per-site subtotals and a grand total."""
    return registry.site_model_rollup(readings(spark, base), devices(spark, base))


def firmware_alert_rate(spark: SparkSession, base: str) -> DataFrame:
    """Alert rates and temperature levels per firmware version."""
    return registry.firmware_alert_rate(readings(spark, base), devices(spark, base))


def site_hour_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean and max temperature per site and local hour of day (site time zone)."""
    return registry.site_hour_of_day_profile(readings(spark, base), devices(spark, base), sites(spark, base))


def temperature_quantiles_per_site(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per site."""
    return registry.temperature_quantiles_per_site(readings(spark, base), devices(spark, base))


def top_hot_readings_per_site(spark: SparkSession, base: str) -> DataFrame:
    """The ten hottest readings of each site."""
    return registry.top_hot_readings_per_site(readings(spark, base), devices(spark, base))


def retired_device_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Readings that reached the broker after their device was retired."""
    return registry.retired_device_traffic(readings(spark, base), devices(spark, base))


def unknown_devices(spark: SparkSession, base: str) -> DataFrame:
    """Device ids sending readings that are missing from the registry, with a near match."""
    return registry.unknown_devices(readings(spark, base), devices(spark, base))


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Registered, unretired devices with no valid reading in the capture."""
    return registry.silent_devices(readings(spark, base), devices(spark, base))


def pre_fault_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each fault ticket with a summary of its device's readings in the 24 hours before."""
    return registry.pre_fault_readings(readings(spark, base), tickets(spark, base))


def mean_time_between_faults(spark: SparkSession, base: str) -> DataFrame:
    """Mean hours between consecutive fault tickets of a device, per model."""
    from sensorline.operators.maintenance import mean_time_between_faults as mtbf

    return mtbf(tickets(spark, base), devices(spark, base))


MEAN_TIME_BETWEEN_FAULTS_SQL = """
WITH d AS (SELECT device_id, upper(trim(model, E' \\t\\n\\r')) AS model FROM devices),
t AS (SELECT m.device_id, d.model, m.opened_at, m.ticket_id FROM maintenance_log m JOIN d ON m.device_id = d.device_id
      WHERE m.fault_code IS NOT NULL),
i AS (SELECT device_id, model, (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY device_id ORDER BY opened_at, ticket_id))) / 3600000000.0 AS h FROM t)
SELECT model, count(DISTINCT device_id) AS devices, count(*) AS intervals, avg(h) AS mean_hours
FROM i WHERE h IS NOT NULL GROUP BY 1
"""


def ticket_resolution_times(spark: SparkSession, base: str) -> DataFrame:
    """Open, inconsistent and closed tickets per fault code with median and max hours to close."""
    from sensorline.operators.maintenance import ticket_resolution_times as trt

    return trt(tickets(spark, base))


TICKET_RESOLUTION_TIMES_SQL = """
WITH t AS (SELECT fault_code, CASE WHEN closed_at IS NULL THEN 'open' WHEN closed_at < opened_at THEN 'invalid' ELSE 'closed' END AS s,
                  (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 AS h FROM maintenance_log)
SELECT fault_code, count(*) FILTER (WHERE s = 'open') AS open_tickets, count(*) FILTER (WHERE s = 'invalid') AS invalid_tickets,
       count(*) FILTER (WHERE s = 'closed') AS closed_tickets,
       quantile_cont(h, 0.5) FILTER (WHERE s = 'closed') AS median_hours, max(h) FILTER (WHERE s = 'closed') AS max_hours
FROM t GROUP BY 1
"""


def open_ticket_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Daily backlog of open maintenance tickets."""
    from sensorline.operators.maintenance import open_ticket_backlog as otb

    return otb(tickets(spark, base))


OPEN_TICKET_BACKLOG_SQL = """
WITH days AS (SELECT unnest(generate_series(min(opened_at AT TIME ZONE 'UTC')::DATE, max(opened_at AT TIME ZONE 'UTC')::DATE, INTERVAL 1 DAY))::DATE AS day FROM maintenance_log)
SELECT d.day,
  (SELECT count(*) FROM maintenance_log m WHERE epoch_us(m.opened_at) < epoch_us((d.day + 1)::TIMESTAMP)
     AND (m.closed_at IS NULL OR epoch_us(m.closed_at) >= epoch_us((d.day + 1)::TIMESTAMP))) AS open_at_end,
  (SELECT count(*) FROM maintenance_log m WHERE (m.opened_at AT TIME ZONE 'UTC')::DATE = d.day) AS opened,
  (SELECT count(*) FROM maintenance_log m WHERE (m.closed_at AT TIME ZONE 'UTC')::DATE = d.day AND m.closed_at >= m.opened_at) AS closed
FROM days d
"""


def battery_health(spark: SparkSession, base: str) -> DataFrame:
    """Battery voltage trend per device, and devices whose voltage fell before they went silent."""
    return fleet.battery_health(raw(spark, base))


def firmware_field_drift(spark: SparkSession, base: str) -> DataFrame:
    """Firmware versions in payloads against the registry's, per device and day."""
    return fleet.firmware_field_drift(raw(spark, base), devices(spark, base))
