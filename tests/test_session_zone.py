"""Results do not depend on the session time zone."""

from __future__ import annotations

from sensorline.plans import reading_jobs, registry_jobs


def test_day_and_hour_jobs_ignore_session_zone(spark, sf_small):
    jobs = [reading_jobs.daily_device_stats, reading_jobs.hourly_device_alerts, reading_jobs.time_in_alert,
            registry_jobs.site_hour_of_day_profile, registry_jobs.open_ticket_backlog]
    utc = [sorted(map(tuple, j(spark, sf_small).collect())) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [sorted(map(tuple, j(spark, sf_small).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert [tuple(str(x) for x in r) for r in a] == [tuple(str(x) for x in r) for r in b]
