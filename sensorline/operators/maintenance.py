"""Maintenance tickets: time between faults, resolution times and the open backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorline.functions.time import utc_day_of_ts
from sensorline.operators.registry import normalised_model

US_PER_HOUR = 3_600_000_000.0


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(US_PER_HOUR)


def mean_time_between_faults(tickets: DataFrame, devices: DataFrame) -> DataFrame:
    """Mean hours between consecutive fault tickets of the same device, per normalised model."""
    d = devices.select("device_id", normalised_model(F.col("model")).alias("model"))
    t = tickets.where(F.col("fault_code").isNotNull()).join(d, on="device_id", how="inner")
    w = Window.partitionBy("device_id").orderBy("opened_at", "ticket_id")
    iv = t.select("device_id", "model", _hours_between(F.col("opened_at"), F.lag("opened_at").over(w)).alias("h"))
    iv = iv.where(F.col("h").isNotNull())
    return iv.groupBy("model").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("intervals"),
        F.avg("h").alias("mean_hours"),
    )


def ticket_resolution_times(tickets: DataFrame) -> DataFrame:
    """Open, inconsistent and closed tickets per fault code, with median and max hours to close."""
    state = (
        F.when(F.col("closed_at").isNull(), F.lit("open"))
        .when(F.col("closed_at") < F.col("opened_at"), F.lit("invalid"))
        .otherwise(F.lit("closed"))
    )
    t = tickets.withColumn("_s", state).withColumn(
        "_h", F.when(F.col("_s") == "closed", _hours_between(F.col("closed_at"), F.col("opened_at")))
    )
    from sensorline.operators.quantiles import exact_median

    # A null fault code is a group of its own; a stand-in key keeps it through the joins.
    keyed = t.withColumn("_k", F.coalesce(F.col("fault_code"), F.lit("\u0000null")))
    counts = keyed.groupBy("_k", "fault_code").agg(
        F.sum((F.col("_s") == "open").cast("long")).alias("open_tickets"),
        F.sum((F.col("_s") == "invalid").cast("long")).alias("invalid_tickets"),
        F.sum((F.col("_s") == "closed").cast("long")).alias("closed_tickets"),
        F.max("_h").alias("max_hours"),
    )
    med = exact_median(keyed, ["_k"], "_h", "median_hours", range_width=24.0 * 7)
    return counts.join(med, on="_k", how="left").select(
        "fault_code", "open_tickets", "invalid_tickets", "closed_tickets", "median_hours", "max_hours")


def open_ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last opening date: open at day end, opened, closed.

    Each ticket adds +1 on its opening day and -1 on the day it closed (when
    that is a later day); a running sum over the day grid gives the backlog.
    """
    t = tickets.select(
        utc_day_of_ts(F.col("opened_at")).alias("od"),
        F.when(F.col("closed_at").isNotNull(), utc_day_of_ts(F.col("closed_at"))).alias("cd"),
        (F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at"))).alias("_valid_close"),
        F.col("closed_at").isNull().alias("_open"),
    )
    counts_open = F.col("_open") | (F.col("cd") > F.col("od"))
    deltas = t.where(counts_open).select(F.col("od").alias("day"), F.lit(1).alias("d")).unionByName(
        t.where(~F.col("_open") & (F.col("cd") > F.col("od"))).select(F.col("cd").alias("day"), F.lit(-1).alias("d"))
    ).groupBy("day").agg(F.sum("d").alias("d"))
    opened = t.groupBy(F.col("od").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = t.where("_valid_close").groupBy(F.col("cd").alias("day")).agg(F.count(F.lit(1)).alias("closed"))
    span = t.agg(F.min("od").alias("lo"), F.max("od").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    g = grid.join(deltas, on="day", how="left").join(opened, on="day", how="left").join(closed, on="day", how="left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day of the span
    return g.select(
        "day",
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("long").alias("open_at_end"),
        F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
        F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"),
    )
