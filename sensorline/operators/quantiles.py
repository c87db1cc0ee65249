"""Exact medians that never gather a group's values into one task.

Values are first counted per (group, value) across the cluster. A running
count over each group's distinct values, computed per value range and
stitched across ranges, locates the middle rank(s); the median is the value at
the middle rank, or the mean of the two middle values when the count is even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorline.operators.sequences import with_running


def exact_median(df: DataFrame, groups: list[str], value: str, name: str, range_width: float = 1 << 20) -> DataFrame:
    """One row per group: the exact median of `value` (nulls ignored)."""
    v = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    n = v.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    bucket: Column = F.floor(F.col("_v") / F.lit(range_width)).cast("long")
    ranked = with_running(v, groups, ["_v"], "_c", "sum", "_upto", bucket, include_current=True)
    ranked = ranked.join(n, on=groups, how="inner")
    lo_rank = F.floor((F.col("_n") + 1) / 2)   # 1-based ranks of the middle value(s)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    first_rank = F.col("_upto") - F.col("_c") + 1

    def holds(rank: Column) -> Column:
        return (first_rank <= rank) & (F.col("_upto") >= rank)

    mids = ranked.where(holds(lo_rank) | holds(hi_rank)).select(
        *groups,
        F.when(holds(lo_rank), F.col("_v")).alias("_lo"),
        F.when(holds(hi_rank), F.col("_v")).alias("_hi"),
    )
    return mids.groupBy(*groups).agg(((F.max("_lo") + F.max("_hi")) / 2.0).alias(name))
