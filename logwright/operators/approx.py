"""Approximate aggregates for dashboards over very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches across tasks, so memory per group is fixed whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (2^14 registers).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Values that a heavy-hitter sketch keeps counts of.
TRACKED_ITEMS = 10_000


def approx_distinct(df: DataFrame, keys, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    est = F.approx_count_distinct(column, rsd).cast("double").alias(alias)
    return df.groupBy(*keys).agg(est) if keys else df.agg(est)


def approx_quantiles(df: DataFrame, keys, column: str, quantiles, names, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(column, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(q.alias("_q")).where("_q is not null")  # nulls are skipped
    return out.select(*keys, *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.0075, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values that more than ``support`` of all rows have, with their estimated
    count, from one pass that tracks at most ``tracked`` values in memory.

    An estimate is at most 3.5 / ``tracked`` of all rows away from the count.
    """
    top = F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / support)}, {tracked})")
    found = df.agg(F.count(F.lit(1)).alias("_total"), top.alias("_top")).select("_total", F.inline("_top"))
    return found.where(F.col("count") > F.col("_total") * support).select(F.col("item").alias(column), F.col("count").alias("est_cnt"))
