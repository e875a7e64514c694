"""Small summaries of each day's visitors, which answer for any period of days.

A summary is a theta sketch: the smallest hash values of the day's addresses. The
sketches of several days unite into the sketch of all their addresses, so an
address seen on many days counts once. Which values are the smallest does not
depend on the order of lines or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.times import calendar_date

SKETCH_BITS = 15  # 2**15 hash values: 256 KB a day at most, and a standard error of 0.6%
SUMMARY_SCHEMA = "visitors binary, day string"


def store_daily_visitors(hits: DataFrame, root: str) -> None:
    """Store the summary of every ``file_day`` in ``hits``, replacing those days
    alone. Days that are not eight digits of a real date are left out."""
    days = hits.groupBy(F.col("file_day").alias("day")).agg(F.theta_sketch_agg("ip", SKETCH_BITS).alias("visitors"))
    known = days.where(calendar_date(F.col("day")).isNotNull())
    known.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root)


def visitors_by_period(spark: SparkSession, root: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Estimated distinct visitors of periods of days: ``first_day, last_day,
    visitors_est``. Both days are included and written ``yyyyMMdd``.

    By default there is one period for each stored day: the seven days that end
    on it. Only the stored summaries are read.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(root)
    if periods is None:
        last = calendar_date(F.col("day"))
        asked = stored.select(F.date_sub(last, 6).alias("first"), last.alias("last"))
    else:
        given = spark.createDataFrame(periods, "first_day string, last_day string").distinct()
        asked = given.select(calendar_date(F.col("first_day")).alias("first"), calendar_date(F.col("last_day")).alias("last"))
    days = asked.select("first", "last", F.explode(F.sequence("first", "last")).alias("date"))
    summaries = stored.select(calendar_date(F.col("day")).alias("date"), "visitors")
    united = days.join(summaries, "date", "left").groupBy("first", "last").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("all"))
    text = lambda c: F.date_format(c, "yyyyMMdd")
    return united.select(
        text("first").alias("first_day"), text("last").alias("last_day"),
        F.coalesce(F.theta_sketch_estimate("all"), F.lit(0)).cast("double").alias("visitors_est"),
    )
