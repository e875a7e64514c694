"""The day-partitioned visit table (``<root>/day=<yyyyMMdd>/``, Parquet).

A day is always replaced as a whole: a rerun leaves the same rows, an empty
input leaves an empty partition, and other days are never touched. Several
days are written in one job with dynamic partition overwrite. Readers use an
explicit schema, so ``day`` stays a string and a filter on it prunes
partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.config import check_day
from logwright.operators.visits import VISIT_TABLE_SCHEMA

TABLE_COLUMNS = [f.split()[0] for f in VISIT_TABLE_SCHEMA.split(", ")]


def _adaptive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"


def day_path(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/day={check_day(day)}"


def write_day(visits: DataFrame, root: str, day: str) -> None:
    """Replace the partition of ``day`` with ``visits`` (rows of that day).

    The rows are rebalanced first, so the day is written as files of the
    adaptive advisory size rather than one file per upstream task.
    """
    cols = [c for c in TABLE_COLUMNS if c != "day"]
    rows = visits.select(*cols)
    if _adaptive(visits):
        rows = rows.hint("rebalance")
    rows.write.mode("overwrite").parquet(day_path(root, day))


def write_days(visits: DataFrame, root: str) -> None:
    """Replace every partition present in ``visits`` in one job; other days
    are left as they are.

    Rows arrive hash-partitioned by visit, so every task would hold rows of
    every day and write a small file into each. Rebalancing on ``day`` lets
    adaptive execution give each task one day (large days split, small ones
    merged), which bounds the file count by data size instead of tasks x days.
    """
    rows = visits.select(*TABLE_COLUMNS)
    if _adaptive(visits):
        rows = rows.hint("rebalance", "day")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )


def write_empty_days(spark: SparkSession, root: str, days: Iterable[str]) -> None:
    empty = spark.createDataFrame([], VISIT_TABLE_SCHEMA)
    for day in days:
        write_day(empty, root, day)


def read_days(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.schema(VISIT_TABLE_SCHEMA).parquet(root)
    return df.select(*columns) if columns is not None else df


def read_day(spark: SparkSession, root: str, day: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of one day; the filter prunes to that day's folder."""
    df = spark.read.schema(VISIT_TABLE_SCHEMA).parquet(root).where(F.col("day") == F.lit(check_day(day)))
    return df.select(*columns) if columns is not None else df
