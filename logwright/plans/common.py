"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name``. The access log, whose lines are costly to parse, is
    dealt out over ``spark.logwright.accessLogPartitions`` tasks if that is set."""
    partitions = spark.conf.get("spark.logwright.accessLogPartitions", None) if name == "access_lines" else None
    return read_table(spark, data_dir, name, int(partitions) if partitions else None)


def latest_file_day(lines: DataFrame) -> str:
    """The most recent well-formed (eight-digit) log day in ``lines``: the
    default day of the daily reports. One small aggregate over a
    dictionary-encoded column."""
    day = lines.where(F.col("file_day").rlike(r"^[0-9]{8}\z")).agg(F.max("file_day")).first()[0]
    if day is None:
        raise ValueError("the access log is empty")
    return day


def share(part: str, whole: str):
    return (F.col(part) / F.col(whole)).cast("double")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
