"""Intermediate tables of one operator run, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.config import run_folder


class Workspace:
    """Tables that a run writes once and reads several times.

    They lie below the folder named by ``spark.checkpoint.dir``, which outlives
    executors, so a lost executor costs the tasks it ran and nothing written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.made = spark, run_folder(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return that table."""
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
