"""Line-oriented text input and headerless tab-separated output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: column ``value``."""
    return spark.read.text(path)


def tsv_line(columns: Sequence[str | Column], null_text: str = "null") -> Column:
    """Join columns with one tab, numbers in decimal, nulls as ``null_text``.

    No quoting or escaping: text holding tabs is written as it is, which is
    what plain ``String.join`` output looks like (unlike the CSV writer, which
    quotes and trims).
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
        for c in columns
    ]
    return F.concat_ws("\t", *parts)


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as headerless tab-separated lines to folder ``path``,
    replacing earlier output. Returns the written lines as column ``line``."""
    cols = list(columns) if columns is not None else df.columns
    lines = df.select(tsv_line(cols).alias("line"))
    lines.write.mode("overwrite").text(path)
    return lines
