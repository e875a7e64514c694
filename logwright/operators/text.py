"""Text statistics: tokens, word counts and substring matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.tokens import lower_full, space_tokens


def tokenize(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per lower-cased, space-separated token: column ``word``.

    Lower-casing the whole line equals lower-casing each token: the space is
    neither a letter nor case-ignorable, so it ends every final-sigma context.
    """
    return lines.select(F.explode(space_tokens(lower_full(F.col(value_col)))).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each token (the empty token included)."""
    return tokenize(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def filter_lines(lines: DataFrame, needle: str, value_col: str = "value") -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring."""
    if needle == "":
        return lines.select(value_col)
    return lines.where(F.instr(F.col(value_col), needle) > 0).select(value_col)


def count_matching_lines(lines: DataFrame, needles: Sequence[str], value_col: str = "value") -> DataFrame:
    """For each distinct needle, the number of lines containing it.

    One pass over the lines computes every needle's count in a single
    aggregation; the result is then turned into one row per needle.
    """
    unique = list(dict.fromkeys(needles))
    if not unique:
        return lines.sparkSession.createDataFrame([], "needle string, cnt bigint")
    value = F.col(value_col)
    aggs = [
        F.count_if(F.lit(True) if n == "" else F.instr(value, n) > 0).alias(f"n{i}")
        for i, n in enumerate(unique)
    ]
    counts = lines.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("cnt")) for i, n in enumerate(unique)]
    )
    return counts.select(F.inline(pairs)).select("needle", F.col("cnt").cast("bigint"))
