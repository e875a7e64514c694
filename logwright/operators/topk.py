"""Top-k selections with deterministic tie-breaking.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-task
partial top-k followed by a merge of at most k rows per task
(``TakeOrderedAndProject``), never a full sort. The rank column is then
numbered over those k rows only. A per-group top-k filters a ``row_number``
window; Spark pushes the ``rank <= k`` limit below the shuffle, so each task
sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k in front."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
