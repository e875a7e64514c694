"""Column expressions built from Spark's built-in functions only, so that they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=512)
def on_columns(builder, *names: str) -> Column:
    """``builder`` applied to the columns ``names``, built once and reused.

    The large rule expressions (regions, user agents, address numbers) take
    thousands of calls into the JVM to assemble; an unresolved expression over
    column names can be shared by any number of DataFrames.
    """
    return builder(*[F.col(n) for n in names])
