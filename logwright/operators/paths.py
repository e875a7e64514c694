"""Sequences of pages that many sessions share."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.config import run_folder

ANY_LENGTH = 2**31 - 1


def common_paths(hits: DataFrame, session: list[str], min_share: float = 0.0001, min_sessions: int = 2) -> DataFrame:
    """Paths of two or more pages that at least ``min_share`` of all sessions have,
    and at least ``min_sessions``: ``path, length, sessions``.

    ``hits`` has the columns that name a session, the time ``at`` and ``page``. A
    session has a path if it hits the path's pages in this order at increasing
    times, whatever lies between. Sessions whose hits have no page count as
    sessions too. Paths grow from frequent ones page by page (MLlib's
    PrefixSpan), so only what many sessions share is ever extended.
    """
    spark = hits.sparkSession
    folder = run_folder(spark, "common_paths")
    steps = hits.groupBy(*session, "at").agg(F.collect_set("page").alias("pages"))
    walk = F.filter(F.array_sort(F.collect_list(F.struct("at", "pages"))), lambda step: F.size(step["pages"]) > 0)
    steps.groupBy(*session).agg(walk["pages"].alias("sequence")).write.parquet(folder)
    walks = spark.read.schema("sequence array<array<string>>").parquet(folder)
    longer = F.size("sequence") > 1
    sessions, walked = walks.agg(F.count(F.lit(1)), F.count_if(longer)).first()
    least = max(min_sessions, math.ceil(round(sessions * min_share, 6)))
    if least > walked:
        return spark.createDataFrame([], "path string, length int, sessions bigint")
    # PrefixSpan takes a share and rounds the number of sessions up, so half a session less is safe.
    found = PrefixSpan(minSupport=(least - 0.5) / walked, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(walks.where(longer))
    # It also lists pages hit at the same time, which are no path.
    paths = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda pages: F.size(pages) == 1))
    return paths.select(
        F.array_join(F.flatten("sequence"), " ").alias("path"), F.size("sequence").alias("length"), F.col("freq").alias("sessions")
    )
