"""Mixing sources to target weights by temperature.

The weight of a source is its share of all words raised to an exponent between
0 (all sources alike) and 1 (as they are). The exponent is found by bisection,
so that the mixture has a wanted entropy, or repeats no source more than a
given number of times. The weights and a budget of words say how much of each
source is used. A source is used in passes: each pass deals its documents into
hashed blocks, which is a new permutation of them, and the last pass ends where
the budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.workspace import Workspace

REPEATS = 1.25  # how often a source is used at most
BITS = 12  # a source has 2^12 blocks, and a block as many smaller ones
MOST_SOURCES = 100_000


def weights(words: list[float], alpha: float) -> list[float]:
    """Normalised shares of the sources, each raised to ``alpha``."""
    total = sum(words)
    raised = [(w / total) ** alpha if w else 0.0 for w in words]
    return [r / sum(raised) for r in raised]


def find_exponent(words: list[float], budget: float, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent at which the mixture has ``entropy`` (a share of the most
    that these sources allow), or the least one at which no source is used more
    than ``repeats`` times. A target out of reach gives the nearest exponent."""

    def too_flat(alpha: float) -> bool:
        w = weights(words, alpha)
        if entropy is not None:
            return -sum(x * math.log(x) for x in w if x) > entropy * math.log(max(2, sum(x > 0 for x in w)))
        return max(x * budget / n for x, n in zip(w, words) if n) > repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(
    docs: DataFrame, budget: float | None = None, entropy: float | None = None, repeats: float | None = REPEATS, seed: int = 0
) -> DataFrame:
    """``docs`` in the mixture: each row as often as it is used, with two more
    columns, ``pass_number`` (from 0) and ``position`` (0 to 1). Ordered by
    ``position``, all sources are spread evenly over the whole.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``budget`` counts words
    and is all words of ``docs`` by default. Rows with a null source are a
    source of their own. Texts that are null or without words weigh nothing and
    stay once. Equal rows are used together. No more than ``MOST_SOURCES``
    sources are allowed, since their totals are held on the driver. Columns
    called ``pass_number`` or ``position`` are replaced.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixing")
    columns = [c for c in docs.columns if c not in ("pass_number", "position")]
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    sizes = work.store(docs.select("source", key.alias("key"), words.cast("bigint").alias("words")).where("words > 0"))

    totals = sizes.groupBy("source").agg(F.sum("words").alias("words")).orderBy("source").limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    counts = [float(r["words"]) for r in totals]
    budget = float(sum(counts)) if budget is None else float(budget)
    shares = weights(counts, find_exponent(counts, budget, entropy, repeats)) if counts else []
    plan = []
    for row, n, share in zip(totals, counts, shares):
        passes = int(share * budget / n + 1e-9)
        plan.append((row["source"], passes, int(share * budget - passes * n)))
    plan = spark.createDataFrame(plan, "from_source string, passes int, rest bigint")

    # Where the last pass of each source ends: the block, then the smaller
    # block, then the document at which its words are spent.
    level = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("from_source")))
    level = level.select("from_source", "passes", "rest", "words", F.xxhash64("key", "passes").alias("place"))
    for shift in (64 - BITS, 64 - 2 * BITS, 0):
        cell = F.shiftright("place", shift).alias("cell")
        sums = level.groupBy("from_source", "rest", cell).agg(F.sum("words").alias("words"))
        before = F.sum("words").over(Window.partitionBy("from_source").orderBy("cell")) - F.col("words")
        ends = sums.withColumn("before", before).where("before <= rest and rest < before + words")
        ends = work.store(ends.select(F.col("from_source").alias("s"), F.col("cell").alias("end"), (F.col("rest") - F.col("before")).alias("left")))
        same = F.col("from_source").eqNullSafe(F.col("s")) & (F.shiftright("place", shift) == F.col("end"))
        level = level.join(F.broadcast(ends), same).select("from_source", F.col("left").alias("rest"), "words", "place")
    plan = plan.join(ends.select("s", "end"), F.col("from_source").eqNullSafe(F.col("s")), "left").drop("s", "rest")

    # A place as a number from 0 to 1, and the same for the end of the last pass.
    part = lambda c: c / F.lit(2.0**64) + 0.5
    # Rows travel as one column, so that their columns may have any name.
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    used = docs.select(row, F.col("source").alias("own_source"), key.alias("key"), (words > 0).alias("full"))
    used = used.join(F.broadcast(plan), F.col("own_source").eqNullSafe(F.col("from_source")) & F.col("full"), "left")
    last = F.when(F.xxhash64("key", "passes") < F.col("end"), F.col("passes") + 1).otherwise(F.col("passes"))
    times = F.when(F.col("full"), last).otherwise(1)
    numbered = used.withColumn("times", times).where("times > 0").withColumn("pass_number", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    length = F.coalesce(F.col("passes") + part(F.col("end")), F.lit(1.0))
    place = F.col("pass_number") + part(F.xxhash64("key", "pass_number"))
    return numbered.select("row.*", "pass_number", (place / length).alias("position"))
