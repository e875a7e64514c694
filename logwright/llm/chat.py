"""Chat transcripts without the snapshots that led to them, rendered as text.

Logs often keep a conversation again after every turn. Each turn gets a rolling
hash of all turns up to it. A conversation whose last hash is also the hash of
an earlier turn elsewhere is the beginning of a longer one and is left out.

All of this works on hashes of the turns. The texts themselves are read again
for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.workspace import Workspace

PART = 512  # turns that are ordered, and rendered, together
TURN = "<|{role}|>\n{text}<|end|>\n"
MARKS = ["mark_a", "mark_b"]
HASHES = ["hash_a", "hash_b"]


def _hashes(names: list[str], *columns: str) -> list[Column]:
    """128 bits for ``columns``. The seed comes first, since a seed behind equal
    hashes would leave them equal."""
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate(names)]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with ``MARKS``, which stand for their role and text."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    return rows.select("*", *_hashes(MARKS, "role", "text"))


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``MARKS`` of the distinct turns, their ``place``
    in the conversation (from 1), and ``HASHES``: 128 bits that stand for all
    turns up to this one, in order.

    A long conversation is handled in parts of ``PART`` turns, so that no task
    needs to hold or order all of it."""
    key = ["conv_id", "part"]
    rows = _marked(turns).select("conv_id", "turn", *MARKS).distinct()
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(1 << 62)))
    inside = Window.partitionBy(*key).orderBy(F.asc_nulls_last("turn"), *MARKS)
    rows = rows.withColumn("inner", F.row_number().over(inside))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*key).agg(F.count("*").alias("size"))
    sizes = sizes.select(*key, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rows = rows.join(sizes, key).withColumn("place", F.col("inner") + F.col("before"))
    rows = rows.select(*key, "turn", *MARKS, "place", *_hashes(HASHES, "place", *MARKS))
    sums = rows.groupBy(*key).agg(*(F.bit_xor(h).alias(h) for h in HASHES))
    sums = sums.select(*key, *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in HASHES))
    so_far = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(*key, "turn", *MARKS, "place", *(F.bit_xor(h).over(so_far).alias(h) for h in HASHES)).join(sums, key)
    return rows.select("conv_id", "turn", *MARKS, "place", *(F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in HASHES))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of the conversations that no longer one begins
    with, given their turns ``with_prefix_hashes``. Of equal conversations the
    one with the lowest id stays."""
    state = ["place", *HASHES]
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct(*state)).alias("last")).select("conv_id", "last.*")
    inner = hashed.join(ends.select("conv_id", F.col("place").alias("n_turns")), "conv_id").where("place < n_turns").select(*state).distinct()
    kept = ends.groupBy(*state).agg(F.min("conv_id").alias("conv_id")).join(inner, state, "left_anti")
    return kept.select("conv_id", F.col("place").alias("n_turns"))


def format_chats(turns: DataFrame, template: str = TURN, most_turns: int | None = PART) -> DataFrame:
    """Maximal conversations as training text: ``conv_id``, ``part`` (from 0),
    ``n_turns`` of the whole conversation, and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are ordered by number; those without a number come last.
    Turns that share a number have an order that depends only on their roles and
    texts. Repeated rows count once, null roles and texts as empty, and rows
    without a conversation are left out. Markers like those of the template
    inside a text are broken up, so no text can pose as a turn. A conversation
    is one row; one of more than ``most_turns`` turns has a row for each so many
    of them. With None every conversation is one row, which one task then renders.
    """
    opening, middle, closing = template.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    plain = lambda c: F.replace(F.col(c), F.lit("<|"), F.lit("< |"))
    shown = F.concat(F.lit(opening), plain("role"), F.lit(middle), plain("text"), F.lit(closing)).alias("shown")
    work = Workspace(turns.sparkSession, "chats")
    hashed = work.store(with_prefix_hashes(turns))
    kept = hashed.join(maximal_conversations(hashed), "conv_id").select("conv_id", "n_turns", "turn", *MARKS, "place")
    kept = work.store(kept).withColumnRenamed("turn", "number")
    rows = _marked(turns).join(kept, ["conv_id", *MARKS]).where(F.col("turn").eqNullSafe(F.col("number")))
    part = F.floor((F.col("place") - 1) / most_turns).cast("int") if most_turns else F.lit(0)
    grouped = rows.select("conv_id", "n_turns", "place", part.alias("part"), shown).groupBy("conv_id", "n_turns", "part")
    ordered = F.array_sort(F.collect_set(F.struct("place", "shown")))
    return grouped.agg(F.array_join(F.transform(ordered, lambda x: x["shown"]), "").alias("text")).select("conv_id", "part", "n_turns", "text")
