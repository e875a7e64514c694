"""Exact duplicates by merging sorted runs of digests.

Every partition of the table makes one run: its distinct text digests in order,
each with the id to keep and the number of rows. Runs are numbered, and the
number is read as digits. In round ``k`` runs that differ only in digit ``k``
exchange their rows, so that each is left with the digests whose own digit ``k``
is the same as its own, and merges what it receives. After the last round all
rows of a digest are in one run.

A text with any number of copies takes one row in each run from the start, and a
run receives it at most once from each partner, so no task handles its copies.
The result goes back the way the digests came: first to the run that a document
was in, then to the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.words import text_buffer
from logwright.llm.workspace import Workspace

MOST_PARTNERS = 16  # runs that exchange rows in one round
DIGEST_BYTES = 32
_RUN = "run int, digest binary, keep bigint, size bigint"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _merged(largest: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run and digest, from rows sorted by both. Digests count
    as equal only if all their bytes are."""
    best = np.maximum if largest else np.minimum
    held = None  # the last row so far, which the next batch may continue
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            columns = [pa.concat_arrays([held.column(c), batch.column(c)]) for c in held.schema.names]
            batch = pa.RecordBatch.from_arrays(columns, names=held.schema.names)
        digest = text_buffer(batch.column("digest"))[0].reshape(-1, DIGEST_BYTES).view(np.uint64)
        run = batch.column("run").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], (digest[1:] != digest[:-1]).any(axis=1) | (run[1:] != run[:-1])]))
        merged = pa.RecordBatch.from_arrays(
            [
                batch.column("run").take(pa.array(first)),
                batch.column("digest").take(pa.array(first)),
                pa.array(best.reduceat(batch.column("keep").to_numpy(), first)),
                pa.array(np.add.reduceat(batch.column("size").to_numpy(), first)),
            ],
            names=["run", "digest", "keep", "size"],
        )
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def rounds_and_partners(partitions: int) -> tuple[int, int]:
    """The fewest rounds, and the fewest partners in each, that make at least
    ``partitions`` runs."""
    rounds = 1
    while MOST_PARTNERS**rounds < partitions:
        rounds += 1
    partners = 1
    while partners**rounds < partitions:
        partners += 1
    return rounds, max(2, partners)


def _merge_rounds(runs: DataFrame, rounds: int, partners: int, merge) -> DataFrame:
    """The rows of every digest in one run, after all rounds."""
    count = partners**rounds
    for k in range(rounds):
        weight = partners**k
        digit = lambda c: F.floor(c / weight) % partners
        home = F.pmod(F.xxhash64("digest"), F.lit(count))
        runs = runs.withColumn("run", (F.col("run") + (digit(home) - digit(F.col("run"))) * weight).cast("int"))
        runs = runs.repartitionById(count, "run").sortWithinPartitions("run", "digest").mapInArrow(merge, _RUN)
    return runs


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = False
) -> DataFrame:
    """The group of equal texts of every row of ``docs``.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for
    each row of ``docs``. ``keep_id`` is the smallest id of the group, or the
    largest. Texts are compared byte for byte through their SHA-256 digest; a
    null text counts as empty. Rows that share an id and a text are counted one
    by one and are kept or dropped together. A row without an id counts in its
    group but is never kept; a group of only such rows has no ``keep_id``. Other
    columns are not read, so their names do not matter. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "exact-duplicates")
    rounds, partners = rounds_and_partners(int(spark.conf.get("spark.sql.shuffle.partitions")))
    missing = _LOWEST if keep_largest else _HIGHEST  # loses against every id
    merge = partial(_merged, keep_largest)

    rows = work.store(
        docs.select(
            F.col(id_column).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)).alias("digest"),
            (F.spark_partition_id() % partners**rounds).alias("run"),
        )
    )
    single = rows.select("run", "digest", F.coalesce("doc_id", F.lit(missing)).alias("keep"), F.lit(1).cast("bigint").alias("size"))
    runs = work.store(single.sortWithinPartitions("run", "digest").mapInArrow(merge, _RUN))
    groups = _merge_rounds(runs, rounds, partners, merge).select("digest", "keep", "size")
    # A run of a split partition may list a digest more than once.
    back = runs.select("run", "digest").distinct().join(groups, "digest")
    keep_id = F.nullif("keep", F.lit(missing))
    return rows.join(back, ["run", "digest"]).select(
        "doc_id", keep_id.alias("keep_id"), F.col("size").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
