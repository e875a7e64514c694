"""Nearest vectors by vantage-point trees, one for each shard of the table.

A tree node keeps a vantage point and how far the vectors of its two halves lie
from it. By the triangle inequality a half can be skipped if the query is
farther from that range than from its k-th nearest vector so far. Multiplying
the difference by ``relax`` skips more: with 1 the search is exact, with more
it is faster and may miss neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD, LEAST_SHARD = 131_072, 2_048  # vectors of a shard: at most, and at least if there are enough
QUERIES = 65_536  # of a block
LEAF = 256  # vectors that are compared without a further split
RELAX = 2.0


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, the same for equal vectors."""
    out = np.empty((len(queries), len(vectors)))
    step = max(1, 4_000_000 // max(vectors.size, 1))
    for i in range(0, len(queries), step):
        out[i : i + step] = np.sqrt(np.square(queries[i : i + step, None, :] - vectors[None]).sum(axis=2))
    return out


class Tree:
    """A vantage-point tree over the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        """A leaf's rows, or the vantage point and, for each half, the range of
        its distances and its node. Halves are equal even if all distances are."""
        if len(rows) <= LEAF:
            return rows
        vantage = rows[len(rows) // 2]
        d = distances(self.vectors[[vantage]], self.vectors[rows])[0]
        order = np.argsort(d, kind="stable")
        cut = len(rows) // 2
        return vantage, [(d[half].min(), d[half].max(), self._build(rows[half])) for half in (order[:cut], order[cut:])]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the ``k`` nearest rows of each query,
        nearest first, ties to the smaller id; -1 where there are fewer."""
        found, near = np.full((len(queries), k), -1), np.full((len(queries), k), np.inf)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                d = distances(queries[who], self.vectors[node])
                d[query_ids[who, None] == self.ids[node]] = np.inf
                d = np.concatenate([near[who], d], axis=1)
                rows = np.concatenate([found[who], np.broadcast_to(node, (len(who), len(node)))], axis=1)
                best = np.lexsort((rows, d), axis=1)[:, :k]
                near[who], found[who] = np.take_along_axis(d, best, 1), np.take_along_axis(rows, best, 1)
                return
            vantage, halves = node
            d = distances(queries[who], self.vectors[[vantage]])[:, 0]
            outside = np.stack([np.maximum(np.maximum(low - d, d - high), 0) for low, high, _ in halves])
            middle = (halves[0][1] + halves[1][0]) / 2
            for turn in (0, 1):  # each query first sees the half it lies in
                for h in (0, 1):
                    mine = (d > middle) == (h == 1 - turn if turn else h == 1)
                    reach = outside[h] * relax <= near[who, -1] * (1 + 1e-9) + 1e-9
                    visit(halves[h][2], who[mine & reach])

        visit(self.root, np.arange(len(queries)))
        found[~np.isfinite(near)] = -1
        return found, near


def _one_each(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of each id, the one with the least vector."""
    again = rows["id"].duplicated(keep=False).to_numpy()
    if not again.any():
        return rows
    ids, vectors = rows["id"].to_numpy(), rows["vector"].to_numpy()
    order = sorted(np.flatnonzero(again).tolist(), key=lambda i: (ids[i], *vectors[i]))
    return rows.iloc[np.concatenate([np.flatnonzero(~again), order])].drop_duplicates("id")


def _search_shard(k: int, relax: float) -> Callable:
    def search(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if queries.empty or rows.empty:
            return out[0]
        # All rows of an id are here, so those left over take no place among the nearest.
        queries, rows = _one_each(queries), _one_each(rows)
        lengths = rows["length"].to_numpy()
        for length, asked in queries.groupby("length"):
            same = rows[lengths == length]
            if same.empty:
                continue
            tree = Tree(same["id"].to_numpy(), np.stack(same["vector"]).astype(float))
            ids = asked["id"].to_numpy()
            found, near = tree.search(ids, np.stack(asked["vector"]).astype(float), k, relax)
            hit = found >= 0
            out.append(pd.DataFrame({"query_id": np.repeat(ids, hit.sum(axis=1)), "vec_id": tree.ids[found[hit]], "score": near[hit]}))
        return pd.concat(out[1:]) if len(out) > 1 else out[0]

    return search


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared: those with an id and a
    vector that is not zero and has no null, infinite or NaN component."""
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    return rows.where("id is not null and vector is not null").where(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))


def nearest_vectors(
    table: DataFrame, queries: DataFrame, k: int = 10, relax: float = RELAX, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance.

    Rows are dealt into shards and queries into blocks by their ids, and each
    task searches one shard for one block; only the nearest few rows of every
    search are brought together. A query does not find rows with its own id.
    Vectors that cannot be compared take no part, nor do vectors of another
    length than the query's. Of rows that share an id, only the one with the
    least vector counts. An empty table or no query gives an empty result.
    """
    rows = usable_vectors(table, id_column, vector_column).withColumn("length", F.size("vector"))
    asked = usable_vectors(queries, id_column, vector_column).withColumn("length", F.size("vector"))
    size, cores = rows.count(), table.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(size / SHARD), min(cores, size // LEAST_SHARD))
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["shard", "block"]
    rows = rows.withColumn("shard", part(shards, 1)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", part(blocks, 2)).withColumn("shard", every(shards))
    found = asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(_search_shard(k, relax), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
