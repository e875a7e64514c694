"""Near-duplicate documents by MinHash, Bayesian pruning and exact checks.

Documents are sets of word shingles. Banded MinHash keys propose candidates,
whose signatures are compared batch by batch: after each batch a pair stays
only if, given the matches so far, its similarity may still reach the
threshold with more than a chosen probability. What remains is checked on the
full shingle sets, and confirmed links are joined into groups.

Groups of copies stay cheap. Texts with equal sets are one node from the start.
Within a bucket, a first pass checks only a spanning forest of the most similar
pairs. A second pass looks at the clusters that the first left in several
groups and confirms, inside its tasks, the links still missing between them.
Every candidate pair is thus checked, or its two texts are in one group
already. Buckets and clusters too large for a task are split into blocks, and
every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.components import connected_components
from logwright.llm.words import find_words, mix, shingles, slices, text_buffer
from logwright.llm.workspace import Workspace

WORDS = 5  # words in a shingle
PERCENT = 85  # least similarity of a link, unless another is given: shared shingles per hundred of the union
ROWS = 5  # signature values in a band
UNSEEN = 5e-7  # there are so many bands that a pair at the threshold shares none less probably than this
BATCH = 25  # signature values compared at a time
MISS = 1e-6  # a pair goes once its similarity reaches the threshold less probably than this
BLOCK = 1024  # texts of a bucket in one block
BLOCK_SHINGLES = 2_000_000  # shingles of a cluster in one block
GROUP = ["bucket", "block_a", "block_b"]

_FEATURES = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"


def band_count(percent: int = PERCENT) -> int:
    """The bands with which a pair at the threshold shares one, but for ``UNSEEN``."""
    return max(1, math.ceil(math.log(UNSEEN) / math.log1p(-((percent / 100) ** ROWS)))) if percent < 100 else 1


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    raw, offsets = text_buffer(batch.column("text"))
    _, _, hashes, first = find_words(raw, offsets)
    runs, start = shingles(hashes, first, WORDS)
    for s, e in zip(start[:-1].tolist(), start[1:].tolist()):
        yield np.unique(runs[s:e])


def _features(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = band_count(percent)
    seeds = np.random.default_rng(77).integers(0, 1 << 32, (2, bands * ROWS), dtype=np.uint32) | np.uint32(1)
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(_sets(part))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), bands * ROWS), np.uint32)
            totals = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                joined = np.concatenate(sets)
                start = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                totals[0, full] = np.add.reduceat(mix(joined), start)
                totals[1, full] = np.add.reduceat(mix(joined ^ np.uint64(0x5DEECE66D)), start)
                short = (joined >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * ROWS):
                    signature[full, k] = np.minimum.reduceat(short * seeds[0, k] + seeds[1, k], start)
            keys = np.empty((len(sets), bands), np.uint64)
            for k in range(bands):
                key = np.full(len(sets), k, np.uint64)
                for row in signature[:, k * ROWS : (k + 1) * ROWS].T:
                    key = mix(key * np.uint64(31) + row)
                keys[:, k] = key
            bits = mix(signature.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(totals[0].view(np.int64)),
                    pa.array(totals[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands, keys.reshape(-1).view(np.int64)),
                    pa.array([row.tobytes() for row in bits], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([s.tobytes() for s in _sets(part)], pa.binary())], names=["id", "shingles"]
            )


def least_matches(percent: int = PERCENT, miss: float = MISS) -> list[tuple[int, int]]:
    """For each number of values compared, the fewest matches with which the
    similarity still reaches the threshold with probability ``miss``.

    The prior is uniform, so the posterior is a beta distribution, whose tail
    is a sum of binomial terms. Kept values have one byte, and two different
    ones agree once in 256 times.
    """
    p = percent / 100 + (1 - percent / 100) / 256
    out = []
    size = band_count(percent) * ROWS
    for n in [*range(BATCH, size, BATCH), size]:
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        out.append((n, m))
    return out


def _matches(signatures: np.ndarray, one: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Matching values of ``one`` and each signature; -1 once a pair is pruned."""
    total, live, at = np.zeros(len(signatures), np.int32), np.arange(len(signatures)), 0
    for n, least in bounds:
        total[live] += np.count_nonzero(signatures[live, at:n] == one[at:n], axis=1)
        gone = total[live] < least
        total[live[gone]] = -1
        live, at = live[~gone], n
        if not len(live):
            break
    return total


def _forest(ids: np.ndarray, signatures: np.ndarray, bounds: list) -> tuple[list, list]:
    """A spanning forest of the candidate pairs, most similar pairs first."""
    left = np.arange(len(ids))
    best, near, at = np.full(len(ids), -1, np.int32), np.zeros(len(ids), np.int64), 0
    a, b = [], []
    while len(left) > 1:
        left = left[left != at]
        found = _matches(signatures[left], signatures[at], bounds)
        better = found > best[left]
        best[left[better]], near[left[better]] = found[better], at
        at = int(left[np.argmax(best[left])])
        if best[at] >= 0:
            a.append(ids[at])
            b.append(ids[near[at]])
    return a, b


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by group, in tables that no group straddles."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        cut = int(_begins(rest)[-1]) if rest.num_rows else 0
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _pairs(a: list, b: list) -> pa.RecordBatch:
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)


def _bucket_forests(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every bucket, pairs that join all its texts that candidates join."""
    bounds = least_matches(percent)
    for table in _whole_groups(batches):
        begin = np.concatenate([_begins(table), [table.num_rows]])
        ids, signatures, size = table.column("id").to_numpy(), _signatures(table), np.diff(begin)
        two = begin[:-1][size == 2]
        same, alive = signatures[two] == signatures[two + 1], np.ones(len(two), bool)
        for n, least in bounds:
            alive &= np.count_nonzero(same[:, :n], axis=1) >= least
        a, b = ids[two[alive]].tolist(), ids[two[alive] + 1].tolist()
        for s, e in zip(begin[:-1][size > 2].tolist(), begin[1:][size > 2].tolist()):
            more = _forest(ids[s:e], signatures[s:e], bounds)
            a += more[0]
            b += more[1]
        yield _pairs(a, b)


def _links_across(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every cluster, links between texts that no link has joined yet.

    Candidate pairs are confirmed on the full sets at once. A link joins the
    groups of its texts, and pairs within a group need no check.
    """
    bounds = least_matches(percent)
    for table in _whole_groups(batches):
        begin = np.concatenate([_begins(table), [table.num_rows]])
        all_ids, all_groups, signatures = table.column("id").to_numpy(), table.column("grp").to_numpy(), _signatures(table)
        blobs = table.column("shingles").to_pylist()
        a, b = [], []
        for s, e in zip(begin[:-1].tolist(), begin[1:].tolist()):
            ids, groups = all_ids[s:e], all_groups[s:e].copy()
            sizes = np.array([len(x) // 8 for x in blobs[s:e]])
            start = np.concatenate([[0], np.cumsum(sizes)])
            values, codes = np.unique(np.frombuffer(b"".join(blobs[s:e]), np.uint64), return_inverse=True)
            held = np.zeros(len(values), np.uint8)
            for i in range(e - s - 1):
                other = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
                other = other[_matches(signatures[s + other], signatures[s + i], bounds) >= 0]
                if not len(other):
                    continue
                held[codes[start[i] : start[i + 1]]] = 1
                shared = np.add.reduceat(held[codes[start[i + 1] :]], start[i + 1 : -1] - start[i + 1], dtype=np.int64)[other - i - 1]
                held[codes[start[i] : start[i + 1]]] = 0
                for j in other[100 * shared >= percent * (sizes[i] + sizes[other] - shared)].tolist():
                    if groups[j] != groups[i]:
                        a.append(ids[i])
                        b.append(ids[j])
                        groups[groups == groups[j]] = groups[i]
        yield _pairs(a, b)


def _begins(table: pa.Table) -> np.ndarray:
    """Rows at which a group begins."""
    keys = np.stack([table.column(c).to_numpy() for c in GROUP])
    return np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))


def _confirm(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Rows with ``bucket``, ``id`` and a number of ``blocks``, dealt out so
    that any two rows of a bucket meet in one task: a bucket of one block is a
    group; of a larger one, every two blocks are."""
    own = F.pmod(F.xxhash64("id", F.lit(5)), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(others)))
    return (
        dealt.withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other"))
        .drop("blocks", "own", "other")
    )


def _first_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that join all texts which candidate pairs of any bucket
    join. Of buckets with the same members, one is compared."""
    bands = nodes.select("id", F.explode("bands").alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
    kept = sizes.where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")
    rows = _in_blocks(bands.join(kept.select("bucket", blocks), "bucket")).join(nodes.select("id", "signature"), "id")
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(partial(_bucket_forests, percent), "a bigint, b bigint").distinct()


def _other_links(first: DataFrame, joined: DataFrame, nodes: DataFrame, sets: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """The links that are missing between groups of ``joined``. Every candidate
    pair lies within one cluster, a component of the ``first`` pairs."""
    clusters = connected_components(first, work).select(F.col("node").alias("id"), F.col("component").alias("bucket"))
    rows = work.store(
        clusters.join(joined.withColumnRenamed("node", "id"), "id", "left")
        .join(nodes.select("id", "n_shingles"), "id")
        .select("id", "bucket", F.coalesce("component", "id").alias("grp"), "n_shingles")
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    several = rows.groupBy("bucket").agg(blocks, F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    dealt = _in_blocks(rows.join(several.select("bucket", "blocks"), "bucket"))
    full = dealt.join(nodes.select("id", "signature"), "id").join(sets, "id").select(*GROUP, "id", "grp", "signature", "shingles")
    return full.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(partial(_links_across, percent), "a bigint, b bigint")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(partial(_confirm, percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row for each row
    of ``docs`` that has an id. Two texts are linked if they share at least
    ``percent`` of a hundred shingles of their union. Words are runs of characters other than ASCII
    white space, with A-Z in lower case. A text with fewer than five words is
    one shingle; a null or empty text has none and is linked with nothing. Rows
    that share an id count as one document. Other columns are not read, so
    their names do not matter. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    features = work.store(texts.mapInArrow(partial(_features, percent), _FEATURES))

    same = ["set_a", "set_b", "n_shingles"]
    classes = features.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"))
    members = work.store(
        features.where("n_shingles > 0").select("id", *same).join(classes, same).select("id", "n_shingles", "node")
        .unionByName(features.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("node")))
    )
    nodes = work.store(
        features.join(classes.select(*same, F.col("node").alias("id")), ["id", *same], "left_semi")
        .select("id", "bands", "signature", *same).dropDuplicates(["id", *same])
    )

    first = work.store(_first_pairs(nodes, percent))
    wanted = first.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = work.store(texts.join(wanted, "id", "left_semi").mapInArrow(_full_sets, "id bigint, shingles binary"))
    links = work.store(_links(first, sets, percent))
    joined = work.store(connected_components(links, work))
    more = work.store(_other_links(first, joined, nodes, sets, work, percent))
    several = members.groupBy("id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last").select("id", "b")
    repeated = members.join(several, "id").select(F.col("node").alias("a"), "b")
    groups = connected_components(links.unionByName(more).unionByName(repeated), work)

    found = members.join(groups.withColumnRenamed("node", "in_group"), F.col("node") == F.col("in_group"), "left")
    component = F.coalesce("component", "node")
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    Texts are linked from ``percent`` on, as in ``near_duplicates``. Rows without
    an id or without words stay. Of rows that share an id, one stays.
    """
    kept = near_duplicates(docs, percent=percent).where("kept").select(F.col("doc_id").alias("id")).distinct()
    one = Window.partitionBy("id").orderBy(F.xxhash64("row.text"))
    # Rows travel as one column, so that their columns may have any name.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    first = rows.join(kept, "id", "left_semi").withColumn("number", F.row_number().over(one)).where("number = 1")
    return first.select("row.*").unionByName(docs.where("doc_id is null"))
