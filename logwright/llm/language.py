"""Language identification by unigram pieces summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A word can be cut into pieces in many ways; a forward pass sums the probability
of all of them. The probabilities are learned by expectation maximisation, so
no segmentation is ever chosen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.words import KEEP_CASE, distinct_words, find_words, read_pieces, slices, text_buffer

SAMPLE = 400  # different labelled texts that each language is learned from, at most
SAMPLE_BYTES = 1 << 18  # of such a text, at most; longer ones teach nothing
ROUNDS = 5  # of expectation maximisation
STEADY, SAFE, HIGH = 8, 32, 1e250  # sums are scaled up to HIGH every STEADY bytes; within SAFE bytes none is too small
LEAST = 1e-8  # probability of a piece that a language does not use
SLICE = 512 << 10  # bytes of text whose words are summed over at once

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Finds every occurrence of a vocabulary's pieces in a buffer of words."""

    def __init__(self, pieces: list[tuple[int, bytes, float, bool]]):
        self.pieces = [bytes([b]) for b in range(256)] + sorted({p for _, p, _, byte in pieces if not byte and len(p) > 1})
        self.longest = max(map(len, self.pieces))
        whole = np.array([self._hash(p) for p in self.pieces], np.uint64)
        self.order = np.argsort(whole)
        self.hashes = whole[self.order]
        starts = {self._hash(p[:n]) for p in self.pieces for n in range(1, len(p) + 1)}
        self.prefix = np.zeros(1 << 22, bool)
        self.prefix[np.array(list(starts), np.uint64) >> np.uint64(42)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h + b + 1) * int(_BASE) % (1 << 64)
        return h

    def edges(self, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin node, end node and piece of every occurrence within a word.
        Word ``k`` has a node before each byte ``i``, numbered ``i + k``, and
        one after its last byte."""
        word = np.repeat(np.arange(len(start) - 1), np.diff(start))
        at, h = np.arange(len(text)), np.zeros(len(text), np.uint64)
        room = start[1:][word] - at
        begins, sizes, found = [], [], []
        for n in range(1, self.longest + 1):
            h = (h + text[at + n - 1] + np.uint64(1)) * _BASE
            live = self.prefix[h >> np.uint64(42)]
            at, h = at[live], h[live]
            where = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[where] == h
            begins.append(at[hit])
            found.append(self.order[where[hit]])
            sizes.append(np.full(len(found[-1]), n))
            more = room[at] > n
            at, h = at[more], h[more]
        begin = np.concatenate(begins)
        begin += word[begin]
        return begin, begin + np.concatenate(sizes), np.concatenate(found)


class _Sums:
    """Sums over all paths of the lattice of some words, in either direction."""

    def __init__(self, lattice: Lattice, text: np.ndarray, start: np.ndarray):
        self.begin, self.end, self.piece = lattice.edges(text, start)
        self.reach, count = np.arange(lattice.longest), len(start) - 1
        self.entry, self.exit = start[:-1] + np.arange(count), start[1:] + np.arange(count)
        self.nodes = int(self.exit[-1]) + 1 if count else 0
        self.word = np.repeat(np.arange(count), self.exit - self.entry + 1)
        self.depth = np.arange(self.nodes) - self.entry[self.word]
        self.long = np.flatnonzero(self.exit - self.entry > SAFE)

    def run(self, p: np.ndarray, back: bool = False, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Log of the total probability of all ways from the entry (or to the
        exit) of a word to each node ``at``, for each column of ``p``."""
        source, target = (self.end, self.begin) if back else (self.begin, self.end)
        order = np.lexsort((target, -self.depth[target] if back else self.depth[target]))
        source, target, piece = source[order], target[order], self.piece[order]
        total = np.zeros((self.nodes, p.shape[1]))
        scale = np.zeros((self.nodes if len(self.long) else 1, p.shape[1]))
        total[self.exit if back else self.entry] = 1
        depth = self.depth[target]
        cuts = np.flatnonzero(np.diff(depth, prepend=-1)) if len(depth) else []
        for s, e in zip(cuts, [*cuts[1:], len(depth)]):
            fresh = np.flatnonzero(np.diff(target[s:e], prepend=-1))
            reached = target[s:e][fresh]
            total[reached] = np.add.reduceat(total[source[s:e]] * p[piece[s:e]], fresh, axis=0)
            if len(self.long):
                scale[reached] = scale[source[s:e][fresh]]
                if depth[s] % STEADY == 0:
                    self._rescale(total, scale, int(depth[s]), back)
        return np.log(np.maximum(total[at], 1e-300)) + (scale[at] if len(self.long) else 0)

    def _rescale(self, total: np.ndarray, scale: np.ndarray, depth: int, back: bool) -> None:
        """Scale up the sums that later ones are made from, in words that go on."""
        entry, exit = self.entry[self.long], self.exit[self.long]
        on = exit - entry > depth
        entry, exit = entry[on][:, None], exit[on][:, None]
        near = np.clip(entry + depth + (self.reach if back else -self.reach), entry, exit)
        top = total[near].max(axis=1, keepdims=True) / HIGH
        total[near] /= top
        scale[near] += np.log(top)

    def words(self, p: np.ndarray) -> np.ndarray:
        """Log probability of every word, for each column of ``p``."""
        return self.run(p, at=self.exit)


def learn_pieces(lattice: Lattice, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities under which the counted words are most likely."""
    text = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
    sums = _Sums(lattice, text, np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])]))
    word = sums.word[sums.begin]
    p = np.full(len(lattice.pieces), 1 / len(lattice.pieces))
    for _ in range(ROUNDS):
        ahead, back = sums.run(p[:, None])[:, 0], sums.run(p[:, None], back=True)[:, 0]
        share = np.exp(ahead[sums.begin] + back[sums.end] - ahead[sums.exit][word]) * p[sums.piece]
        uses = np.bincount(sums.piece, share * counts[word], len(p))
        p = np.maximum(uses / max(uses.sum(), 1), LEAST)
    return p


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_buffer(pc.utf8_lower(part.column("text")))
            begin, end, hashes, first = find_words(raw, offsets, ~_LETTERS, KEEP_CASE)
            lang = np.repeat(np.arange(part.num_rows), np.diff(first))
            words = [raw[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(lang)), pa.array(words, pa.binary())], names=["lang", "word"])


def language_sample(labelled: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` different texts of each language, ``text`` and ``lang``.

    They are those with the lowest hashes. How low these are follows from the
    number of texts, so that few are left when they are put in order."""
    rows = labelled.where("lang is not null").select("text", "lang", F.xxhash64("text").alias("key")).where(F.octet_length("text") <= SAMPLE_BYTES)
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    low = -(2.0**63) + 2.0**64 * 2 * (sample + 10) / F.col("texts")
    keys = rows.join(F.broadcast(sizes), "lang").where(F.col("key") <= low).groupBy("lang", "key").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("key")
    return keys.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).select("text", "lang")


def train_languages(labelled: DataFrame, vocabulary: str, sample: int = SAMPLE) -> tuple[Lattice, list[str], np.ndarray]:
    """Piece probabilities of every language in ``labelled`` (``text``,
    ``lang``), each from at most ``sample`` different texts. Rows in which either
    is null teach nothing."""
    chosen = language_sample(labelled, sample)
    counted = chosen.mapInArrow(_word_counts, "lang string, word binary").groupBy("lang", "word").count().toPandas()
    lattice = Lattice(read_pieces(vocabulary))
    langs = sorted(counted["lang"].unique())
    by_lang = [counted[counted["lang"] == lang].sort_values("word") for lang in langs]
    learned = [learn_pieces(lattice, [bytes(w) for w in x["word"]], x["count"].to_numpy()) for x in by_lang]
    return lattice, langs, np.stack(learned, axis=1) if learned else np.zeros((len(lattice.pieces), 0))


def _predict(model: tuple, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text, and its probability."""
    lattice, langs, p = model
    raw, offsets = text_buffer(pc.utf8_lower(part.column("text")))
    begin, end, hashes, first = find_words(raw, offsets, ~_LETTERS, KEEP_CASE)
    text, start, codes = distinct_words(raw, begin, end, hashes)
    likely = np.zeros((len(codes) + 1, len(langs)))
    if len(codes):
        np.cumsum(_Sums(lattice, text, start).words(p)[codes], axis=0, out=likely[1:])
    total = likely[first[1:]] - likely[first[:-1]]
    return total.argmax(axis=1), 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def _identify(model) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                best, score = _predict(model.value, part)
                known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                lang = [model.value[1][i] if k else "und" for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))],
                    names=[part.schema.names[0], "lang_pred", "score"],
                )

    return identify


def _keep(model, least: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                yield part.filter(pa.array(_predict(model.value, part)[1] >= least))

    return keep


def _model(docs: DataFrame, labelled: DataFrame, vocabulary: str):
    lattice, langs, p = train_languages(labelled, vocabulary)
    return docs.sparkSession.sparkContext.broadcast((lattice, langs, p) if langs else (lattice, ["und"], np.ones((len(p), 1))))


def _has_letter():
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """The language of every text of ``docs``: its id, ``lang_pred`` and
    ``score``, the probability of that language among those learned.

    ``labelled`` (``text``, ``lang``) is what the languages are learned from
    and ``vocabulary`` the path of a SentencePiece model. Null texts and texts
    without a letter are ``und`` with score 0; if nothing was learned, every
    text is ``und``. There is one row for each row of ``docs``, repeated or
    not; equally likely languages resolve to the first by name.
    """
    rows = docs.select(F.col(id_column), "text", _has_letter().alias("has_letter"))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(_identify(_model(docs, labelled, vocabulary)), f"`{id_column}` {kind}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, labelled: DataFrame, vocabulary: str, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a letter and one likeliest language,
    with a probability of ``least`` or more among those learned. A text in a
    language that was never learned stays if it resembles one of them more than
    the others. Null and empty texts go; repeated rows stay or go alike."""
    return docs.where(_has_letter()).mapInArrow(_keep(_model(docs, labelled, vocabulary), least), docs.schema)
