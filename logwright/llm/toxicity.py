"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents, one of toxic and
one of ordinary text. Every window of a text is compressed with each. A window
that the toxic dictionary compresses to fewer bytes is closer to toxic text.
How many windows of a text save more bytes than each of several thresholds
gives its score, with weights calibrated on labelled documents held back.

The dictionaries hold words as they stand in text. Both end with the words
that are common in either kind of text, so a window of ordinary words
compresses alike with both; before those, each has the words that set its own
kind apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.samples import labelled_sample, usable_labels
from logwright.llm.words import FOLD_ASCII, WHITE_SPACE, find_words, slices, spans, text_buffer

SAMPLE = 6000  # labelled documents that are learned from, at most
WINDOW = 8  # words
PADDING = 32  # spaces behind a window
COMMON, APART = 1500, 500  # words of a dictionary, at most
DEEPEST = 10  # bytes saved in a window that are told apart
RIDGE = 0.5
STEMS = (4, 5, 6)  # bytes of the beginnings of words
SURE = 3.0  # a word sets a kind apart by chance once in exp(SURE) vocabularies

_SPACE = WHITE_SPACE | np.isin(np.arange(256), [ord(c) for c in ".,;:!?\"()[]*|"])


class Dictionaries:
    """Compresses windows with a toxic and an ordinary dictionary."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], common: list[bytes]):
        self.content = [b" " + b" ".join([*own, *common]) + b" " for own in (toxic, ordinary)]
        self.weights = np.zeros(DEEPEST + 2)
        self._ready = None

    def __getstate__(self):
        return self.__dict__ | {"_ready": None}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if self._ready is None:
            how = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=4, strategy=zstandard.STRATEGY_LAZY,
                write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            self._ready = [
                zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how)
                for c in self.content
            ]
        return self._ready

    def saved(self, texts: pa.Array) -> np.ndarray:
        """The number of windows of each text in which the toxic dictionary saves
        at least 0, 1, 2 ... bytes."""
        raw, offsets = text_buffer(texts)
        begin, end, _, first = find_words(raw, offsets, _SPACE)
        count = np.diff(first)
        if not len(begin):
            return np.zeros((len(count), DEEPEST + 1), np.int64)
        # Words are put one space apart. A run of spaces ends each window, so
        # that zstandard finds it worth compressing and does not store it as it is.
        windows = -(-count // WINDOW)
        where = np.cumsum(windows) - windows
        word = np.repeat(first[:-1] - where * WINDOW, windows) + np.arange(windows.sum()) * WINDOW
        last = np.minimum(word + WINDOW, np.repeat(first[1:], windows)) - 1
        size = end - begin
        room = size + 1
        room[last] += PADDING
        start = np.cumsum(room) - room + 1
        spaced = np.full(int(room.sum()) + 1, 0x20, np.uint8)
        spaced[spans(start, size)] = FOLD_ASCII[raw[spans(begin, size)]]
        segments = np.stack([start[word] - 1, start[last] + room[last] - start[word]], axis=1).astype(np.uint64)
        data = zstandard.BufferWithSegments(spaced.tobytes(), segments.tobytes())
        toxic, ordinary = (np.array([len(x) for x in c.multi_compress_to_buffer(data)], np.int64) for c in self._compressors())
        saved = np.clip(ordinary - toxic, 0, DEEPEST)
        held = np.bincount(np.repeat(np.arange(len(count)), windows) * (DEEPEST + 1) + saved, minlength=len(count) * (DEEPEST + 1))
        return held.reshape(len(count), -1)[:, ::-1].cumsum(axis=1)[:, ::-1]

    def _features(self, texts: pa.Array) -> np.ndarray:
        return np.log1p(np.column_stack([np.full(len(texts), np.e - 1), self.saved(texts)]))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._features(texts) @ self.weights, -30, 30)))

    def calibrate(self, texts: pa.Array, label: np.ndarray, weight: np.ndarray) -> None:
        """Fit a weight to each threshold, by logistic regression."""
        x = self._features(texts)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (weight * (label - p)) - RIDGE * self.weights
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(x.shape[1])
            self.weights = self.weights + np.linalg.solve(bend, slope)


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word and beginning of a word of each text, with the text's
    label. Word forms differ; what they begin with often does not."""
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_buffer(part.column("text"))
            begin, end, _, first = find_words(raw, offsets, _SPACE)
            data, begin, end = FOLD_ASCII[raw].tobytes(), begin.tolist(), end.tolist()
            labels, words, whole = [], [], []
            for label, s, e in zip(part.column("label").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                full = {data[b:e] for b, e in zip(begin[s:e], end[s:e])}
                stems = {w[:n] for w in full for n in STEMS if n < len(w)} - full
                words += [*full, *stems]
                whole += [True] * len(full) + [False] * len(stems)
                labels += [label] * (len(full) + len(stems))
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(words, pa.binary()), pa.array(whole, pa.bool_())], names=["label", "word", "whole"])


def choose_words(counts: pd.DataFrame, texts: tuple[int, int]) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Words that set toxic and ordinary texts apart, and common words, the most
    telling last, where matches are cheapest. ``counts`` has the number of
    ``ordinary`` and ``toxic`` texts that have each word or beginning, and of
    those in which it is a ``whole`` word."""
    toxic, both = counts["toxic"].to_numpy(float), (counts["toxic"] + counts["ordinary"]).to_numpy(float)
    share = texts[1] / max(sum(texts), 1)
    # The chance that a word of either kind is so uneven is at most exp(-sure).
    part = lambda n, p: n * np.log(np.maximum(n, 1e-9) / (both * p + 1e-9))
    sure = pd.Series((part(toxic, share) + part(both - toxic, 1 - share)) * np.sign(toxic - both * share), counts.index)
    least = np.log(len(counts) + 1) + SURE
    word = counts["word"].map(bytes)
    pick = lambda by, keep, most: word[by[keep].sort_values(kind="stable").index[-most:]].tolist()
    rest = (sure.abs() <= least) & (counts["whole"] > 0)
    return pick(sure, sure > least, APART), pick(-sure, sure < -least, APART), pick(pd.Series(both, counts.index), rest, COMMON)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Dictionaries | None:
    """Make and calibrate the dictionaries from the texts of ``docs`` that have
    one of at most ``sample`` ``labels`` (``doc_id``, ``label``: 1 is toxic).
    Two thirds give the words, the rest the thresholds. Null labels teach
    nothing; None if a label is missing."""
    total = dict(usable_labels(labels).groupBy("label").count().collect())
    if len(total) < 2:
        return None
    chosen = labelled_sample(docs, labels, sample).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3))).persist()
    made_from = chosen.where("part > 0")
    sizes = dict(made_from.groupBy("label").count().collect())
    is_toxic = F.col("label") == 1
    counts = made_from.select("text", "label").mapInArrow(_words_of, "label int, word binary, whole boolean").groupBy("word")
    counts = counts.agg(F.count_if(~is_toxic).alias("ordinary"), F.count_if(is_toxic).alias("toxic"), F.count_if("whole").alias("whole")).where("ordinary + toxic > 2")
    model = Dictionaries(*choose_words(counts.toPandas().sort_values("word", ignore_index=True), (sizes.get(0, 0), sizes.get(1, 0))))
    rest = chosen.where("part = 0").select("label", "text").toArrow()
    chosen.unpersist()
    if rest.num_rows:
        label = rest.column("label").to_numpy()
        weight = np.array([total[k] / max((label == k).sum(), 1) for k in (0, 1)])
        model.calibrate(rest.column("text"), label, (weight / weight.mean())[label])
    return model


def _score(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = model.value.score(part.column("text")) if model.value else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], names=[part.schema.names[0], "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """How likely each text of ``docs`` is toxic: its id, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5).

    ``labels`` (``doc_id``, ``label``) says what the dictionaries are made from.
    There is one row for each row of ``docs``, repeated or not. Null and empty
    texts save no bytes and get the lowest score. Unless both labels occur, all
    scores are 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))
    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(id_column, "text").mapInArrow(_score(model), f"`{id_column}` {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
