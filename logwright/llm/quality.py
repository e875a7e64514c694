"""Document quality by attention over passages.

A document is a bag of passages, and only the document has a label. Each
passage is described by its pairs of neighbouring character classes and by how
far its words repeat, and encoded by a small network. Gated attention weights,
learned from the document labels, say how much each passage counts, and the
weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.samples import labelled_sample
from logwright.llm.words import find_words, slices, text_buffer

SAMPLE = 4000  # labelled documents that the network is fitted on, at most
PASSAGE = 64  # words
WIDTH = 24  # of a passage's encoding
EPOCHS = 40

# Character classes: lower case, upper case, digit, beyond ASCII, and each of
# the common marks for itself; all else is one class.
_MARKS = " \n.,!?|*#$%&-:;/\"'()<>="
_CLASS = np.full(256, len(_MARKS), np.int64)
for _i, _c in enumerate(_MARKS):
    _CLASS[ord(_c)] = _i
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = (len(_MARKS) + i for i in range(1, 5))
KINDS = len(_MARKS) + 5
FEATURES = KINDS * KINDS + 4


def passages(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and the first passage of each text
    (one more than there are texts). A text without words is one passage."""
    raw, offsets = text_buffer(part.column("text"))
    begin, end, hashes, first = find_words(raw, offsets)
    words = np.diff(first)
    count = np.maximum(1, -(-words // PASSAGE))
    start = np.concatenate([[0], np.cumsum(count)])
    step = np.arange(start[-1]) - np.repeat(start[:-1], count)
    word = np.append(np.repeat(first[:-1], count) + step * PASSAGE, len(begin))
    where = np.append(begin, len(raw))[np.minimum(word, len(begin))]
    where[start[:-1]] = offsets[:-1]
    size = np.diff(where)
    of_byte, of_word = np.repeat(np.arange(len(size)), size), np.repeat(np.arange(len(size)), np.diff(word))
    kind = _CLASS[raw]
    pairs = kind[:-1] * KINDS + kind[1:] if len(kind) else kind
    x = np.zeros((len(size), FEATURES), np.float32)
    cells = np.bincount(of_byte[: len(pairs)] * (KINDS * KINDS) + pairs, minlength=len(size) * KINDS * KINDS)
    x[:, :-4] = np.sqrt(cells.reshape(len(size), -1) / np.maximum(size, 1)[:, None])
    if len(begin):
        # Words seen before in the passage, or in the text, and words that repeat the last one.
        here = pd.DataFrame({"passage": of_word, "text": np.repeat(np.arange(len(words)), words), "word": hashes})
        length = np.maximum(np.bincount(of_word, minlength=len(size)), 1)
        again = [here.duplicated(["passage", "word"]), here.duplicated(["text", "word"]), np.append(False, hashes[1:] == hashes[:-1])]
        for k, seen in enumerate(again):
            x[:, k - 4] = np.bincount(of_word, np.asarray(seen), len(size)) / length
        x[:, -1] = np.log1p(np.bincount(of_word, end - begin, len(size)) / length) / 4
    return x, start


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Encodes passages and scores their attention-weighted sum."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        draw = lambda n, m: (r.normal(size=(n, m)) / np.sqrt(n)).astype(np.float32)
        self.w = {
            "encode": draw(FEATURES, WIDTH) * 4, "bias": np.zeros(WIDTH, np.float32), "tanh": draw(WIDTH, WIDTH),
            "gate": draw(WIDTH, WIDTH), "attend": draw(WIDTH, 1), "score": draw(WIDTH, 1), "level": np.zeros(1, np.float32),
        }

    def forward(self, x: np.ndarray, start: np.ndarray) -> dict:
        w, bag = self.w, np.repeat(np.arange(len(start) - 1), np.diff(start))
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        raised = np.exp(np.clip((t * g) @ w["attend"], -30, 30))[:, 0]
        a = raised / np.add.reduceat(raised, start[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, start[:-1], axis=0)
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["level"])[:, 0]}

    def gradients(self, x: np.ndarray, start: np.ndarray, label: np.ndarray) -> dict:
        w, f = self.w, self.forward(x, start)
        bag, h, t, g, a = (f[k] for k in ("bag", "h", "t", "g", "a"))
        d = ((f["p"] - label) / len(label))[:, None].astype(np.float32)
        dz = (d @ w["score"].T)[bag]
        da = (dz * h).sum(axis=1)
        ds = (a * (da - np.add.reduceat(a * da, start[:-1])[bag]))[:, None]
        dt, dg = ds @ w["attend"].T * g * (1 - t * t), ds @ w["attend"].T * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "bias": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ ds, "score": f["z"].T @ d, "level": d.sum(axis=0),
        }

    def fit(self, x: np.ndarray, start: np.ndarray, label: np.ndarray, rate: float = 0.01) -> AttentionNetwork:
        """Adam over shuffled groups of 64 documents."""
        r, step = np.random.default_rng(1), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for epoch in range(EPOCHS):
            order = r.permutation(len(label))
            for i in range(0, len(order), 64):
                docs = order[i : i + 64]
                size = np.diff(start)[docs]
                begin = np.concatenate([[0], np.cumsum(size)])
                rows = np.repeat(start[docs] - begin[:-1], size) + np.arange(begin[-1])
                step += 1
                for k, g in self.gradients(x[rows], begin, label[docs]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    fall = rate * (1 - epoch / EPOCHS) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)
                    self.w[k] = (self.w[k] - fall).astype(np.float32)
        return self


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            x, start = passages(part)
            blobs = [x[s:e].astype(np.float16).tobytes() for s, e in zip(start[:-1].tolist(), start[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(blobs, pa.binary())], names=["label", "passages"])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionNetwork | None:
    """Fit the network to the texts of ``docs`` that have one of at most
    ``sample`` ``labels`` (``doc_id``, ``label``: 1 is good). Null labels teach
    nothing; None if there is no text to learn from."""
    chosen = labelled_sample(docs, labels, sample).select("label", "text")
    data = chosen.mapInArrow(_describe, "label int, passages binary").toPandas()
    if data.empty:
        return None
    each = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in data["passages"]]
    start = np.concatenate([[0], np.cumsum([len(e) for e in each])])
    return AttentionNetwork().fit(np.concatenate(each).astype(np.float32), start, data["label"].to_numpy(np.float32))


def _likely(network: AttentionNetwork | None, part: pa.RecordBatch) -> np.ndarray:
    return network.forward(*passages(part))["p"].astype(float) if network else np.full(part.num_rows, 0.5)


def _score(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_likely(model.value, part))], names=[part.schema.names[0], "score"])

    return score


def _keep(model) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                yield part.filter(pa.array(_likely(model.value, part) >= 0.5))

    return keep


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """How likely each text of ``docs`` is of good quality: its id, ``score``
    (0 to 1) and ``predicted`` (1 from 0.5).

    ``labels`` (``doc_id``, ``label``) says what the network learns from. There
    is one row for each row of ``docs``, repeated or not. Null and empty texts
    are scored as an empty passage. Without a labelled row all scores are 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(id_column, "text").mapInArrow(_score(model), f"`{id_column}` {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` predicts to be good."""
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    return docs.mapInArrow(_keep(model), docs.schema)
