"""Whole Arrow string columns cut into hashed words with numpy.

The operators that work inside Python tasks read text as Arrow columns, whose
values lie in one UTF-8 buffer. Words are found and hashed there for a whole
column at once, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at a time; a longer word makes its block longer
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FOLD_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
KEEP_CASE = np.arange(256, dtype=np.uint8)
_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2^64, as many as asked for so far."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            grown = np.full(max(n, BLOCK + 1), self.base, np.uint64)
            grown[0] = 1
            self.values = np.cumprod(grown, dtype=np.uint64)
        return self.values


_UP, _DOWN = _Powers(_ODD), _Powers(_INVERSE)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text (one more than
    there are texts). Nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if not len(column) or where is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``most`` bytes of text, one row at least."""
    sizes = np.diff(text_buffer(batch.column(column))[1])
    at, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > at and total + size > most:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield batch.slice(at)


def find_words(
    raw: np.ndarray, offsets: np.ndarray, space: np.ndarray = WHITE_SPACE, fold: np.ndarray = FOLD_ASCII
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and 64-bit hash of every word, and the number of the first
    word of each text (one more than there are texts).

    A word is a longest run of bytes outside ``space`` within one text; its
    hash covers the bytes as mapped by ``fold``.
    """
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(raw))])
    begins, ends, hashes = [], [], []
    at = 0
    while at < len(raw):
        stop = min(at + BLOCK, len(raw))
        while stop < len(raw):  # end the block behind white space or a text
            gap = np.flatnonzero(space[raw[max(at, stop - 4096) : stop]])
            if len(gap):
                stop = max(at, stop - 4096) + int(gap[-1]) + 1
                break
            stop = min(stop + 4096, len(raw))
        part = raw[at:stop]
        edge = inner[np.searchsorted(inner, at, "right") : np.searchsorted(inner, stop)] - at
        word = ~space[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[edge] = word[edge]
        last[edge - 1] = word[edge - 1]
        b, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[fold[part]] * _UP.upto(len(part))[: len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[b]) * _DOWN.upto(len(part))[b]))
        begins.append(b + at)
        ends.append(e + at)
        at = stop
    if not begins:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begin = np.concatenate(begins)
    return begin, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(begin, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the number of the
    first run of each. A text with fewer words has one run, all its words; one
    without words has none."""
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    start = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - start[:-1], runs) + np.arange(start[-1])
    end = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):  # a missing word counts as 0, which no short text shares with a long one
        out = mix(out * np.uint64(_ODD) + np.where(at + k < end, padded[at + k], np.uint64(0)))
    return out, start


def distinct_words(
    raw: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, each with a space before it, in one buffer; where
    each begins (one more than there are); and the number of each given word."""
    codes, kinds = pd.factorize(hashes)
    sample = np.zeros(len(kinds), np.int64)
    sample[codes[::-1]] = np.arange(len(codes))[::-1]
    size = end[sample] - begin[sample] + 1
    start = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(begin[sample] - 1 - start[:-1], size) + np.arange(start[-1])
    buffer = raw[np.maximum(at, 0)] if len(at) else np.zeros(0, np.uint8)
    buffer[start[:-1]] = 0x20
    return buffer, start, codes


def read_pieces(path: str) -> list[tuple[int, bytes, float, bool]]:
    """Id, bytes, score and whether it stands for one byte, of every piece of a
    SentencePiece vocabulary that can occur in text. A space is a plain space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    out = []
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            out.append((i, bytes([int(model.id_to_piece(i)[3:5], 16)]), 0.0, True))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            out.append((i, model.id_to_piece(i).replace("▁", " ").encode(), model.get_score(i), False))
    return out


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every span, in a row."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))
