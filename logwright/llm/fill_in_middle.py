"""Fill-in-the-middle training texts.

A document is cut in two places into prefix, middle and suffix, and put together
in another order with marks between the parts. Cuts fall between tokens: words
of ASCII letters, and single other characters.

Texts are handled as the UTF-8 bytes of whole Arrow columns. Lengths are wanted
in characters, so an index lists the characters of several bytes alone, with the
bytes that they have in excess up to there. Between two of them bytes and
characters run in parallel, so any cut is converted by one binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.words import slices, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10  # documents that stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes first
_BLOCK = 4096  # bytes whose token starts are counted together
_OUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class WideCharacters:
    """The characters of more than one byte in a buffer of UTF-8 texts."""

    def __init__(self, raw: np.ndarray):
        self.at = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])

    def characters_before(self, byte: int) -> int:
        """Characters that begin before ``byte``, at which one begins too."""
        return byte - int(self.excess[np.searchsorted(self.at, byte)])


class Tokens:
    """Where the tokens of a buffer of texts begin."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        letter = (raw | 0x20) - np.uint8(97) < 26
        self.begins = (raw & 0xC0) != 0x80
        self.begins[1:] &= ~(letter[1:] & letter[:-1])
        inner = offsets[:-1][np.diff(offsets) > 0]
        self.begins[inner] = True
        padded = np.zeros((len(raw) // _BLOCK + 1) * _BLOCK, bool)
        padded[: len(raw)] = self.begins
        self.counts = np.concatenate([[0], np.cumsum(padded.reshape(-1, _BLOCK).sum(axis=1))])

    def before(self, byte: int) -> int:
        """Tokens that begin before ``byte``."""
        block = byte // _BLOCK
        return int(self.counts[block]) + int(np.count_nonzero(self.begins[block * _BLOCK : byte]))

    def begin(self, k: int) -> int:
        """The byte at which token ``k``, counted from 0, begins."""
        block = int(np.searchsorted(self.counts, k, "right")) - 1
        return block * _BLOCK + int(np.flatnonzero(self.begins[block * _BLOCK : (block + 1) * _BLOCK])[k - self.counts[block]])


def _draws(seed: int, doc_id: int) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[4 * k : 4 * k + 4], "big") for k in range(4))


def _rearranged(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_buffer(part.column("text"))
            tokens, wide = Tokens(raw, offsets), WideCharacters(raw)
            rows = []
            for doc_id, s, e in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                text, first = raw[s:e].tobytes(), tokens.before(s)
                n = tokens.before(e) - first
                h1, h2, h3, h4 = _draws(seed, doc_id)
                if not text or h3 % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                low, high = (tokens.begin(first + k) if k < n else e for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                chars = [wide.characters_before(at) for at in (s, low, high)]
                prefix, middle, suffix = text[: low - s], text[low - s : high - s], text[high - s :]
                if h4 % 100 < SUFFIX_FIRST_PERCENT:
                    form, out = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
                else:
                    form, out = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
                rows.append((doc_id, n, form, chars[1] - chars[0], chars[2] - chars[1], b"".join(out)))
            columns = list(zip(*rows)) if rows else [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            arrays[5] = arrays[5].cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Documents rearranged for training a model to fill in their middle.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row
    for each row of ``docs``: the number of tokens, how the output is arranged,
    the lengths of prefix and middle in characters, and the output. ``psm`` is
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, and ``spm`` is ``<S>`` suffix
    ``<P>`` prefix ``<M>`` middle. A text that is empty, contains one of the
    marks or is drawn to stay is ``plain`` and has no lengths. Draws depend on
    ``seed`` and the id alone. Null texts count as empty, and rows without an id
    are drawn alike. Repeated rows give repeated results. Other columns are not
    read, so their names do not matter. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(partial(_rearranged, seed), _OUT)


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The document that an output was made from. Parts hold no marks, so each
    mark is found where it was put."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    marks = {k: m.decode() for k, m in (("p", PREFIX), ("s", SUFFIX), ("m", MIDDLE))}
    head = F.substring_index(output, marks["m"], 1)
    middle = F.substring_index(output, marks["m"], -1)
    before = lambda mark: F.substring_index(head, mark, 1).substr(F.lit(4), F.char_length(head))
    after = lambda mark: F.substring_index(head, mark, -1)
    return (
        F.when(form == "psm", F.concat(before(marks["s"]), middle, after(marks["s"])))
        .when(form == "spm", F.concat(after(marks["p"]), middle, before(marks["p"])))
        .otherwise(output)
    )
