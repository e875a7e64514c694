"""SentencePiece encoding and decoding of whole columns by suffix arrays.

Words repeat, so a batch is encoded by its distinct words. Their text is joined
and indexed by a suffix array; two binary searches for each vocabulary piece
give the range of all its occurrences. The occurrences are edges between text
positions. Sorted by where they end, they are relaxed once: every position
keeps the one piece that can end there.

Which piece that is follows from the merge order of the vocabulary. A cut into
pieces is what repeated merging gives if, and only if, merging would leave each
two neighbouring pieces apart. So a piece fits behind the piece kept at its
begin if that holds for the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.words import KEEP_CASE, distinct_words, find_words, mix, read_pieces, slices, spans, text_buffer

UNKNOWN = -1  # stands for a character that no piece has; it is written byte by byte
_ONLY_SPACE = np.arange(256) == 0x20
_TABLE = 1 << 21
SLICE = 512 << 10  # bytes of text encoded at once


class Vocabulary:
    """The pieces of a merge-based SentencePiece model, ready for matching."""

    def __init__(self, path: str):
        pieces = read_pieces(path)
        self.byte_ids = np.zeros(256, np.int32)
        for i, b, _, byte in pieces:
            if byte:
                self.byte_ids[b[0]] = i
        plain = sorted(((-score, i, b) for i, b, score, byte in pieces if not byte))
        self.spaces = {len(b): i for _, i, b in plain if not b.strip(b" ")}
        texts = [(i, b.decode()) for _, i, b in plain if b == b" " or b.strip(b" ")]
        rank = {t: k + 1 for k, (_, t) in enumerate(texts)} | {t: 0 for _, t in texts if len(t) == 1}
        size = max(i for i, *_ in pieces) + 1
        self.rank, self.left, self.right = (np.full(size, v, np.int64) for v in (0, UNKNOWN, UNKNOWN))
        ids, joins, usable = {t: i for i, t in texts}, {}, []
        for i, t in texts:
            self.rank[i] = rank[t]
            if len(t) > 1:
                halves = self._last_merge(t, rank)
                if halves is None:
                    continue
                self.left[i], self.right[i] = ids[halves[0]], ids[halves[1]]
                for k in range(1, len(t)):
                    if t[:k] in ids and t[k:] in ids:
                        joins[ids[t[:k]] * size + ids[t[k:]]] = rank[t]
            usable.append((t.encode(), i))
        self.joins = np.array(sorted(joins), np.int64)
        self.join_ranks = np.array([joins[k] for k in self.joins.tolist()], np.int64)
        usable.sort()
        self.ids = np.array([i for _, i in usable], np.int32)
        self.sizes = np.array([len(b) for b, _ in usable])
        self.columns = -(-int(self.sizes.max()) // 8)
        padded = np.frombuffer(b"".join(b.ljust(self.columns * 8, b"\0") for b, _ in usable), ">u8").reshape(-1, self.columns)
        self.keys = padded.astype(np.uint64)
        self.size = size
        texts_of = {i: b for i, b, *_ in pieces}
        blobs = [texts_of.get(i, b"") for i in range(size)]
        self.bytes, self.byte_sizes = np.frombuffer(b"".join(blobs), np.uint8), np.array([len(b) for b in blobs])
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self.known_pairs, self.known_apart = np.full(_TABLE, -1, np.int64), np.zeros(_TABLE, bool)

    @staticmethod
    def _last_merge(text: str, rank: dict[str, int]) -> tuple[str, str] | None:
        """The two parts that merging joins last to make ``text``, if it does."""
        parts = list(text)
        while len(parts) > 2:
            order, k = min((rank.get(a + b, 1 << 40), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if order == 1 << 40:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return (parts[0], parts[1]) if all(p in rank for p in parts) else None

    def stay_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece of ``one`` apart from the next."""
        pair = one.astype(np.int64) * self.size + other
        slot = (mix(pair.astype(np.uint64)) & np.uint64(_TABLE - 1)).astype(np.int64)
        new = np.flatnonzero(self.known_pairs[slot] != pair)
        out = self.known_apart[slot]
        if len(new):
            fresh, where = np.unique(pair[new], return_inverse=True)
            found = self._undo(fresh // self.size, fresh % self.size)
            out[new] = found[where]
            self.known_pairs[slot[new]], self.known_apart[slot[new]] = pair[new], out[new]
        return out

    def _undo(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Undo merges from the last, looking for an earlier one across the cut.

        ``limit`` is twice the order of the merge that uses up ``x`` or ``y``,
        and one more if that is right of the cut: of equal merges the left one
        comes first.
        """
        apart, limit, live = np.ones(len(x), bool), np.full(len(x), 1 << 60), np.arange(len(x))
        x, y = x.copy(), y.copy()
        while len(live):
            a, b = x[live], y[live]
            at = np.minimum(np.searchsorted(self.joins, a * self.size + b), len(self.joins) - 1)
            crossed = (self.joins[at] == a * self.size + b) & (2 * self.join_ranks[at] < limit[live])
            apart[live[crossed]] = False
            left = self.rank[a] > self.rank[b]
            whole = np.where(left, self.left[a], self.left[b]) == UNKNOWN
            limit[live] = np.where(left, 2 * self.rank[a], 2 * self.rank[b] + 1)
            x[live], y[live] = np.where(left, self.right[a], a), np.where(left, b, self.left[b])
            live = live[~crossed & ~whole]
        return apart

    def occurrences(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and number of every piece that occurs in ``text``, where
        ``room`` bytes are left to the end of the word."""
        n = len(text)
        padded = np.concatenate([text, np.zeros(8 * self.columns + 8, np.uint8)]).astype(np.uint64)
        key = np.zeros(n, np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | np.where(room > k, padded[k : n + k], np.uint64(0))
        key = np.concatenate([key, np.zeros(8 * self.columns, np.uint64)])
        room = np.concatenate([room, np.zeros(8 * self.columns, room.dtype)])
        column = lambda at, c: np.where(room[at] > 8 * c, key[at + 8 * c], np.uint64(0))
        suffixes = np.argsort(key[:n])
        first = key[suffixes]
        same = np.concatenate([[False], first[1:] == first[:-1]])
        tied = np.flatnonzero((same | np.append(same[1:], False)) & (room[suffixes] > 8))
        if len(tied):  # suffixes that end within the first column sort before these
            group = np.cumsum(~same)
            runs = np.flatnonzero(same | np.append(same[1:], False))
            runs = runs[np.isin(group[runs], group[tied])]
            at = suffixes[runs]
            suffixes[runs] = at[np.lexsort([*(column(at, c) for c in range(self.columns - 1, 0, -1)), group[runs]])]
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), n)
        for c in range(self.columns):
            deep = np.flatnonzero(self.sizes > 8 * c)
            missing = np.clip(8 * (c + 1) - self.sizes[deep], 0, 7).astype(np.uint64) * np.uint64(8)
            least = self.keys[deep, c]
            most = least | ((np.uint64(1) << missing) - np.uint64(1))
            if c == 0:
                low[deep], high[deep] = np.searchsorted(first, least), np.searchsorted(first, most, "right")
                continue
            deep, least, most = (v[low[deep] < high[deep]] for v in (deep, least, most))
            bounds = []
            for goal, over in ((least, False), (most, True)):
                a, b = low[deep].copy(), high[deep].copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    value = column(suffixes[np.minimum(middle, n - 1)], c)
                    right = (a < b) & ((value <= goal) if over else (value < goal))
                    a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
                bounds.append(a)
            low[deep], high[deep] = bounds
        size = np.maximum(high - low, 0)
        return suffixes[spans(low, size)], np.repeat(np.arange(len(self.ids)), size)

    def encode_words(self, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words in a row, and how many each has."""
        count = len(start) - 1
        word = np.repeat(np.arange(count), np.diff(start))
        begin, piece = self.occurrences(text, start[1:][word] - np.arange(len(text)))
        size, token = self.sizes[piece], self.ids[piece]
        # Characters that no piece of one character covers.
        lead = (text & 0xC0) != 0x80
        width = np.diff(np.append(np.flatnonzero(lead), len(text)))
        covered = np.zeros(len(text), np.int64)
        np.maximum.at(covered, begin[self.left[token] == UNKNOWN], 1)
        chars = np.flatnonzero(lead)
        odd = covered[chars] == 0
        begin = np.concatenate([begin, chars[odd]])
        size = np.concatenate([size, width[odd]])
        token = np.concatenate([token, np.full(int(odd.sum()), UNKNOWN, np.int32)])

        source = begin + word[begin]  # a word has a node before each byte and one at its end
        target = source + size
        entry, end = start[:-1] + np.arange(count), start[1:] + np.arange(count)
        depth = begin + size - start[:-1][word[begin]]
        order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 65536 else depth, kind="stable")
        source, target, token, depth = source[order], target[order], token[order], depth[order]
        kept, back = np.full(len(text) + count, -2, np.int64), np.zeros(len(text) + count, np.int64)
        is_entry = np.zeros(len(kept), bool)
        is_entry[entry] = True
        cuts = np.flatnonzero(np.diff(depth, prepend=-1)) if len(depth) else []
        for s, e in zip(cuts, [*cuts[1:], len(depth)]):
            before, t = kept[source[s:e]], token[s:e]
            fits = is_entry[source[s:e]] | ((before != -2) & ((before == UNKNOWN) | (t == UNKNOWN)))
            ask = np.flatnonzero(~fits & (before >= 0))
            fits[ask] = self.stay_apart(before[ask], t[ask])
            kept[target[s:e][fits]], back[target[s:e][fits]] = t[fits], source[s:e][fits]

        steps, at, owner = [], end, np.arange(count)
        while len(at):
            steps.append((owner, kept[at], back[at]))
            more = ~is_entry[back[at]]
            at, owner = back[at][more], owner[more]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(count, np.int64)
        owner, found, place = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(place, kind="stable")
        owner, found, place = owner[order], found[order], place[order]
        unknown = found == UNKNOWN
        wide = np.ones(len(found), np.int64)
        at = place - owner  # byte at which a piece begins
        wide[unknown] = width[np.searchsorted(chars, at[unknown])]
        out = np.repeat(found, wide)
        out[np.repeat(unknown, wide)] = self.byte_ids[text[spans(at[unknown], wide[unknown])]]
        return out.astype(np.int32), np.bincount(owner, wide, count).astype(np.int64)

    def _space_runs(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of runs of spaces, the longest first."""
        rows = []
        for n in lengths.tolist():
            row = []
            for size in sorted(self.spaces, reverse=True):
                row += [self.spaces[size]] * (n // size)
                n %= size
            rows.append(row)
        return np.array([i for row in rows for i in row], np.int32), np.array([len(row) for row in rows], np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of every text. Null and empty texts have none."""
        raw, offsets = text_buffer(texts)
        begin, end, hashes, first = find_words(raw, offsets, _ONLY_SPACE, KEEP_CASE)
        text, start, codes = distinct_words(raw, begin, end, hashes)
        store, count = self.encode_words(text, start)
        where = np.cumsum(count) - count
        lone = np.zeros(len(count) + 1, bool)  # words whose space is a piece of its own
        lone[:-1] = store[where] == self.spaces[1] if len(count) else []

        # Each text gets a last, empty word, for the spaces at its end. A space
        # is put before each text that isn't empty; the one before a word is its own.
        texts_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        after = np.concatenate([[0], end])[:-1] if len(end) else end
        opening = np.zeros(len(begin), bool)
        opening[first[:-1][np.diff(first) > 0]] = True
        gap = begin - np.where(opening, offsets[:-1][texts_of] - 1, after) - 1
        has = np.diff(first) > 0
        last = np.where(has, np.append(end, 0)[np.maximum(first[1:] - 1, 0)] if len(end) else 0, offsets[:-1] - (np.diff(offsets) > 0))
        gap, codes = np.insert(gap, first[1:], offsets[1:] - last), np.insert(codes, first[1:], len(count))
        first = first + np.arange(len(first))
        joined = (gap > 0) & lone[codes]
        gap = gap + joined
        lengths, run = np.unique(gap, return_inverse=True)
        run_store, run_count = self._space_runs(lengths)
        starts, sizes = np.append(where, 0), np.append(count, 0)
        seg_start = np.stack([len(store) + (np.cumsum(run_count) - run_count)[run], starts[codes] + joined], axis=1).reshape(-1)
        seg_size = np.stack([run_count[run], sizes[codes] - joined], axis=1).reshape(-1)
        values = np.concatenate([store, run_store])[spans(seg_start, seg_size)]
        ends = np.concatenate([[0], np.cumsum(seg_size)])[2 * first]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that piece ids spell, without the space put before each.
        Bytes that are no UTF-8 become replacement characters."""
        values = ids.values.to_numpy(zero_copy_only=False).astype(np.int64)
        size = self.byte_sizes[values]
        raw = self.bytes[spans(self.byte_starts[values], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[ids.offsets.to_numpy()]
        begin = ends[:-1] + ((np.diff(ends) > 0) & (np.append(raw, 0)[ends[:-1]] == 0x20))
        data = raw.tobytes()
        return pa.array([data[b:e].decode("utf-8", "replace") for b, e in zip(begin.tolist(), ends[1:].tolist())], pa.string())


def _encode(model, decode: bool) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                ids = model.value.encode(part.column("text"))
                kept = [c for c in part.schema.names if c != "text"]
                made = {"pieces": ids, **({"decoded": model.value.decode(ids)} if decode else {})}
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made.values()], names=[*kept, *made])

    return encode


def encode_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", carry: Sequence[str] = (), decode: bool = True
) -> DataFrame:
    """The piece ids of every whole text of ``docs``: its id, the columns to
    ``carry`` along, ``n_pieces``, ``pieces``, and, unless ``decode`` is false,
    ``decoded``, the text that the ids give back.

    ``vocabulary`` is the path of a merge-based SentencePiece model. There is
    one row for each row of ``docs``, repeated or not. Null and empty texts have
    no pieces and decode to an empty text. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))
    kept = [id_column, *carry]
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    made = ["pieces array<int>", *(["decoded string"] if decode else [])]
    rows = docs.select(*kept, "text").mapInArrow(_encode(model, decode), ", ".join(kinds + made))
    return rows.select(*kept, F.size("pieces").alias("n_pieces"), *rows.columns[len(kept) :])
