"""Repair of conversations whose turns are out of order, repeated or cut off.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. A damaged one is repaired by the cheapest edits: turns are
kept, given another role, deleted, or put in. These edits are the arcs of a
lattice. Its nodes say how many turns are done and which role came last; its
costs are whole numbers.

Shortest paths are found by auction. Every node has a price, at most its
distance from the end. A path grows from a node along its cheapest arc as long
as the price of its last node equals the cost of that arc and the price behind
it. Otherwise that price is raised to this sum and the path shrinks by a node.
Nodes nearer to the end have their turn first, so a path may stop at a price
that is already final. All prices are then distances, the arcs on shortest paths
are those whose cost equals the difference of prices, and among them the repair
with the least letters is read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; the last for a turn that stays although it is cut off
START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SOUND_PAIRS = {"su", "ua", "au"}
# Edits by letter: K keep, U and A give the role user or assistant, D delete, u and a put in such a turn.
AUDIT = str.maketrans("UAua", "RRII")
ROLES = {"U": b"user", "A": b"assistant", "u": b"user", "a": b"assistant"}
END = "."  # stands for the place behind the last turn
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@lru_cache(maxsize=None)
def _arcs(turn: str, state: int) -> list[tuple[int, str, int, bool]]:
    """Cost, letter, next role and whether the turn is done, of every edit.

    A turn is its role's initial and ``!`` if it must go, ``-`` if it is cut
    off, or ``+``."""
    arcs = [(INSERT, put, FOLLOWS[put][state], False) for put in "ua" if state in FOLLOWS[put]]
    if turn == END:
        return arcs + [(0, "", START, True)] * (state in (START, ASSISTANT))
    arcs.append((DELETE, "D", state, True))
    if turn[1] == "!":
        return arcs
    extra = CUT_OFF * (turn[1] == "-")
    if state in FOLLOWS.get(turn[0], ()):
        arcs.append((extra, "K", FOLLOWS[turn[0]][state], True))
    return arcs + [(REROLE + extra, r.upper(), FOLLOWS[r][state], True) for r in "ua" if state in FOLLOWS[r]]


@lru_cache(maxsize=1 << 16)
def _prices(turn: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The distances of the four nodes before ``turn``, given those behind it."""
    prices = [0] * 4
    reach = lambda arc: arc[0] + (behind if arc[3] else prices)[arc[2]]
    for origin in range(4):
        path = [origin]
        while True:
            best = min(_arcs(turn, path[-1]), key=reach)
            if prices[path[-1]] < reach(best):
                prices[path[-1]] = reach(best)
                if len(path) > 1:
                    path.pop()
            elif best[3]:
                break
            else:
                path.append(best[2])
    return tuple(prices)


@lru_cache(maxsize=1 << 16)
def _edits(turn: str, behind: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits up to and including this turn on the least shortest path, and
    the role that then came last."""
    prices, letters = _prices(turn, behind), ""
    while True:
        tight = [a for a in _arcs(turn, state) if a[0] + (behind if a[3] else prices)[a[2]] == prices[state]]
        _, letter, state, done = min(tight, key=lambda a: a[1].translate(AUDIT))
        letters += letter
        if done:
            return letters, state


def cheapest_edits(turns: list[str]) -> tuple[int, list[str]]:
    """The cost of the cheapest repair, and the edits at each turn; those behind
    the last turn belong to it. Of equally cheap repairs the one whose audit
    comes first is chosen."""
    behind, base, prices = [], 0, (0, 0, 0, 0)
    for turn in [END, *reversed(turns)]:
        behind.append(prices)
        found = _prices(turn, prices)
        base += min(found)  # only differences matter to the turns before, and they are few
        prices = tuple(p - min(found) for p in found)
    state, edits = START, []
    for turn, later in zip([*turns, END], reversed(behind)):
        letters, state = _edits(turn, later, state)
        edits.append(letters)
    last = edits.pop()
    if edits:
        edits[-1] += last
    return base + prices[START], edits


def _report(numbers: list, initials: list[str], faults: list[str], marks: list) -> tuple:
    """Counts, cost, edits and audit of one conversation."""
    seen, turns, count = set(), [], dict.fromkeys("b2t", 0)
    for initial, fault, mark in zip(initials, faults, marks):
        if fault != "b" and mark in seen:
            fault = "2"
        seen.add(mark)
        if fault:
            count[fault] += 1
        turns.append(initial + ("!" if fault in ("b", "2") else "-" if fault else "+"))
    known = [n for n in numbers if n is not None]  # in order
    gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(turns)
    return gaps, count["b"], count["2"], count["t"], illegal, cost, "".join(edits).translate(AUDIT), edits


def _in_order(places: list[int], before: int) -> None:
    """Turns of a conversation must arrive one after the other in one task."""
    for place in places:
        if place not in (1, before + 1):
            raise ValueError(f"turn {place} of a conversation came after turn {before}")
        before = place


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, held, place, done = None, ([], [], [], []), 0, []

    def written() -> pa.RecordBatch:
        columns = list(zip(*done))
        arrays = [pa.array(columns[0], kind)] + [pa.array(c, pa.int64()) for c in columns[1:7]]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(columns[7], pa.string()), pa.array(columns[8], pa.list_(pa.string()))],
            names=["conv_id", *COUNTS, "audit", "edits"],
        )

    for batch in batches:
        kind = batch.column("conv_id").type
        places = batch.column("place").to_pylist()
        _in_order(places, place)
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "mark")]
        for place, row in zip(places, zip(*columns)):
            if place == 1 and held[0]:
                done.append((conv, *_report(*held)))
                held = ([], [], [], [])
            conv = row[0]
            for values, value in zip(held, row[1:]):
                values.append(value)
        if done:
            yield written()
            done = []
    if held[0]:
        done.append((conv, *_report(*held)))
        yield written()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every repaired conversation, taken turn by turn."""
    conv, digest, empty, place = None, None, True, 0
    for batch in batches:
        done, places = [], batch.column("place").to_pylist()
        _in_order(places, place)
        for place, row_conv, edit, role, text in zip(
            places, batch.column("conv_id").to_pylist(), batch.column("edit").to_pylist(), batch.column("role"), batch.column("text")
        ):
            if place == 1:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest, empty = row_conv, hashlib.sha256(), True
            for letter in edit:
                if letter != "D":
                    digest.update(b"" if empty else b"\n")
                    digest.update(role.as_py() if letter == "K" else ROLES[letter])
                    digest.update(b":")
                    if letter in "KUA":
                        digest.update(text.as_buffer())
                    empty = False
        yield _digests(done, batch.column("conv_id").type)
        kind = batch.column("conv_id").type
    if digest is not None:
        yield _digests([(conv, digest.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read, so their names do not matter. Returns one row for each conversation:

    * ``gaps``: turn numbers missing between the lowest and the highest;
    * ``blank``, ``duplicate``, ``truncated``: turns without text, with role and
      text of an earlier one, and not ending in ``.``, ``!`` or ``?``. A turn
      counts once, for the first of these;
    * ``illegal``: neighbouring turns whose roles may not follow each other;
    * ``cost`` of the cheapest repair and its ``audit``, a letter for each edit:
      K keep, R another role, D delete, I insert. Blank and repeated turns must
      go. Of equally cheap repairs the least audit wins;
    * ``repaired_sha256``: the repaired turns as lines of ``role:text``.

    Turns are ordered by number, those without one first; turns that share a
    number are ordered by role and text. Null roles and texts count as one space.
    Roles are told apart by their first letter; a turn whose role is neither
    system, user nor assistant gets another role or goes. Rows without a
    conversation are left out. Conversations of ``expected`` without turns have
    zeros and the hash of an empty text. An empty table gives an empty result.

    The texts are shuffled once. A task holds a few letters for each turn of a
    conversation, as its audit does; texts only pass through.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    filled = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("bigint").alias("turn"), filled("role"), filled("text"))
    rows = rows.withColumn("place", F.row_number().over(order))

    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(shown == "", "b").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    mark = F.concat(*(F.hex(F.xxhash64(F.lit(seed), "role", "text")) for seed in (0, 1)))
    short = rows.select("conv_id", "place", "turn", initial.alias("initial"), fault.alias("fault"), mark.alias("mark"))
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    plans = short.sortWithinPartitions("conv_id", "place").mapInArrow(_plan, f"conv_id {kind}, {counts}, audit string, edits array<string>")

    edited = rows.join(plans.select("conv_id", "edits"), "conv_id").select(
        "conv_id", "place", F.get("edits", F.col("place") - 1).alias("edit"), F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text")
    )
    hashes = edited.sortWithinPartitions("conv_id", "place").mapInArrow(_hashes, f"conv_id {kind}, repaired_sha256 string")
    found = plans.drop("edits").join(hashes, "conv_id")
    if expected is None:
        return found
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return expected.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left").fillna(nothing)
