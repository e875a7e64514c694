"""Repair of conversations against a search through all short edit sequences.

All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from logwright.llm.repair import cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows):
    """Counts, cost, audit and text of the best repair. Every prefix of a repair
    is tried, cheapest first and then by audit."""
    faults, seen = [], set()
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, initials, out = heapq.heappop(heap)
        key = (i, initials[-1:], initials[:2])
        if key in done:
            continue
        if i == len(rows) and SOUND.match(initials):
            return faults, cost, audit, "\n".join(out)
        done.add(key)
        nexts = [(3, "I", 0, name[0], f"{name}:") for name in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            nexts.append((4, "D", 1, "", None))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                nexts.append((extra, "K", 1, role[:1] or "?", f"{role}:{text}"))
                nexts += [(3 + extra, "R", 1, name[0], f"{name}:{text}") for name in ("user", "assistant")]
        for price, letter, step, initial, line in nexts:
            if re.match(r"s?(ua)*u?\Z", initials + initial):
                heapq.heappush(heap, (cost + price, audit + letter, i + step, initials + initial, out if line is None else (*out, line)))
    raise AssertionError


def test_repairs_equal_a_full_search(spark):
    r = random.Random(3)
    chats = {}
    for conv in range(300):
        chats[conv] = [
            (r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), r.choice(["Yes.", "No.", "Why", "\t", "", "Aha! ", f"{r.random()}."]))
            for _ in range(r.randint(1, 9))
        ]
    table = spark.createDataFrame([(c, 2 * i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)], TURNS)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"  # so small that batches cut conversations
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "7")
        found = {row.conv_id: row for row in repair_conversations(table).collect()}
    finally:
        spark.conf.set(size, before)
    assert len(found) == len(chats)
    for conv, turns in chats.items():
        faults, cost, audit, text = brute_force(turns)
        row = found[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (turns, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == len(turns) - 1
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (None, 0, "user", "Hi.")]
    expected = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (None, "x")], "conv_id bigint, edits string")
    found = repair_conversations(spark.createDataFrame(rows, TURNS), expected).orderBy("conv_id").collect()
    assert [tuple(r)[:8] for r in found] == [(1, 0, 1, 1, 0, 2, 8, "DKKD"), (2, 0, 0, 0, 0, 0, 0, "")]
    assert found[0].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert found[1].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_a_very_long_conversation_is_repaired_in_proportionate_time():
    turns = [("u+", "a+", "u-", "x+", "u!")[i % 5] for i in range(200_000)]
    cost, edits = cheapest_edits(turns)
    assert len(edits) == len(turns) and cost > 0
