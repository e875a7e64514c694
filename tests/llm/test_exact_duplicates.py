"""Groups of equal texts against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from logwright.llm.exact_duplicates import MOST_PARTNERS, exact_duplicates, rounds_and_partners

DOCS = "doc_id bigint, text string, digest string, run string"


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("partitions", ["3", "40"])
def test_groups_equal_plain_python(spark, largest, partitions):
    r = random.Random(7)
    texts = ["the same again"] * 400 + [f"text {r.randrange(300)}" for _ in range(600)] + [None, "", " ", "a", "A", "x" * 100_000] * 2
    r.shuffle(texts)
    rows = [(i * 7 - 500, t, "x", None) for i, t in enumerate(texts)] + [(None, "a", "x", None), (None, "alone", "x", None), (-500, texts[0], "x", None)]
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text, *_ in rows:
        ids = [x for x in groups[text or ""] if x is not None]
        keep = (max if largest else min)(ids) if ids else None
        want.append((i, keep, len(groups[text or ""]), i is not None and i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(9), keep_largest=largest).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_rounds_reach_the_wanted_number_of_runs():
    for n in (1, 2, 16, 17, 200, 5000):
        rounds, partners = rounds_and_partners(n)
        assert partners**rounds >= n and partners <= MOST_PARTNERS
    assert rounds_and_partners(200) == (2, 15)


def test_an_empty_table_has_no_groups(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
