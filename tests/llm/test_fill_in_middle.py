"""Rearranged texts against regular expressions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from logwright.llm.fill_in_middle import fill_in_middle, restored_text

DOCS = "doc_id bigint, text string, n string, form string"


def plainly(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest, n = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest(), len(tokens)
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_python_and_can_be_restored(spark):
    r = random.Random(11)
    signs = ["word", "Ab", "é", "日本", "😀", " ", "\n", "<", "<P", ">", "S>", "7", "{", "@", "`", "[", "\u0000"]
    texts = [None, "", "a", "é", "<P>", "ab <M> c", "x" * 30_000, "é" * 9_000, "日b" * 9_000]
    texts += ["".join(r.choices(signs, k=r.randint(1, 60))) for _ in range(600)]
    rows = [(i, t, "n", "f") for i, t in enumerate(texts)] + [(3, "é", "n", "f")]
    made = fill_in_middle(spark.createDataFrame(rows, DOCS)).withColumn("restored", restored_text())
    found = [tuple(row) for row in made.collect()]
    assert sorted((row[:6] for row in found), key=str) == sorted((plainly(i, t) for i, t, *_ in rows), key=str)
    assert {(row[0], row[6]) for row in found} == {(i, t or "") for i, t, *_ in rows}
    assert {row[2] for row in found} == {"plain", "psm", "spm"}


def test_rows_without_an_id_and_empty_tables(spark):
    out = fill_in_middle(spark.createDataFrame([(None, "a b c", "", "")], DOCS)).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert [(row.doc_id, row.restored) for row in out] == [(None, "a b c")]
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
