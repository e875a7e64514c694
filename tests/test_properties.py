"""Rules checked against straightforward Python versions on random inputs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwright.functions.pages import page_id
from logwright.functions.tokens import space_tokens
from logwright.operators.simple_log import parse_simple_log

TEXT = st.lists(
    st.sampled_from(list("ab  \t.=Σİ0123456789") + ["topicId=", "topicid="]), max_size=25
).map("".join)


def java_split(text: str) -> list[str]:
    """``String.split(" ")``: split on every space, then drop trailing empties
    (a string with no space at all is returned whole)."""
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def simple_fields(text: str):
    """(valid, ip, method, url) of a simple-log line."""
    if text.strip(" \t\n\r\f\v") == "":
        return True, None, None, None
    toks = java_split(text)
    if len(toks) < 3 or toks[0] == "":
        return False, None, None, None
    return True, toks[0], toks[1], toks[2]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_tokens_and_simple_lines(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", space_tokens(F.col("value")).alias("t")).collect()}
    assert got == {i: java_split(t) for i, t in enumerate(texts)}
    parsed = {r.i: (r.is_valid, r.ip, r.method, r.url) for r in parse_simple_log(df).collect()}
    for i, t in enumerate(texts):
        valid, ip, method, url = simple_fields(t)
        assert parsed[i][0] == valid, t
        if valid:
            assert parsed[i][1:] == (ip, method, url), t


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_page_ids(spark, urls):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    got = {r.i: r.p for r in df.select("i", page_id(F.col("url")).alias("p")).collect()}
    for i, u in enumerate(urls):
        m = re.search(r"topicId=([0-9]+)", u)
        assert got[i] == (m.group(1) if m else ""), u
