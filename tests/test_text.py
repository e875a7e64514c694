"""Tokens, word counts and substring matches."""

from __future__ import annotations

from logwright.operators.text import count_matching_lines, filter_lines, tokenize, word_count
from tests.conftest import rows


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_tokens_follow_java_split(spark):
    # Leading and inner empty tokens stay, trailing ones go; tabs and commas stay inside.
    cases = {
        "A a": ["a", "a"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "  ": [],
        "a,b": ["a,b"],
        "x\ty": ["x\ty"],
    }
    for text, expected in cases.items():
        got = [r.word for r in tokenize(lines(spark, [text])).collect()]
        assert got == expected, text


def test_full_unicode_lower_casing(spark):
    got = {r.word for r in tokenize(lines(spark, ["İSTANBUL ΟΔΟΣ ΣΑΣ"])).collect()}
    assert got == {"i̇stanbul", "οδος", "σας"}


def test_word_count_sums_to_tokens(spark):
    df = lines(spark, ["Hello world", "hello  ", "", "   ", "a b a"])
    counts = dict(rows(word_count(df)))
    assert counts == {"hello": 2, "world": 1, "": 1, "a": 2, "b": 1}
    assert sum(counts.values()) == tokenize(df).count()


def test_count_matching_lines_counts_lines_not_occurrences(spark):
    df = lines(spark, ["aaa", "abc", "xyz", "b"])
    got = dict(rows(count_matching_lines(df, ["a", "b", "a", "q", ""])))
    assert got == {"a": 2, "b": 2, "q": 0, "": 4}


def test_filter_lines_is_literal_and_case_sensitive(spark):
    df = lines(spark, ["a.b", "axb", "A.B", "a.b"])
    assert [r.value for r in filter_lines(df, "a.b").collect()] == ["a.b", "a.b"]


def test_word_count_folder_writes_tsv(spark, folder):
    import os

    from logwright.plans.text import word_count_folder

    src = os.path.join(folder, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("Hello world\nhello\n\n  \nx\ty")
    counts = dict(rows(word_count_folder(spark, src, os.path.join(folder, "out"))))
    assert counts == {"hello": 2, "world": 1, "": 1, "x\ty": 1}
    written = sorted(r.value for r in spark.read.text(os.path.join(folder, "out")).collect())
    assert written == sorted(["hello\t2", "world\t1", "\t1", "x\ty\t1"])
