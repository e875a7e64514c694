"""Simple-log parsing, page ids, cleaning and rejects."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwright.functions.pages import page_id
from logwright.operators.simple_log import (
    clean_simple_log,
    page_views,
    parse_simple_log,
    simple_log_rejects,
    valid_simple_log,
)
from tests.conftest import rows

# Made-up log lines and address ranges for the tests.
LINES = [
    "1.2.3.4 GET /a?topicId=7",
    "1.2.3.4 GET /a?topicId=7 extra tokens",
    "",
    " \t ",
    "5.6.7.8 GET",
    " 1.2.3.4 GET /x",
    "1.2.3.4  GET /y?topicId=9",
    "1.2.3.4\tGET\t/z",
    "9.9.9.9 POST /b?topicid=3 ",
]


def test_page_id_rules(spark):
    df = spark.createDataFrame(
        [("/x?c=d/topicId=007",), ("/x?topicId=&topicId=5",), ("/x?topicid=5",), (None,), ("xtopicId=0042",)],
        "url string",
    )
    got = [r.p for r in df.select(page_id(F.col("url")).alias("p")).collect()]
    assert got == ["007", "5", "", "", "0042"]


def test_parse_validity(spark):
    parsed = parse_simple_log(spark.createDataFrame([(v,) for v in LINES], "value string"))
    by_value = {r.value: (r.is_valid, r.ip, r.method, r.url) for r in parsed.collect()}
    assert by_value["1.2.3.4 GET /a?topicId=7 extra tokens"] == (True, "1.2.3.4", "GET", "/a?topicId=7")
    assert by_value[""] == (True, None, None, None)
    assert by_value[" \t "] == (True, None, None, None)
    assert by_value["5.6.7.8 GET"][0] is False
    assert by_value[" 1.2.3.4 GET /x"][0] is False
    assert by_value["1.2.3.4  GET /y?topicId=9"] == (True, "1.2.3.4", "", "GET")
    assert by_value["1.2.3.4\tGET\t/z"][0] is False
    assert by_value["9.9.9.9 POST /b?topicid=3 "] == (True, "9.9.9.9", "POST", "/b?topicid=3")


def test_rejects_plus_valid_is_everything(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    assert simple_log_rejects(df).count() + valid_simple_log(df).count() == len(LINES)
    assert sorted(r.value for r in simple_log_rejects(df).collect()) == sorted(
        [" 1.2.3.4 GET /x", "1.2.3.4\tGET\t/z", "5.6.7.8 GET"]
    )


def test_page_views_count_blank_lines_under_empty_id(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    got = dict(rows(page_views(valid_simple_log(df))))
    assert got == {"7": 2, "": 4}
    assert sum(got.values()) == valid_simple_log(df).count()


def test_clean_fills_missing_with_dash(spark):
    ranges = spark.createDataFrame(
        [(16909056, 16909311, "福建省福州市", "电信")], "begin_ip bigint, end_ip bigint, location string, area string"
    )
    df = spark.createDataFrame([("1.2.3.4 GET /a?topicId=7",), ("",), ("8.8.8.8 GET /b",)], "value string")
    got = rows(clean_simple_log(df, ranges))
    assert got == sorted(
        [
            ("1.2.3.4", "/a?topicId=7", "中国", "福建省", "福州市", "7"),
            (None, None, "-", "-", "-", "-"),
            ("8.8.8.8", "/b", "未知国家", "-", "-", "-"),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def test_clean_log_folder_writes_text_and_rejects(spark, folder):
    import os

    from logwright.plans.simple_log import clean_log_folder

    src = os.path.join(folder, "logs")
    os.makedirs(src)
    # Made-up log lines.
    with open(os.path.join(src, "day1.log"), "w") as fh:
        fh.write("1.2.3.4 GET /a?topicId=7\n\n5.6.7.8 GET\n")
    ranges = spark.createDataFrame(
        [(16909056, 16909311, "福建省福州市", "电信")], "begin_ip bigint, end_ip bigint, location string, area string"
    )
    out, rej = os.path.join(folder, "out"), os.path.join(folder, "rej")
    clean_log_folder(spark, src, ranges, out, rej)
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(["1.2.3.4\t/a?topicId=7\t中国\t福建省\t福州市\t7", "null\tnull\t-\t-\t-\t-"])
    assert [r.value for r in spark.read.text(rej).collect()] == ["5.6.7.8 GET"]
