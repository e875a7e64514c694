"""Access-log parsing, local minute, user agents and rejects."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwright.functions.referer import referer_host
from logwright.functions.useragent import browser_name, os_name
from logwright.operators.access_log import access_log_rejects, enrich_access_log, parse_access_log

# Made-up access-log lines in the server's layout (host before referer).
GOOD = (
    '192.0.2.7 - - [05/Mar/2024:00:10:59 +0800] "GET /item?topicId=42 HTTP/1.1" 200 512 '
    '"example.com" "-" - "curl/8.5.0" "-" - - - 0.004'
)
UTC_PRINTED = (
    '192.0.2.8 - - [04/Mar/2024:16:10:59 +0000] "POST /a b HTTP/2.0" 304 - '
    '"example.com" "https://Ref.Example.COM:8080/x" - "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X)" '
    '"-" 10.0.0.1:80 304 0.1 0.1'
)
BAD_DATE = (
    '192.0.2.9 - - [30/Foo/2024:25:61:00 +0800] "-" 400 0 "h" "-" - "-" "-" - - - 0.0'
)
LINES = [
    (GOOD, "20240305"),
    (UTC_PRINTED, "20240305"),
    (BAD_DATE, "20240305"),
    ("", "20240305"),
    ("\\x16\\x03\\x01", "20240305"),
    (GOOD[:60], "20240305"),
]


def frame(spark):
    return spark.createDataFrame(LINES, "value string, file_day string")


def test_parse_fields(spark):
    got = {r.ip: r for r in parse_access_log(frame(spark)).collect()}
    g = got["192.0.2.7"]
    assert (g.method, g.url, g.protocol, g.status, g.bytes_sent, g.referer, g.ua) == (
        "GET", "/item?topicId=42", "HTTP/1.1", 200, 512, "-", "curl/8.5.0",
    )
    u = got["192.0.2.8"]
    assert (u.method, u.url, u.protocol, u.status, u.bytes_sent) == ("POST", "/a", "b", 304, None)
    b = got["192.0.2.9"]
    assert (b.method, b.url, b.protocol) == ("-", None, None)


def test_rejects_plus_parsed_equal_input(spark):
    df = frame(spark)
    assert access_log_rejects(df).count() == 3
    assert access_log_rejects(df).count() + parse_access_log(df).count() == len(LINES)


def test_local_minute_ignores_session_zone(spark):
    ranges = spark.createDataFrame([], "begin_ip bigint, end_ip bigint, location string, area string")
    got = {r.ip: r.format_time for r in enrich_access_log(frame(spark), ranges).collect()}
    assert got == {"192.0.2.7": "202403050010", "192.0.2.8": "202403050010", "192.0.2.9": None}
    # The same instant inside the session zone's daylight-saving gap.
    gap = GOOD.replace("05/Mar/2024:00:10:59 +0800", "10/Mar/2024:02:45:00 +0800")
    df = spark.createDataFrame([(gap, "20240310")], "value string, file_day string")
    assert enrich_access_log(df, ranges).first().format_time == "202403100245"


def test_user_agent_rules(spark):
    cases = [
        ("Mozilla/5.0 (compatible; Baiduspider/2.0)", "Robot", "unknown"),
        ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit Chrome/120.0 Safari/537.36 Edg/120.0", "Edge", "Windows"),
        ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
        ("Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36", "Chrome", "Android"),
        ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Version/17.1 Safari/605.1.15", "Safari", "macOS"),
        ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", "Firefox", "Linux"),
        ("Mozilla/5.0 (Windows NT 10.0) Chrome/99 Safari/537.36 OPR/85.0", "Opera", "Windows"),
        ("Mozilla/4.0 (compatible; MSIE 7.0; Windows NT 5.1; SE 2.X MetaSr 1.0)", "Sogou Explorer", "Windows"),
        ("courseapp/5.3.1 CFNetwork/974.2.1 Darwin/18.0.0", "Library", "Darwin"),
        ("Go-http-client/1.1", "Library", "unknown"),
        ("", "unknown", "unknown"),
        ("-", "unknown", "unknown"),
        (None, "unknown", "unknown"),
        ("SomeCRAWLer/1.0", "Robot", "unknown"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ua string")
    got = [(r.b, r.o) for r in df.select(browser_name(F.col("ua")).alias("b"), os_name(F.col("ua")).alias("o")).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_referer_host(spark):
    df = spark.createDataFrame(
        [("https://Ref.Example.COM:8080/x",), ("-",), ("",), ("http://a.b?q=1",), ("x://y#z",), (None,)], "r string"
    )
    got = [r.h for r in df.select(referer_host(F.col("r")).alias("h")).collect()]
    assert got == ["ref.example.com", None, None, "a.b", "y", None]


def test_parse_keeping_invalid_lines(spark):
    df = frame(spark)
    everything = parse_access_log(df, keep_invalid=True)
    assert everything.count() == len(LINES)
    flags = {r.value: r.is_valid for r in everything.collect()}
    assert flags[GOOD] is True and flags[""] is False
    bad = everything.where("not is_valid").select("ip", "status", "ua").collect()
    assert all(r.ip is None and r.status is None and r.ua is None for r in bad)
