"""IPv4 numbers, region rules, the range join and range-table checks."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwright.functions.ipaddr import ip_to_number, number_to_ip
from logwright.functions.regions import region
from logwright.operators import geo
from tests.conftest import rows

RANGE_SCHEMA = "begin_ip bigint, end_ip bigint, location string, area string"

# Locations from the region rules; expected (country, province, city).
REGION_CASES = [
    ("福建省福州市", ("中国", "福建省", "福州市")),
    ("浙江省", ("中国", "浙江省", None)),
    ("广东省深圳市南山区", ("中国", "广东省", "深圳市")),
    ("内蒙古包头市", ("中国", "内蒙古自治区", "包头市")),
    ("内蒙古兴安盟", ("中国", "内蒙古自治区", None)),
    ("广西南宁市", ("中国", "广西", "南宁市")),
    ("新疆", ("中国", "新疆", None)),
    ("北京市海淀区", ("中国", "北京市", "海淀区")),
    ("重庆市巫山县", ("中国", "重庆市", None)),
    ("上海市阳光小区", ("中国", "上海市", "阳光小区")),
    ("香港", ("中国", "香港特别行政区", None)),
    ("局域网", ("中国", "上海市", None)),
    (" CZ88.NET", ("中国", "上海市", None)),
    ("美国", ("美国", None, None)),
    ("加拿大安大略省", ("中国", "加拿大安大略省", None)),
    ("美", (None, None, None)),
    ("", ("中国", "上海市", None)),
    ("内蒙", ("中国", "内蒙古自治区", None)),
    ("北京市", ("中国", "北京市", None)),
    ("未知国家", ("未知国家", None, None)),
]


def test_region_rules(spark):
    df = spark.createDataFrame([("1.1.1.1", loc) for loc, _ in REGION_CASES], "ip string, location string")
    got = [tuple(r.r) for r in df.select(region(F.col("ip"), F.col("location")).alias("r")).collect()]
    assert got == [want for _, want in REGION_CASES]


def test_region_of_blank_address_is_null(spark):
    df = spark.createDataFrame([(None, "北京市海淀区"), ("  ", "北京市海淀区")], "ip string, location string")
    got = [tuple(r.r) for r in df.select(region(F.col("ip"), F.col("location")).alias("r")).collect()]
    assert got == [(None, None, None), (None, None, None)]


def test_ip_numbers(spark):
    cases = {
        "0.0.0.0": 0,
        "255.255.255.255": 4294967295,
        "1.2.3.4": 16909060,
        "010.1.1.1": 167837953,
        "256.1.1.1": None,
        "1.2.3": None,
        "::1": None,
        "1.2.3.4 ": None,
        "+1.2.3.4": None,
        "1.2.3.4.5": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ip_to_number(F.col("ip")).alias("n")).collect()}
    assert got == cases


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4294967295), min_size=1, max_size=20))
def test_dotted_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    out = df.select("n", ip_to_number(number_to_ip(F.col("n"))).alias("back")).collect()
    assert all(r.n == r.back for r in out)


def _ranges(spark):
    # Made-up ranges: bounds, a gap, and one range spanning several /16 buckets.
    return spark.createDataFrame(
        [
            (0, 99, "局域网", "a"),
            (100, 199, "北京市海淀区", "b"),
            (300, 200000, "广西南宁市", "c"),
            (16909056, 16909311, "福建省福州市", "d"),
            (4294967200, 4294967295, "美国", "e"),
        ],
        RANGE_SCHEMA,
    )


def test_geolocate_bounds_gaps_and_invalid(spark):
    numbers = [0, 99, 100, 199, 250, 300, 70000, 200000, 200001, 16909060, 4294967295]
    ips = [".".join(str((n >> s) & 255) for s in (24, 16, 8, 0)) for n in numbers] + ["256.1.1.1", "1.2.3", "::1", None]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = {r.ip: r.location for r in geo.geolocate(df, _ranges(spark)).collect()}
    assert got["0.0.0.0"] == "局域网" and got["0.0.0.99"] == "局域网"
    assert got["0.0.0.100"] == "北京市海淀区" and got["0.0.0.199"] == "北京市海淀区"
    assert got["0.0.0.250"] == "未知国家"
    assert got["0.1.17.112"] == "广西南宁市" and got["0.3.13.64"] == "广西南宁市"
    assert got["0.3.13.65"] == "未知国家"
    assert got["1.2.3.4"] == "福建省福州市"
    assert got["255.255.255.255"] == "美国"
    assert got["256.1.1.1"] == got["1.2.3"] == got["::1"] == got[None] == "未知国家"
    assert geo.geolocate(df, _ranges(spark)).count() == len(ips)


def test_geolocate_equals_plain_range_join(spark, sf001):
    from logwright.sources.tables import read_table

    ranges = read_table(spark, sf001, "ip_ranges")
    lines = read_table(spark, sf001, "access_lines")
    ips = lines.select(F.substring_index("value", " ", 1).alias("ip")).distinct()
    fast = rows(geo.geolocate(ips, ranges), "ip", "location", "area")
    keyed = ips.withColumn("n", ip_to_number(F.col("ip")))
    plain = keyed.join(ranges, (keyed["n"] >= ranges["begin_ip"]) & (keyed["n"] <= ranges["end_ip"]), "left")
    plain = plain.select(
        "ip",
        F.coalesce("location", F.lit("未知国家")).alias("location"),
        F.coalesce("area", F.lit("未知地区")).alias("area"),
    )
    assert fast == rows(plain)


def test_geolocate_large_range_table_path(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("0.0.0.5",), ("9.9.9.9",), ("x",)], "ip string")
    small = rows(geo.geolocate(df, _ranges(spark)), "ip", "location", "area")
    shuffled = rows(geo.geolocate(df, _ranges(spark), broadcast_max_rows=0), "ip", "location", "area")
    assert small == shuffled


def test_overlaps_fail_the_lookup(spark):
    bad = spark.createDataFrame([(0, 100, "a", "x"), (50, 60, "b", "y")], RANGE_SCHEMA)
    with pytest.raises(ValueError):
        geo.geolocate(spark.createDataFrame([("0.0.0.1",)], "ip string"), bad)


def test_range_problems(spark):
    df = spark.createDataFrame(
        [
            (0, 100, "a", "x"),
            (50, 60, "b", "y"),
            (100, 200, "c", "z"),
            (500, 400, "d", "w"),
            (-5, 3, "e", "v"),
            (1000, 5000000000, "f", "u"),
            (300000, 400000, "g", "t"),
        ],
        RANGE_SCHEMA,
    )
    got = rows(geo.range_problems(df))
    want = sorted(
        [
            ("inverted", 500, None),
            ("out_of_bounds", -5, None),
            ("out_of_bounds", 1000, None),
            ("overlap", 0, 50),
            ("overlap", 0, 100),
            ("overlap", -5, 0),
            ("overlap", 1000, 300000),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == want
    assert geo.range_problems(_ranges(spark)).count() == 0


def test_coalesce_merges_runs_only(spark):
    df = spark.createDataFrame(
        [
            (0, 9, "a", "x"),
            (10, 19, "a", "x"),
            (20, 29, "a", "x"),
            (30, 39, "a", "y"),
            (41, 50, "a", "y"),
            (51, 60, "b", "y"),
            (61, 70, "a", "y"),
        ],
        RANGE_SCHEMA,
    )
    got = rows(geo.coalesce_ranges(df))
    assert got == [
        (0, 29, "a", "x", 3),
        (30, 39, "a", "y", 1),
        (41, 50, "a", "y", 1),
        (51, 60, "b", "y", 1),
        (61, 70, "a", "y", 1),
    ]


def test_search_and_addresses(spark):
    df = spark.createDataFrame(
        [(0, 255, "北京市海淀区", " CZ88.NET"), (256, 511, "美国", "北京联通"), (512, 767, "CZ88.NET", "")],
        RANGE_SCHEMA,
    )
    found = rows(geo.search_ip_ranges(df, "北京"), "begin_ip", "begin_dotted", "end_dotted")
    assert found == [(0, "0.0.0.0", "0.0.0.255"), (256, "0.0.1.0", "0.0.1.255")]
    assert geo.search_ip_ranges(df, "").count() == 3
    addresses = dict(rows(geo.range_addresses(df)))
    assert addresses == {0: "北京市海淀区", 256: "美国 北京联通", 512: "CZ88.NET"}


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    import random

    rng = random.Random(5)
    top = 4294967295
    bounds = [(0, top), (0, 0), (top, top), (5, 5), (5, 5), (5, 4), (-3, 2), (top - 1, top + 9), (top + 3, top + 5)]
    for _ in range(120):
        begin = rng.choice([rng.randrange(300), rng.randrange(top), 2 ** rng.randrange(32)])
        bounds.append((begin, min(top, begin + rng.choice([0, 1, 7, 64, 2 ** rng.randrange(31)]))))
    valid = sorted(b for b in bounds if b[0] <= b[1])
    want = sorted((*a, *b) for i, a in enumerate(valid) for b in valid[i + 1 :] if b[0] <= a[1])
    got = geo.overlapping_pairs(spark.createDataFrame(bounds, "begin_ip bigint, end_ip bigint"))
    assert sorted(map(tuple, got.collect())) == want
