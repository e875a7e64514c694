"""Smaller building blocks: keyed de-duplication, address columns, local
minutes at other offsets, page-id parameters, stream taps and order splits."""

from __future__ import annotations

import datetime as dt

from logwright.operators.access_log import parse_access_log, with_format_time
from logwright.operators.geo import with_address, with_ip_number, with_ip_string
from logwright.operators.orders import daily_paid_amount, daily_paid_orders, valid_orders
from logwright.operators.simple_log import with_page_id
from logwright.operators.visits import latest_per_key
from logwright.plans.warehouse import visits_by_region
from tests.conftest import rows
from tests.test_orders import BATCH_1, frame
from tests.test_warehouse import _line


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("k", 1, "a"), ("k", 3, "b"), ("k", 3, "c"), ("j", None, "z"), ("j", 0, "y"), (None, 5, "n")],
        "key string, t int, v string",
    )
    assert rows(latest_per_key(df, ["key"], ["t"])) == [("j", 0, "y"), ("k", 3, "c"), (None, 5, "n")]


def test_address_number_round_trip(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("255.255.255.255",), ("1.2.3",)], "ip string")
    out = with_ip_string(with_ip_number(df), "num", "back")
    assert rows(out) == [("1.2.3", None, None), ("10.0.0.1", 167772161, "10.0.0.1"), ("255.255.255.255", 4294967295, "255.255.255.255")]


def test_address_text(spark):
    df = spark.createDataFrame([("美国", " CZ88.NET"), (" CZ88.NET", "电信"), ("", "")], "location string, area string")
    assert [r.address for r in with_address(df).collect()] == ["美国", "电信", ""]


def test_format_time_other_offset(spark):
    df = spark.createDataFrame([(_line("1.2.3.4", "05/Mar/2024:00:10:59", "/a", "UA"), "20240305")], "value string, file_day string")
    parsed = parse_access_log(df)
    assert with_format_time(parsed).first().format_time == "202403050010"
    assert with_format_time(parsed, "+00:00").first().format_time == "202403041610"
    assert with_format_time(parsed, "-05:30").first().format_time == "202403041040"


def test_page_id_parameter(spark):
    df = spark.createDataFrame([("/a?topicId=1&pageNo=22",), ("/a?pageNo=x",)], "url string")
    assert [r.page_id for r in with_page_id(df, "pageNo").collect()] == ["22", ""]
    assert [r.page_id for r in with_page_id(df).collect()] == ["1", ""]


def test_daily_paid_splits(spark):
    orders = valid_orders(frame(spark, BATCH_1))
    assert rows(daily_paid_orders(orders)) == [("20201010", 1), ("20201011", 0)]
    assert rows(daily_paid_amount(orders)) == [("20201010", 100), ("20201011", 0)]


def test_visits_by_region_keeps_null_groups(spark):
    df = spark.createDataFrame([("中国", None), ("中国", None), (None, None)], "country string, province string")
    assert rows(visits_by_region(df)) == [("中国", None, 2), (None, None, 1)]
