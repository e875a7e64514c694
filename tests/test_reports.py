"""Reports over a few made-up log lines and orders, with results worked out by hand."""

from __future__ import annotations

import json
import tempfile
import zlib

import pytest

from logwright.plans import access, orders, sessions, site, warehouse
from logwright.sources.tables import SCHEMAS
from tests.conftest import rows
from tests.test_warehouse import _line

LINES = [
    (_line("1.2.3.4", "05/Mar/2024:10:00:00", "/a", "Chrome/1"), "20240305"),
    (_line("1.2.3.4", "05/Mar/2024:10:00:30", "/a", "Chrome/1"), "20240305"),
    (_line("1.2.3.4", "05/Mar/2024:10:01:00", "/b", "Chrome/1", 500, 5), "20240305"),
    (_line("9.9.9.9", "04/Mar/2024:23:59:00", "/a", "Googlebot", 304, 0), "20240305"),
    ("garbage", "20240305"),
    (_line("1.2.3.4", "06/Mar/2024:00:00:00", "/a", "Chrome/1", 404, 7), "20240306"),
    (_line("5.6.7.8", "30/Foo/2024:25:61:00", "/a", "Chrome/1", 200, 1), "20240306"),
]
RANGES = [(16909056, 16909311, "北京市海淀区", "x")]


def order(time, user, course, fee, flag):
    return json.dumps({"time": time, "userid": user, "courseid": course, "fee": fee, "flag": flag})


ORDERS = [
    order("20240305100000", "u1", "c1", "10", "1"),
    order("20240305110000", "u1", "c2", "20", "1"),
    order("20240305120000", "u2", "c1", "10", "1"),
    order("20240305120000", "u2", "c2", "oops", "0"),
    order("20240306090000", "u2", "c2", "20", "1"),
    order("20240306090000", "u3", "c1", "10", "1"),
]
CHECKOUTS = [*ORDERS, order("20240305130500", "u4", "c1", "10", "1"), order("20240305130000", "u4", "c1", "10", "0")]

EXPECTED = {
    access.status_counts_daily: [("20240305", 200, 2), ("20240305", 304, 1), ("20240305", 500, 1), ("20240306", 200, 1), ("20240306", 404, 1)],
    access.traffic_per_minute: [("202403042359", 1), ("202403051000", 2), ("202403051001", 1), ("202403060000", 1), (None, 1)],
    access.error_rate_per_minute: [
        ("202403042359", 1, 0, 0.0), ("202403051000", 2, 0, 0.0), ("202403051001", 1, 1, 1.0), ("202403060000", 1, 0, 0.0),
    ],
    access.bytes_by_region_daily: [
        ("20240305", "中国", "北京市", 3, 25), ("20240305", "未知国家", None, 1, 0),
        ("20240306", "中国", "北京市", 1, 7), ("20240306", "未知国家", None, 1, 1),
    ],
    access.unknown_location_share: [("20240305", 4, 1, 0.25), ("20240306", 2, 1, 0.5)],
    access.top_urls_daily: [("20240305", 1, "/a", 3), ("20240305", 2, "/b", 1), ("20240306", 1, "/a", 2)],
    access.hot_client_report: [
        ("20240305", 1, "1.2.3.4", 3, 0), ("20240305", 2, "9.9.9.9", 1, 1), ("20240306", 1, "1.2.3.4", 1, 0), ("20240306", 2, "5.6.7.8", 1, 0),
    ],
    access.robot_traffic_share: [("20240305", 4, 1, 0.25), ("20240306", 2, 0, 0.0)],
    access.daily_unique_visitors: [("20240305", 2), ("20240306", 2)],
    access.hits_versus_visits: [("20240305", 4, 3, 4 / 3), ("20240306", 2, 2, 1.0)],
    access.late_line_counts: [("20240305", 4, 1, 0), ("20240306", 2, 0, 1)],
    access.new_vs_returning_visitors: [("20240305", 2, 2, 0), ("20240306", 2, 1, 1)],
    access.hourly_status_classes: [
        ("20240305", "2024030423", "3xx", 1), ("20240305", "2024030510", "2xx", 2), ("20240305", "2024030510", "5xx", 1),
        ("20240306", "2024030600", "4xx", 1), ("20240306", None, "2xx", 1),
    ],
    sessions.visit_sessions: [
        ("20240305", "1.2.3.4", "Chrome/1", "20240305100000", "20240305100100", 3, 2, 60),
        ("20240305", "9.9.9.9", "Googlebot", "20240304235900", "20240304235900", 1, 1, 0),
        ("20240306", "1.2.3.4", "Chrome/1", "20240306000000", "20240306000000", 1, 1, 0),
    ],
    warehouse.region_visits_all_days: [
        ("20240305", "中国", "北京市", 2), ("20240305", "未知国家", None, 1), ("20240306", "中国", "北京市", 1), ("20240306", "未知国家", None, 1),
    ],
    warehouse.browser_daily_counts: [("20240305", "Chrome", 2), ("20240305", "Robot", 1), ("20240306", "Chrome", 2)],
    warehouse.top_regions_report: [(1, "中国", "北京市", 1), (2, "未知国家", None, 1)],
    warehouse.top_browsers_report: [(1, "Chrome", 2)],
    orders.user_paid_totals: [("u1", 2, 2, 30, "20240305", "20240305"), ("u2", 3, 2, 30, "20240305", "20240306"), ("u3", 1, 1, 10, "20240306", "20240306")],
    orders.order_hourly_totals: [("2024030510", 1, 1, 10), ("2024030511", 1, 1, 20), ("2024030512", 2, 1, 10), ("2024030609", 2, 2, 30)],
    orders.top_courses_by_revenue: [(1, "c2", 2, 40), (2, "c1", 3, 30)],
    orders.daily_paid_conversion: [("20240305", 4, 3, 0.75), ("20240306", 2, 2, 1.0)],
    orders.course_also_bought: [("c1", 1, "c2", 2), ("c2", 1, "c1", 2)],
    orders.course_conversion_funnel: [("c1", 1, 1, 1.0), ("c2", 1, 0, 0.0)],
    site.daily_site_report: [("20240305", 3, 1, 4, 3, 2, 40, 40.0), ("20240306", 2, 2, 2, 2, 2, 30, 15.0)],
}


def write(spark, folder, name, data):
    spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def small(spark, scratch):
    folder = tempfile.mkdtemp(prefix="small-", dir=scratch)
    write(spark, folder, "access_lines", LINES)
    write(spark, folder, "ip_ranges", RANGES)
    write(spark, folder, "order_messages", [("t", 0, i, None, v) for i, v in enumerate(ORDERS)])
    write(spark, folder, "checkout_messages", [(i, None, v) for i, v in enumerate(CHECKOUTS)])
    return folder


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, small, report):
    assert rows(report(spark, small)) == EXPECTED[report]


def test_latency_percentiles(spark, folder):
    lines = [(_line("1.1.1.1", "05/Mar/2024:10:00:00", f"/p?x={i}", "UA")[:-3] + f"{i}.0", "20240305") for i in range(1, 21)]
    lines.append((_line("1.1.1.1", "05/Mar/2024:10:00:00", "/p", "UA")[:-3] + "-", "20240305"))
    write(spark, folder, "access_lines", lines)
    assert rows(access.page_latency_report(spark, folder)) == [("/p", 20, 10.5, 10.0, 19.0, 20.0)]


def test_visits_that_share_a_row_key(spark, folder):
    # A key joins its parts without separators: "/a1" + "1.2.3.4" is "/a" + "11.2.3.4".
    time = "05/Mar/2024:10:00:00"
    lines = [(_line(ip, time, url, "UA"), "20240305") for ip, url in [("1.2.3.4", "/a1"), ("11.2.3.4", "/a"), ("11.2.3.4", "/b")]]
    write(spark, folder, "access_lines", lines)
    assert rows(access.rowkey_collisions(spark, folder)) == [(f"20240305_{zlib.crc32(b'-/a11.2.3.4UA')}", 2)]


def test_stored_day_is_reported_without_the_log(spark, small, folder):
    from logwright.plans.common import table

    warehouse.load_access_day(spark, table(spark, small, "access_lines"), table(spark, small, "ip_ranges"), f"{folder}/visits", "20240305")
    got = [tuple(r) for r in warehouse.stored_day_report(spark, "/no/such/folder", root=f"{folder}/visits").orderBy("report", "rank").collect()]
    assert got == [
        ("browser", 1, None, None, "Chrome", 2), ("browser", 2, None, None, "Robot", 1),
        ("region", 1, "中国", "北京市", None, 2), ("region", 2, "未知国家", None, None, 1),
    ]
    with pytest.raises(ValueError, match="no visits of day 20240306"):
        warehouse.stored_day_report(spark, "/no/such/folder", root=f"{folder}/visits", day="20240306")
