"""Paths that matter on large or unusual inputs, with results worked out by hand."""

from __future__ import annotations

from logwright.operators import approx, geo
from logwright.operators.orders import parse_orders
from tests.conftest import rows

RANGES = "begin_ip bigint, end_ip bigint, location string, area string"


def test_lookup_is_the_same_for_small_and_large_range_tables(spark):
    ranges = spark.createDataFrame([(0, 255, "a", "x"), (256, 16_777_216, "b", "y")], RANGES)
    log = spark.createDataFrame([("0.0.0.7",)] * 5 + [("0.0.1.0",), ("1.0.0.0",), ("9.9.9.9",), ("bad",)], "ip string")
    small, large = (rows(geo.geolocate(log, ranges, broadcast_max_rows=n)) for n in (1000, 0))
    assert small == large
    assert [r[1] for r in small if r[0] == "0.0.0.7"] == ["a"] * 5
    assert [r[1] for r in small if r[0] in ("0.0.1.0", "1.0.0.0")] == ["b", "b"]


def test_overlap_beyond_the_address_space_is_found(spark):
    ranges = spark.createDataFrame([(0, 6_000_000_000, "a", ""), (5_500_000_000, 5_600_000_000, "b", ""), (10**15, 10**15, "c", "")], RANGES)
    found = [tuple(r)[:3] for r in geo.range_problems(ranges).collect()]
    assert ("overlap", 0, 5_500_000_000) in found
    assert len([f for f in found if f[0] == "overlap"]) == 1
    assert len([f for f in found if f[0] == "out_of_bounds"]) == 3


def test_heavy_hitters_stay_within_their_error(spark):
    # 200,000 rows: two values hold 5% and 2%, the others are all different.
    rare = spark.range(186_000).selectExpr("concat('p', id) as page")
    common = spark.range(14_000).selectExpr("if(id < 10000, 'x', 'y') as page")
    found = dict(approx.heavy_hitters(rare.union(common).repartition(7), "page").collect())
    assert set(found) == {"x", "y"}
    assert abs(found["x"] - 10_000) <= 200 and abs(found["y"] - 4_000) <= 200


def test_messages_are_parsed_once(spark):
    messages = spark.createDataFrame([('{"time": "20240301120000", "flag": "1", "fee": "7"}',)], "value string")
    orders = parse_orders(messages).where("is_valid").groupBy("day").agg({"amount": "sum"})
    plan = orders._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert rows(orders) == [("20240301", 7)]
