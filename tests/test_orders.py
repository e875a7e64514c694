"""Order decoding, validity, totals, counters and republishing."""

from __future__ import annotations

import datetime as dt

import pytest

from logwright.operators.orders import (
    arrival_lateness,
    counters,
    daily_totals,
    first_per_order_id,
    order_rejects,
    parse_orders,
    republish,
    valid_orders,
)
from tests.conftest import rows

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
TS = dt.datetime(2020, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def msg(time, flag, fee, orderid="o", extra=""):
    # Made-up order message; every value is a string.
    parts = []
    if time is not None:
        parts.append(f'"time":"{time}"')
    if flag is not None:
        parts.append(f'"flag":"{flag}"')
    if fee is not None:
        parts.append(f'"fee":"{fee}"')
    parts += ['"userid":"7"', '"courseid":"3"', f'"orderid":"{orderid}"']
    return "{" + ",".join(parts) + extra + "}"


BATCH_1 = [msg("20201010090000", "1", "100", "a"), msg("20201010235959", "0", "50", "b"), msg("20201011000000", "0", "oops", "c")]
BATCH_2 = [msg("20201012080000", "1", "0", "d"), msg("20201010120000", "1", "30", "e"), msg("20201010090000", "1", "100", "a")]
INVALID = ['{"time":"2020', msg("2020", "1", "5"), msg("20201010090000", "1", "1.5"), None, "[1,2]",
           msg("20201010090000", "1", " 12"), msg(None, "1", "5"), '{"a":1} trailing']
VALID_ODDITIES = [msg("20201013000000", None, "x"), msg("20201013000000", "2", "x"),
                  msg("20201013000000", "1", "+5", extra=',"coupon":"10"'), '{ "time" : "20201013000000" , "flag" : "1" , "fee" : "-2" }']


def frame(spark, values, start=0):
    return spark.createDataFrame(
        [("course_orders", 0, start + i, TS, v) for i, v in enumerate(values)], SCHEMA
    )


def test_daily_totals_fixture(spark):
    df = frame(spark, BATCH_1 + BATCH_2 + INVALID)
    assert rows(daily_totals(valid_orders(df))) == [
        ("20201010", 3, 230), ("20201011", 0, 0), ("20201012", 1, 0),
    ]
    assert order_rejects(df).count() == len(INVALID)


def test_validity_rules(spark):
    df = frame(spark, VALID_ODDITIES)
    parsed = {r.kafka_offset: (r.is_valid, r.paid, r.amount) for r in parse_orders(df).collect()}
    assert parsed == {0: (True, False, 0), 1: (True, False, 0), 2: (True, True, 5), 3: (True, True, -2)}


def test_first_per_order_id(spark):
    df = frame(spark, BATCH_1 + BATCH_2)
    totals = rows(daily_totals(first_per_order_id(valid_orders(df))))
    assert totals == [("20201010", 2, 130), ("20201011", 0, 0), ("20201012", 1, 0)]


def test_counters_and_prefix_check(spark):
    t = daily_totals(valid_orders(frame(spark, BATCH_1)))
    assert rows(counters(t, "n-", "f-")) == [("f-20201010", 100), ("f-20201011", 0), ("n-20201010", 1), ("n-20201011", 0)]
    with pytest.raises(ValueError):
        counters(t, "x", "x")


def test_republish_round_trip(spark):
    df = frame(spark, BATCH_1 + BATCH_2 + INVALID + VALID_ODDITIES)
    out = republish(valid_orders(df))
    again = frame(spark, [r.value for r in out.collect()])
    assert rows(daily_totals(valid_orders(again))) == rows(daily_totals(valid_orders(df)))
    assert all('"coupon"' not in r.value for r in out.collect())


def test_arrival_lateness(spark):
    late = dt.datetime(2020, 10, 11, 1, 0, 30, 500000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("t", 0, 0, late, msg("20201010235959", "1", "1")), ("t", 0, 1, TS, msg("20201012080000", "0", "1"))], SCHEMA
    )
    got = rows(arrival_lateness(valid_orders(df)))
    # 2020-10-11 01:00:30.5 UTC is 09:00:30.5 local, 32431.5 s after 23:59:59 local the day before.
    assert got == [("20201010", 1, 1, 32431), ("20201012", 1, 0, 0)]
