"""Physical plans: the range join is a hash join, nothing runs in Python, and
day reports read one partition with few columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwright.operators.geo import geolocate
from logwright.plans import access, orders, simple_log, text, warehouse
from logwright.sources.daytable import read_day
from logwright.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_a_broadcast_hash_join(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    ips = lines.select(F.substring_index("value", " ", 1).alias("ip"))
    plan = plan_of(geolocate(ips, read_table(spark, sf001, "ip_ranges")))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_evaluation(spark, sf001):
    for df in [
        access.traffic_per_minute(spark, sf001),
        access.bytes_by_region_daily(spark, sf001),
        simple_log.simple_log_clean(spark, sf001),
        text.top_words(spark, sf001),
        orders.order_arrival_lateness(spark, sf001),
    ]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_report_prunes_partition_and_columns(spark, sf001, folder):
    lines = read_table(spark, sf001, "access_lines")
    day = lines.agg(F.max("file_day")).first()[0]
    warehouse.load_access_day(spark, lines, read_table(spark, sf001, "ip_ranges"), f"{folder}/t", day)
    df = warehouse.top_regions(read_day(spark, f"{folder}/t", day, ["country", "province"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull(day" in plan and day in plan
    assert "ReadSchema: struct<country:string,province:string>" in plan


def test_daily_load_pushes_day_filter_to_the_scan(spark, sf001):
    from logwright.operators.access_log import enrich_access_log
    from logwright.operators.visits import latest_visits

    lines = read_table(spark, sf001, "access_lines")
    day_lines = lines.where(F.col("file_day") == "20240305")
    plan = plan_of(latest_visits(enrich_access_log(day_lines, read_table(spark, sf001, "ip_ranges")), day_col="file_day"))
    assert "PushedFilters: [IsNotNull(file_day), EqualTo(file_day,20240305)]" in plan
