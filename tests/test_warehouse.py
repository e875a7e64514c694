"""Row keys, visit de-duplication, the day table and its reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logwright.functions.rowkey import row_key
from logwright.operators.visits import FIELD_COLUMNS, STORED_COLUMNS, from_cells, to_cells
from logwright.plans import warehouse
from logwright.sources.daytable import read_day, read_days
from logwright.sources.tables import read_table
from tests.conftest import rows

RANGES = "begin_ip bigint, end_ip bigint, location string, area string"


def test_row_key_values(spark):
    df = spark.createDataFrame([("123", "456", "78", "9"), ("", "", "", ""), (None, "u", "i", "a")], "r string, u string, i string, a string")
    got = [r.k for r in df.select(row_key(F.lit("20240101"), F.col("r"), F.col("u"), F.col("i"), F.col("a")).alias("k")).collect()]
    import zlib

    assert got[0] == "20240101_3421780262"
    assert got[1] == "20240101_0"
    assert got[2] == f"20240101_{zlib.crc32(b'nulluia')}"


def _line(ip, time, url, ua, status=200, size=10):
    # Made-up access-log line in the server's layout.
    return f'{ip} - - [{time} +0800] "GET {url} HTTP/1.1" {status} {size} "h" "-" - "{ua}" "-" - - - 0.1'


def _lines(spark):
    data = [
        (_line("1.2.3.4", "05/Mar/2024:10:00:00", "/a", "UA1"), "20240305"),
        (_line("1.2.3.4", "05/Mar/2024:11:00:00", "/a", "UA1", 304, 0), "20240305"),
        (_line("1.2.3.4", "05/Mar/2024:11:00:00", "/a", "UA1", 200, 5), "20240305"),
        (_line("1.2.3.4", "05/Mar/2024:09:00:00", "/a", "UA2"), "20240305"),
        (_line("8.8.8.8", "04/Mar/2024:23:59:00", "/b", "UA1"), "20240305"),
        (_line("8.8.8.8", "06/Mar/2024:01:00:00", "/b", "UA1"), "20240306"),
        ("garbage", "20240307"),
    ]
    return spark.createDataFrame(data, "value string, file_day string")


def _ranges(spark):
    return spark.createDataFrame([(16909056, 16909311, "北京市海淀区", "x")], RANGES)


def test_load_keeps_latest_row_per_visit(spark, folder):
    warehouse.load_access_day(spark, _lines(spark), _ranges(spark), f"{folder}/t", "20240305")
    got = rows(read_day(spark, f"{folder}/t", "20240305"), "ip", "url", "format_time", "status", "bytes_sent", "province")
    assert got == [
        ("1.2.3.4", "/a", "202403050900", 200, 10, "北京市"),
        ("1.2.3.4", "/a", "202403051100", 304, 0, "北京市"),
        ("8.8.8.8", "/b", "202403042359", 200, 10, None),
    ]


def test_rerun_and_empty_input_replace_the_day_only(spark, folder):
    root = f"{folder}/t"
    lines, ranges = _lines(spark), _ranges(spark)
    warehouse.load_access_day(spark, lines, ranges, root, "20240305")
    warehouse.load_access_day(spark, lines, ranges, root, "20240306")
    first = rows(read_days(spark, root))
    warehouse.load_access_day(spark, lines, ranges, root, "20240305")
    assert rows(read_days(spark, root)) == first
    warehouse.load_access_day(spark, lines.where("false"), ranges, root, "20240305")
    assert read_day(spark, root, "20240305").count() == 0
    assert read_day(spark, root, "20240306").count() == 1


def test_day_must_be_eight_digits(spark, folder):
    for bad in ["2024035", "2024-03-05", "../x", "202403055"]:
        with pytest.raises(ValueError):
            warehouse.load_access_day(spark, _lines(spark), _ranges(spark), f"{folder}/t", bad)


def test_backfill_matches_daily_loads_and_resumes(spark, folder):
    lines, ranges = _lines(spark), _ranges(spark)
    days = warehouse.backfill_days(spark, lines, ranges, f"{folder}/all", rejects_path=f"{folder}/rej", state_path=f"{folder}/state", days_per_job=1)
    assert days == ["20240305", "20240306", "20240307"]
    for d in days:
        warehouse.load_access_day(spark, lines, ranges, f"{folder}/one", d)
    assert rows(read_days(spark, f"{folder}/all")) == rows(read_days(spark, f"{folder}/one"))
    assert read_day(spark, f"{folder}/all", "20240307").count() == 0
    assert warehouse.backfill_days(spark, lines, ranges, f"{folder}/all", state_path=f"{folder}/state") == []
    assert spark.read.parquet(f"{folder}/rej").count() == 1


def _rejected(spark, path):
    return rows(spark.read.schema("value string, day string").parquet(path))


def test_load_and_backfill_share_their_rejects(spark, folder):
    # "garbage" and "rubbish" are made-up unreadable lines.
    lines, ranges, rejects = _lines(spark), _ranges(spark), f"{folder}/rejects"
    bad = lines.unionByName(spark.createDataFrame([("rubbish", "20240305"), ("lost", "March"), ("lost", None)], lines.schema))
    warehouse.load_access_day(spark, bad, ranges, f"{folder}/t", "20240305", rejects_path=rejects)
    assert _rejected(spark, rejects) == [("rubbish", "20240305")]
    with pytest.warns(UserWarning):
        warehouse.backfill_days(spark, bad, ranges, f"{folder}/t", rejects_path=rejects)
    assert _rejected(spark, rejects) == [("garbage", "20240307"), ("lost", None), ("lost", None), ("rubbish", "20240305")]
    warehouse.backfill_days(spark, lines, ranges, f"{folder}/t", rejects_path=rejects)  # corrected lines
    assert _rejected(spark, rejects) == [("garbage", "20240307")]


def test_repeated_batch_adds_no_rejects(spark, folder):
    lines, ranges, rejects = _lines(spark), _ranges(spark), f"{folder}/rejects"
    for _ in range(2):
        warehouse.upsert_visits(spark, lines, ranges, f"{folder}/t", rejects_path=rejects)
    assert _rejected(spark, rejects) == [("garbage", "20240307")]


def test_backfill_resumes_after_a_failure(spark, folder, monkeypatch):
    lines, ranges = _lines(spark), _ranges(spark)
    load = {"rejects_path": f"{folder}/rejects", "state_path": f"{folder}/state", "days_per_job": 1}
    write, written = warehouse.write_days, []

    def fail_on_second(visits, root):
        written.append(root)
        if len(written) == 2:
            raise OSError("storage is gone")
        write(visits, root)

    monkeypatch.setattr(warehouse, "write_days", fail_on_second)
    with pytest.raises(OSError):
        warehouse.backfill_days(spark, lines, ranges, f"{folder}/t", **load)
    assert warehouse.backfill_days(spark, lines, ranges, f"{folder}/t", **load) == ["20240306", "20240307"]
    warehouse.backfill_days(spark, lines, ranges, f"{folder}/whole")
    assert rows(read_days(spark, f"{folder}/t")) == rows(read_days(spark, f"{folder}/whole"))


def test_reports_read_a_stored_table(spark, folder):
    root = f"{folder}/t"
    warehouse.backfill_days(spark, _lines(spark), _ranges(spark), root)
    no_log = f"{folder}/missing"  # a report on a stored table needs no input folder
    day = {"day": "20240305", "root": root}
    assert rows(warehouse.top_regions_report(spark, no_log, **day)) == [(1, "中国", "北京市", 2), (2, "未知国家", None, 1)]
    assert rows(warehouse.region_visit_counts(spark, no_log, **day)) == [("中国", "北京市", 2), ("未知国家", None, 1)]
    assert rows(warehouse.region_visits_all_days(spark, no_log, root)) == [
        ("20240305", "中国", "北京市", 2), ("20240305", "未知国家", None, 1), ("20240306", "未知国家", None, 1)
    ]
    assert rows(warehouse.top_pages_per_province(spark, no_log, **day)) == []
    assert warehouse.day_table_preview(spark, no_log, n=2, **day).count() == 2
    assert warehouse.day_table_preview(spark, no_log, root=root).count() == 1  # the latest day with visits
    assert len(warehouse.day_table_tsv_export(spark, no_log, **day).collect()) == 3


def test_upsert_in_any_order_equals_backfill(spark, folder):
    lines, ranges = _lines(spark), _ranges(spark)
    warehouse.backfill_days(spark, lines, ranges, f"{folder}/all")
    parts = [lines.where(F.col("value").contains("10:00")), lines.where(~F.col("value").contains("10:00"))]
    for order in ([0, 1, 0], [1, 0]):
        root = f"{folder}/up{order[0]}"
        for i in order:
            warehouse.upsert_visits(spark, parts[i], ranges, root)
        assert rows(read_days(spark, root)) == rows(read_days(spark, f"{folder}/all"))


def test_cells_round_trip(spark, folder):
    warehouse.load_access_day(spark, _lines(spark), _ranges(spark), f"{folder}/t", "20240305", keys=["rowkey"])
    stored = read_day(spark, f"{folder}/t", "20240305", STORED_COLUMNS)
    cells = to_cells(stored)
    assert cells.where(F.col("value").isNull()).count() == 0
    back = from_cells(cells, FIELD_COLUMNS)
    as_text = stored.select(*[F.col(c).cast("string").alias(c) for c in STORED_COLUMNS])
    assert rows(back) == rows(as_text)


def test_reports_on_sample_day(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    a = rows(warehouse.top_browsers_report(spark, sf001))
    b = rows(warehouse.top_browsers_sql(spark, sf001))
    assert a == b and len(a) <= 10
    shares = warehouse.os_share_report(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    counts = warehouse.region_visit_counts(spark, sf001).agg(F.sum("cnt")).first()[0]
    assert counts == warehouse.access_day_load(spark, sf001).count()
    assert lines.count() > 0


def test_malformed_days_are_skipped(spark, folder):
    lines = _lines(spark).unionByName(
        spark.createDataFrame([(_line("1.2.3.4", "05/Mar/2024:10:00:00", "/z", "UA"), "2024-03-05")], "value string, file_day string")
    )
    with pytest.warns(UserWarning):
        days = warehouse.backfill_days(spark, lines, _ranges(spark), f"{folder}/all")
    assert days == ["20240305", "20240306", "20240307"]
    with pytest.warns(UserWarning):
        warehouse.upsert_visits(spark, lines, _ranges(spark), f"{folder}/up")
    assert rows(read_days(spark, f"{folder}/up")) == rows(read_days(spark, f"{folder}/all"))
