"""Bulk-load files of a made-up visit table."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from logwright.operators.visits import VISIT_TABLE_SCHEMA, to_cells
from logwright.sources.cellfiles import _sorted_cells, read_cell_files, write_cell_files
from tests.conftest import rows


def _visits(spark, days):
    r = random.Random(9)
    names = [f.split()[0] for f in VISIT_TABLE_SCHEMA.split(", ")]
    made = []
    for day, n in days.items():
        for _ in range(n):
            visit = dict.fromkeys(names) | {"rowkey": f"{day}_{r.randrange(1 << 32)}", "ip": "1.1.1.1", "url": r.choice(["/a", None]), "day": day}
            made.append(tuple(visit[c] for c in names))
    return spark.createDataFrame(made, VISIT_TABLE_SCHEMA)


def test_files_are_sorted_separate_and_even(spark, folder):
    visits = _visits(spark, {"20240301": 3000, "20240302": 3})
    write_cell_files(visits, folder, files=4)
    parts = []
    for name in os.listdir(f"{folder}/day=20240301"):
        if name.endswith(".parquet"):
            part = pq.read_table(f"{folder}/day=20240301/{name}", partitioning=None).to_pylist()
            assert [p["position"] for p in part] == list(range(1, len(part) + 1))
            keys = [(p["rowkey"].encode(), p["qualifier"].encode()) for p in part]
            assert keys == sorted(keys) and len({p["file"] for p in part}) == 1
            parts.append((part[0]["file"], keys[0][0], keys[-1][0], len(part)))
    parts.sort()
    assert [p[0] for p in parts] == [1, 2, 3, 4]
    assert all(a[2] < b[1] for a, b in zip(parts, parts[1:]))
    assert max(p[3] for p in parts) < 1.1 * sum(p[3] for p in parts) / 4
    cells = read_cell_files(spark, folder)
    assert rows(cells, "rowkey", "family", "qualifier", "value") == rows(to_cells(visits))
    # A day that is written again has its new cells alone, and the other day stays.
    again = _visits(spark, {"20240301": 2})
    write_cell_files(again, folder, files=4)
    assert cells.where("day = '20240302'").count() == to_cells(visits.where("day = '20240302'")).count()
    assert rows(read_cell_files(spark, folder).where("day = '20240301'"), "rowkey", "qualifier") == rows(to_cells(again), "rowkey", "qualifier")


def test_visits_move_as_rows_not_as_cells(spark):
    visits = _visits(spark, {"20240301": 3})
    starts = spark.createDataFrame([("20240301", ["20240301_"], 0)], "day string, starts array<string>, number int")
    plan = _sorted_cells(visits, starts, 1, 4)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Expand", 1)
    assert "Exchange" not in above and "Exchange" in below
