"""Bursts, peaks, visitors, links and paths. All log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np

from logwright.operators.links import page_importance, page_links
from logwright.operators.paths import common_paths
from logwright.sources.visitors import store_daily_visitors, visitors_by_period
from tests.conftest import rows

LINES = "value string, file_day string"


def test_visitors_of_periods_come_from_stored_days(spark, folder):
    r = random.Random(4)
    seen = [(f"ip{r.randrange(90_000)}", f"202403{d:02d}") for d in range(1, 5) for _ in range(40_000)]
    table = spark.createDataFrame(seen + [("x", "20240230"), ("x", "today")], "ip string, file_day string")
    store_daily_visitors(table, f"{folder}/days")
    periods = [("20240301", "20240304"), ("20240302", "20240302"), ("20240304", "20240310"), ("20250101", "20250102")]

    def ask():
        return {(a, b): n for a, b, n in visitors_by_period(spark, f"{folder}/days", periods).collect()}

    first = ask()
    for (a, b), estimate in first.items():
        exact = len({ip for ip, day in seen if a <= day <= b})
        assert abs(estimate - exact) <= 0.03 * exact
    # Days loaded again, in another order of days and lines, change no estimate.
    for day in ("20240303", "20240301", "20240302"):
        store_daily_visitors(table.where(f"file_day = '{day}'").repartition(3).sort("ip"), f"{folder}/days")
    assert ask() == first
    # A day that is replaced counts anew, and the other days stay.
    store_daily_visitors(spark.createDataFrame([("a", "20240302"), ("b", "20240302")], "ip string, file_day string"), f"{folder}/days")
    assert ask()["20240302", "20240302"] == 2
    assert ask()["20240304", "20240310"] == first["20240304", "20240310"]
    assert len(visitors_by_period(spark, f"{folder}/days").collect()) == 4


def test_importance_solves_the_equations(spark):
    r = random.Random(8)
    names = [f"p{k}" for k in range(30)]
    pairs = {(a, b) for a, b in (r.choices(names, k=2) for _ in range(70)) if a != b and a not in ("p3", "p4")}
    pairs |= {("p0", "p1"), ("p1", "p0")}
    found = {row.page: row for row in page_importance(spark.createDataFrame(sorted(pairs), "source string, target string")).collect()}
    pages = sorted({p for pair in pairs for p in pair})
    at, n = {p: k for k, p in enumerate(pages)}, len(pages)
    matrix = np.zeros((n, n))
    for a, b in pairs:
        matrix[at[b], at[a]] = 1 / sum(x == a for x, _ in pairs)
    matrix[:, matrix.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    assert sorted(found) == pages
    for page, score in zip(pages, exact):
        assert abs(found[page].importance - score) <= 1e-6 * score
        assert (found[page].links_in, found[page].links_out) == (sum(b == page for _, b in pairs), sum(a == page for a, _ in pairs))


def test_links_lead_from_referer_to_host_and_url(spark):
    seen = [("h", "/a", "http://h/b#top"), ("h", "/a", "https://h/b"), ("h", "/a", "http://h/a"), ("h", None, "http://h/b"), ("h", "/c", "-"), ("h", "/c", "http://")]
    assert rows(page_links(spark.createDataFrame(seen, "host string, url string, referer string"))) == [("", "h/c"), ("h/b", "h/a")]


def test_paths_equal_all_subsequences(spark):
    r = random.Random(6)
    hits, want, sessions = [], Counter(), 60
    for s in range(sessions):
        seen = [(r.randrange(6), r.choice(["/a", "/b", "/c", None])) for _ in range(r.randint(1, 6))]
        hits += [(s, *hit) for hit in seen]
        walk = sorted({hit for hit in seen if hit[1]})
        paths = set()
        for k in range(2, len(walk) + 1):
            for chosen in itertools.combinations(walk, k):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    paths.add(tuple(page for _, page in chosen))
        want.update(paths)
    table = spark.createDataFrame(hits, "s int, at int, page string")
    for share, least in ((0.0001, 2), (0.1, 6)):
        found = rows(common_paths(table, ["s"], share))
        assert found == sorted((" ".join(path), len(path), n) for path, n in want.items() if n >= least)
        assert any(length > 2 for _, length, _ in found) or share == 0.1
    assert common_paths(table.where("s < 0"), ["s"]).count() == 0
