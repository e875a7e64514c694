"""Recommendations for made-up buyers."""

from __future__ import annotations

from collections import defaultdict

from logwright.operators.recommend import recommend_courses

BOUGHT = "userid string, courseid string"


def test_related_courses_come_before_popular_ones(spark):
    # Half of the users buy "ml" and "math" together, the others "cook" alone or with "wine".
    bought = [(f"m{k}", c) for k in range(200) for c in ("ml", "math")] + [("new", "ml")]
    bought += [(f"c{k}", "cook") for k in range(300)] + [(f"c{k}", "wine") for k in range(60)]
    found = defaultdict(list)
    for row in recommend_courses(spark.createDataFrame(bought, BOUGHT), k=3).orderBy("userid", "rank").collect():
        found[row.userid].append(row.courseid)
        assert row.rank == len(found[row.userid])
    assert found["new"] == ["math", "cook", "wine"]
    assert found["c299"] == ["ml", "math", "wine"]
    assert found["m0"] == ["cook", "wine"]  # no other course is left
    assert len(found) == 501


def test_no_buyers_and_equal_scores(spark):
    assert recommend_courses(spark.createDataFrame([], BOUGHT)).count() == 0
    found = recommend_courses(spark.createDataFrame([("u", "x"), ("v", "b"), ("w", "a")], BOUGHT)).where("userid = 'u'")
    assert [r.courseid for r in found.orderBy("rank").collect()] == ["a", "b"]
