"""Approximate jobs against exact answers computed with Spark."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logwright.operators.access_log import hits
from logwright.operators.orders import valid_orders
from logwright.operators.simple_log import valid_simple_log, with_page_id
from logwright.operators.text import tokenize
from logwright.plans import access, orders, simple_log, text
from logwright.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {r.file_day: r.visitors_est for r in access.approx_daily_unique_visitors(spark, sf001).collect()}
    exact = {r.file_day: r.visitors for r in access.daily_unique_visitors(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    words = tokenize(read_table(spark, sf001, "text_lines")).select("word").distinct().count()
    got = text.approx_distinct_words(spark, sf001).first().distinct_words_est
    assert abs(got - words) <= 0.05 * words

    buyers = (
        valid_orders(read_table(spark, sf001, "order_messages"))
        .where(F.col("paid") & F.col("userid").isNotNull())
        .groupBy("courseid").agg(F.countDistinct("userid").alias("n"))
    )
    exact_b = {r.courseid: r.n for r in buyers.collect()}
    est_b = {r.courseid: r.buyers_est for r in orders.approx_course_buyers(spark, sf001).collect()}
    assert est_b.keys() == exact_b.keys()
    assert all(abs(est_b[c] - exact_b[c]) <= 0.05 * exact_b[c] for c in exact_b)


def test_quantiles_within_rank_bound(spark, sf001):
    h = hits(read_table(spark, sf001, "access_lines")).where(F.col("bytes_sent").isNotNull())
    values = {}
    for r in h.select("file_day", "bytes_sent").collect():
        values.setdefault(r.file_day, []).append(r.bytes_sent)
    for r in access.approx_bytes_quantiles(spark, sf001).collect():
        v = sorted(values[r.file_day])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitter_pages(spark, sf001):
    pages = with_page_id(valid_simple_log(read_table(spark, sf001, "simple_lines")))
    n = pages.count()
    exact = {r.page_id: r["count"] for r in pages.groupBy("page_id").count().collect()}
    got = {r.page_id: r.est_cnt for r in simple_log.approx_top_pages(spark, sf001).collect()}
    assert all(p in got for p, c in exact.items() if c > 0.01 * n)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
