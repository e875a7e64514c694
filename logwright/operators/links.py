"""Links between pages, as visitors follow them, and how important they make a page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logwright.config import run_folder

FOLLOW = 0.85  # how often a visitor follows a link instead of starting anew on any page


def page_links(parsed: DataFrame) -> DataFrame:
    """Distinct links from the referring to the requested page: ``source, target``.

    ``parsed`` has ``host``, ``url`` and ``referer``. Pages are named by host and
    URL; links from a page to itself are left out.
    """
    begins = F.instr("referer", "://")
    after = F.col("referer").substr(begins + 3, F.length("referer"))
    links = parsed.select(
        F.when(begins > 0, F.substring_index(after, "#", 1)).alias("source"), F.concat("host", "url").alias("target")
    )
    # Filtered after grouping, so that the parsing is not repeated in a filter.
    return links.distinct().where("source is not null and target is not null and source <> target")


def page_importance(links: DataFrame, tolerance: float = 1e-8, most_rounds: int = 300) -> DataFrame:
    """The share of visits that each page gets from a visitor who keeps following
    links at random: ``page, links_in, links_out, importance``.

    Every page starts with a score of one. In each round, what a page received in
    the round before flows on along its links, less what is lost to visitors who
    start anew. Scores have settled once all that can still flow is less than
    ``tolerance`` of any page's score. Visitors who leave a page without links
    start anew as well, which raises all scores alike and so needs no step: the
    scores are divided by their sum. Every round is stored, and only pages that
    received something take part in the next.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "page_importance")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = store(links, "links")
    ends = links.select(F.col("source").alias("page"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        links.select(F.col("target").alias("page"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    pages = store(ends.groupBy("page").agg(F.sum("i").alias("links_in"), F.sum("o").alias("links_out")), "pages")
    share = F.lit(FOLLOW) / F.col("links_out")
    weighted = store(links.join(pages, links.source == pages.page).select("source", "target", share.alias("share")), "weighted")

    flow, names = pages.select("page", F.lit(1.0).alias("score")), []
    for number in range(most_rounds):
        passed = Observation()
        moved = flow.join(weighted, flow.page == weighted.source).groupBy(F.col("target").alias("page"))
        flow = store(moved.agg(F.sum(F.col("score") * F.col("share")).alias("score")).observe(passed, F.sum("score").alias("all")), f"round-{number}")
        names.append(f"{folder}/round-{number}")
        if (passed.get["all"] or 0.0) * FOLLOW / (1 - FOLLOW) < tolerance:
            break
    else:
        raise RuntimeError(f"page scores did not settle in {most_rounds} rounds")
    received = spark.read.schema(flow.schema).parquet(*names).groupBy("page").agg(F.sum("score").alias("score"))
    scores = store(pages.join(received, "page", "left").select("page", "links_in", "links_out", (1 + F.coalesce("score", F.lit(0.0))).alias("score")), "scores")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("page", "links_in", "links_out", (F.col("score") / F.lit(total)).alias("importance"))
