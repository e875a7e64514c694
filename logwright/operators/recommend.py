"""Courses for buyers who have not bought them yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.operators.topk import top_k_per_group

RELATED = 50  # related courses that each course lends its buyers
CAUTION = 20.0  # buyers that a pair of courses must outweigh before it counts for much


def recommend_courses(bought: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best courses that each user has not bought, or all if fewer are
    left: ``userid, rank, courseid, score``.

    ``bought`` has distinct ``userid`` and ``courseid``. A course scores the share
    of users who bought it. To this, every course that the user has bought adds by how
    much its buyers prefer the new course to users at large, for its ``RELATED``
    most preferred ones. All other courses rank by popularity alone, so a user
    with ``n`` courses needs the first ``k + n`` of these and no more.
    """
    users = bought.select(F.count_distinct("userid")).scalar()
    popular = bought.groupBy("courseid").agg(F.count(F.lit(1)).alias("buyers"))
    # One row for each course of the catalogue.
    place = F.row_number().over(Window.orderBy(F.col("buyers").desc(), "courseid"))
    popular = popular.select("courseid", "buyers", (F.col("buyers") / users).alias("share"), place.alias("place"))

    owned = bought.select("userid", F.col("courseid").alias("owned"))
    pairs = owned.join(bought, "userid").where("owned <> courseid").groupBy("owned", "courseid").agg(F.count(F.lit(1)).alias("common"))
    sizes = popular.select(F.col("courseid").alias("owned"), F.col("buyers").alias("owners"))
    lift = (F.col("common") - F.col("owners") * F.col("share")) / (F.col("owners") + CAUTION)
    lifts = pairs.join(sizes, "owned").join(popular, "courseid").select("owned", "courseid", lift.alias("lift")).where("lift > 0")
    related = top_k_per_group(lifts, RELATED, ["owned"], [F.col("lift").desc(), F.col("courseid").asc()]).drop("rank")

    liked = owned.join(related, "owned").select("userid", "courseid", "lift")
    counts = bought.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("userid", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + k)).alias("place"))
    known = first.join(popular, "place").select("userid", "courseid", F.lit(0.0).alias("lift"))
    new = liked.unionByName(known).groupBy("userid", "courseid").agg(F.sum("lift").alias("lift"))
    new = new.join(bought, ["userid", "courseid"], "left_anti").join(popular, "courseid")
    # Rounded, so that the order in which shares are added decides no rank.
    scored = new.select("userid", "courseid", F.round(F.col("share") + F.col("lift"), 12).alias("score"))
    top = top_k_per_group(scored, k, ["userid"], [F.col("score").desc(), F.col("courseid").asc()])
    return top.select("userid", "rank", "courseid", "score")
