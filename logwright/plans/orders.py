"""Batch jobs over stored order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.config import run_folder
from logwright.operators import approx
from logwright.operators.orders import (
    arrival_lateness,
    counters,
    daily_totals,
    first_per_order_id,
    hourly_totals,
    order_rejects,
    paid_totals,
    republish,
    valid_orders,
)
from logwright.operators.recommend import recommend_courses
from logwright.operators.topk import top_k, top_k_per_group
from logwright.plans.common import share, table
from logwright.plans.sql_common import CHECKOUTS_CTE, ORDERS_CTE
from logwright.sources.kv import publish_counters

COUNT_PREFIX = "order_count-"
FEE_PREFIX = "order_fee-"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(table(spark, data_dir, "order_messages"))


def order_daily_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders and paid revenue per order day over all stored messages."""
    return daily_totals(_orders(spark, data_dir))


def order_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not usable orders, with their topic position."""
    return order_rejects(table(spark, data_dir, "order_messages"))


def course_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, paid orders and paid revenue per course."""
    return paid_totals(_orders(spark, data_dir), ["courseid"])


def user_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, paid orders, spending and first/last paid day per user."""
    paid_day = F.when(F.col("paid"), F.col("day"))
    return _orders(spark, data_dir).groupBy("userid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("paid")).alias("paid_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("paid_amount"),
        F.min(paid_day).alias("first_day"),
        F.max(paid_day).alias("last_day"),
    )


def top_courses_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` courses with the highest paid revenue."""
    totals = paid_totals(_orders(spark, data_dir).where(F.col("courseid").isNotNull()), ["courseid"])
    order = [F.col("paid_amount").desc(), F.col("paid_orders").desc(), F.col("courseid").asc()]
    return top_k(totals.select("courseid", "paid_orders", "paid_amount"), k, order)


def order_distinct_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid totals counting each order id once."""
    return daily_totals(first_per_order_id(_orders(spark, data_dir)))


def order_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and paid revenue per order hour."""
    return hourly_totals(_orders(spark, data_dir))


def order_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day that arrived after their day ended, and the worst delay."""
    return arrival_lateness(_orders(spark, data_dir))


def daily_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's orders that were paid."""
    t = paid_totals(_orders(spark, data_dir), ["day"])
    return t.select("day", "orders", "paid_orders", share("paid_orders", "orders").alias("conversion"))


def order_counter_publish(
    spark: SparkSession, data_dir: str, count_prefix: str = COUNT_PREFIX, fee_prefix: str = FEE_PREFIX
) -> DataFrame:
    """Daily totals as two key/value counters per day, written to a target."""
    kv = counters(daily_totals(_orders(spark, data_dir)), count_prefix, fee_prefix)
    target = f"{run_folder(spark, 'counters')}/counters"
    publish_counters(kv, target=target)
    return spark.read.parquet(target)


def publish_orders(orders: DataFrame, path: str | None = None, fmt: str = "text", **options) -> DataFrame:
    """Write valid orders as keyless JSON messages: to a text folder, or with
    ``fmt="kafka"`` and ``topic``/``kafka.bootstrap.servers`` options to a topic."""
    messages = republish(orders)
    writer = messages.write.format(fmt).options(**options)
    if fmt == "text":
        writer.mode("overwrite").save(path)
    else:
        writer.save()
    return messages


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the valid orders as JSON text messages."""
    out = f"{run_folder(spark, 'orders_out')}/messages"
    publish_orders(_orders(spark, data_dir), out)
    return spark.read.text(out)


def course_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, how many users with an unpaid checkout paid later that day.

    An attempt is a user's day with an unpaid message of the course. Its first
    unpaid and last paid time decide, so repeats and arrival order do not matter.
    """
    paid = F.col("paid")
    attempts = valid_orders(table(spark, data_dir, "checkout_messages")).groupBy("courseid", "userid", "day").agg(
        F.min(F.when(~paid, F.col("time"))).alias("unpaid"), F.max(F.when(paid, F.col("time"))).alias("paid")
    )
    known = attempts.where(F.col("courseid").isNotNull() & F.col("userid").isNotNull())
    per_course = known.groupBy("courseid").agg(
        F.count("unpaid").alias("attempts"), F.count_if(F.col("paid") > F.col("unpaid")).alias("conversions")
    )
    return per_course.withColumn("conversion_rate", F.when(F.col("attempts") > 0, share("conversions", "attempts")))


def course_also_bought(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each course, the ``k`` other courses that most of its buyers bought.

    A user counts once for a course, so even the busiest buyer has at most one
    row per course of the catalogue. Each pair of courses is counted once and
    then listed both ways.
    """
    buyers = _orders(spark, data_dir).where(F.col("paid") & F.col("courseid").isNotNull() & F.col("userid").isNotNull())
    bought = buyers.select("userid", "courseid").distinct()
    other = bought.select("userid", F.col("courseid").alias("other_courseid"))
    pairs = bought.join(other, "userid").where("courseid < other_courseid")
    common = pairs.groupBy("courseid", "other_courseid").agg(F.count(F.lit(1)).alias("common_buyers"))
    both = common.unionByName(common.select(
        F.col("other_courseid").alias("courseid"), F.col("courseid").alias("other_courseid"), "common_buyers"
    ))
    top = top_k_per_group(both, k, ["courseid"], [F.col("common_buyers").desc(), F.col("other_courseid").asc()])
    return top.select("courseid", "rank", "other_courseid", "common_buyers")


def course_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``k`` courses for each buyer to buy next, learned from what all buyers bought."""
    buyers = valid_orders(table(spark, data_dir, "checkout_messages")).where(F.col("paid"))
    bought = buyers.select("userid", "courseid").distinct().where("userid is not null and courseid is not null")
    return recommend_courses(bought, k)


def approx_course_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying users per course."""
    buyers = _orders(spark, data_dir).where(F.col("paid") & F.col("userid").isNotNull())
    return approx.approx_distinct(buyers, ["courseid"], "userid", "buyers_est")


# ---------------------------------------------------------------- reference SQL

ORDER_DAILY_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT day, count(*) FILTER (WHERE paid) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
FROM valid_orders GROUP BY day
"""

ORDER_MESSAGE_REJECTS_SQL = f"""
WITH {ORDERS_CTE}
SELECT topic, kafka_partition, kafka_offset, value FROM order_all WHERE NOT is_valid
"""

COURSE_PAID_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT courseid, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
FROM valid_orders GROUP BY courseid
"""

USER_PAID_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT userid, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount,
       min(day) FILTER (WHERE paid) AS first_day, max(day) FILTER (WHERE paid) AS last_day
FROM valid_orders GROUP BY userid
"""

TOP_COURSES_BY_REVENUE_SQL = f"""
WITH {ORDERS_CTE}, c AS (
  SELECT courseid, count(*) FILTER (WHERE paid) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
  FROM valid_orders WHERE courseid IS NOT NULL GROUP BY courseid
)
SELECT CAST(row_number() OVER (ORDER BY paid_amount DESC, paid_orders DESC, courseid) AS INTEGER) AS rank,
       courseid, paid_orders, paid_amount
FROM c ORDER BY paid_amount DESC, paid_orders DESC, courseid LIMIT 10
"""

ORDER_DISTINCT_DAILY_TOTALS_SQL = f"""
WITH {ORDERS_CTE}, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY topic, kafka_partition, kafka_offset) AS k
    FROM valid_orders WHERE orderid IS NOT NULL
  ) WHERE k = 1
), counted AS (
  SELECT day, paid, amount FROM firsts
  UNION ALL SELECT day, paid, amount FROM valid_orders WHERE orderid IS NULL
)
SELECT day, count(*) FILTER (WHERE paid) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
FROM counted GROUP BY day
"""

ORDER_HOURLY_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT CASE WHEN length(time) >= 10 THEN substr(time, 1, 10) END AS hour, count(*) AS orders,
       count(*) FILTER (WHERE paid) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
FROM valid_orders GROUP BY 1
"""

ORDER_ARRIVAL_LATENESS_SQL = f"""
WITH {ORDERS_CTE}, t AS (
  SELECT day,
    strftime(make_timestamp(epoch_us(kafka_ts) + 28800000000), '%Y%m%d') AS arrival_day,
    CAST(floor((epoch_us(kafka_ts) - (epoch_us(try_strptime(time, '%Y%m%d%H%M%S')::TIMESTAMP) - 28800000000)) / 1000000) AS BIGINT) AS delay
  FROM valid_orders
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE arrival_day > day) AS late_messages,
       max(delay) AS max_delay_seconds
FROM t GROUP BY day
"""

DAILY_PAID_CONVERSION_SQL = f"""
WITH {ORDERS_CTE}
SELECT day, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
       (count(*) FILTER (WHERE paid))::DOUBLE / count(*) AS conversion
FROM valid_orders GROUP BY day
"""

ORDER_COUNTER_PUBLISH_SQL = f"""
WITH {ORDERS_CTE}, d AS (
  SELECT day, count(*) FILTER (WHERE paid) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS paid_amount
  FROM valid_orders GROUP BY day
)
SELECT '{COUNT_PREFIX}' || day AS key, paid_orders AS value FROM d
UNION ALL SELECT '{FEE_PREFIX}' || day, paid_amount FROM d
"""

COURSE_CONVERSION_FUNNEL_SQL = f"""
WITH {CHECKOUTS_CTE}, kept AS (
  SELECT * FROM valid_orders WHERE courseid IS NOT NULL AND userid IS NOT NULL
), tried AS (
  SELECT DISTINCT courseid, userid, day FROM kept WHERE NOT paid
), converted AS (
  SELECT DISTINCT u.courseid, u.userid, u.day FROM kept u JOIN kept p
  ON u.courseid = p.courseid AND u.userid = p.userid AND u.day = p.day AND NOT u.paid AND p.paid AND p.time > u.time
), counted AS (
  SELECT courseid, (SELECT count(*) FROM tried t WHERE t.courseid = c.courseid) AS attempts,
         (SELECT count(*) FROM converted v WHERE v.courseid = c.courseid) AS conversions
  FROM (SELECT DISTINCT courseid FROM kept) c
)
SELECT *, CASE WHEN attempts > 0 THEN conversions::DOUBLE / attempts END AS conversion_rate FROM counted
"""

COURSE_ALSO_BOUGHT_SQL = f"""
WITH {ORDERS_CTE}, bought AS (
  SELECT DISTINCT userid, courseid FROM valid_orders WHERE paid AND userid IS NOT NULL AND courseid IS NOT NULL
), common AS (
  SELECT a.courseid, b.courseid AS other_courseid, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.userid = b.userid AND a.courseid <> b.courseid GROUP BY ALL
)
SELECT courseid, CAST(row_number() OVER (PARTITION BY courseid ORDER BY common_buyers DESC, other_courseid) AS INTEGER) AS rank,
       other_courseid, common_buyers
FROM common QUALIFY rank <= 10
"""

ORDER_MESSAGE_PUBLISH_SQL = f"""
WITH {ORDERS_CTE}
SELECT '{{' || concat_ws(',',
    CASE WHEN time IS NOT NULL THEN '"time":' || to_json(time) END,
    CASE WHEN userid IS NOT NULL THEN '"userid":' || to_json(userid) END,
    CASE WHEN courseid IS NOT NULL THEN '"courseid":' || to_json(courseid) END,
    CASE WHEN fee IS NOT NULL THEN '"fee":' || to_json(fee) END,
    CASE WHEN flag IS NOT NULL THEN '"flag":' || to_json(flag) END,
    CASE WHEN orderid IS NOT NULL THEN '"orderid":' || to_json(orderid) END) || '}}' AS value
FROM valid_orders
"""

ORDER_COUNTER_STORE_SQL = f"""
WITH {ORDERS_CTE}
SELECT 'Count-' || day AS key, count(*) FILTER (WHERE paid) AS value FROM valid_orders GROUP BY day
UNION ALL SELECT 'Fee-' || day, CAST(sum(amount) AS BIGINT) FROM valid_orders GROUP BY day
"""
