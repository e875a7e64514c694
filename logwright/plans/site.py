"""Reports that set the site's traffic beside its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions import on_columns
from logwright.functions.useragent import ROBOT, browser_name
from logwright.operators.access_log import parse_access_log
from logwright.operators.orders import valid_orders
from logwright.plans.common import table
from logwright.plans.sql_common import ACCESS_HITS_CTE, ORDERS_CTE


def human_traffic(lines: DataFrame) -> DataFrame:
    """Hits and distinct addresses per log day, without crawlers."""
    parsed = parse_access_log(lines).select("file_day", "ip", on_columns(browser_name, "ua").alias("browser"))
    clients = parsed.groupBy("file_day", "ip").agg(F.count_if(F.col("browser") != ROBOT).alias("hits")).where("hits > 0")
    return clients.groupBy(F.col("file_day").alias("day")).agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("visitors"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, paid orders, distinct buyers and revenue per order day."""
    users = orders.groupBy("day", "userid").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("paid").alias("paid_orders"), F.sum("amount").alias("paid_amount")
    )
    return users.groupBy("day").agg(
        F.sum("orders").alias("orders"),
        F.sum("paid_orders").alias("paid_orders"),
        F.count_if(F.col("userid").isNotNull() & (F.col("paid_orders") > 0)).alias("buyers"),
        F.sum("paid_amount").alias("paid_amount"),
    )


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human traffic beside orders and revenue, for every day that has either."""
    traffic = human_traffic(table(spark, data_dir, "access_lines"))
    sales = daily_sales(valid_orders(table(spark, data_dir, "order_messages")))
    counts = ["hits", "visitors", "orders", "paid_orders", "buyers", "paid_amount"]
    days = traffic.join(sales, "day", "full").select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    per_visitor = F.when(F.col("visitors") > 0, F.col("paid_amount") / F.col("visitors"))
    return days.withColumn("paid_per_visitor", per_visitor)


# ---------------------------------------------------------------- reference SQL

DAILY_SITE_REPORT_SQL = f"""
WITH {ACCESS_HITS_CTE}, {ORDERS_CTE}, traffic AS (
  SELECT file_day AS day, count(*) AS hits, count(DISTINCT ip) AS visitors
  FROM access_hits WHERE browser_name <> 'Robot' GROUP BY file_day
), sales AS (
  SELECT day, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
         count(DISTINCT userid) FILTER (WHERE paid) AS buyers, sum(amount) AS paid_amount
  FROM valid_orders GROUP BY day
)
SELECT coalesce(t.day, s.day) AS day, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors,
       coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders, coalesce(buyers, 0) AS buyers,
       CAST(coalesce(paid_amount, 0) AS BIGINT) AS paid_amount,
       CASE WHEN visitors > 0 THEN coalesce(paid_amount, 0)::DOUBLE / visitors END AS paid_per_visitor
FROM traffic t FULL JOIN sales s ON t.day = s.day
"""
