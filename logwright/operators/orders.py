"""Order messages: decoding, validity and paid totals.

The same transforms serve a batch table and a stream. Aggregates never filter
on ``paid`` before grouping, so a day (or course) with only unpaid orders
still appears with zero totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.orders import (
    ORDER_FIELDS,
    fee_number,
    is_paid,
    is_valid_order,
    order_struct,
)
from logwright.functions.times import local_compact_time_instant, local_day_text

ORDER_POSITION = ["topic", "kafka_partition", "kafka_offset"]


def parse_orders(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the six order fields (strings), ``day``, ``paid``, ``amount`` and
    ``is_valid``. Nothing is dropped."""
    value = F.col(value_col)
    # A generator's output is computed once; a plain column would be copied, and
    # the message parsed again, wherever a field is used.
    parsed = messages.select("*", F.inline(F.array(F.struct(order_struct(value).alias("_order")))))
    with_fields = parsed.select(*messages.columns, *(F.col("_order")[f].alias(f) for f in ORDER_FIELDS))
    paid = is_paid(F.col("flag"))
    return with_fields.select(
        "*",
        F.col("time").substr(1, 8).alias("day"),
        paid.alias("paid"),
        F.when(paid, fee_number(F.col("fee"))).otherwise(F.lit(0).cast("bigint")).alias("amount"),
        is_valid_order(value, F.col("time"), F.col("flag"), F.col("fee")).alias("is_valid"),
    )


def valid_orders(messages: DataFrame, value_col: str = "value") -> DataFrame:
    return parse_orders(messages, value_col).where(F.col("is_valid"))


def order_rejects(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that are not usable orders, with their topic position."""
    return parse_orders(messages, value_col).where(~F.col("is_valid")).select(
        *ORDER_POSITION, value_col
    )


def paid_totals(orders: DataFrame, keys) -> DataFrame:
    """``orders``, ``paid_orders`` and ``paid_amount`` per key of valid orders."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("paid")).alias("paid_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("paid_amount"),
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Paid orders and paid amount per order day (running totals on a stream)."""
    return paid_totals(orders, ["day"]).select("day", "paid_orders", "paid_amount")


def daily_paid_orders(orders: DataFrame) -> DataFrame:
    """Running (on a stream) or total count of paid orders per order day."""
    return daily_totals(orders).select("day", "paid_orders")


def daily_paid_amount(orders: DataFrame) -> DataFrame:
    """Running (on a stream) or total paid amount per order day."""
    return daily_totals(orders).select("day", "paid_amount")


def counters(totals: DataFrame, count_prefix: str, fee_prefix: str) -> DataFrame:
    """Two key/value counters per day: ``count_prefix + day`` holds the paid
    order count and ``fee_prefix + day`` the paid amount."""
    if not count_prefix or not fee_prefix or count_prefix == fee_prefix:
        raise ValueError("count_prefix and fee_prefix must be two different non-empty strings")
    pairs = F.array(
        F.struct(F.concat(F.lit(count_prefix), "day").alias("key"), F.col("paid_orders").alias("value")),
        F.struct(F.concat(F.lit(fee_prefix), "day").alias("key"), F.col("paid_amount").alias("value")),
    )
    return totals.select(F.inline(pairs)).select("key", F.col("value").cast("bigint"))


def first_per_order_id(orders: DataFrame) -> DataFrame:
    """Valid orders counting each order id once: among messages with the same
    ``orderid`` the one with the smallest topic position wins; messages
    without an order id all count."""
    with_id = orders.where(F.col("orderid").isNotNull())
    first = with_id.groupBy("orderid").agg(
        F.min(F.struct(*ORDER_POSITION, "day", "paid", "amount")).alias("_m")
    ).select(F.col("_m.day").alias("day"), F.col("_m.paid").alias("paid"), F.col("_m.amount").alias("amount"))
    without = orders.where(F.col("orderid").isNull()).select("day", "paid", "amount")
    return first.unionByName(without)


def hourly_totals(orders: DataFrame) -> DataFrame:
    hour = F.when(F.length("time") >= 10, F.col("time").substr(1, 10))
    return paid_totals(orders.withColumn("hour", hour), ["hour"])


def arrival_lateness(orders: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Per order day: messages, messages that arrived on a later local day,
    and the largest arrival delay in whole seconds (floor)."""
    arrival_day = local_day_text(F.col("kafka_ts"), offset)
    ordered_at = local_compact_time_instant(F.col("time"), offset.replace(":", ""))
    delay_us = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(ordered_at)
    delay = F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
    return (
        orders.select("day", (arrival_day > F.col("day")).alias("_late"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_late")).alias("late_messages"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def republish(orders: DataFrame) -> DataFrame:
    """Keyless JSON messages with exactly the six order fields (absent ones
    omitted), in field order."""
    return orders.select(F.to_json(F.struct(*[F.col(f) for f in ORDER_FIELDS])).alias("value"))
