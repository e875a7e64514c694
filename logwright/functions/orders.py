"""Fields and validity of JSON order messages.

A message is a flat JSON object whose values are read as strings. It is
unusable when it is null or not a JSON object, when ``time`` is missing or
shorter than eight characters, or when it is paid (``flag == "1"``) and its
``fee`` is not an optional sign followed by ASCII digits that fit 64 bits.
An unpaid order's fee is never read, and a missing flag means unpaid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_FIELDS = ["time", "userid", "courseid", "fee", "flag", "orderid"]
ORDER_JSON_SCHEMA = ", ".join(f"`{f}` string" for f in ORDER_FIELDS)
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def order_struct(value: Column) -> Column:
    return F.from_json(value, ORDER_JSON_SCHEMA)


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one complete JSON object (nothing after it)."""
    return F.json_object_keys(value).isNotNull() & value.rlike(r"\}\s*\z")


def is_paid(flag: Column) -> Column:
    return F.coalesce(flag == F.lit("1"), F.lit(False))


def fee_number(fee: Column) -> Column:
    return F.when(fee.rlike(INTEGER_TEXT), fee.try_cast("bigint"))


def is_valid_order(value: Column, time: Column, flag: Column, fee: Column) -> Column:
    paid = is_paid(flag)
    return F.coalesce(
        value.isNotNull()
        & is_json_object(value)
        & time.isNotNull()
        & (F.length(time) >= 8)
        & (~paid | fee_number(fee).isNotNull()),
        F.lit(False),
    )
