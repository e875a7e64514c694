"""Simple ``ip method url`` logs: parsing, cleaning and page views.

Lines are split on the single space character with Java ``split`` rules
(leading and inner empty tokens kept, trailing ones dropped); extra tokens
after the third are ignored. A blank line (empty or only white space) is a
valid, all-null record. Any other line with fewer than three tokens, or with
an empty first token (a leading space), cannot be read and is a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.pages import page_id
from logwright.functions.tokens import is_blank, space_tokens
from logwright.operators.geo import geolocate, with_region

MISSING = "-"


def parse_simple_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ip, method, url`` and ``is_valid`` to each line (nothing dropped)."""
    value = F.col(value_col)
    tokens = space_tokens(value)
    blank = is_blank(value)
    valid = blank | ((F.size(tokens) >= 3) & (F.get(tokens, 0) != F.lit("")))
    null = F.lit(None).cast("string")
    return lines.select(
        "*",
        F.when(blank, null).otherwise(F.get(tokens, 0)).alias("ip"),
        F.when(blank, null).otherwise(F.get(tokens, 1)).alias("method"),
        F.when(blank, null).otherwise(F.get(tokens, 2)).alias("url"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def simple_log_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that cannot be split into address, method and URL, unchanged."""
    return parse_simple_log(lines, value_col).where(~F.col("is_valid")).select(value_col)


def valid_simple_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    return parse_simple_log(lines, value_col).where(F.col("is_valid")).drop("is_valid")


def with_page_id(df: DataFrame, param: str = "topicId", url_col: str = "url") -> DataFrame:
    """Add ``page_id``: the digits after the first ``<param>=`` followed by a
    digit anywhere in the URL, else ``""``."""
    return df.withColumn("page_id", page_id(F.col(url_col), param))


def page_views(parsed: DataFrame) -> DataFrame:
    """Valid lines per page id (``""`` when the URL has none)."""
    return with_page_id(parsed).groupBy("page_id").agg(F.count(F.lit(1)).alias("cnt"))


def locate_simple_log(valid_lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid simple-log rows with ``country, province, city`` and ``page_id``
    (regions null and page id ``""`` where unknown)."""
    located = geolocate(valid_lines, ranges, "ip")
    return with_page_id(with_region(located))


def fill_missing(df: DataFrame, columns, marker: str = MISSING) -> DataFrame:
    """Replace nulls and empty strings in ``columns`` with ``marker``."""
    return df.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(marker)) for c in columns})


def clean_simple_log(lines: DataFrame, ranges: DataFrame, value_col: str = "value") -> DataFrame:
    """Six cleaned columns per valid line: ``ip, url, country, province, city,
    page_id``; unknown regions and a missing page id become ``-``."""
    located = locate_simple_log(valid_simple_log(lines, value_col), ranges)
    cleaned = fill_missing(located, ["country", "province", "city", "page_id"])
    return cleaned.select("ip", "url", "country", "province", "city", "page_id")
