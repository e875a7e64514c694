"""Visits: de-duplicated access-log rows, keyed as in a wide-column store.

A visit is one distinct ``(referer, url, ip, ua)`` per day. Repeated requests
of a visit collapse to the row with the greatest ``format_time`` (null
lowest); remaining ties keep the row greatest in the other stored columns,
compared in table order as strings. The choice is made by a ``max`` over a
struct of those columns inside an aggregation, so partial aggregation
collapses repeats before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.rowkey import row_key

# Stored columns of the visit table, in table order (the partition column
# ``day`` comes last). ``ua`` is kept after them only to identify a visit when
# later batches are merged in; reports never read it.
STORED_COLUMNS = [
    "rowkey", "ip", "country", "province", "city", "format_time", "method", "url", "protocol",
    "status", "bytes_sent", "referer", "browser_name", "browser_version", "os_name", "os_version",
]
VISIT_COLUMNS = STORED_COLUMNS + ["day"]
VISIT_KEY = ["referer", "url", "ip", "ua"]
FAMILY = "data_cf"
FIELD_COLUMNS = STORED_COLUMNS[1:]

VISIT_TABLE_SCHEMA = (
    "rowkey string, ip string, country string, province string, city string, "
    "format_time string, method string, url string, protocol string, status int, "
    "bytes_sent bigint, referer string, browser_name string, browser_version string, "
    "os_name string, os_version string, ua string, day string"
)


def with_row_key(df: DataFrame, day_col: str = "day") -> DataFrame:
    return df.withColumn(
        "rowkey", row_key(F.col(day_col), F.col("referer"), F.col("url"), F.col("ip"), F.col("ua"))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order_by`` (compared in
    order, nulls lowest), remaining ties broken by the other columns.

    This is the effect of repeated writes to one key of a keyed store. It is
    a ``max`` over a struct inside an aggregation, so duplicates collapse
    map-side before the shuffle, unlike a ``row_number`` window, which moves
    every row of a key to one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best._o{order_by.index(c)}").alias(c) if c in order_by
          else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


RANK_ORDER = ["format_time"] + [c for c in STORED_COLUMNS if c != "format_time"]
_TYPES = {"status": "int", "bytes_sent": "bigint"}


def _pick_best(df: DataFrame, group: Sequence[str], extra: Sequence[str] = ("ua",)) -> DataFrame:
    """Per ``group``, the row greatest by ``RANK_ORDER`` compared as strings.

    The struct holds each stored column once, as text, in ranking order, then
    ``extra`` columns; numbers are cast back afterwards (text round-trips
    exactly), so the shuffled rows are no wider than the table.
    """
    ranked = F.struct(
        *[F.col(c).cast("string").alias(c) for c in RANK_ORDER],
        *[F.col(c).alias(c) for c in extra],
    )
    best = df.groupBy(*[F.col(c) for c in group]).agg(F.max(ranked).alias("_best"))
    out = [F.col(f"_best.{c}").cast(_TYPES.get(c, "string")).alias(c) for c in STORED_COLUMNS]
    out += [F.col(f"_best.{c}").alias(c) for c in extra]
    out += [F.col(c) for c in group if c not in STORED_COLUMNS and c not in extra]
    return best.select(*out)


def latest_visits(enriched: DataFrame, day_col: str = "day", keys: Sequence[str] | None = None) -> DataFrame:
    """One row per visit and day with its row key.

    ``enriched`` holds enriched access-log rows and a ``day_col`` column.
    ``keys`` defaults to the visit identity; ``["rowkey"]`` instead merges all
    rows sharing a row key, as a keyed store does.
    """
    keyed = with_row_key(enriched, day_col)
    if day_col != "day":
        keyed = keyed.withColumnRenamed(day_col, "day")
    group = ["day"] + list(keys if keys is not None else VISIT_KEY)
    extra = [] if "ua" in group else ["ua"]
    best = _pick_best(keyed, group, extra)
    return best.select(*STORED_COLUMNS, "ua", "day")


def latest_hits(timed: DataFrame, day_col: str = "day") -> DataFrame:
    """One row per visit and day of parsed lines that have a ``format_time``.

    Region, browser, system and row key follow from a visit's identity, so the
    row that ``latest_visits`` would keep is found from the other columns alone
    and only that row needs to be enriched.
    """
    own = ["format_time", "method", "protocol", "status", "bytes_sent"]
    ranked = F.struct(*[F.col(c).cast("string").alias(c) for c in own])
    best = timed.groupBy(F.col(day_col).alias("day"), *VISIT_KEY).agg(F.max(ranked).alias("_best"))
    return best.select("day", *VISIT_KEY, *[F.col(f"_best.{c}").cast(_TYPES.get(c, "string")).alias(c) for c in own])


def merge_visits(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two visit tables (with ``ua`` and ``day``) and keep, per visit
    identity and day, the higher-ranked row. Associative and idempotent, so
    batches can be merged in any order and re-applied."""
    cols = STORED_COLUMNS + ["ua", "day"]
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    return _pick_best(both, ["day"] + VISIT_KEY, []).select(*cols)


def to_cells(
    visits: DataFrame, family: str = FAMILY, fields: Sequence[str] = FIELD_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row key and non-null field: ``rowkey, family, qualifier, value``,
    after the columns ``keep`` of the visit."""
    as_text = visits.select(*keep, "rowkey", *[F.col(c).cast("string").alias(c) for c in fields])
    cells = as_text.unpivot([*keep, "rowkey"], list(fields), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        *keep, "rowkey", F.lit(family).alias("family"), "qualifier", "value"
    )


def from_cells(cells: DataFrame, qualifiers: Sequence[str], family: str = FAMILY) -> DataFrame:
    """Rebuild columns ``qualifiers`` (as strings) per row key from cells of
    ``family``; an absent cell is null. The qualifier list is given, so the
    pivot needs no extra pass to find its values."""
    own = cells.where(F.col("family") == F.lit(family))
    wide = own.groupBy("rowkey").pivot("qualifier", list(qualifiers)).agg(F.max("value"))
    return wide.select("rowkey", *[F.col(q).cast("string").alias(q) for q in qualifiers])


def first_per_rowkey(visits: DataFrame) -> DataFrame:
    """Keep one row per row key: the one the load's ordering ranks highest."""
    extra = [c for c in visits.columns if c not in STORED_COLUMNS]
    return _pick_best(visits, ["rowkey"], extra).select(*visits.columns)
