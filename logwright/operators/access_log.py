"""Nginx-style access logs: parsing, rejects and enrichment.

A line is readable when it fully matches ``ACCESS_LINE_PATTERN``. The host
(group 8) stands before the referer. The request (group 5) splits on spaces
into method, URL and protocol, missing parts null.

The pattern is evaluated once per line, to decide readability; the fields of
a readable line are then cut out by a left-to-right scan (see ``_fields``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions import on_columns
from logwright.functions.times import LOCAL_OFFSET, local_minute_text, log_time_instant
from logwright.functions.useragent import browser_name, clean_version, os_name, raw_browser_version, raw_os_version
from logwright.operators.geo import geolocate, with_region

ACCESS_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) (\[[^\]]+\]) "([^"]*)" (\d{3}) (\S+) "([^"]*)" "([^"]*)" '
    r'(\S+) "([^"]*)" "([^"]*)" (\S+) (\S+) (\S+) (\S+)\z'
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

PARSED_COLUMNS = [
    "ip", "time", "method", "url", "protocol", "status", "bytes_sent", "referer", "ua",
]

ENRICHED_COLUMNS = [
    "ip", "format_time", "method", "url", "protocol", "status", "bytes_sent", "referer", "ua",
    "country", "province", "city", "browser_name", "browser_version", "os_name", "os_version",
]

ENRICHED_SCHEMA = (
    "ip string, format_time string, method string, url string, protocol string, status int, "
    "bytes_sent bigint, referer string, ua string, country string, province string, city string, "
    "browser_name string, browser_version string, os_name string, os_version string, file_day string"
)


def is_access_line(value) -> F.Column:
    return F.coalesce(value.rlike(ACCESS_LINE_PATTERN), F.lit(False))


def _positions(df: DataFrame, value_col: str) -> DataFrame:
    r"""Add the 1-based delimiter positions of a line matching ``ACCESS_LINE_PATTERN``.

    For a matching line each group ends at the first delimiter after it:
    ``\S+`` groups hold no space, quoted groups no double quote and the time
    no ``]``, and fields are separated by single spaces. A left-to-right scan
    therefore finds the same groups as the pattern, with a few ``locate``
    calls. Each position is its own column so that the optimizer computes it
    once instead of inlining the chain into every field.
    """
    value = F.col(value_col)

    def loc(ch, start):
        return F.call_function("locate", F.lit(ch), value, start)

    ip_end = F.instr(value, " ")
    time_start = loc(" ", loc(" ", ip_end + 1) + 1) + 1
    first = df.select("*", ip_end.alias("_ip_end"), time_start.alias("_time_start"))
    time_end = loc("]", F.col("_time_start")) + 1
    request_end = loc('"', time_end + 2)
    second = first.select("*", time_end.alias("_time_end"), request_end.alias("_request_end"))
    bytes_end = loc(" ", F.col("_request_end") + 6)
    host_end = loc('"', bytes_end + 2)
    referer_end = loc('"', host_end + 3)
    third = second.select(
        "*", bytes_end.alias("_bytes_end"), host_end.alias("_host_end"), referer_end.alias("_referer_end")
    )
    ua_start = loc(" ", F.col("_referer_end") + 2) + 2
    return third.select("*", ua_start.alias("_ua_start"), loc('"', ua_start).alias("_ua_end"))


def parse_access_log(
    lines: DataFrame, value_col: str = "value", keep_invalid: bool = False, with_host: bool = False
) -> DataFrame:
    """Readable lines with the parsed fields and every other input column
    (``file_day``...) kept; ``value`` itself is dropped.

    With ``keep_invalid`` every line is kept instead, with ``value``, an
    ``is_valid`` flag and null fields for lines the pattern does not match.
    ``with_host`` adds the ``host`` that the request was sent to.
    """
    if keep_invalid:
        return _parse_all(lines, value_col)
    value = F.col(value_col)
    keep = [c for c in lines.columns if c != value_col]

    def cut(start, end):
        return value.substr(start, end - start)

    pos = _positions(lines.where(is_access_line(value)), value_col)
    fields = pos.select(
        cut(F.lit(1), F.col("_ip_end")).alias("ip"),
        cut(F.col("_time_start"), F.col("_time_end")).alias("time"),
        F.split(cut(F.col("_time_end") + 2, F.col("_request_end")), " ", -1).alias("_request"),
        value.substr(F.col("_request_end") + 2, F.lit(3)).cast("int").alias("status"),
        cut(F.col("_request_end") + 6, F.col("_bytes_end")).alias("_bytes"),
        cut(F.col("_host_end") + 3, F.col("_referer_end")).alias("referer"),
        cut(F.col("_ua_start"), F.col("_ua_end")).alias("ua"),
        *([cut(F.col("_bytes_end") + 2, F.col("_host_end")).alias("host")] if with_host else []),
        *keep,
    )
    return fields.select(
        "ip",
        "time",
        F.get("_request", 0).alias("method"),
        F.get("_request", 1).alias("url"),
        F.get("_request", 2).alias("protocol"),
        "status",
        F.when(F.col("_bytes").rlike(INTEGER_TEXT), F.col("_bytes").try_cast("bigint")).alias("bytes_sent"),
        "referer",
        "ua",
        *(["host"] if with_host else []),
        *keep,
    )


def _parse_all(lines: DataFrame, value_col: str) -> DataFrame:
    flagged = lines.withColumn("is_valid", is_access_line(F.col(value_col)))
    valid = parse_access_log(flagged.where(F.col("is_valid")).withColumn("_line", F.col(value_col)), value_col)
    valid = valid.withColumnRenamed("_line", value_col)
    fields = [c for c in valid.columns if c not in flagged.columns]
    invalid = flagged.where(~F.col("is_valid")).select(
        *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in fields], *flagged.columns
    )
    return valid.unionByName(invalid)


def access_log_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines the parser cannot read, unchanged, with their other columns."""
    return lines.where(~is_access_line(F.col(value_col)))


def with_user_agent(df: DataFrame, ua_col: str = "ua") -> DataFrame:
    """Add ``browser_name, os_name, browser_version, os_version`` from the agent.

    The version patterns run once per line: the matched text is its own
    column before it is cleaned, since an expression repeated inside a
    CASE branch would be evaluated again.
    """
    names = df.withColumns(
        {"browser_name": on_columns(browser_name, ua_col), "os_name": on_columns(os_name, ua_col)}
    )
    raw = names.withColumns(
        {
            "_browser_version": on_columns(raw_browser_version, ua_col, "browser_name"),
            "_os_version": on_columns(raw_os_version, ua_col, "os_name"),
        }
    )
    return raw.select(
        *names.columns,
        on_columns(clean_version, "_browser_version").alias("browser_version"),
        on_columns(clean_version, "_os_version").alias("os_version"),
    )


def with_format_time(df: DataFrame, tz: str = LOCAL_OFFSET, time_col: str = "time") -> DataFrame:
    """Add ``format_time``, the ``yyyyMMddHHmm`` of the bracketed log time at
    the fixed offset ``tz`` (null when unreadable). The parsed instant is a
    column of its own so the date parser runs once per line."""
    staged = df.select("*", on_columns(log_time_instant, time_col).alias("_instant"))
    minute = on_columns(local_minute_text, "_instant") if tz == LOCAL_OFFSET else local_minute_text(F.col("_instant"), tz)
    return staged.select(*df.columns, minute.alias("format_time"))


def enrich_parsed(parsed: DataFrame, ranges: DataFrame, *, check_ranges: bool = True) -> DataFrame:
    """Parsed lines with local minute, region, browser and operating system."""
    keep = [c for c in parsed.columns if c not in PARSED_COLUMNS]
    located = geolocate(parsed, ranges, "ip", check=check_ranges)
    out = with_user_agent(with_format_time(with_region(located)))
    return out.select(
        "ip", "format_time", "method", "url", "protocol", "status", "bytes_sent", "referer", "ua",
        "country", "province", "city", "browser_name", "browser_version", "os_name", "os_version",
        *keep,
    )


def enrich_access_log(lines: DataFrame, ranges: DataFrame, value_col: str = "value", **kw) -> DataFrame:
    """Readable lines enriched with region, browser, OS and local minute; one
    row per readable line, repeats kept."""
    return enrich_parsed(parse_access_log(lines, value_col), ranges, **kw)


def hits(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Readable lines with the derived columns that need no range lookup:
    local minute, browser and OS. A hit is one such line."""
    return with_user_agent(with_format_time(parse_access_log(lines, value_col)))
