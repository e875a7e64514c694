"""Time parsing and printing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC of a fixed offset such as ``+08:00`` or ``-0530``."""
    sign = -1 if offset.startswith("-") else 1
    digits = offset.lstrip("+-").replace(":", "")
    return sign * (int(digits[:2]) * 3600 + int(digits[2:4] or 0) * 60)


def _local_parts(ts: Column, tz: str):
    """(date, second of day) of instant ``ts`` at the fixed offset ``tz``.

    Pure epoch arithmetic on zone-free types: any step through the session
    zone (``date_format`` on a timestamp, ``convert_timezone``) would shift
    instants that fall into that zone's daylight-saving gap.
    """
    secs = F.unix_seconds(ts) + F.lit(offset_seconds(tz))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / F.lit(86400)).cast("int"))
    return day, F.pmod(secs, F.lit(86400))


def _digits(value: Column, width: int) -> Column:
    """``value`` in decimal, left-padded with zeros to ``width`` (much cheaper
    per row than ``format_string``)."""
    return F.lpad(value.cast("string"), width, "0")


def _date_text(day: Column) -> Column:
    return F.concat(_digits(F.year(day), 4), _digits(F.month(day), 2), _digits(F.dayofmonth(day), 2))


def local_minute_text(ts: Column, tz: str = LOCAL_OFFSET) -> Column:
    """``yyyyMMddHHmm`` of instant ``ts`` at offset ``tz``; null for null."""
    day, sod = _local_parts(ts, tz)
    hour = F.floor(sod / F.lit(3600))
    minute = F.floor(F.pmod(sod, F.lit(3600)) / F.lit(60))
    return F.concat(_date_text(day), _digits(hour, 2), _digits(minute, 2))


def local_second_text(ts: Column, tz: str = LOCAL_OFFSET) -> Column:
    """``yyyyMMddHHmmss`` of instant ``ts`` at offset ``tz``; null for null."""
    return F.concat(local_minute_text(ts, tz), _digits(F.pmod(F.unix_seconds(ts), F.lit(60)), 2))


def local_day_text(ts: Column, tz: str = LOCAL_OFFSET) -> Column:
    """``yyyyMMdd`` of instant ``ts`` at offset ``tz``; null for null."""
    day, _ = _local_parts(ts, tz)
    return _date_text(day)


def log_time_instant(bracketed: Column) -> Column:
    """Instant of a ``[dd/MMM/yyyy:HH:mm:ss Z]`` log time; null when unreadable."""
    inner = bracketed.substr(F.lit(2), F.length(bracketed) - 2)
    return F.try_to_timestamp(inner, F.lit(LOG_TIME_FORMAT))


def log_time_minute(bracketed: Column, tz: str = LOCAL_OFFSET) -> Column:
    """``yyyyMMddHHmm`` of a bracketed log time in zone ``tz``, or null."""
    return local_minute_text(log_time_instant(bracketed), tz)


def local_compact_time_instant(text: Column, offset: str = "+0800") -> Column:
    """Instant of ``yyyyMMddHHmmss`` local time at a fixed offset, or null."""
    return F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit("yyyyMMddHHmmssZ"))


def calendar_date(day: Column) -> Column:
    """The date of a ``yyyyMMdd`` text; null unless it is eight digits that name a real day."""
    parts = F.concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    return F.when(day.rlike(r"^[0-9]{8}\z"), parts.try_cast("date"))


def day_text(date: Column) -> Column:
    """``yyyyMMdd`` of a date; null for null."""
    return _date_text(date)
