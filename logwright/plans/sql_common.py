"""Reference SQL shared by the jobs' own tests.

These fragments restate, in plain DuckDB SQL over the input tables
(``access_lines``, ``simple_lines``, ``text_lines``, ``order_messages``,
``ip_ranges``), what the jobs compute. Word lists and text patterns are shared
with the Spark code; all other logic is written from the rules, so that a
mistake in one does not cancel out in the other.
"""

from __future__ import annotations

from logwright.functions.regions import (
    AUTONOMOUS_REGIONS,
    INNER_MONGOLIA,
    MUNICIPALITIES,
    SPECIAL_REGIONS,
)
from logwright.functions.useragent import BROWSER_VERSION_PATTERNS, OS_VERSION_PATTERNS
from logwright.operators.access_log import ACCESS_LINE_PATTERN

ACCESS_PATTERN_SQL = ACCESS_LINE_PATTERN


def _quoted(items):
    return ", ".join(f"'{x}'" for x in items)


def ip_number_sql(ip: str) -> str:
    """Dotted IPv4 text to its number, null unless four octets 0-255."""
    parts = [f"TRY_CAST(split_part({ip}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    return (
        f"(CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND {parts[0]} <= 255 AND {parts[1]} <= 255 AND {parts[2]} <= 255 AND {parts[3]} <= 255 "
        f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END)"
    )


def dotted_sql(n: str) -> str:
    return (
        f"(CAST({n} // 16777216 AS VARCHAR) || '.' || CAST(({n} // 65536) % 256 AS VARCHAR) || '.' || "
        f"CAST(({n} // 256) % 256 AS VARCHAR) || '.' || CAST({n} % 256 AS VARCHAR))"
    )


def _through(rest: str, mark: str) -> str:
    return f"(CASE WHEN strpos({rest}, '{mark}') > 1 THEN substr({rest}, 1, strpos({rest}, '{mark}')) END)"


def region_sql(ip: str, loc: str) -> tuple[str, str, str]:
    """(country, province, city) SQL expressions for address ``ip`` at ``loc``."""
    blank = f"({ip} IS NULL OR regexp_full_match({ip}, '[\\x00-\\x20]*'))"
    default = f"({loc} IS NULL OR {loc} = '' OR {loc} = '局域网' OR regexp_matches({loc}, '^[\\x00-\\x20]*CZ88'))"
    sheng = f"strpos({loc}, '省')"
    p2 = f"substr({loc}, 1, 2)"
    country = (
        f"(CASE WHEN {blank} THEN NULL WHEN {default} THEN '中国' WHEN {sheng} > 1 THEN '中国' "
        f"WHEN length({loc}) = 1 THEN NULL WHEN {p2} = '内蒙' THEN '中国' "
        f"WHEN {p2} IN ({_quoted(AUTONOMOUS_REGIONS + MUNICIPALITIES + SPECIAL_REGIONS)}) THEN '中国' "
        f"ELSE {loc} END)"
    )
    province = (
        f"(CASE WHEN {blank} THEN NULL WHEN {default} THEN '上海市' WHEN {sheng} > 1 THEN substr({loc}, 1, {sheng}) "
        f"WHEN length({loc}) = 1 THEN NULL WHEN {p2} = '内蒙' THEN '{INNER_MONGOLIA}' "
        f"WHEN {p2} IN ({_quoted(AUTONOMOUS_REGIONS)}) THEN {p2} "
        f"WHEN {p2} IN ({_quoted(MUNICIPALITIES)}) THEN {p2} || '市' "
        f"WHEN {p2} IN ({_quoted(SPECIAL_REGIONS)}) THEN {p2} || '特别行政区' END)"
    )
    city = (
        f"(CASE WHEN {blank} THEN NULL WHEN {default} THEN NULL "
        f"WHEN {sheng} > 1 THEN {_through(f'substr({loc}, {sheng} + 1)', '市')} "
        f"WHEN length({loc}) = 1 THEN NULL WHEN {p2} = '内蒙' THEN {_through(f'substr({loc}, 4)', '市')} "
        f"WHEN {p2} IN ({_quoted(AUTONOMOUS_REGIONS)}) THEN {_through(f'substr({loc}, 3)', '市')} "
        f"WHEN {p2} IN ({_quoted(MUNICIPALITIES)}) THEN {_through(f'substr({loc}, 4)', '区')} END)"
    )
    return country, province, city


def browser_sql(ua: str) -> str:
    lo = f"lower({ua})"
    return (
        f"(CASE WHEN contains({lo}, 'bot') OR contains({lo}, 'spider') OR contains({lo}, 'crawl') THEN 'Robot' "
        f"WHEN contains({ua}, 'MetaSr') THEN 'Sogou Explorer' "
        f"WHEN contains({ua}, 'Edg/') OR contains({ua}, 'Edge/') THEN 'Edge' "
        f"WHEN contains({ua}, 'OPR/') OR contains({ua}, 'Opera') THEN 'Opera' "
        f"WHEN contains({ua}, 'Firefox/') THEN 'Firefox' WHEN contains({ua}, 'Chrome/') THEN 'Chrome' "
        f"WHEN contains({ua}, 'Safari/') THEN 'Safari' "
        f"WHEN contains({ua}, 'MSIE') OR contains({ua}, 'Trident/') THEN 'IE' "
        f"WHEN contains({ua}, 'CFNetwork') OR contains({ua}, 'Go-http-client') OR contains({ua}, 'curl') THEN 'Library' "
        f"ELSE 'unknown' END)"
    )


def os_sql(ua: str) -> str:
    return (
        f"(CASE WHEN contains({ua}, 'Windows') THEN 'Windows' WHEN contains({ua}, 'Android') THEN 'Android' "
        f"WHEN contains({ua}, 'iPhone') OR contains({ua}, 'iPad') THEN 'iOS' "
        f"WHEN contains({ua}, 'Mac OS X') THEN 'macOS' WHEN contains({ua}, 'Darwin') THEN 'Darwin' "
        f"WHEN contains({ua}, 'Linux') THEN 'Linux' ELSE 'unknown' END)"
    )


def version_sql(ua: str, name: str, patterns: dict[str, str]) -> str:
    arms = " ".join(
        f"WHEN {name} = '{label}' THEN nullif(translate(regexp_extract({ua}, '{pattern}', 1), '_', '.'), '')"
        for label, pattern in patterns.items()
    )
    return f"(CASE {arms} END)"


def page_id_sql(url: str) -> str:
    return f"coalesce(regexp_extract({url}, 'topicId=([0-9]+)', 1), '')"


CRC32_SQL_TEMPLATE = (
    "xor(list_reduce(flatten(list_transform(range(strlen({s})), lambda i: "
    "list_transform(range(8), lambda k: (('0x' || substr(hex(encode({s})), 2*i + 1, 2))::BIGINT >> k) & 1))), "
    "lambda acc, b: xor(acc >> 1, (xor(acc, b) & 1) * 3988292384), 4294967295::BIGINT), 4294967295)"
)


def crc32_sql(s: str) -> str:
    """CRC-32 (IEEE) of the UTF-8 bytes of ``s``, bit by bit (DuckDB has no crc32)."""
    return CRC32_SQL_TEMPLATE.format(s=s)


_GROUPS = ["ip", "g2", "g3", "t", "request", "status", "bytes", "host", "referer", "g10", "ua",
           "g12", "g13", "g14", "g15", "g16"]

# Readable access lines with their parsed and derived columns (no range lookup).
ACCESS_HITS_CTE = f"""
access_parsed AS (
  SELECT file_day, regexp_extract(value, '{ACCESS_PATTERN_SQL}', [{_quoted(_GROUPS)}]) AS g
  FROM access_lines
  WHERE regexp_full_match(value, '{ACCESS_PATTERN_SQL}')
),
access_fields AS (
  SELECT file_day, g.ip AS ip, g.t AS time_text, string_split(g.request, ' ') AS req,
         CAST(g.status AS INTEGER) AS status,
         CASE WHEN regexp_full_match(g.bytes, '[+-]?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes_sent,
         g.referer AS referer, g.ua AS ua
  FROM access_parsed
),
access_named AS (
  SELECT file_day, ip, req[1] AS method, req[2] AS url, req[3] AS protocol, status, bytes_sent, referer, ua,
         strftime(make_timestamp(epoch_us(try_strptime(substr(time_text, 2, length(time_text) - 2),
                  '%d/%b/%Y:%H:%M:%S %z')) + 28800000000), '%Y%m%d%H%M') AS format_time,
         {browser_sql('ua')} AS browser_name,
         {os_sql('ua')} AS os_name
  FROM access_fields
),
access_hits AS (
  SELECT *, {version_sql('ua', 'browser_name', BROWSER_VERSION_PATTERNS)} AS browser_version,
         {version_sql('ua', 'os_name', OS_VERSION_PATTERNS)} AS os_version
  FROM access_named
)"""

_C, _P, _Y = region_sql("h.ip", "h.location")

# Readable access lines with location and region as well.
ACCESS_LOCATED_CTE = ACCESS_HITS_CTE + f""",
access_looked_up AS (
  SELECT a.*, CASE WHEN r.begin_ip IS NULL THEN '未知国家' ELSE r.location END AS location
  FROM access_hits a LEFT JOIN ip_ranges r ON {ip_number_sql('a.ip')} BETWEEN r.begin_ip AND r.end_ip
),
access_located AS (
  SELECT h.*, {_C} AS country, {_P} AS province, {_Y} AS city FROM access_looked_up h
)"""

# Visits of every day: one row per (file_day, referer, url, ip, ua), the row
# with the greatest format_time, then the other columns as text.
DAY_VISITS_CTE = ACCESS_LOCATED_CTE + f""",
visit_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY file_day, referer, url, ip, ua
    ORDER BY format_time DESC NULLS LAST, method DESC NULLS LAST, protocol DESC NULLS LAST,
             CAST(status AS VARCHAR) DESC NULLS LAST, CAST(bytes_sent AS VARCHAR) DESC NULLS LAST) AS rn
  FROM access_located
),
all_visits AS (
  SELECT file_day || '_' || CAST({crc32_sql("coalesce(referer, 'null') || coalesce(url, 'null') || coalesce(ip, 'null') || coalesce(ua, 'null')")} AS VARCHAR) AS rowkey,
         ip, country, province, city, format_time, method, url, protocol, status, bytes_sent, referer,
         browser_name, browser_version, os_name, os_version, file_day AS day
  FROM visit_ranked WHERE rn = 1 AND regexp_full_match(file_day, '[0-9]{{8}}')
)"""

LATEST_DAY_SQL = "(SELECT max(file_day) FROM access_lines WHERE regexp_full_match(file_day, '[0-9]{8}'))"

# Visits of the latest day only (the day reports' default day).
LATEST_DAY_VISITS_CTE = DAY_VISITS_CTE.replace(
    "FROM access_lines\n  WHERE regexp_full_match",
    f"FROM access_lines\n  WHERE file_day = {LATEST_DAY_SQL} AND regexp_full_match",
)

# Simple-log lines that can be read, with ip, method, url (null for blank lines).
SIMPLE_VALID_CTE = """
simple_tokens AS (
  SELECT value, regexp_full_match(value, '\\s*') AS blank,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM simple_lines
),
simple_valid AS (
  SELECT value,
         CASE WHEN blank THEN NULL ELSE toks[1] END AS ip,
         CASE WHEN blank THEN NULL ELSE toks[2] END AS method,
         CASE WHEN blank THEN NULL ELSE toks[3] END AS url
  FROM simple_tokens WHERE blank OR (len(toks) >= 3 AND toks[1] <> '')
)"""

_SC, _SP, _SY = region_sql("s.ip", "s.location")

SIMPLE_LOCATED_CTE = SIMPLE_VALID_CTE + f""",
simple_looked_up AS (
  SELECT v.*, CASE WHEN r.begin_ip IS NULL THEN '未知国家' ELSE r.location END AS location
  FROM simple_valid v LEFT JOIN ip_ranges r ON {ip_number_sql('v.ip')} BETWEEN r.begin_ip AND r.end_ip
),
simple_located AS (
  SELECT s.*, {_SC} AS country, {_SP} AS province, {_SY} AS city, {page_id_sql('s.url')} AS page_id
  FROM simple_looked_up s
)"""

# Lower-cased tokens of every text line (Java split and full lower-casing:
# dotted capital I keeps its dot, a final capital sigma becomes ς).
TEXT_TOKENS_CTE = """
raw_tokens AS (
  SELECT unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS tok
  FROM text_lines
),
text_tokens AS (
  SELECT lower(replace(regexp_replace(tok, '(\\pL\\pM*)Σ(\\PL|$)', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775))) AS word
  FROM raw_tokens
)"""

# Order messages with fields, day, paid, amount and validity.
ORDERS_CTE = """
order_obj AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_obj
  FROM order_messages
),
order_fields AS (
  SELECT *,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.time') AS time,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.userid') AS userid,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.courseid') AS courseid,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.fee') AS fee,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.flag') AS flag,
    json_extract_string(CASE WHEN is_obj THEN value END, '$.orderid') AS orderid
  FROM order_obj
),
order_checked AS (
  SELECT *, coalesce(flag = '1', false) AS paid,
    CASE WHEN regexp_full_match(fee, '[+-]?[0-9]+') THEN TRY_CAST(fee AS BIGINT) END AS fee_num,
    substr(time, 1, 8) AS day
  FROM order_fields
),
order_all AS (
  SELECT *, CASE WHEN paid THEN fee_num ELSE 0 END AS amount,
    coalesce(value IS NOT NULL AND is_obj AND time IS NOT NULL AND length(time) >= 8
             AND (NOT paid OR fee_num IS NOT NULL), false) AS is_valid
  FROM order_checked
),
valid_orders AS (SELECT * FROM order_all WHERE is_valid)"""

# The same for the messages of the checkout service.
CHECKOUTS_CTE = ORDERS_CTE.replace("topic, kafka_partition, kafka_offset, kafka_ts, value", "msg_id, received_at, value").replace(
    "FROM order_messages", "FROM checkout_messages"
)
