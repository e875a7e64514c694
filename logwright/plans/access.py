"""Jobs over the raw access log: enrichment, rejects and hit statistics.

A hit is one readable line, repeats included; its day is the folder day
(``file_day``), not the line's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.config import run_folder
from logwright.functions.ipaddr import ip_to_number
from logwright.functions.referer import referer_host
from logwright.functions.regions import region
from logwright.functions.useragent import ROBOT
from logwright.operators import approx
from logwright.operators.access_log import (
    access_log_rejects as rejects_of,
    enrich_access_log,
    hits,
    parse_access_log,
)
from logwright.operators.geo import UNKNOWN_LOCATION, geolocate
from logwright.operators.topk import top_k_per_group
from logwright.operators.visits import with_row_key
from logwright.plans.common import latest_file_day, share, table
from logwright.plans.sql_common import (
    ACCESS_HITS_CTE,
    ACCESS_LOCATED_CTE,
    ACCESS_PATTERN_SQL,
    LATEST_DAY_SQL,
    crc32_sql,
    ip_number_sql,
    region_sql,
)

ENRICH_COLUMNS = [
    "ip", "format_time", "method", "url", "protocol", "status", "bytes_sent", "referer", "ua",
    "country", "province", "city", "browser_name", "browser_version", "os_name", "os_version",
    "file_day",
]


def access_log_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines enriched with region, browser, OS and local minute;
    unreadable lines are written to a rejects folder."""
    lines = table(spark, data_dir, "access_lines")
    rejects_of(lines).write.parquet(f"{run_folder(spark, 'access_rejects')}/rejects")
    return enrich_access_log(lines, table(spark, data_dir, "ip_ranges")).select(*ENRICH_COLUMNS)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the access-log parser cannot read."""
    return rejects_of(table(spark, data_dir, "access_lines")).select("value", "file_day")


def client_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct client address (first token of a line) with its number,
    location, area and region."""
    lines = table(spark, data_dir, "access_lines")
    ips = lines.select(F.substring_index("value", " ", 1).alias("ip")).where(F.col("ip") != "").distinct()
    located = geolocate(ips, table(spark, data_dir, "ip_ranges"), "ip")
    r = region(F.col("ip"), F.col("location"))
    return located.select(
        "ip", ip_to_number(F.col("ip")).alias("num"), "location", "area",
        r["country"].alias("country"), r["province"].alias("province"), r["city"].alias("city"),
    )


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits(table(spark, data_dir, "access_lines"))


def _located_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_access_log(table(spark, data_dir, "access_lines"), table(spark, data_dir, "ip_ranges"))


def unknown_location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hits whose address has no location."""
    parsed = parse_access_log(table(spark, data_dir, "access_lines"))
    located = geolocate(parsed.select("ip", "file_day"), table(spark, data_dir, "ip_ranges"), "ip")
    return (
        located.groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("location") == F.lit(UNKNOWN_LOCATION)).alias("unlocated_hits"),
        )
        .withColumn("unlocated_share", share("unlocated_hits", "hits"))
    )


def referer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per referring host (null for no host)."""
    return (
        _hits(spark, data_dir)
        .select(referer_host(F.col("referer")).alias("host"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_urls_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs of each day."""
    counts = (
        _hits(spark, data_dir)
        .groupBy("file_day", "url")
        .agg(F.count("url").alias("hits"))
        .where("hits > 0")  # after grouping, so that the parsing is not repeated in a filter
    )
    top = top_k_per_group(counts, k, ["file_day"], [F.col("hits").desc(), F.col("url").asc()])
    return top.select("file_day", "rank", "url", "hits")


def hot_client_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most hits on each day, with their crawler hits."""
    counts = (
        _hits(spark, data_dir)
        .groupBy("file_day", "ip")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("browser_name") == F.lit(ROBOT)).alias("robot_hits"),
        )
    )
    top = top_k_per_group(counts, k, ["file_day"], [F.col("hits").desc(), F.col("ip").asc()])
    return top.select("file_day", "rank", "ip", "hits", "robot_hits")


def error_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server error (5xx) rate per local minute."""
    return (
        _hits(spark, data_dir)
        .groupBy(F.col("format_time").alias("minute"))
        .agg(
            F.count("format_time").alias("hits"),
            F.count_if(F.col("status").between(500, 599)).alias("error_hits"),
        )
        .where("hits > 0")  # after grouping, so that the parsing is not repeated in a filter
        .withColumn("error_rate", share("error_hits", "hits"))
    )


def status_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per response status and day."""
    return _hits(spark, data_dir).groupBy("file_day", "status").agg(F.count(F.lit(1)).alias("hits"))


def bytes_by_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes sent per region and day."""
    return (
        _located_hits(spark, data_dir)
        .groupBy("file_day", "country", "province")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per local minute of the line's own time (null: unreadable time)."""
    return (
        _hits(spark, data_dir)
        .groupBy(F.col("format_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def robot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hits that come from crawlers."""
    return (
        _hits(spark, data_dir)
        .groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("browser_name") == F.lit(ROBOT)).alias("robot_hits"),
        )
        .withColumn("robot_share", share("robot_hits", "hits"))
    )


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client address strings per day.

    Grouping on (day, address) first makes the distinct count a two-level
    aggregation with map-side combining, instead of one task per day holding
    every address of that day.
    """
    pairs = _hits(spark, data_dir).groupBy("file_day", "ip").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("file_day").agg(F.count(F.lit(1)).alias("visitors"))


def hits_versus_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hits against distinct (referer, url, ip, ua) visits per day."""
    per_visit = (
        _hits(spark, data_dir)
        .groupBy("file_day", "referer", "url", "ip", "ua")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_visit.groupBy("file_day")
        .agg(F.sum("_n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("visits"))
        .withColumn("repeat_ratio", share("hits", "visits"))
    )


def late_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines filed under a day other than their own local day, per day."""
    h = _hits(spark, data_dir)
    own_day = F.col("format_time").substr(1, 8)
    return h.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(own_day != F.col("file_day")).alias("late_hits"),
        F.count_if(F.col("format_time").isNull()).alias("unread_hits"),
    )


def rowkey_collisions(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Row keys of one day shared by distinct visits (a keyed store would merge them)."""
    lines = table(spark, data_dir, "access_lines")
    day = day or latest_file_day(lines)
    visits = (
        parse_access_log(lines.where(F.col("file_day") == F.lit(day)))
        .select("referer", "url", "ip", "ua", F.lit(day).alias("day"))
        .distinct()
    )
    keyed = with_row_key(visits)
    return (
        keyed.groupBy("rowkey")
        .agg(F.count(F.lit(1)).alias("n_visits"))
        .where(F.col("n_visits") >= 2)
    )


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day: distinct client addresses, those seen on no earlier day
    (new) and the rest (returning).

    Hits are reduced to distinct (day, address) pairs first; the first day of
    each address is then a window over that address's days only, so no task
    holds more than one address's day list.
    """
    pairs = _hits(spark, data_dir).select("file_day", "ip").distinct()
    first = pairs.withColumn("_first", F.min("file_day").over(Window.partitionBy("ip")))
    return (
        first.groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.col("file_day") == F.col("_first")).alias("new_visitors"),
        )
        .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))
    )


def hourly_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per log day, local hour (``yyyyMMddHH``, null when the time is
    unreadable) and status class (``2xx``, ``3xx``, ...)."""
    h = _hits(spark, data_dir)
    hour = F.col("format_time").substr(1, 10)
    status_class = F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))
    return h.groupBy("file_day", hour.alias("hour"), status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per day (HyperLogLog++)."""
    return approx.approx_distinct(_hits(spark, data_dir), ["file_day"], "ip", "visitors_est")


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per day."""
    return approx.approx_quantiles(
        _hits(spark, data_dir), ["file_day"], "bytes_sent", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def page_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times per page path: hits, mean, median, 95th percentile, maximum.

    Equal times of a path are counted together first. A busy path thus has one
    row for each different time, over which its exact percentiles are found.
    """
    lines = table(spark, data_dir, "access_lines").withColumn("_last", F.substring_index("value", " ", -1))
    timed = parse_access_log(lines).select(
        F.substring_index("url", "?", 1).alias("path"),
        F.when(F.col("_last").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("_last").cast("double")).alias("seconds"),
    )
    usable = F.col("path").isNotNull() & F.col("seconds").isNotNull()
    # Filtered after grouping, so that the parsing is not repeated in a filter.
    counts = timed.groupBy("path", "seconds").agg(F.count_if(usable).alias("n")).where("n > 0")
    up_to = F.sum("n").over(Window.partitionBy("path").orderBy("seconds"))
    ranked = counts.select("*", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy("path")).alias("hits"))

    def percentile(p: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("hits") * p, F.col("seconds")))

    return ranked.groupBy("path").agg(
        F.sum("n").cast("bigint").alias("hits"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("avg_seconds"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


# ---------------------------------------------------------------- reference SQL

ACCESS_LOG_ENRICH_SQL = f"""
WITH {ACCESS_LOCATED_CTE}
SELECT ip, format_time, method, url, protocol, status, bytes_sent, referer, ua, country, province, city,
       browser_name, browser_version, os_name, os_version, file_day
FROM access_located
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT value, file_day FROM access_lines WHERE NOT regexp_full_match(value, '{ACCESS_PATTERN_SQL}')
"""

_GC, _GP, _GY = region_sql("g.ip", "g.location")

CLIENT_GEOLOCATION_SQL = f"""
WITH ips AS (
  SELECT DISTINCT split_part(value, ' ', 1) AS ip FROM access_lines WHERE split_part(value, ' ', 1) <> ''
), looked_up AS (
  SELECT i.ip, {ip_number_sql('i.ip')} AS num,
         CASE WHEN r.begin_ip IS NULL THEN '未知国家' ELSE r.location END AS location,
         CASE WHEN r.begin_ip IS NULL THEN '未知地区' ELSE r.area END AS area
  FROM ips i LEFT JOIN ip_ranges r ON {ip_number_sql('i.ip')} BETWEEN r.begin_ip AND r.end_ip
)
SELECT ip, num, location, area, {_GC} AS country, {_GP} AS province, {_GY} AS city FROM looked_up g
"""

UNKNOWN_LOCATION_SHARE_SQL = f"""
WITH {ACCESS_LOCATED_CTE}
SELECT file_day, count(*) AS hits, count(*) FILTER (WHERE location = '未知国家') AS unlocated_hits,
       (count(*) FILTER (WHERE location = '未知国家'))::DOUBLE / count(*) AS unlocated_share
FROM access_located GROUP BY file_day
"""

REFERER_HOST_COUNTS_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT CASE WHEN strpos(referer, '://') > 0 THEN
         translate(regexp_extract(referer, '://([^/?#:]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       END AS host, count(*) AS hits
FROM access_hits GROUP BY 1
"""

TOP_URLS_DAILY_SQL = f"""
WITH {ACCESS_HITS_CTE}, counts AS (
  SELECT file_day, url, count(*) AS hits FROM access_hits WHERE url IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_day ORDER BY hits DESC, url) AS INTEGER) AS rank FROM counts
)
SELECT file_day, rank, url, hits FROM ranked WHERE rank <= 10
"""

HOT_CLIENT_REPORT_SQL = f"""
WITH {ACCESS_HITS_CTE}, counts AS (
  SELECT file_day, ip, count(*) AS hits, count(*) FILTER (WHERE browser_name = 'Robot') AS robot_hits
  FROM access_hits GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_day ORDER BY hits DESC, ip) AS INTEGER) AS rank FROM counts
)
SELECT file_day, rank, ip, hits, robot_hits FROM ranked WHERE rank <= 10
"""

ERROR_RATE_PER_MINUTE_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT format_time AS minute, count(*) AS hits, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS error_hits,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate
FROM access_hits WHERE format_time IS NOT NULL GROUP BY 1
"""

STATUS_COUNTS_DAILY_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT file_day, status, count(*) AS hits FROM access_hits GROUP BY ALL
"""

BYTES_BY_REGION_DAILY_SQL = f"""
WITH {ACCESS_LOCATED_CTE}
SELECT file_day, country, province, count(*) AS hits, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes
FROM access_located GROUP BY ALL
"""

TRAFFIC_PER_MINUTE_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT format_time AS minute, count(*) AS hits FROM access_hits GROUP BY 1
"""

ROBOT_TRAFFIC_SHARE_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT file_day, count(*) AS hits, count(*) FILTER (WHERE browser_name = 'Robot') AS robot_hits,
       (count(*) FILTER (WHERE browser_name = 'Robot'))::DOUBLE / count(*) AS robot_share
FROM access_hits GROUP BY file_day
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT file_day, count(DISTINCT ip) AS visitors FROM access_hits GROUP BY file_day
"""

HITS_VERSUS_VISITS_SQL = f"""
WITH {ACCESS_HITS_CTE}, v AS (
  SELECT file_day, count(*) AS n FROM access_hits GROUP BY file_day, referer, url, ip, ua
)
SELECT file_day, CAST(sum(n) AS BIGINT) AS hits, count(*) AS visits, sum(n)::DOUBLE / count(*) AS repeat_ratio
FROM v GROUP BY file_day
"""

LATE_LINE_COUNTS_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT file_day, count(*) AS hits,
       count(*) FILTER (WHERE substr(format_time, 1, 8) <> file_day) AS late_hits,
       count(*) FILTER (WHERE format_time IS NULL) AS unread_hits
FROM access_hits GROUP BY file_day
"""

ROWKEY_COLLISIONS_SQL = f"""
WITH {ACCESS_HITS_CTE}, v AS (
  SELECT DISTINCT referer, url, ip, ua FROM access_hits WHERE file_day = {LATEST_DAY_SQL}
), k AS (
  SELECT {LATEST_DAY_SQL} || '_' || CAST({crc32_sql("coalesce(referer, 'null') || coalesce(url, 'null') || coalesce(ip, 'null') || coalesce(ua, 'null')")} AS VARCHAR) AS rowkey
  FROM v
)
SELECT rowkey, count(*) AS n_visits FROM k GROUP BY rowkey HAVING count(*) >= 2
"""

NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH {ACCESS_HITS_CTE}, pairs AS (
  SELECT DISTINCT file_day, ip FROM access_hits
), firsts AS (
  SELECT ip, min(file_day) AS first_day FROM pairs GROUP BY ip
)
SELECT p.file_day, count(*) AS visitors, count(*) FILTER (WHERE p.file_day = f.first_day) AS new_visitors,
       count(*) - count(*) FILTER (WHERE p.file_day = f.first_day) AS returning_visitors
FROM pairs p JOIN firsts f USING (ip) GROUP BY p.file_day
"""

HOURLY_STATUS_CLASSES_SQL = f"""
WITH {ACCESS_HITS_CTE}
SELECT file_day, substr(format_time, 1, 10) AS hour, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class,
       count(*) AS hits
FROM access_hits GROUP BY ALL
"""

PAGE_LATENCY_REPORT_SQL = f"""
WITH {ACCESS_HITS_CTE}, lines AS (
  SELECT string_split(g.request, ' ')[2] AS url, g.g16 AS took FROM access_parsed
), timed AS (
  SELECT string_split(url, '?')[1] AS path, took::DOUBLE AS seconds
  FROM lines WHERE url IS NOT NULL AND regexp_full_match(took, '[0-9]+([.][0-9]+)?')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY seconds) AS k, count(*) OVER (PARTITION BY path) AS hits FROM timed
)
SELECT path, count(*) AS hits, avg(seconds) AS avg_seconds,
       max(seconds) FILTER (WHERE k = (50 * hits + 99) // 100) AS p50_seconds,
       max(seconds) FILTER (WHERE k = (95 * hits + 99) // 100) AS p95_seconds, max(seconds) AS max_seconds
FROM ranked GROUP BY path
"""
