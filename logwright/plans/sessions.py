"""Visit sessions of the access log.

A session is a run of hits from one client (address and user agent) on one
log day in which consecutive hits are at most a gap apart (30 minutes by
default); a longer silence starts a new session. Hits are first collapsed to one row per client and second, which
map-side aggregation does before any shuffle, so even a crawler sending a
large share of all traffic contributes at most one row per second; the
sessions are then formed by Spark's ``session_window``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.functions import on_columns
from logwright.functions.times import local_second_text, log_time_instant
from logwright.functions.useragent import ROBOT, browser_name
from logwright.operators.access_log import parse_access_log
from logwright.operators.paths import common_paths
from logwright.plans.common import table
from logwright.plans.sql_common import ACCESS_HITS_CTE, browser_sql

SESSION_GAP = "30 minutes"
CLIENT = ["file_day", "ip", "ua"]


def sessions(parsed: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """One row per session: ``file_day, ip, ua, start, end, hits``.

    Hits with an unreadable time belong to no session.
    """
    timed = parsed.select("file_day", "ip", "ua", on_columns(log_time_instant, "time").alias("at"))
    points = timed.where(F.col("at").isNotNull()).groupBy("file_day", "ip", "ua", "at").agg(
        F.count(F.lit(1)).alias("n")
    )
    grouped = points.groupBy("file_day", "ip", "ua", F.session_window("at", gap).alias("w")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.sum("n").cast("bigint").alias("hits")
    )
    return grouped.drop("w")


def session_summary(found: DataFrame) -> DataFrame:
    """Per log day: sessions, their hits, single-hit sessions and the mean
    session length in seconds (first to last hit)."""
    seconds = F.unix_seconds("end") - F.unix_seconds("start")
    return found.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").cast("bigint").alias("session_hits"),
        F.count_if(F.col("hits") == 1).alias("single_hit_sessions"),
        F.avg(seconds).cast("double").alias("avg_session_seconds"),
    )


def session_hits(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Hits with the ``start`` of their session: client, ``start``, ``at``, ``url``
    and the number ``n`` of such hits.

    Session starts are found over the seconds at which a client was active, at
    most 86,400 a day. Its hits then meet their start by client and second, so
    a crawler's hits are never gathered in one task.
    """
    timed = parsed.select(*CLIENT, "url", on_columns(log_time_instant, "time").alias("at"))
    hits = timed.groupBy(*CLIENT, "at", "url").agg(F.count("at").alias("n")).where("n > 0")
    by_client = Window.partitionBy(*CLIENT).orderBy("at")
    silence = F.unix_seconds("at") - F.unix_seconds(F.lag("at").over(by_client))
    active = hits.select(*CLIENT, "at").distinct().withColumn("silence", silence)
    begins = F.when(F.col("silence").isNull() | (F.col("silence") > gap_seconds), F.col("at"))
    starts = active.select(*[F.col(c).alias(f"_{c}") for c in [*CLIENT, "at"]], F.last(begins, ignorenulls=True).over(by_client).alias("start"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*CLIENT, "at"]]
    return hits.join(starts, same).select(*CLIENT, "start", "at", "url", "n")


def session_pages(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session with its hits, distinct pages and duration."""
    pages = session_hits(parsed, gap_seconds).groupBy(*CLIENT, "start", "url").agg(F.sum("n").alias("n"), F.max("at").alias("end"))
    found = pages.groupBy(*CLIENT, "start").agg(
        F.max("end").alias("end"), F.sum("n").cast("bigint").alias("hits"), F.count("url").alias("pages")
    )
    return found.select(
        *CLIENT,
        local_second_text(F.col("start")).alias("session_start"),
        local_second_text(F.col("end")).alias("session_end"),
        "hits",
        "pages",
        (F.unix_seconds("end") - F.unix_seconds("start")).alias("duration_seconds"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's sessions per log day, with hits, pages and duration."""
    return session_pages(parse_access_log(table(spark, data_dir, "access_lines")))


def human_hits(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose user agent is no robot's, with what sessions need."""
    # A generator's output is computed once; a plain column would be copied, and
    # the agent cut out of its line again, for every word that is looked for.
    agents = parsed.select("file_day", "ip", "url", "time", F.inline(F.array(F.struct("ua"))))
    return agents.where(on_columns(browser_name, "ua") != ROBOT)


def common_page_paths(spark: SparkSession, data_dir: str, min_share: float = 0.0001) -> DataFrame:
    """Sequences of pages that many human sessions share, to see how visitors
    move through the site."""
    parsed = parse_access_log(table(spark, data_dir, "access_lines"))
    hits = session_hits(human_hits(parsed))
    return common_paths(hits.withColumn("page", F.substring_index("url", "?", 1)), [*CLIENT, "start"], min_share)


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per log day of the access log, with their size and length."""
    return session_summary(sessions(parse_access_log(table(spark, data_dir, "access_lines"))))


# ---------------------------------------------------------------- reference SQL

DAILY_SESSION_SUMMARY_SQL = f"""
WITH {ACCESS_HITS_CTE}, timed AS (
  SELECT file_day, ip, ua, try_strptime(substr(time_text, 2, length(time_text) - 2), '%d/%b/%Y:%H:%M:%S %z') AS hit_at
  FROM access_fields
), points AS (
  SELECT file_day, ip, ua, hit_at, count(*) AS n FROM timed WHERE hit_at IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(hit_at) OVER w IS NULL OR hit_at - lag(hit_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM points WINDOW w AS (PARTITION BY file_day, ip, ua ORDER BY hit_at)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY file_day, ip, ua ORDER BY hit_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
), found AS (
  SELECT file_day, ip, ua, sid, min(hit_at) AS s, max(hit_at) AS e, sum(n) AS hits FROM numbered GROUP BY ALL
)
SELECT file_day, count(*) AS sessions, CAST(sum(hits) AS BIGINT) AS session_hits,
       count(*) FILTER (WHERE hits = 1) AS single_hit_sessions,
       avg(epoch(e) - epoch(s))::DOUBLE AS avg_session_seconds
FROM found GROUP BY file_day
"""

VISIT_SESSIONS_SQL = f"""
WITH {ACCESS_HITS_CTE}, timed AS (
  SELECT file_day, ip, ua, req[2] AS url,
         epoch(try_strptime(substr(time_text, 2, length(time_text) - 2), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS hit_at
  FROM access_fields
), marked AS (
  SELECT *, CASE WHEN hit_at - lag(hit_at) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
  FROM timed WHERE hit_at IS NOT NULL WINDOW w AS (PARTITION BY file_day, ip, ua ORDER BY hit_at)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY file_day, ip, ua ORDER BY hit_at RANGE UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT file_day, ip, ua, strftime(make_timestamp((min(hit_at) + 28800) * 1000000), '%Y%m%d%H%M%S') AS session_start,
       strftime(make_timestamp((max(hit_at) + 28800) * 1000000), '%Y%m%d%H%M%S') AS session_end,
       count(*) AS hits, count(DISTINCT url) AS pages, max(hit_at) - min(hit_at) AS duration_seconds
FROM numbered GROUP BY file_day, ip, ua, sid
"""

COMMON_PAGE_PATHS_SQL = f"""
WITH RECURSIVE {ACCESS_HITS_CTE}, timed AS (
  SELECT file_day, ip, ua, split_part(req[2], '?', 1) AS page,
         epoch(try_strptime(substr(time_text, 2, length(time_text) - 2), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS hit_at
  FROM access_fields WHERE {browser_sql('ua')} <> 'Robot'
), marked AS (
  SELECT *, CASE WHEN hit_at - lag(hit_at) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
  FROM timed WHERE hit_at IS NOT NULL WINDOW w AS (PARTITION BY file_day, ip, ua ORDER BY hit_at)
), numbered AS (
  SELECT DISTINCT file_day, ip, ua, page, hit_at,
         sum(begins) OVER (PARTITION BY file_day, ip, ua ORDER BY hit_at RANGE UNBOUNDED PRECEDING) AS sid FROM marked
), walks AS (
  SELECT file_day, ip, ua, sid, hit_at, page AS path, 1 AS length FROM numbered WHERE page IS NOT NULL
  UNION
  SELECT w.file_day, w.ip, w.ua, w.sid, n.hit_at, w.path || ' ' || n.page, w.length + 1
  FROM walks w JOIN numbered n ON w.file_day = n.file_day AND w.ip = n.ip AND w.ua = n.ua AND w.sid = n.sid AND n.hit_at > w.hit_at
  WHERE n.page IS NOT NULL
)
SELECT path, length, count(DISTINCT (file_day, ip, ua, sid)) AS sessions FROM walks WHERE length > 1 GROUP BY path, length
HAVING sessions >= greatest(2, 0.0001 * (SELECT count(DISTINCT (file_day, ip, ua, sid)) FROM numbered))
"""
