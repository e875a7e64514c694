"""The daily visit warehouse: loads, backfills, merges and the day reports.

``load_access_day`` is the rerunnable daily load. ``backfill_days`` loads
every day of a log in one job and can resume, ``upsert_visits`` merges newly
arrived lines. Reports read one day's partition with only the columns they
need. The job functions at the bottom read the table at ``root``, or load a
fresh one from the input folder if none is given.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.config import DAY_PATTERN, check_day, run_folder
from logwright.functions.pages import page_id
from logwright.operators.access_log import is_access_line, parse_access_log, with_format_time, with_user_agent
from logwright.operators.geo import geolocate, with_region
from logwright.operators.topk import top_k, top_k_per_group
from logwright.operators.visits import (
    FAMILY,
    STORED_COLUMNS,
    VISIT_COLUMNS,
    VISIT_KEY,
    VISIT_TABLE_SCHEMA,
    first_per_rowkey,
    from_cells,
    latest_hits,
    latest_visits,
    merge_visits,
    to_cells,
    with_row_key,
)
from logwright.plans.common import delete_own_folder, latest_file_day, path_exists, table
from logwright.sources.cellfiles import read_cell_files, write_cell_files
from logwright.sources.daytable import read_day, read_days, write_day, write_days, write_empty_days
from logwright.sources.text import tsv_line
from logwright.plans.sql_common import DAY_VISITS_CTE, LATEST_DAY_VISITS_CTE, page_id_sql

# ----------------------------------------------------------------- loading

REJECTS_SCHEMA = "value string, file_day string, day string"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the partition of rows whose day is null


def visits_of(lines: DataFrame, ranges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """The visits in access ``lines``: one row per visit and ``file_day``.

    Repeated requests collapse before region, browser and row key are added, so
    the shuffle moves parsed fields only. ``keys`` merges visits further, as in
    ``latest_visits``.
    """
    latest = latest_hits(with_format_time(parse_access_log(lines)), "file_day")
    visits = with_row_key(with_user_agent(with_region(geolocate(latest, ranges, "ip"))))
    visits = visits.select(*STORED_COLUMNS, "ua", "day")
    return visits if keys is None else latest_visits(visits, keys=keys)


def load_access_day(
    spark: SparkSession,
    lines: DataFrame,
    ranges: DataFrame,
    root: str,
    day: str,
    rejects_path: str | None = None,
    keys: Sequence[str] | None = None,
) -> None:
    """Enrich the lines filed under ``day`` and replace that day's partition
    of the visit table at ``root`` with one row per visit.

    The line's own time is not filtered: late lines stay in their file's day.
    ``keys=["rowkey"]`` merges visits that share a row key, as a keyed store
    would. Unreadable lines replace those in ``rejects_path/day=<day>``.
    """
    check_day(day)
    day_lines = lines.where(F.col("file_day") == F.lit(day))
    write_day(visits_of(day_lines, ranges, keys), root, day)
    if rejects_path:
        _replace_rejects(spark, _rejects(day_lines), rejects_path, [day])


def _well_formed(by_day: dict) -> dict:
    """Keep days that can name a partition (eight digits); warn about others,
    whose lines cannot be loaded."""
    bad = sorted(str(d) for d in by_day if d is None or not DAY_PATTERN.fullmatch(d))
    if bad:
        warnings.warn(f"not loading log days that are not eight digits: {bad[:10]}", stacklevel=3)
    return {d: n for d, n in by_day.items() if d is not None and DAY_PATTERN.fullmatch(d)}


def _partition_day() -> Column:
    """``file_day`` where it can name a partition, else null."""
    return F.when(F.col("file_day").rlike(r"^[0-9]{8}\z"), F.col("file_day"))


def _rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: unreadable ones, and those without a
    well-formed day, whose ``day`` is null."""
    lost = ~is_access_line(F.col("value")) | _partition_day().isNull()
    return lines.where(lost).select("value", "file_day", _partition_day().alias("day"))


def _write_rejects(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _replace_rejects(spark: SparkSession, rejects: DataFrame, path: str, days: Sequence[str]) -> None:
    """Store the rejects of ``days`` in place of all their earlier ones, also
    where a day has none any more."""
    for day in days:
        if path_exists(spark, f"{path}/day={day}"):
            empty = spark.createDataFrame([], "value string, file_day string")
            empty.write.mode("overwrite").parquet(f"{path}/day={day}")
    _write_rejects(rejects, path)


def _merge_rejects(spark: SparkSession, lines: DataFrame, path: str, days: Sequence[str]) -> None:
    """Add the rejects of a batch of lines to the stored ones. Nothing but its
    text tells such a line apart, so each is kept once a day and a repeated
    batch adds none."""
    rejects = _rejects(lines)
    if path_exists(spark, path):
        stored = spark.read.schema(REJECTS_SCHEMA).parquet(path)
        rejects = rejects.unionByName(stored.where(F.col("day").isin(list(days)) | F.col("day").isNull()))
    stage = run_folder(spark, "rejects-stage")
    rejects.distinct().write.parquet(stage)
    _write_rejects(spark.read.schema(REJECTS_SCHEMA).parquet(stage), path)
    delete_own_folder(spark, stage)


def backfill_days(
    spark: SparkSession,
    lines: DataFrame,
    ranges: DataFrame,
    root: str,
    rejects_path: str | None = None,
    state_path: str | None = None,
    days_per_job: int | None = None,
) -> list[str]:
    """Load every day present in ``lines`` into the visit table at ``root``.

    Days are written with dynamic partition overwrite, several per job; a day
    whose lines are all unreadable gets an empty partition. With
    ``state_path`` each finished group of days is recorded there, and a
    rerun with the same ``state_path`` reloads only unfinished days. Visits
    are de-duplicated within a day, never across days. Unreadable lines replace
    those in ``rejects_path/day=<day>``, as in ``load_access_day``; lines
    whose day is not eight digits go to the partition without a day. Returns
    the loaded days.
    """
    # Lines per day read only the dictionary-encoded day column, no parsing.
    counts = {r["file_day"]: r["count"] for r in lines.groupBy("file_day").count().collect()}
    totals = _well_formed(counts)
    if rejects_path:
        dayless = lines.where(_partition_day().isNull()) if len(totals) < len(counts) else lines.limit(0)
        _replace_rejects(spark, _rejects(dayless), rejects_path, [NO_DAY])
    done: set[str] = set()
    if state_path:
        try:
            done = {r[0] for r in spark.read.schema("day string").parquet(state_path).collect()}
        except AnalysisException:
            done = set()
    pending = sorted(d for d in totals if d not in done)
    step = days_per_job or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        group_lines = lines.where(F.col("file_day").isin(group))
        write_days(visits_of(group_lines, ranges), root)
        unreadable = _count_rejects(spark, group_lines, rejects_path, group)
        write_empty_days(spark, root, _days_without_readable_lines(lines, totals, unreadable, group))
        if state_path:
            spark.createDataFrame([(d,) for d in group], "day string").write.mode("append").parquet(state_path)
    return pending


def _days_without_readable_lines(lines: DataFrame, totals, unreadable, days) -> list[str]:
    """Days of ``days`` whose lines are all unreadable.

    Candidates are days whose reject count equals their line count; they are
    confirmed by testing readability of those days' lines only (the day filter
    comes first, so the pattern runs on nothing else). Usually there are none.
    """
    candidates = [d for d in days if unreadable.get(d, 0) >= totals[d]]
    if not candidates:
        return []
    day_lines = lines.where(F.col("file_day").isin(candidates))
    readable = {r[0] for r in day_lines.where(is_access_line(F.col("value"))).select("file_day").distinct().collect()}
    return [d for d in candidates if d not in readable]


def _count_rejects(spark: SparkSession, lines: DataFrame, rejects_path: str | None, days) -> dict[str, int]:
    """Unreadable lines per day of ``days``, stored at ``rejects_path`` if
    given. Without it the counts come from a pass that only tests readability."""
    rejects = _rejects(lines)
    if rejects_path:
        _replace_rejects(spark, rejects, rejects_path, days)
        # A count over a partition column is answered from Parquet footers.
        rejects = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).where(F.col("day").isin(list(days)))
    return {r["day"]: r["count"] for r in rejects.groupBy("day").count().collect()}


def upsert_visits(
    spark: SparkSession,
    batch_lines: DataFrame,
    ranges: DataFrame,
    root: str,
    rejects_path: str | None = None,
) -> list[str]:
    """Merge a batch of access lines into the visit table at ``root``.

    A visit is identified by (day, referer, url, ip, ua), its day being the
    line's ``file_day``. New visits are inserted; a stored visit is replaced
    only by a higher-ranked row. Only the days present in the batch are
    rewritten, so re-applying a batch changes nothing. The merged days are
    staged in the shared checkpoint folder before they replace the
    partitions, because a table cannot be overwritten while it is read.
    Unreadable lines, and lines whose day is not eight digits, are merged into
    ``rejects_path`` once each. Returns the touched days.
    """
    days = sorted(_well_formed({r[0]: 0 for r in batch_lines.select("file_day").distinct().collect()}))
    if rejects_path:
        _merge_rejects(spark, batch_lines, rejects_path, days)
    if not days:
        return []
    incoming = visits_of(batch_lines.where(F.col("file_day").isin(days)), ranges)
    if not path_exists(spark, root):
        # Nothing stored yet: the batch's visits are the table.
        write_days(incoming, root)
        return days
    stored = read_days(spark, root).where(F.col("day").isin(days))
    stage = run_folder(spark, "upsert-stage")
    merge_visits(stored, incoming).write.parquet(stage)
    write_days(spark.read.schema(VISIT_TABLE_SCHEMA).parquet(stage), root)
    delete_own_folder(spark, stage)
    return days


# ----------------------------------------------------------------- reports


def visit_counts(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def visits_by_region(visits: DataFrame) -> DataFrame:
    """Visits per (country, province); null is a group value of its own."""
    return visit_counts(visits, ["country", "province"])


def top_regions(visits: DataFrame, k: int = 10) -> DataFrame:
    counts = visits_by_region(visits)
    order = [F.col("cnt").desc(), F.col("country").asc_nulls_last(), F.col("province").asc_nulls_last()]
    return top_k(counts, k, order)


def top_browsers(visits: DataFrame, k: int = 10) -> DataFrame:
    counts = visit_counts(visits, ["browser_name"])
    return top_k(counts, k, [F.col("cnt").desc(), F.col("browser_name").asc_nulls_last()])


TOP_BROWSERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, browser_name ASC) AS INT) AS rank, browser_name, cnt
FROM (
  SELECT browser_name, count(*) AS cnt
  FROM {view}
  GROUP BY browser_name
  ORDER BY cnt DESC, browser_name ASC
  LIMIT {k}
) t
"""


def sql_report(visits: DataFrame, view: str, sql: str) -> DataFrame:
    """Run ``sql`` with ``visits`` registered as temporary view ``view``."""
    visits.createOrReplaceTempView(view)
    return visits.sparkSession.sql(sql)


def preview_rows(visits: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("rowkey").asc()] + [F.col(c).asc_nulls_first() for c in VISIT_COLUMNS if c != "rowkey"]
    return visits.orderBy(*order).limit(n)


def os_share(visits: DataFrame) -> DataFrame:
    """Visits per operating system with its share of the day's visits."""
    counts = visit_counts(visits, ["os_name"])
    # One row per operating system (a handful), so a window over all of them is cheap.
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("cnt") / total).cast("double"))


def province_top_pages(visits: DataFrame, k: int = 3) -> DataFrame:
    pages = visits.select("province", page_id(F.col("url")).alias("page_id")).where(F.col("page_id") != "")
    counts = visit_counts(pages, ["province", "page_id"])
    top = top_k_per_group(counts, k, ["province"], [F.col("cnt").desc(), F.col("page_id").asc()])
    return top.select("province", "rank", "page_id", "cnt")


def day_tsv_lines(visits: DataFrame) -> DataFrame:
    return visits.select(tsv_line(STORED_COLUMNS).alias("line"))


# ------------------------------------------------------------------- jobs


def _loaded_day(spark: SparkSession, data_dir: str, day: str | None, root: str | None = None, keys=None) -> tuple[str, str]:
    """The visit table and the day that a report reads. That is the table at
    ``root`` and by default its latest day with visits; without it, one day of the
    input log is loaded into a fresh table first."""
    if root is not None:
        day = day or read_days(spark, root, ["day"]).agg(F.max("day")).first()[0]
        return root, check_day(day)
    lines = table(spark, data_dir, "access_lines")
    day = check_day(day or latest_file_day(lines))
    folder = run_folder(spark, "visits")
    load_access_day(
        spark, lines, table(spark, data_dir, "ip_ranges"), f"{folder}/table", day,
        rejects_path=f"{folder}/rejects", keys=keys,
    )
    return f"{folder}/table", day


def access_day_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day (default: the latest) and return its stored visits."""
    root, day = _loaded_day(spark, data_dir, day)
    return read_day(spark, root, day, VISIT_COLUMNS)


def multi_day_backfill(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load every day of the log in one run and return the whole table.

    ``folder`` holds the ``table``, its ``rejects`` and the progress. After a
    failure, a run with the same folder loads only the unfinished days; by
    default every run has a new one."""
    folder = folder or run_folder(spark, "visits")
    backfill_days(
        spark, table(spark, data_dir, "access_lines"), table(spark, data_dir, "ip_ranges"),
        f"{folder}/table", rejects_path=f"{folder}/rejects", state_path=f"{folder}/_state",
    )
    return read_days(spark, f"{folder}/table", VISIT_COLUMNS)


def _log_visit_counts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Visits (``visits``) per ``day`` and parsed ``column`` of the input log.

    They are the visits that a backfill would store. Only their identity is
    needed to count them, so region or browser can be added to the counts.
    Lines whose day is not eight digits belong to no day and are left out."""
    lines = table(spark, data_dir, "access_lines").where(_partition_day().isNotNull())
    visits = parse_access_log(lines).select(F.col("file_day").alias("day"), *VISIT_KEY).distinct()
    return visits.groupBy("day", column).agg(F.count(F.lit(1)).alias("visits"))


def region_visits_all_days(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visits per region and day, of the visit table at ``root`` or the log."""
    keys = ["day", "country", "province"]
    if root is not None:
        return visit_counts(read_days(spark, root, keys), keys)
    counts = _log_visit_counts(spark, data_dir, "ip")
    located = with_region(geolocate(counts, table(spark, data_dir, "ip_ranges"), "ip"))
    return located.groupBy(*keys).agg(F.sum("visits").alias("cnt"))


def browser_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visits per browser and day, of the visit table at ``root`` or the log."""
    keys = ["day", "browser_name"]
    if root is not None:
        return visit_counts(read_days(spark, root, keys), keys)
    counts = with_user_agent(_log_visit_counts(spark, data_dir, "ua"))
    return counts.groupBy(*keys).agg(F.sum("visits").alias("cnt"))


def top_regions_report(spark: SparkSession, data_dir: str, day: str | None = None, k: int = 10, root: str | None = None) -> DataFrame:
    """The ``k`` most visited (country, province) pairs of one loaded day."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return top_regions(read_day(spark, root, day, ["country", "province"]), k)


def top_browsers_report(spark: SparkSession, data_dir: str, day: str | None = None, k: int = 10, root: str | None = None) -> DataFrame:
    """The ``k`` browsers with most visits on one loaded day."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return top_browsers(read_day(spark, root, day, ["browser_name"]), k)


def stored_day_report(spark: SparkSession, data_dir: str, root: str | None = None, day: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` top regions and top browsers of a day in the visit table at
    ``root``, by default its latest. Only that day is read, never the raw log;
    a day without stored visits is an error. Without ``root``, the latest day of
    the data folder's log is loaded into a fresh table first."""
    root, day = _loaded_day(spark, data_dir, day, root)
    visits = read_day(spark, root, day, ["country", "province", "browser_name"])
    if visits.isEmpty():
        raise ValueError(f"the visit table {root} has no visits of day {day}")
    none = F.lit(None).cast("string")
    regions = top_regions(visits, k).withColumn("browser_name", none).withColumn("report", F.lit("region"))
    browsers = top_browsers(visits, k).withColumns({"country": none, "province": none, "report": F.lit("browser")})
    return regions.unionByName(browsers).select("report", "rank", "country", "province", "browser_name", "cnt")


def top_browsers_sql(spark: SparkSession, data_dir: str, day: str | None = None, k: int = 10, root: str | None = None) -> DataFrame:
    """The browser report as a SQL query over the loaded day."""
    root, day = _loaded_day(spark, data_dir, day, root)
    view = f"visits_{day}"
    return sql_report(read_day(spark, root, day, ["browser_name"]), view, TOP_BROWSERS_SQL.format(view=view, k=int(k)))


def region_visit_counts(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """Visits per (country, province) of one loaded day, all groups."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return visits_by_region(read_day(spark, root, day, ["country", "province"]))


def day_table_preview(spark: SparkSession, data_dir: str, day: str | None = None, n: int = 5, root: str | None = None) -> DataFrame:
    """The first ``n`` rows of one loaded day in row-key order."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return preview_rows(read_day(spark, root, day, VISIT_COLUMNS), n)


def _day_cells(spark: SparkSession, data_dir: str, day: str | None, family: str, root: str | None) -> DataFrame:
    root, day = _loaded_day(spark, data_dir, day, root)
    visits = first_per_rowkey(read_day(spark, root, day, STORED_COLUMNS))
    return to_cells(visits, family)


def day_table_to_cells(spark: SparkSession, data_dir: str, day: str | None = None, family: str = FAMILY, root: str | None = None) -> DataFrame:
    """One loaded day as one row per row key and stored field."""
    return _day_cells(spark, data_dir, day, family, root)


def visit_bulk_load_files(spark: SparkSession, data_dir: str, files: int = 8, root: str | None = None) -> DataFrame:
    """Every stored day as sorted cells, in at most ``files`` files that cover
    separate ranges of row keys; of the visit table at ``root`` or of all days of
    the log, which are loaded first."""
    folder = run_folder(spark, "bulk_load")
    if root is None:
        multi_day_backfill(spark, data_dir, folder)
        root = f"{folder}/table"
    write_cell_files(read_days(spark, root), f"{folder}/cells", files)
    return read_cell_files(spark, f"{folder}/cells").select("day", "file", "position", "rowkey", "family", "qualifier", "value")


def cells_to_day_table(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    qualifiers: Sequence[str] = ("country", "province", "browser_name"),
    family: str = FAMILY,
    root: str | None = None,
) -> DataFrame:
    """Chosen columns rebuilt from the cells of one loaded day."""
    folder = run_folder(spark, "cells")
    _day_cells(spark, data_dir, day, family, root).write.parquet(folder)
    return from_cells(spark.read.parquet(folder), list(qualifiers), family)


def day_table_tsv_export(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """One loaded day written as headerless tab-separated lines."""
    root, day = _loaded_day(spark, data_dir, day, root)
    lines = day_tsv_lines(read_day(spark, root, day, STORED_COLUMNS))
    lines.write.text(run_folder(spark, "tsv"))
    return lines


def top_pages_per_province(spark: SparkSession, data_dir: str, day: str | None = None, k: int = 3, root: str | None = None) -> DataFrame:
    """The ``k`` most visited page ids per province on one loaded day."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return province_top_pages(read_day(spark, root, day, ["province", "url"]), k)


def os_share_report(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """Visits per operating system on one loaded day, with shares."""
    root, day = _loaded_day(spark, data_dir, day, root)
    return os_share(read_day(spark, root, day, ["os_name"]))


# ---------------------------------------------------------------- reference SQL

_VISIT_SELECT = (
    "rowkey, ip, country, province, city, format_time, method, url, protocol, status, bytes_sent, "
    "referer, browser_name, browser_version, os_name, os_version, day"
)

ACCESS_DAY_LOAD_SQL = f"WITH {LATEST_DAY_VISITS_CTE} SELECT {_VISIT_SELECT} FROM all_visits"

MULTI_DAY_BACKFILL_SQL = f"WITH {DAY_VISITS_CTE} SELECT {_VISIT_SELECT} FROM all_visits"

REGION_VISITS_ALL_DAYS_SQL = f"""
WITH {DAY_VISITS_CTE} SELECT day, country, province, count(*) AS cnt FROM all_visits GROUP BY ALL
"""

BROWSER_DAILY_COUNTS_SQL = f"""
WITH {DAY_VISITS_CTE} SELECT day, browser_name, count(*) AS cnt FROM all_visits GROUP BY ALL
"""

TOP_REGIONS_REPORT_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}, c AS (SELECT country, province, count(*) AS cnt FROM all_visits GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, country NULLS LAST, province NULLS LAST) AS INTEGER) AS rank,
       country, province, cnt
FROM c ORDER BY cnt DESC, country NULLS LAST, province NULLS LAST LIMIT 10
"""

TOP_BROWSERS_REPORT_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}, c AS (SELECT browser_name, count(*) AS cnt FROM all_visits GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, browser_name) AS INTEGER) AS rank, browser_name, cnt
FROM c ORDER BY cnt DESC, browser_name LIMIT 10
"""

REGION_VISIT_COUNTS_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE} SELECT country, province, count(*) AS cnt FROM all_visits GROUP BY ALL
"""

DAY_TABLE_PREVIEW_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}
SELECT {_VISIT_SELECT} FROM all_visits
ORDER BY rowkey, ip NULLS FIRST, country NULLS FIRST, province NULLS FIRST, city NULLS FIRST,
         format_time NULLS FIRST, method NULLS FIRST, url NULLS FIRST, protocol NULLS FIRST, status NULLS FIRST,
         bytes_sent NULLS FIRST, referer NULLS FIRST, browser_name NULLS FIRST, browser_version NULLS FIRST,
         os_name NULLS FIRST, os_version NULLS FIRST
LIMIT 5
"""

_FIELDS = [
    "ip", "country", "province", "city", "format_time", "method", "url", "protocol", "status",
    "bytes_sent", "referer", "browser_name", "browser_version", "os_name", "os_version",
]

_FIRST_PER_ROWKEY = f"""
WITH {LATEST_DAY_VISITS_CTE}, keyed AS (
  SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY format_time DESC NULLS LAST, ip DESC NULLS LAST,
         country DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST, method DESC NULLS LAST,
         url DESC NULLS LAST, protocol DESC NULLS LAST, CAST(status AS VARCHAR) DESC NULLS LAST,
         CAST(bytes_sent AS VARCHAR) DESC NULLS LAST, referer DESC NULLS LAST) AS k
  FROM all_visits
), one AS (SELECT * FROM keyed WHERE k = 1)
"""

DAY_TABLE_TO_CELLS_SQL = _FIRST_PER_ROWKEY + " UNION ALL ".join(
    f"SELECT rowkey, 'data_cf' AS family, '{f}' AS qualifier, CAST({f} AS VARCHAR) AS value FROM one WHERE {f} IS NOT NULL"
    for f in _FIELDS
)

CELLS_TO_DAY_TABLE_SQL = _FIRST_PER_ROWKEY + "SELECT rowkey, country, province, browser_name FROM one"

DAY_TABLE_TSV_EXPORT_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}
SELECT concat_ws(chr(9), {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in ["rowkey"] + _FIELDS)}) AS line
FROM all_visits
"""

TOP_PAGES_PER_PROVINCE_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}, p AS (
  SELECT province, {page_id_sql('url')} AS page_id FROM all_visits
), c AS (
  SELECT province, page_id, count(*) AS cnt FROM p WHERE page_id <> '' GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY cnt DESC, page_id) AS INTEGER) AS rank FROM c
)
SELECT province, rank, page_id, cnt FROM r WHERE rank <= 3
"""

OS_SHARE_REPORT_SQL = f"""
WITH {LATEST_DAY_VISITS_CTE}, c AS (SELECT os_name, count(*) AS cnt FROM all_visits GROUP BY ALL)
SELECT os_name, cnt, cnt::DOUBLE / sum(cnt) OVER () AS share FROM c
"""

STORED_DAY_REPORT_SQL = f"""
SELECT 'region' AS report, rank, country, province, NULL::VARCHAR AS browser_name, cnt FROM ({TOP_REGIONS_REPORT_SQL})
UNION ALL SELECT 'browser', rank, NULL, NULL, browser_name, cnt FROM ({TOP_BROWSERS_REPORT_SQL})
"""
