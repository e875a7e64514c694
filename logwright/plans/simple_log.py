"""Jobs over the simple ``ip method url`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.config import run_folder
from logwright.functions.ipaddr import ip_to_number
from logwright.operators import approx
from logwright.operators.simple_log import (
    clean_simple_log,
    locate_simple_log,
    page_views,
    simple_log_rejects as rejects_of,
    valid_simple_log,
    with_page_id,
)
from logwright.plans.common import table
from logwright.plans.sql_common import SIMPLE_LOCATED_CTE, SIMPLE_VALID_CTE, ip_number_sql, page_id_sql
from logwright.sources.text import read_lines, write_tsv


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per page id, also written as ``page_id<TAB>cnt`` text."""
    counts = page_views(valid_simple_log(table(spark, data_dir, "simple_lines")))
    folder = run_folder(spark, "page_views")
    counts.write.parquet(f"{folder}/counts")
    stored = spark.read.parquet(f"{folder}/counts")
    write_tsv(stored, f"{folder}/tsv", ["page_id", "cnt"])
    return stored


def clean_log_folder(spark: SparkSession, lines_path: str, ranges: DataFrame, out_path: str, rejects_path: str) -> DataFrame:
    """Clean the simple-log text files under ``lines_path``: six columns as
    tab-separated text in ``out_path`` (nulls as ``null``), unreadable lines in
    ``rejects_path``."""
    lines = read_lines(spark, lines_path)
    rejects_of(lines).write.mode("overwrite").text(rejects_path)
    cleaned = clean_simple_log(lines, ranges)
    write_tsv(cleaned, out_path)
    return cleaned


def simple_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, geolocate and clean the simple log; write the six columns as text."""
    folder = run_folder(spark, "simple_log_clean")
    lines = table(spark, data_dir, "simple_lines")
    rejects_of(lines).write.mode("overwrite").parquet(f"{folder}/rejects")
    cleaned = clean_simple_log(lines, table(spark, data_dir, "ip_ranges"))
    cleaned.write.parquet(f"{folder}/clean")
    stored = spark.read.parquet(f"{folder}/clean")
    write_tsv(stored, f"{folder}/tsv")
    return stored


def simple_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be split into address, method and URL."""
    return rejects_of(table(spark, data_dir, "simple_lines"))


def client_address_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct address of the simple log with its 32-bit number."""
    ips = valid_simple_log(table(spark, data_dir, "simple_lines")).where(F.col("ip").isNotNull())
    return ips.select("ip").distinct().select("ip", ip_to_number(F.col("ip")).alias("num"))


def page_views_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per visitor country and province."""
    located = locate_simple_log(
        valid_simple_log(table(spark, data_dir, "simple_lines")), table(spark, data_dir, "ip_ranges")
    )
    return located.groupBy("country", "province", "page_id").agg(F.count(F.lit(1)).alias("cnt"))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids holding more than about 1% of valid lines, with their counts."""
    pages = with_page_id(valid_simple_log(table(spark, data_dir, "simple_lines")))
    return approx.heavy_hitters(pages, "page_id")


# ---------------------------------------------------------------- reference SQL

PAGE_VIEW_COUNTS_SQL = f"""
WITH {SIMPLE_VALID_CTE}
SELECT {page_id_sql('url')} AS page_id, count(*) AS cnt FROM simple_valid GROUP BY 1
"""

SIMPLE_LOG_CLEAN_SQL = f"""
WITH {SIMPLE_LOCATED_CTE}
SELECT ip, url, coalesce(country, '-') AS country, coalesce(province, '-') AS province,
       coalesce(city, '-') AS city, CASE WHEN page_id = '' THEN '-' ELSE page_id END AS page_id
FROM simple_located
"""

SIMPLE_LOG_REJECTS_SQL = f"""
WITH simple_tokens AS (
  SELECT value, regexp_full_match(value, '\\s*') AS blank,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM simple_lines
)
SELECT value FROM simple_tokens WHERE NOT blank AND (len(toks) < 3 OR toks[1] = '')
"""

CLIENT_ADDRESS_NUMBERS_SQL = f"""
WITH {SIMPLE_VALID_CTE}
SELECT DISTINCT ip, {ip_number_sql('ip')} AS num FROM simple_valid WHERE ip IS NOT NULL
"""

PAGE_VIEWS_BY_REGION_SQL = f"""
WITH {SIMPLE_LOCATED_CTE}
SELECT country, province, page_id, count(*) AS cnt FROM simple_located GROUP BY ALL
"""
