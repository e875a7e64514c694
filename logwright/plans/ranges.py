"""Jobs over the IPv4 range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import geo
from logwright.plans.common import table
from logwright.plans.sql_common import dotted_sql


def ip_range_search(spark: SparkSession, data_dir: str, text: str = "北京") -> DataFrame:
    """Ranges whose location or area contains ``text`` (default 北京, Beijing)."""
    return geo.search_ip_ranges(table(spark, data_dir, "ip_ranges"), text)


def ip_range_end_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last address of every range in dotted form."""
    return geo.range_end_ips(table(spark, data_dir, "ip_ranges"))


def ip_range_dotted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bounds of every range in dotted form, checked to convert back."""
    return geo.dotted_round_trip(table(spark, data_dir, "ip_ranges"))


def range_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line address per range from its location and area."""
    return geo.range_addresses(table(spark, data_dir, "ip_ranges"))


def ip_range_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted, out-of-bounds and overlapping ranges; empty for a clean table."""
    return geo.range_problems(table(spark, data_dir, "ip_ranges"))


def ip_range_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range table with touching same-place ranges merged."""
    return geo.coalesce_ranges(table(spark, data_dir, "ip_ranges"))


# ---------------------------------------------------------------- reference SQL

IP_RANGE_SEARCH_SQL = f"""
SELECT begin_ip, end_ip, {dotted_sql('begin_ip')} AS begin_dotted, {dotted_sql('end_ip')} AS end_dotted, location, area
FROM ip_ranges WHERE contains(location, '北京') OR contains(area, '北京')
"""

IP_RANGE_END_LIST_SQL = f"SELECT end_ip, {dotted_sql('end_ip')} AS ip FROM ip_ranges"

IP_RANGE_DOTTED_SQL = f"""
SELECT begin_ip, {dotted_sql('begin_ip')} AS begin_dotted, {dotted_sql('end_ip')} AS end_dotted,
       true AS round_trip_ok
FROM ip_ranges
"""

RANGE_ADDRESSES_SQL = """
SELECT begin_ip,
       trim(CASE WHEN location = ' CZ88.NET' THEN '' ELSE location END || ' ' ||
            CASE WHEN area = ' CZ88.NET' THEN '' ELSE area END, ' ') AS address
FROM ip_ranges
"""

IP_RANGE_OVERLAP_CHECK_SQL = """
SELECT 'inverted' AS problem, begin_ip, NULL::BIGINT AS other_begin_ip FROM ip_ranges WHERE begin_ip > end_ip
UNION ALL
SELECT 'out_of_bounds', begin_ip, NULL::BIGINT FROM ip_ranges
WHERE begin_ip < 0 OR begin_ip > 4294967295 OR end_ip < 0 OR end_ip > 4294967295
UNION ALL
SELECT 'overlap', a.begin_ip, b.begin_ip FROM ip_ranges a JOIN ip_ranges b
  ON a.begin_ip <= b.end_ip AND b.begin_ip <= a.end_ip
 AND (a.begin_ip < b.begin_ip OR (a.begin_ip = b.begin_ip AND a.end_ip < b.end_ip))
WHERE a.begin_ip <= a.end_ip AND b.begin_ip <= b.end_ip
"""

IP_RANGE_COALESCE_SQL = """
WITH ordered AS (
  SELECT *, CASE WHEN lag(end_ip) OVER w + 1 = begin_ip THEN 0 ELSE 1 END AS new_run
  FROM ip_ranges WINDOW w AS (PARTITION BY location, area ORDER BY begin_ip)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY location, area ORDER BY begin_ip ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
)
SELECT min(begin_ip) AS begin_ip, max(end_ip) AS end_ip, location, area, count(*) AS n_ranges
FROM runs GROUP BY location, area, run
"""
