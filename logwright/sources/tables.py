"""Input tables with explicit schemas.

Each input table lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files). Reading with a declared schema avoids schema inference over
thousands of footers and pins the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = "value string, file_day string"
SIMPLE_LINES_SCHEMA = "value string"
TEXT_LINES_SCHEMA = "value string"
ORDER_MESSAGES_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
)
CHECKOUT_MESSAGES_SCHEMA = "msg_id bigint, received_at timestamp, value string"
IP_RANGES_SCHEMA = "begin_ip bigint, end_ip bigint, location string, area string"

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "simple_lines": SIMPLE_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "order_messages": ORDER_MESSAGES_SCHEMA,
    "checkout_messages": CHECKOUT_MESSAGES_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema.

    ``partitions`` deals the rows out round-robin over so many tasks. That pays
    for a small table in one Parquet row group, which a single task would
    read and parse; a large table has enough splits and needs no shuffle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.repartition(partitions) if partitions else df
