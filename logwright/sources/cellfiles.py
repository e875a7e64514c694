"""Sorted cells of the visit table, in files ready for a keyed store's bulk load.

Such a store takes files whose cells stand in order of their key and whose ranges
of row keys do not overlap, and adopts them without sorting anything itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.config import run_folder
from logwright.operators.visits import FIELD_COLUMNS, STORED_COLUMNS, first_per_rowkey, to_cells

CELL_FILE_SCHEMA = "file int, position bigint, rowkey string, family string, qualifier string, value string, day string"
PREFIX = 13  # characters of a row key that ranges are cut by: the day, "_" and four digits


def _file_starts(visits: DataFrame, files: int) -> DataFrame:
    """For every day, the row-key prefixes at which its files start, so that files
    hold about as many cells."""
    cells = sum((F.col(c).isNotNull().cast("bigint") for c in FIELD_COLUMNS), F.lit(0))
    prefixes = visits.groupBy("day", F.left("rowkey", F.lit(PREFIX)).alias("prefix")).agg(F.sum(cells).alias("n"))
    day = Window.partitionBy("day")
    before = F.sum("n").over(day.orderBy("prefix")) - F.col("n")
    part = prefixes.select("day", "prefix", F.floor(before * files / F.sum("n").over(day)).alias("part"))
    starts = part.groupBy("day", "part").agg(F.min("prefix").alias("start"))
    return starts.groupBy("day").agg(F.array_sort(F.collect_list("start")).alias("starts"))


def _sorted_cells(visits: DataFrame, starts: DataFrame, days: int, files: int) -> DataFrame:
    """The cells of ``visits``, each file's in a task of its own and in order.

    ``starts`` has the ``number`` and file starts of each of the ``days``. Whole
    visits move to their file's task and become cells only there, since the cells
    of a visit repeat its row key many times.
    """
    prefix = F.left("rowkey", F.lit(PREFIX))
    file = F.size(F.filter("starts", lambda start: start <= prefix))
    rows = first_per_rowkey(visits.select(*STORED_COLUMNS)).withColumn("day", F.left("rowkey", F.lit(8)))
    placed = rows.join(F.broadcast(starts), "day").select("day", "number", file.alias("file"), *STORED_COLUMNS)
    moved = placed.repartitionById(days * files, (F.col("number") * files + F.col("file") - 1).cast("int"))
    return to_cells(moved, keep=["day", "file"]).sortWithinPartitions("day", "rowkey", "qualifier")


def write_cell_files(visits: DataFrame, root: str, files: int = 8) -> None:
    """Write the cells of every day in ``visits`` as at most ``files`` sorted files
    below ``<root>/day=<day>``, replacing these days wholly.

    Row keys are counted by prefix first, and each file takes the next prefixes
    until it has its share. Every file is sorted and written by a task of its own.
    """
    spark = visits.sparkSession
    folder = f"{run_folder(spark, 'cell_files')}/starts"
    _file_starts(visits, files).write.parquet(folder)
    starts = spark.read.schema("day string, starts array<string>").parquet(folder)
    days = sorted(row.day for row in starts.select("day").collect())
    if not days:
        return
    numbers = spark.createDataFrame(list(enumerate(days)), "number int, day string")
    sorted_cells = _sorted_cells(visits, starts.join(numbers, "day"), len(days), files)
    # Within a task these ids count up from a multiple of 2**33, in the order of the rows.
    position = F.monotonically_increasing_id() % F.lit(1 << 33) + 1
    out = sorted_cells.select("file", position.alias("position"), "rowkey", "family", "qualifier", "value", "day")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root)


def read_cell_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CELL_FILE_SCHEMA).parquet(root)
