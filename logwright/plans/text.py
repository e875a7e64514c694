"""Jobs over free-text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.config import run_folder
from logwright.operators import approx
from logwright.operators.text import count_matching_lines, filter_lines, tokenize, word_count
from logwright.operators.topk import top_k
from logwright.plans.common import table
from logwright.plans.sql_common import TEXT_TOKENS_CTE
from logwright.sources.text import read_lines, write_tsv


def count_words(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Word counts of ``lines`` written as ``word<TAB>cnt`` text to ``out_path``.

    The counts are written once as Parquet next to the text output and the
    text is rendered from that copy, so the word count runs once.
    """
    counts_path = f"{out_path.rstrip('/')}_counts"
    word_count(lines).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    write_tsv(counts, out_path, ["word", "cnt"])
    return counts


def word_count_folder(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Count the words of every line of the text files under ``folder`` and
    write them as ``word<TAB>cnt`` lines to ``out_path``."""
    return count_words(spark, read_lines(spark, folder), out_path)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every lower-cased space-separated token and write the counts as
    tab-separated text."""
    out = f"{run_folder(spark, 'word_count')}/words"
    return count_words(spark, table(spark, data_dir, "text_lines"), out)


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    counts = word_count(table(spark, data_dir, "text_lines"))
    return top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()])


def line_match_counts(spark: SparkSession, data_dir: str, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """For each needle, the number of lines containing it."""
    return count_matching_lines(table(spark, data_dir, "text_lines"), needles)


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "a") -> DataFrame:
    """The lines containing ``needle``."""
    return filter_lines(table(spark, data_dir, "text_lines"), needle)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return approx.approx_distinct(tokenize(table(spark, data_dir, "text_lines")), [], "word", "distinct_words_est")


# ---------------------------------------------------------------- reference SQL

WORD_COUNT_SQL = f"""
WITH {TEXT_TOKENS_CTE}
SELECT word, count(*) AS cnt FROM text_tokens GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {TEXT_TOKENS_CTE}, counts AS (SELECT word, count(*) AS cnt FROM text_tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 20
"""

LINE_MATCH_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS cnt FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines
"""

LINES_CONTAINING_SQL = "SELECT value FROM text_lines WHERE contains(value, 'a')"
