"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and returns one row for each
document (or query, or conversation) of its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm.chat import format_chats
from logwright.llm.exact_duplicates import exact_duplicates
from logwright.llm.fill_in_middle import fill_in_middle, restored_text
from logwright.llm.language import identify_languages
from logwright.llm.licenses import scan_licenses
from logwright.llm.mixing import mix_sources
from logwright.llm.near_duplicates import near_duplicates
from logwright.llm.neighbors import nearest_vectors
from logwright.llm.pieces import encode_documents
from logwright.llm.quality import score_quality
from logwright.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """The fold of a row when rows are dealt into ``folds`` by their id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def vocabulary_path() -> str:
    """The SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, by shared five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out), vocabulary_path())
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", F.col(kind).alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each of ``documents``, learned from two thirds of the labels."""
    held_out = _fold("doc_id", 3) == 1
    found = score_quality(_table(spark, folder, "documents"), _labels(spark, folder, "quality").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` a balanced mixture of sources uses, and where."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "n_chars", "pass_number", "position")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each of ``documents``, and the text they decode to."""
    return encode_documents(_table(spark, folder, "documents"), vocabulary_path())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each of ``documents``, learned from four fifths of the labels."""
    held_out = _fold("doc_id", 5) == 0
    found = score_toxicity(_table(spark, folder, "documents"), _labels(spark, folder, "toxic").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of ``embeddings`` nearest to each hundredth of them."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of the ``conversations`` that no longer one begins with."""
    return format_chats(_table(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in ``documents``."""
    return scan_licenses(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the newest row of each stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep_largest=True)


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each of ``documents`` is rearranged for filling in its middle, with
    digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
