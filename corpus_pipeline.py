"""From raw documents to training data, in stages.

Each stage takes the session, the documents that its predecessor kept, and the
data folder, whose labels some stages learn from. ``run`` chains them; between
two stages the documents are written to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwright.llm.language import drop_unidentified
from logwright.llm.mixing import mix_sources
from logwright.llm.near_duplicates import drop_near_duplicates
from logwright.llm.pieces import encode_documents
from logwright.llm.quality import drop_low_quality
from logwright.llm.queries import vocabulary_path
from logwright.llm.workspace import Workspace

NEAR = 80  # shared shingles per hundred of the union that make two documents near-duplicates


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, as learned from the quality labels."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").selectExpr("doc_id", "quality as label")
    return drop_low_quality(docs, labels)


def identified_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return drop_unidentified(docs, docs, vocabulary_path())


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, NEAR)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a balanced mixture of sources uses them, and where:
    in the order of ``position`` all sources are spread evenly."""
    return mix_sources(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, with its place in the mixture."""
    return encode_documents(docs, vocabulary_path(), carry=["pass_number", "position"], decode=False)


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("source mixture", mixed_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the ``documents`` of a data folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = work.store(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
