"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, label)`` of the rows with an id and a label of 0 or 1."""
    return labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``size`` labels, half of each kind
    where there are enough. The labels are chosen first, so only the texts that
    are used leave their place."""
    rows = usable_labels(labels)
    halves = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(halves[0].unionByName(halves[1])), "doc_id")
