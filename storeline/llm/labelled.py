"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """The fold of an id: the CRC-32 of its decimal text modulo ``folds``."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % folds).cast("int")


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled
    documents outside fold 0, those whose ids have the smallest hashes.

    Rows without a label or a text are left out. The chosen labels are at most
    ``max_rows`` small rows, so they are broadcast and the texts are not shuffled.
    """
    chosen = labels.where((fold(id_col) != 0) & F.col(label_col).isin(0, 1)) \
        .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id")
