"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.llm.texts import id_and_text


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_documents`` labelled documents, chosen by a hash of their id.

    Only the chosen ids and labels are broadcast, so the texts are never shuffled.
    Rows without id or label are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_documents)
    )
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")
