"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents, half of each class where there are as many.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1; nulls left out).
    Returns ``doc_id, text, label``.  The choice follows a hash of the id, so it doesn't
    depend on row order; only the chosen ids are sent to the executors.
    """
    labels = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    some = [labels.where(F.col("label") == kind).orderBy(*order).limit(rows // 2) for kind in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")


def in_fold(doc_id: str, parts: int, fold: int):
    """Whether a document belongs to the given fold of ``parts``, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)) == fold
