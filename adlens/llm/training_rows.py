"""Labelled documents: which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(doc_id, label)``: one row for each labelled id outside the held-out third."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
    return known.groupBy("doc_id").agg(F.max(column).alias("label"))
