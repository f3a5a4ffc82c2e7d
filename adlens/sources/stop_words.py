"""Keyword stop list: one word per row, used untrimmed and case-sensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_list(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words exactly as stored ('' and trailing spaces kept)."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()
