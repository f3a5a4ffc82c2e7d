"""Top-k rows per group and overall.

Spark prunes each partition to the k best rows of a group before the shuffle of
a ``row_number() <= k`` window, so a huge group moves few rows. Order columns
must make the order total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keeps the first ``k`` rows of each group by ``order_cols``; adds ``rank`` 1..k."""
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, place).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_cols: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best and only those reach the final task.
    """
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
