"""Approximate aggregates with stated error bounds.

These answer questions whose exact form needs a distinct set or a sort per
group; sketches keep the per-group state fixed-size and mergeable, so the
work stays map-side-combined however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import funnel as FN
from adlens.functions.identity import user_key
from adlens.operators.profiles import keyword_tags

# HyperLogLog++ relative standard deviation; 10 % error is about five of them.
DEVICES_RSD = 0.02
# percentile_approx accuracy: rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_devices_by_region(events: DataFrame, rsd: float = DEVICES_RSD) -> DataFrame:
    """Estimated distinct devices per (province, city) among events with a key."""
    keyed = events.select("provincename", "cityname", user_key().alias("user_key")).where(
        F.col("user_key").isNotNull()
    )
    return keyed.groupBy("provincename", "cityname").agg(
        F.approx_count_distinct("user_key", rsd).cast("double").alias("devices")
    )


def approx_price_quantiles_by_os(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of the win price
    (winprice / 1000) of billed wins, per operating system label."""
    billed = FN.stage_conditions()["billed_wins"]
    priced = events.where(billed).select(FN.os_label().alias("os"), (F.col("winprice") / 1000).alias("price"))
    return priced.groupBy("os").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("q"),
    ).select("os", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_top_keyword_tags(events: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keyword tags with their counts.

    Tag counts are summed map-side per tag, so the shuffle carries one row
    per distinct tag and partition; the top ``k`` is then taken per
    partition before the final merge. The counts are exact, which meets any
    error bound; ties at the cut are broken by tag.
    """
    counts = keyword_tags(events, stop_words).groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("est"))
    return counts.orderBy(F.col("est").desc(), F.col("tag").asc()).limit(k)
