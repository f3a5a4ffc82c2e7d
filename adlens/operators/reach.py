"""How many devices saw ads: exactly by number of exposures, and estimated for any days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import request_time
from adlens.operators.identity import with_user_key

#: Registers of a daily sketch, as a power of two: 16 KB a day at most, with a standard error of 0.8%.
SKETCH_SIZE = 14


def _shown() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def _clicked() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def advertiser_reach_frequency(events: DataFrame) -> DataFrame:
    """Per advertiser and number of exposures: devices with exactly that many, and those of them that clicked.

    Exposures are distinct sessions with an impression. Rows are combined per
    (advertiser, device, session) first, so repeated rows change nothing and a
    device with many events is spread by session.
    """
    rows = with_user_key(events.where((F.col("adorderid") != 0) & (_shown() | _clicked())))
    sessions = rows.groupBy("advertisersid", "user_key", "sessionid").agg(F.max(_shown()).alias("shown"), F.max(_clicked()).alias("clicked"))
    devices = sessions.groupBy("advertisersid", "user_key").agg(F.count_if("shown").alias("exposures"), F.max("clicked").alias("clicked"))
    return devices.where("exposures > 0").groupBy("advertisersid", "exposures").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("clicked").alias("clickers")
    )


def daily_reach(events: DataFrame) -> DataFrame:
    """``(day, sketch)``: a summary of the devices with an impression on each day, of bounded size however many they are."""
    seen = with_user_key(events.where(_shown())).select(request_time().cast("date").alias("day"), "user_key").where("day IS NOT NULL")
    return seen.groupBy("day").agg(F.hll_sketch_agg("user_key", SKETCH_SIZE).alias("sketch"))


def reach_of_days(summaries: DataFrame, days: Column) -> DataFrame:
    """``(devices)``: how many devices the days that ``days`` selects reached together, each counted once."""
    return summaries.where(days).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("devices"))


def reach_of_periods(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, devices)`` for every pair of days with a summary.

    For each first day the later days are added one by one. That takes one step
    a pair, and a task holds one sketch however long the periods are.
    """
    starts = summaries.select(F.col("day").alias("last_day"), "sketch", F.collect_list("day").over(Window.orderBy("day")).alias("starts"))
    pairs = starts.select("last_day", "sketch", F.explode("starts").alias("first_day"))
    upto = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = F.hll_union_agg("sketch").over(upto)
    return pairs.select("first_day", "last_day", F.hll_sketch_estimate(together).cast("double").alias("devices"))
