"""Devices whose traffic looks machine-made.

People differ from each other, and counters far outside the common range are
what gives a farm away. Each device gets a few measures: its events an hour, its
clicks for every impression, the hours of the day it is awake, its addresses and
regions, and how evenly its events follow each other. A measure's score is its
distance from the median of all devices, in units of their median distance from
it. Neither is moved by the outliers that are looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.functions.dates import hour_start, request_time
from adlens.operators.identity import with_user_key

#: Each measure's name, and the smallest spread that counts as one unit.
MEASURES = {"events_an_hour": 0.3, "click_share": 0.1, "hours_of_day": 3.0, "addresses": 0.5, "regions": 0.5, "evenness": 0.08}
#: Events that a device needs before its habits count.
LEAST_EVENTS = 20


def device_measures(events: DataFrame) -> DataFrame:
    """``(user_key, events, ...)`` with one column for each of ``MEASURES``; repeated rows count once.

    Counts that span orders of magnitude are taken as logarithms. ``evenness`` is
    near 1 for events at equal distances and near 0 for people. It is measured on
    distinct seconds, which bounds what one placeholder device brings to a task.
    """
    rows = with_user_key(events).select(
        "user_key", "sessionid", "requestmode", request_time().alias("ts"), "ip", "provincename", "iseffective"
    ).distinct()
    per_hour = rows.groupBy("user_key", hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.expr("requestmode = 2 AND iseffective = 1")).alias("shown"), F.count_if(F.expr("requestmode = 3 AND iseffective = 1")).alias("clicked"),
    )
    habits = per_hour.groupBy("user_key").agg(
        F.sum("n").alias("events"), F.log1p(F.sum("n") / F.count(F.lit(1))).alias("events_an_hour"),
        (F.sum("clicked") / (F.sum("shown") + 5)).alias("click_share"),
        F.size(F.collect_set(F.hour("hour"))).cast("double").alias("hours_of_day"),
    )
    places = rows.groupBy("user_key").agg(
        F.log1p(F.approx_count_distinct("ip")).alias("ips"), F.log1p(F.approx_count_distinct("provincename")).alias("regions")
    )
    device = Window.partitionBy("user_key").orderBy("ts")
    times = rows.where("ts IS NOT NULL").select("user_key", "ts").distinct()
    gaps = times.withColumn("gap", F.timestamp_diff("SECOND", F.lag("ts").over(device), F.col("ts"))).where("gap < 7200")
    even = gaps.groupBy("user_key").agg(
        F.when(F.count(F.lit(1)) >= LEAST_EVENTS // 2, 1 / (1 + F.stddev_pop("gap") / F.avg("gap") * 2)).alias("evenness")
    )
    joined = habits.join(places, "user_key").join(even, "user_key", "left")
    # A device that is often seen has more addresses; what counts is how many for each event.
    addresses = F.col("ips") - 0.5 * F.log1p("events")
    return joined.select("user_key", "events", *[(addresses if m == "addresses" else F.col(m)).alias(m) for m in MEASURES])


def invalid_traffic_devices(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """``(user_key, events, score, reasons)``: devices with a measure ``threshold`` units or more above the median.

    ``reasons`` names these measures, the farthest first, and ``score`` is the
    distance of the first. Placeholder ids that many devices share are among
    them: their traffic isn't that of a person either. Devices with few events
    are never reported.
    """
    measures = stored(device_measures(events).where(F.col("events") >= LEAST_EVENTS), "device-measures")
    medians = measures.agg(*[F.percentile_approx(m, 0.5, 10_000).alias(m) for m in MEASURES]).first()
    away = [F.percentile_approx(F.abs(F.col(m) - F.lit(medians[m])), 0.5, 10_000).alias(m) for m in MEASURES]
    spreads = measures.agg(*away).first()

    def distance(m: str, least: float) -> Column:
        above = (F.col(m) - F.lit(medians[m])) / F.lit(max(spreads[m] or 0.0, least))
        return F.struct(F.coalesce(above, F.lit(0.0)).alias("score"), F.lit(m).alias("reason"))

    far = F.filter(F.array(*[distance(*m) for m in MEASURES.items()]), lambda d: d["score"] >= threshold)
    found = measures.withColumn("far", F.sort_array(far, asc=False)).where(F.size("far") > 0)
    return found.select("user_key", "events", F.col("far")[0]["score"].alias("score"), F.col("far.reason").alias("reasons"))
