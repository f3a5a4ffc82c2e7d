"""Forecast of ad requests per province and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.functions.dates import request_time

#: After this many days a day counts half as much as the latest one.
HALF_LIFE_DAYS = 7
#: Requests of the common daily pattern that are mixed into each province's own one.
PATTERN_REQUESTS = 240


def inventory_forecast(events: DataFrame, day: str | None = None) -> DataFrame:
    """Expected ad requests of a day per province and hour: ``(day, provincename, hour, ad_requests)``.

    ``day`` (``yyyy-MM-dd``) is by default the last one with ad requests. Only
    earlier days are used. A province's requests a day are its weighted mean over
    the days that have any data, where recent days weigh more. They are divided
    among the hours by the province's own daily pattern, mixed with that of all
    provinces, which steadies the hours of small provinces.

    Provinces without earlier ad requests have no rows; without any earlier day
    the result is empty. The events are counted per province, day and hour at
    once, and everything else works on these counts.
    """
    at = request_time()
    requests = events.where("requestmode = 1 AND processnode = 3").select("provincename", at.alias("at")).where("at IS NOT NULL")
    counts = stored(
        requests.groupBy("provincename", F.to_date("at").alias("on"), F.hour("at").alias("hour")).agg(F.count(F.lit(1)).alias("n")),
        "hourly-requests",
    )
    target = F.lit(day).cast("date") if day else F.lit(counts.agg(F.max("on")).first()[0]).cast("date")
    weight = F.pow(F.lit(0.5), F.date_diff(target, F.col("on")) / HALF_LIFE_DAYS)
    past = counts.where(F.col("on") < target).withColumn("weight", weight)
    days = past.select("on", "weight").distinct().agg(F.sum("weight")).first()[0]

    weighted = F.sum(F.col("n") * F.col("weight"))
    pattern = past.groupBy("hour").agg(weighted.alias("n"))
    total = pattern.agg(F.sum("n")).first()[0]
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "n")))
    provinces = past.groupBy("provincename", "hour").agg(weighted.alias("n")).groupBy("provincename").agg(
        F.sum("n").alias("requests"), by_hour.alias("by_hour")
    )
    cells = provinces.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = cells.join(pattern.select("hour", (F.col("n") / total).alias("usual")), "hour", "left")
    own = F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0.0))
    share = (own + PATTERN_REQUESTS * F.coalesce("usual", F.lit(0.0))) / (F.col("requests") + PATTERN_REQUESTS)
    return cells.select(target.alias("day"), "provincename", "hour", (F.col("requests") / days * share).alias("ad_requests"))
