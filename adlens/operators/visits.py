"""Visits: a device's events, split where it pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import request_time
from adlens.functions.text import not_blank
from adlens.operators.identity import with_user_key


def device_visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: ``(user_key, started_at, ended_at, events, apps)``.

    A visit goes on until no event comes for more than the pause. Events without
    a readable time are left out; ``apps`` counts distinct ids that aren't blank.

    Visits are found from each device's distinct seconds, so a placeholder device
    with billions of events is a few hundred thousand rows a week in one task.
    Its events then find their visit by device and second, spread over all tasks.
    """
    app = F.when(not_blank("appid"), F.col("appid"))
    rows = with_user_key(events).select("user_key", request_time().alias("ts"), app.alias("app")).where("ts IS NOT NULL")
    rows = rows.groupBy("user_key", "ts", "app").agg(F.count(F.lit(1)).alias("events"))
    device = Window.partitionBy("user_key").orderBy("ts")
    gap = F.timestamp_diff("SECOND", F.lag("ts").over(device), F.col("ts"))
    begins = F.when(F.coalesce(gap > 60 * pause_minutes, F.lit(True)), F.col("ts"))
    times = rows.select("user_key", "ts").distinct().withColumn("begins", begins)
    times = times.select("user_key", "ts", F.max("begins").over(device).alias("started_at"))
    per_app = rows.join(times, ["user_key", "ts"]).groupBy("user_key", "started_at", "app").agg(
        F.max("ts").alias("ended_at"), F.sum("events").alias("events")
    )
    return per_app.groupBy("user_key", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"), F.count("app").alias("apps")
    )
