"""Ad funnel reports.

Every report groups the event table by some keys and computes the funnel
measures of ``adlens.functions.funnel``. Grouping keys are compared exactly:
case and spaces matter, and '' and null are separate groups. Each report is
one scan and one shuffle; Spark adds the measures map-side first, so the
shuffle carries one row per group and input partition, however skewed the
keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import funnel as FN
from adlens.functions.dates import request_time


def funnel_by_keys(events: DataFrame, keys: list[Column | str]) -> DataFrame:
    """The funnel per distinct combination of ``keys`` (columns or named expressions)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = events.groupBy(*key_cols).agg(*FN.partial_aggs())
    key_names = grouped.columns[: len(key_cols)]
    return grouped.select(*key_names, *FN.finish_columns())


def funnel_by_region(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, ["provincename", "cityname"])


def funnel_by_carrier(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, ["ispname"])


def funnel_by_network(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, ["networkmannername"])


def funnel_by_device(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, [FN.device_label().alias("device")])


def funnel_by_os(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, [FN.os_label().alias("os")])


def funnel_by_provider(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, ["adplatformproviderid"])


def funnel_by_slot_name(events: DataFrame) -> DataFrame:
    return funnel_by_keys(events, ["adspacetypename"])


def funnel_daily_by_region(events: DataFrame) -> DataFrame:
    """Per request day and province; unreadable request times form a null day."""
    return funnel_by_keys(events, [F.to_date(request_time()).alias("day"), "provincename"])


def _ratio(num: str, den: str, scale: float = 1.0) -> F.Column:
    """``num / den * scale`` as a double, null when the denominator is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") * F.lit(scale) / F.col(den))


def funnel_rates(report: DataFrame) -> DataFrame:
    """Adds rate columns to a funnel report; no extra scan or shuffle.

    win_rate = wins / bids; click_rate = clicks / impressions; cost_per_click =
    ad_cost / clicks; spend_per_mille = ad_spend * 1000 / impressions. A rate
    whose denominator is 0 is null.
    """
    return report.select(
        "*",
        _ratio("wins", "bids").alias("win_rate"),
        _ratio("clicks", "impressions").alias("click_rate"),
        _ratio("ad_cost", "clicks").alias("cost_per_click"),
        _ratio("ad_spend", "impressions", 1000.0).alias("spend_per_mille"),
    )


def funnel_rates_by_region(events: DataFrame) -> DataFrame:
    """The province/city funnel with its win, click and cost rates."""
    return funnel_rates(funnel_by_region(events))


def funnel_by_hour_of_day(events: DataFrame) -> DataFrame:
    """Funnel per hour of day (0-23, all days together) and OS label.

    Rows whose request time does not read are left out. One scan and one
    shuffle, like every report.
    """
    timed = events.withColumn("hour_of_day", F.hour(request_time()).cast("int")).where(
        F.col("hour_of_day").isNotNull()
    )
    return funnel_by_keys(timed, ["hour_of_day", FN.os_label().alias("os")])


def funnel_region_preview(events: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` region rows in key order (a top-n, not a full sort)."""
    return funnel_by_region(events).orderBy("provincename", "cityname").limit(n)


def funnel_region_os_rollup(events: DataFrame) -> DataFrame:
    """Funnel per (province, os), per province and overall, from one scan.

    ``rollup`` expands each row into its three grouping levels before the
    map-side aggregation; ``level`` is 2, 1 and 0 for those levels.
    """
    grouped = events.rollup("provincename", FN.os_label().alias("os")).agg(
        F.grouping_id().alias("_gid"), *FN.partial_aggs()
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return grouped.select(level.cast("int").alias("level"), "provincename", "os", *FN.finish_columns())


# Report name of each grouping set in funnel_report_suite, by grouping_id bits
# over (provincename, cityname, ispname, networkmannername).
_SUITE_REPORTS = {0b0011: "region", 0b1101: "carrier", 0b1110: "network"}


def funnel_report_suite(events: DataFrame) -> DataFrame:
    """Region, carrier and network reports from one scan via grouping sets.

    Key columns that a report does not use are null; ``report`` says which
    report a row belongs to, so a null carrier group stays distinguishable.
    """
    keys = ["provincename", "cityname", "ispname", "networkmannername"]
    grouped = events.groupingSets(
        [["provincename", "cityname"], ["ispname"], ["networkmannername"]], *keys
    ).agg(F.grouping_id().alias("_gid"), *FN.partial_aggs())
    report = None
    for gid, name in _SUITE_REPORTS.items():
        cond = F.col("_gid") == gid
        report = F.when(cond, name) if report is None else report.when(cond, name)
    return grouped.select(report.alias("report"), *keys, *FN.finish_columns())


def event_funnel_flags(events: DataFrame) -> DataFrame:
    """Every event with its 0/1 stage flags, spend and cost (no aggregation)."""
    return events.select("sessionid", *FN.event_flags())


def region_counts(events: DataFrame) -> DataFrame:
    """Events per (province, city); ``ct`` comes first."""
    return events.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname"
    )


def top_apps_by_spend(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` apps with the highest ad spend per province (ties by appid).

    Spend is first added per (province, app), so the ranking step sees one
    row per pair, and no more than ``k`` of a province from each partition.
    """
    from adlens.operators.topk import top_k_per_group

    billed = FN.stage_conditions()["billed_wins"]
    spend = (
        events.where(billed)
        .groupBy("provincename", "appid")
        .agg(*FN.money_sums("ad_spend", F.col("winprice")))
        .select("provincename", "appid", FN.money("ad_spend"))
    )
    ranked = top_k_per_group(spend, ["provincename"], [F.col("ad_spend").desc(), F.col("appid").asc()], k)
    return ranked.select("provincename", F.col("rank").cast("int").alias("rank"), "appid", "ad_spend")
