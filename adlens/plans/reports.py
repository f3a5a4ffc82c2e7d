"""Funnel and count reports over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import bidding, forecast
from adlens.operators import funnel as OP
from adlens.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def funnel_by_keys(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("provincename", "ispname", "networkmannername")
) -> DataFrame:
    """Funnel per any columns of the event table, by default province, carrier and network."""
    return OP.funnel_by_keys(_events(spark, data_dir), list(keys))


def funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-to-click funnel with spend and cost per province and city."""
    return OP.funnel_by_region(_events(spark, data_dir))


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per carrier name as logged."""
    return OP.funnel_by_carrier(_events(spark, data_dir))


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per network type name as logged (case-sensitive)."""
    return OP.funnel_by_network(_events(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per device class: phone, tablet or other."""
    return OP.funnel_by_device(_events(spark, data_dir))


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per operating system label."""
    return OP.funnel_by_os(_events(spark, data_dir))


def funnel_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per ad platform provider id."""
    return OP.funnel_by_provider(_events(spark, data_dir))


def funnel_by_slot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per ad slot type name."""
    return OP.funnel_by_slot_name(_events(spark, data_dir))


def funnel_daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per request day and province."""
    return OP.funnel_daily_by_region(_events(spark, data_dir))


def funnel_rates_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province/city funnel with win rate, click rate, cost per click and spend per mille."""
    return OP.funnel_rates_by_region(_events(spark, data_dir))


def funnel_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per hour of day and OS label, over all days."""
    return OP.funnel_by_hour_of_day(_events(spark, data_dir))


def funnel_region_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five province/city funnel rows in key order."""
    return OP.funnel_region_preview(_events(spark, data_dir))


def funnel_region_os_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and OS, per province and overall, in one pass."""
    return OP.funnel_region_os_rollup(_events(spark, data_dir))


def funnel_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, carrier and network funnels from one scan of the event table."""
    return OP.funnel_report_suite(_events(spark, data_dir))


def event_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's funnel stage flags, spend and cost."""
    return OP.event_funnel_flags(_events(spark, data_dir))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per province and city."""
    return OP.region_counts(_events(spark, data_dir))


def top_apps_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three apps with the highest ad spend in each province."""
    return OP.top_apps_by_spend(_events(spark, data_dir))


def bid_win_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of winning at each bid price per provider, never falling as the price rises."""
    return bidding.bid_win_curve(_events(spark, data_dir))


def inventory_forecast(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Expected ad requests per province and hour of a day, by default the last one, from the days before."""
    return forecast.inventory_forecast(_events(spark, data_dir), day)


def adhoc_log_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc SQL over the event table, here the provider id of every event.

    The table is passed to ``spark.sql`` as a named argument instead of a
    temporary view, so nothing is registered in the session.
    """
    return spark.sql("SELECT adplatformproviderid FROM {log}", log=_events(spark, data_dir))
