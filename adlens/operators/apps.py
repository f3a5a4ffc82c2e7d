"""App dictionary operators: conflicts, coverage and the per-app funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import funnel as FN
from adlens.functions.text import not_blank
from adlens.operators.identity import with_user_key
from adlens.sources.app_catalog import catalog_pairs, resolve_duplicates


def app_dictionary_conflicts(catalog: DataFrame) -> DataFrame:
    """App keys listed under two or more names: sorted names and line count.

    Lines are first counted per (key, name), so the name list of a key holds
    distinct names only.
    """
    per_name = catalog_pairs(catalog).groupBy("app_key", "appname").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy("app_key")
        .agg(F.sort_array(F.collect_list("appname")).alias("names"), F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("names") >= 2)
    )


def app_coverage_gaps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """App ids seen in events that no dictionary key matches, with event counts."""
    keys = catalog_pairs(catalog).select(F.col("app_key").alias("appid")).distinct()
    seen = events.groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    return seen.join(keys, "appid", "left_anti")


def fill_app_names(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replaces a null or '' appname by the dictionary name of its appid, else 'others'.

    Whitespace-only names are kept. The dictionary has one row per key, so
    the left join keeps the event count.
    """
    joined = events.join(
        dictionary.select(F.col("app_key").alias("appid"), F.col("appname").alias("_dict_name")), "appid", "left"
    )
    name = F.coalesce(F.nullif(F.col("appname"), F.lit("")), F.col("_dict_name"), F.lit("others"))
    return joined.withColumn("appname", name).drop("_dict_name")


def funnel_by_app(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The funnel per app name, missing names filled from the dictionary.

    The funnel is first summed per (appname, appid), so the dictionary join
    sees one row per distinct pair instead of one per event; the partial sums
    are then added up per final name.
    """
    partial = events.groupBy("appname", "appid").agg(*FN.partial_aggs())
    named = fill_app_names(partial, resolve_duplicates(catalog_pairs(catalog)))
    return named.groupBy("appname").agg(*FN.merge_aggs()).select("appname", *FN.finish_columns())


def device_app_interest(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_key, appname, tag, events)``: the apps each device used, as ``APP`` tags for segments.

    Events are counted per (device, name, app id) before the dictionary fills
    missing names. Events whose app has no name, or a blank one, give nothing.
    """
    counts = with_user_key(events).groupBy("user_key", "appname", "appid").agg(F.count(F.lit(1)).alias("n"))
    names = resolve_duplicates(catalog_pairs(catalog)).select(F.col("app_key").alias("appid"), F.col("appname").alias("listed"))
    name = F.coalesce(F.nullif(F.col("appname"), F.lit("")), F.col("listed"))
    named = counts.join(names, "appid", "left").select("user_key", name.alias("appname"), "n").where(not_blank("appname"))
    return named.groupBy("user_key", "appname").agg(F.sum("n").alias("events")).select(
        "user_key", "appname", F.concat(F.lit("APP"), "appname").alias("tag"), "events"
    )
