"""Device identity: user keys, id coverage and per-device activity.

An event's ``user_key`` is its first non-blank device id in the fixed column
order of ``adlens.schema.ID_COLUMNS``, used unchanged; equal values from
different columns are the same key. Events without one have no user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.dates import request_hour, request_time
from adlens.functions.identity import has_device_id, id_column, present_id_count, user_key
from adlens.functions.text import not_blank
from adlens.operators.topk import top_k


def with_user_key(events: DataFrame) -> DataFrame:
    """Events that have a user key, with ``user_key`` added.

    The plain ``c != ''`` pre-filter reaches the Parquet reader and skips rows
    with no id at all before the blank test runs.
    """
    return events.where(has_device_id()).withColumn("user_key", user_key()).where(
        F.col("user_key").isNotNull()
    )


def user_key_assign(events: DataFrame) -> DataFrame:
    """``(sessionid, user_key, id_column)`` for every event with a usable id."""
    return with_user_key(events).select("sessionid", "user_key", id_column().alias("id_column"))


def events_with_device_id(events: DataFrame) -> DataFrame:
    """Events with any non-empty id (white space counts) and how many they carry."""
    return events.where(has_device_id()).select(
        "sessionid", present_id_count().cast("int").alias("n_ids")
    ).where(F.col("n_ids") > 0)


def user_id_type_mix(events: DataFrame) -> DataFrame:
    """Per id column that supplies user keys: distinct users and events.

    Counting per (column, user) first makes the distinct count a plain
    second aggregation, so a placeholder key with millions of events adds one
    pre-aggregated row per partition rather than millions of shuffled rows.
    """
    per_user = (
        with_user_key(events)
        .groupBy(id_column().alias("id_column"), "user_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("id_column").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events")
    )


def device_event_counts(events: DataFrame) -> DataFrame:
    return with_user_key(events).groupBy("user_key").agg(F.count(F.lit(1)).alias("events"))


def top_devices_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most events (ties by key), exposing placeholder ids."""
    ranked = top_k(device_event_counts(events), [F.col("events").desc(), F.col("user_key").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_key", "events")


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per device: events, first and last request time, distinct apps and provinces.

    Blank app ids and provinces are not counted; unreadable times are ignored.
    Events are first combined per (device, app, province), so the distinct
    counts, which Spark plans by expanding each input row once per distinct
    column, run over that much smaller table instead of over raw events.
    """
    keyed = with_user_key(events).select(
        "user_key",
        request_time().alias("ts"),
        F.when(not_blank("appid"), F.col("appid")).alias("app"),
        F.when(not_blank("provincename"), F.col("provincename")).alias("province"),
    )
    per_place = keyed.groupBy("user_key", "app", "province").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_place.groupBy("user_key").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.count_distinct("app").alias("apps"),
        F.count_distinct("province").alias("provinces"),
    )


def hourly_active_devices(events: DataFrame) -> DataFrame:
    """Per request hour: all events and distinct devices among them.

    Events are first counted per (hour, device), so each hour's distinct count
    is a count of rows of a small pre-aggregated table.
    """
    hour = request_hour()
    timed = events.select(hour.alias("hour"), user_key().alias("user_key")).where(F.col("hour").isNotNull())
    per_device = timed.groupBy("hour", "user_key").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("user_key").alias("devices"),
    )
