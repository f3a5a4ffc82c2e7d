"""Coordinates and business areas.

Event coordinates are the ``long``/``lat`` text of the log, trimmed and read
as finite numbers above 0. Stored lookups are matched to events by numeric
equality of both coordinates. Each coordinate's lookup is its latest stored
response (ties: greatest body), whose business-area text is split at ';'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import responses as R
from adlens.functions.numbers import positive_coordinate
from adlens.operators.identity import with_user_key
from adlens.functions.identity import has_device_id
from adlens.sources.geo_responses import latest_per_coordinate, successful_coordinates, with_areas

BUSINESS_TAG_PREFIX = "BA"
# What stands before a number in JSON text, strings included, and the number itself.
_NUMBERS = r'''\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''
CACHE_SCHEMA = "lng double, lat double, fetched_at timestamp_ntz, body string, areas string"


def event_coordinates(events: DataFrame) -> DataFrame:
    """Adds numeric ``lng``/``lat`` and keeps rows where both are usable."""
    return events.withColumn("lng", positive_coordinate(F.col("long"))).withColumn(
        "lat", positive_coordinate(F.col("lat"))
    ).where(F.col("lng").isNotNull() & F.col("lat").isNotNull())


def valid_event_coordinates(events: DataFrame) -> DataFrame:
    """Usable coordinates of events that carry any non-empty id; repeats kept."""
    return event_coordinates(events.where(has_device_id())).select("sessionid", "lng", "lat")


def business_area_extract(responses: DataFrame) -> DataFrame:
    """Every stored lookup with its business-area text."""
    return with_areas(responses).select("lng", "lat", "fetched_at", "areas")


def geo_cache(responses: DataFrame, previous_cache: DataFrame | None = None) -> DataFrame:
    """The lookup cache: per numeric coordinate, the latest response and its areas.

    With a previous cache (``lng, lat, fetched_at, body``), its entries compete
    with the new responses, so newer fetches replace older ones.
    """
    rows = responses.select("lng", "lat", "fetched_at", "body")
    if previous_cache is not None:
        rows = rows.unionByName(
            previous_cache.select(
                F.col("lng").cast("string"), F.col("lat").cast("string"), "fetched_at", "body"
            )
        )
    latest = latest_per_coordinate(rows)
    return with_areas(latest).select("lng", "lat", "fetched_at", "body", "areas")


def coordinate_areas(responses: DataFrame) -> DataFrame:
    """``(lng, lat, areas)``: the distinct business areas of each looked-up coordinate, one row each."""
    areas = F.array_distinct(F.filter(F.split(F.col("areas"), ";", -1), lambda a: a != F.lit("")))
    return with_areas(latest_per_coordinate(responses)).select("lng", "lat", areas.alias("areas"))


def _device_areas(events: DataFrame, responses: DataFrame) -> DataFrame:
    """(user_key, area, events) for events whose coordinate has a lookup.

    Events are first counted per (device, coordinate), which shrinks the join
    input to distinct places per device; the cache has one row per
    coordinate, so the equi-join cannot multiply events.
    """
    per_place = (
        event_coordinates(with_user_key(events))
        .groupBy("user_key", "lng", "lat")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    matched = per_place.join(coordinate_areas(responses), ["lng", "lat"])
    return (
        matched.select("user_key", "n", F.explode("areas").alias("area"))
        .groupBy("user_key", "area")
        .agg(F.sum("n").cast("bigint").alias("events"))
    )


def business_area_tagging(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Business-area tags per device: (user_key, area, 'BA' + area, events)."""
    return _device_areas(events, responses).select(
        "user_key", "area", F.concat(F.lit(BUSINESS_TAG_PREFIX), "area").alias("tag"), "events"
    )


def business_area_event_counts(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Per business area: events located there and distinct devices among them."""
    return _device_areas(events, responses).groupBy("area").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users")
    )


def geo_lookup_backlog(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Event coordinates without a successful stored lookup, with event counts."""
    coords = event_coordinates(events).groupBy("lng", "lat").agg(F.count(F.lit(1)).alias("events"))
    return coords.join(successful_coordinates(responses), ["lng", "lat"], "left_anti")


def json_path_extract(responses: DataFrame, path: str = "result.business") -> DataFrame:
    """The value at ``path`` of each unwrapped-JSON body.

    Strings come back as is, numbers and booleans as the text that the body has,
    objects and arrays as compact JSON; invalid JSON (including wrapped bodies), a
    JSON null or a missing path gives null.
    """
    value = R.vget(R.parse(F.col("body")), "$." + path)
    # A VARIANT keeps a number's value but not how it was written, so numbers are read as strings.
    written = R.vget(R.parse(F.regexp_replace("body", _NUMBERS, '$1"$2"')), "$." + path, "string")
    text = F.when(R.is_json_number(value), written).otherwise(R.as_text(value))
    return responses.select("lng", "lat", text.alias("value"))
