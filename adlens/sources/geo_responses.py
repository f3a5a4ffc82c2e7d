"""Stored business-area lookups keyed by the coordinate that was queried.

Coordinates are text as sent (trailing zeros may be missing), so they are
compared as numbers. A coordinate may have been fetched more than once; the
latest fetch wins, ties going to the greatest body (a null body lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import responses as R
from adlens.functions.numbers import parse_double


def with_areas(responses: DataFrame) -> DataFrame:
    """Adds ``areas``: the business-area text of each body ('' when none)."""
    return responses.withColumn(
        "areas", F.coalesce(R.business_areas(F.col("body")), F.lit(""))
    )


def latest_per_coordinate(responses: DataFrame) -> DataFrame:
    """One row per numeric (lng, lat): lng, lat (double), fetched_at, body.

    Rows whose coordinates do not parse are left out. The choice is a single
    aggregation of ``max(struct(fetched_at, body))``, which Spark combines on
    the map side, so a coordinate fetched many times costs one shuffled row
    per partition.
    """
    keyed = responses.select(
        parse_double(F.col("lng")).alias("lng"),
        parse_double(F.col("lat")).alias("lat"),
        F.struct("fetched_at", "body").alias("fetch"),
    ).where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    return keyed.groupBy("lng", "lat").agg(F.max("fetch").alias("fetch")).select(
        "lng", "lat", "fetch.fetched_at", "fetch.body"
    )


def successful_coordinates(responses: DataFrame) -> DataFrame:
    """Distinct numeric (lng, lat) having at least one successful response."""
    v = R.parse(R.unwrap_jsonp(F.col("body")))
    return (
        responses.select(
            parse_double(F.col("lng")).alias("lng"),
            parse_double(F.col("lat")).alias("lat"),
            R.geo_status_ok(v).alias("ok"),
        )
        .where(F.col("ok") & F.col("lng").isNotNull() & F.col("lat").isNotNull())
        .select("lng", "lat")
        .distinct()
    )
