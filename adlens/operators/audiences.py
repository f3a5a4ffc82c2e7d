"""Audiences that nobody defined by hand: clusters of profiles, tags that go together, and places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored

#: Dimensions of a profile's vector; tags go to them by hash.
DIMENSIONS = 2**18


def audience_clusters(profiles: DataFrame, segments: int = 8, rounds: int = 60, seed: int = 5) -> DataFrame:
    """``(user_key, segment)``: all devices of long-form ``profiles``, in segments of similar tag weights.

    A device's vector has one dimension per tag, by hash, and length 1. Spark's
    k-means moves the segments' means until hardly any device changes its
    segment. Only these few means go through the driver.
    """
    place = F.pmod(F.xxhash64("tag"), F.lit(DIMENSIONS)).cast("int")
    weights = profiles.groupBy("user_key", place.alias("place")).agg(F.sum("weight").cast("double").alias("weight"))
    vectors = weights.groupBy("user_key").agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("tags"))
    length = F.sqrt(F.aggregate("tags", F.lit(0.0), lambda s, t: s + t["weight"] * t["weight"]))
    sparse = F.udf(lambda places, values: Vectors.sparse(DIMENSIONS, places, values), VectorUDT())
    vectors = stored(vectors.withColumn("length", length).select(
        "user_key", sparse(F.col("tags.place"), F.transform("tags", lambda t: t["weight"] / F.col("length"))).alias("features")
    ), "profile-vectors")
    if vectors.isEmpty():
        return vectors.select("user_key", F.lit(0).alias("segment"))
    model = KMeans(k=segments, maxIter=rounds, tol=1e-5, seed=seed, predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("user_key", F.col("segment").cast("int").alias("segment"))


def tag_associations(profiles: DataFrame, least_share: Decimal = Decimal("0.1"), largest: int = 3) -> DataFrame:
    """``(tags, devices, lift)``: sets of two or more tags that at least ``least_share`` of all devices hold.

    Sets grow tag by tag, and only out of sets that are frequent themselves. A
    device holds so few frequent tags that its sets are counted where it lies;
    the shuffle sees one row per set and task. ``lift`` compares the share of
    devices with what it would be if the tags were independent.
    """
    profiles = stored(profiles.select("user_key", "tag").distinct(), "held-tags")
    total = profiles.select("user_key").distinct().count()
    enough = F.col("devices") >= F.lit(Decimal(least_share) * total)
    single = stored(profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("devices")).where(enough), "frequent-tags")
    held = profiles.join(single.select("tag"), "tag").groupBy("user_key").agg(F.array_sort(F.collect_list("tag")).alias("later"))
    sets, found = held.select(F.array().cast("array<string>").alias("tags"), "later"), []
    for size in range(1, largest + 1):
        # Each set takes one more tag of the device, in order; ``later`` holds those that may still follow.
        grown = sets.select("tags", "later", F.posexplode("later").alias("at", "tag")).select(
            F.concat("tags", F.array("tag")).alias("tags"), F.expr("slice(later, at + 2, size(later))").alias("later")
        )
        if size == 1:
            sets = grown
            continue
        frequent = stored(grown.groupBy("tags").agg(F.count(F.lit(1)).alias("devices")).where(enough), "frequent-sets")
        found.append(frequent)
        sets = grown.join(frequent.select("tags"), "tags", "left_semi")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    shares = single.select("tag", (F.col("devices") / total).alias("share"))
    by_chance = every.select("tags", F.explode("tags").alias("tag")).join(shares, "tag").groupBy("tags").agg(F.product("share").alias("chance"))
    return every.join(by_chance, "tags").select("tags", "devices", (F.col("devices") / total / F.col("chance")).alias("lift"))


def device_place_interests(areas: DataFrame, area_types: DataFrame) -> DataFrame:
    """``(user_key, place_type, score)``: each device's events, spread over the kinds of places in their areas.

    ``areas(user_key, area, events)`` and ``area_types(businessarea, token, n)``
    meet by area, with the counts of an area turned into shares that add up to 1.
    Areas without places of a known kind add nothing.
    """
    types = area_types.where("token <> ''")
    totals = types.groupBy("businessarea").agg(F.sum("n").alias("all"))
    shares = types.join(totals, "businessarea").select(F.col("businessarea").alias("area"), F.col("token").alias("place_type"), (F.col("n") / F.col("all")).alias("share"))
    return areas.join(shares, "area").groupBy("user_key", "place_type").agg(F.sum(F.col("events") * F.col("share")).alias("score"))
