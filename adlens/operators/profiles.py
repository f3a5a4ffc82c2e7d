"""Tag profiles: the tags of each event and their weights per device.

An event with a user key yields the tags of ``adlens.functions.tags`` once
each; a device's weight for a tag is the number of its events carrying it.
The tag array of an event is built in one projection and exploded once, so
the event table is scanned once for all tag families. Stop words are removed
with an anti-join against the stop list (Spark broadcasts it when its
measured size is under the broadcast threshold and sort-merges otherwise).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.functions import tags as TG
from adlens.operators.identity import with_user_key
from adlens.operators.topk import top_k_per_group
from adlens.sources.stop_words import stop_list


def _stop_tags(stop_words: DataFrame) -> DataFrame:
    return stop_list(stop_words).select(F.concat(F.lit(TG.KEYWORD_PREFIX), "word").alias("tag"))


def event_tags(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per distinct tag of every event with a user key:
    ``(sessionid, user_key, tag)``; repeated events repeat their tags."""
    tagged = with_user_key(events).select(
        "sessionid", "user_key", F.explode(TG.all_tag_candidates()).alias("tag")
    )
    return tagged.join(_stop_tags(stop_words), "tag", "left_anti").select("sessionid", "user_key", "tag")


def keyword_tags(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(sessionid, tag)`` keyword tags of every event, user key or not."""
    tagged = events.select("sessionid", F.explode(TG.keyword_tags()).alias("tag"))
    return tagged.join(_stop_tags(stop_words), "tag", "left_anti").select("sessionid", "tag")


def user_profiles(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Long-form profiles ``(user_key, tag, weight)``.

    The count is keyed by (user, tag), so map-side combining collapses a
    placeholder device with millions of events to one row per tag per
    partition before the shuffle.
    """
    return (
        event_tags(events, stop_words)
        .groupBy("user_key", "tag")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def nest_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_key, tags)`` with tags an array of (tag, weight) sorted by tag."""
    return profiles.groupBy("user_key").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )


# Text layouts of a stored profile cell: bare pairs joined by ',', or the
# same pairs as a list literal, ``List((a,1), (b,2))``.
TEXT_STYLES = ("pairs", "list")


def profile_text(profiles: DataFrame, style: str = "pairs") -> DataFrame:
    """Each profile as one text cell of ``(tag,weight)`` pairs sorted by tag.

    ``style`` "pairs" gives ``(a,1),(b,2)``; "list" gives ``List((a,1), (b,2))``.
    Tags are not escaped.
    """
    if style not in TEXT_STYLES:
        raise ValueError(f"style must be one of {TEXT_STYLES}")
    nested = nest_profiles(profiles)
    pairs = F.transform(
        "tags", lambda t: F.concat(F.lit("("), t["tag"], F.lit(","), t["weight"].cast("string"), F.lit(")"))
    )
    if style == "pairs":
        text = F.array_join(pairs, ",")
    else:
        text = F.concat(F.lit("List("), F.array_join(pairs, ", "), F.lit(")"))
    return nested.select("user_key", text.alias("tags_text"))


def tag_event_counts(profiles: DataFrame) -> DataFrame:
    """Per tag: events carrying it and distinct devices holding it.

    Works from the (user, tag) profile rows: the weights add up to the event
    count and the rows count the devices, so no distinct aggregate is needed.
    """
    return profiles.groupBy("tag").agg(
        F.sum("weight").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users")
    )


def user_top_tags(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Each device's ``k`` heaviest tags, ties by tag; rank 1..k."""
    ranked = top_k_per_group(
        profiles, ["user_key"], [F.col("weight").desc(), F.col("tag").asc()], k
    )
    return ranked.select("user_key", F.col("rank").cast("int").alias("rank"), "tag", "weight")


DEFAULT_SEGMENT = ("D00010002", "D00020001")


def audience_segment(profiles: DataFrame, segment: tuple[str, ...] = DEFAULT_SEGMENT) -> DataFrame:
    """Devices whose profile holds every tag of ``segment``, with the smallest
    weight among those tags. Tags match exactly."""
    wanted = sorted(set(segment))
    return (
        profiles.where(F.col("tag").isin(wanted))
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("weight").alias("min_weight"))
        .where(F.col("n") == len(wanted))
        .select("user_key", "min_weight")
    )


def profile_drift(new_profiles: DataFrame, old_profiles: DataFrame) -> DataFrame:
    """Tags whose weight differs between two long-form profile sets.

    A full outer join on (user_key, tag): each key is unique on both sides, so
    no key can be hot. Absent weights are null.
    """
    old = old_profiles.select("user_key", "tag", F.col("weight").alias("old_weight"))
    new = new_profiles.select("user_key", "tag", F.col("weight").alias("new_weight"))
    joined = old.join(new, ["user_key", "tag"], "full_outer")
    return joined.where(~F.col("old_weight").eqNullSafe(F.col("new_weight"))).select(
        "user_key", "tag", "old_weight", "new_weight"
    )


DEFAULT_DECAY = Decimal("0.9")


def merge_with_decay(new_profiles: DataFrame, old_profiles: DataFrame, decay: Decimal = DEFAULT_DECAY) -> DataFrame:
    """Long-form profiles where each old weight fades and new counts add on.

    weight = floor(decay * old_weight) + new_weight per (user_key, tag), with
    absent sides counting 0; tags whose weight reaches 0 are dropped. The
    decay is exact decimal arithmetic, so the result does not depend on
    floating-point rounding. A full outer join on (user_key, tag) pairs the
    two sides; both are unique on that key, so no key can be hot.
    """
    factor = F.lit(Decimal(decay)).cast("decimal(10,4)")
    old = old_profiles.select("user_key", "tag", F.col("weight").alias("old_weight"))
    new = new_profiles.select("user_key", "tag", F.col("weight").alias("new_weight"))
    faded = F.floor(F.col("old_weight").cast("decimal(20,0)") * factor)
    weight = F.coalesce(faded, F.lit(0)) + F.coalesce(F.col("new_weight"), F.lit(0))
    merged = old.join(new, ["user_key", "tag"], "full_outer")
    return merged.select("user_key", "tag", weight.cast("bigint").alias("weight")).where(F.col("weight") > 0)


def audience_lookalike(profiles: DataFrame, seed_users: DataFrame) -> DataFrame:
    """Cosine similarity of every device's tag vector to the seed audience.

    Each profile is L2-normalised; the seed centroid is the sum of the seed
    devices' normalised vectors, and a device's score is its dot product with
    the centroid over the centroid's norm (one scalar, computed by Spark and
    read back as a number). Only devices sharing a tag with the centroid get
    a row; ``in_seed`` marks the seed devices themselves. The join to the
    centroid is keyed by tag with one centroid row per tag, so adaptive
    execution can split a very common tag across tasks.
    """
    norms = profiles.groupBy("user_key").agg(
        F.sqrt(F.sum(F.col("weight").cast("double") * F.col("weight"))).alias("norm")
    )
    unit = profiles.join(norms, "user_key").select(
        "user_key", "tag", (F.col("weight") / F.col("norm")).alias("w")
    )
    seeds = seed_users.select("user_key").distinct()
    # Used for its norm and for the scores.
    centroid = stored(unit.join(seeds, "user_key", "left_semi").groupBy("tag").agg(F.sum("w").alias("c")), "centroid")
    c_norm = centroid.agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("n")).first()["n"] or 1.0
    scores = (
        unit.join(centroid, "tag")
        .groupBy("user_key")
        .agg((F.sum(F.col("w") * F.col("c")) / F.lit(float(c_norm))).alias("score"))
    )
    flagged = scores.join(seeds.withColumn("in_seed", F.lit(True)), "user_key", "left")
    return flagged.select("user_key", "score", F.coalesce("in_seed", F.lit(False)).alias("in_seed"))
