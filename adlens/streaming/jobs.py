"""Streaming jobs: running funnels, new devices, clicks, profiles, business areas and POI counts.

Each job reads a folder of Parquet files as a stream, processes what is
there (``availableNow``) and returns the current view of its output. Given
the same ``checkpoint`` and ``output`` folders, a later call continues from
where the previous one stopped: only new files are read and the running
totals in the state store carry over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlens.config import lasting_dir, stored
from adlens.functions import funnel as FN
from adlens.functions.dates import ntz_to_utc_instant, request_time, utc_instant_to_ntz
from adlens.functions.identity import user_key
from adlens.operators.geo import BUSINESS_TAG_PREFIX, coordinate_areas, event_coordinates
from adlens.operators.identity import with_user_key
from adlens.operators.poi import poi_report_entries
from adlens.operators.profiles import event_tags
from adlens.sources.profile_store import DEFAULT_FAMILY, ProfileStore, latest_weights
from adlens.streaming.sources import parquet_stream
from adlens.streaming.views import batch_writer, last_view, newest_rows, run_until_caught_up


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output."""

    checkpoint: str
    output: str

    @classmethod
    def of_job(cls, spark: SparkSession, name: str) -> "StreamPaths":
        """The job's folders under ``adlens.state.dir``, where its next run goes on; new ones without that setting."""
        root = lasting_dir(spark, name)
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def stream_funnel_by_region(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running province/city funnel over a stream of event files.

    The state store keeps the re-addable partial measures per (province,
    city); each micro-batch writes them all. No watermark: the number of groups
    is bounded by the regions, and no row is dropped.
    """
    events = parquet_stream(spark, source, max_files_per_trigger)
    running = events.groupBy("provincename", "cityname").agg(*FN.partial_aggs())
    run_until_caught_up(running.writeStream.outputMode("complete").foreachBatch(batch_writer(paths.output)), paths.checkpoint)
    return last_view(spark, paths.output).select("provincename", "cityname", *FN.finish_columns())


def stream_hourly_funnel(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly funnel by event time over a stream with late rows.

    A late row updates its own hour's totals, however late it is. State is one
    row per hour, under 9,000 a year, so nothing has to be dropped to bound it.
    Rows whose request time cannot be read are left out.
    """
    events = parquet_stream(spark, source, max_files_per_trigger).withColumn(
        "ts", ntz_to_utc_instant(request_time())
    )
    timed = events.where(F.col("ts").isNotNull())
    running = timed.groupBy(F.window("ts", "1 hour").alias("w")).agg(*FN.partial_aggs())
    keyed = running.select(
        utc_instant_to_ntz(F.col("w.start")).alias("hour"), *[c for c in running.columns if c != "w"]
    )
    run_until_caught_up(keyed.writeStream.outputMode("complete").foreachBatch(batch_writer(paths.output)), paths.checkpoint)
    return last_view(spark, paths.output).select("hour", *FN.finish_columns())


def stream_new_devices(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """First appearance of every device key, plus its running activity.

    Two queries share the source. One de-duplicates on ``user_key`` in the
    state store and appends each key once, when first seen, to
    ``<output>/new_devices`` (Spark's file sink commits exactly once). The
    other keeps the earliest request time and event count per key; arrival
    order does not change them.
    """
    events = parquet_stream(spark, source, max_files_per_trigger)
    keyed = events.select(user_key().alias("user_key"), request_time().alias("ts")).where(
        F.col("user_key").isNotNull()
    )
    first_seen = keyed.dropDuplicates(["user_key"]).select(
        "user_key", F.col("ts").alias("arrival_request_time")
    )
    run_until_caught_up(
        first_seen.writeStream.outputMode("append").format("parquet").option("path", f"{paths.output}/new_devices"),
        f"{paths.checkpoint}/new_devices",
    )
    activity = keyed.groupBy("user_key").agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("events")
    )
    run_until_caught_up(
        activity.writeStream.outputMode("update").foreachBatch(batch_writer(f"{paths.output}/activity")),
        f"{paths.checkpoint}/activity",
    )
    return newest_rows(spark, f"{paths.output}/activity", ["user_key"]).select("user_key", "first_seen", "events")


def stream_poi_report(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running POI counts per business area and type token; malformed bodies skipped."""
    responses = parquet_stream(spark, source, max_files_per_trigger)
    running = poi_report_entries(responses).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n"))
    run_until_caught_up(running.writeStream.outputMode("complete").foreachBatch(batch_writer(paths.output)), paths.checkpoint)
    return last_view(spark, paths.output).select("kind", "name", "n")


def stream_click_attribution(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every session that has a click, with the impression it followed and the delay between them.

    Clicks and impressions belong together by ``sessionid``, whichever arrives
    first and however late. The state store keeps one small row per session:
    whether it has an impression and a click, and the first time of each. A
    click without an impression is written at once, and again when its
    impression arrives. Without a time limit on lateness the state grows with
    the sessions; RocksDB keeps it on disk.
    """
    shown = (F.col("requestmode") == 2) & (F.col("iseffective") == 1)
    clicked = (F.col("requestmode") == 3) & (F.col("iseffective") == 1)
    events = parquet_stream(spark, source, max_files_per_trigger).where(shown | clicked)
    running = events.select("sessionid", clicked.alias("click"), request_time().alias("ts")).groupBy("sessionid").agg(
        F.count_if("click").alias("clicks"), F.count_if(~F.col("click")).alias("impressions"),
        F.min(F.when(~F.col("click"), F.col("ts"))).alias("shown_at"), F.min(F.when(F.col("click"), F.col("ts"))).alias("clicked_at"),
    )
    writer = running.where("clicks > 0").writeStream.outputMode("update").foreachBatch(batch_writer(paths.output))
    run_until_caught_up(writer, paths.checkpoint)
    return newest_rows(spark, paths.output, ["sessionid"]).select(
        "sessionid", (F.col("impressions") > 0).alias("has_impression"), "shown_at", "clicked_at",
        F.timestamp_diff("SECOND", "shown_at", "clicked_at").alias("delay_seconds"),
    )


def stream_business_area_tags(
    spark: SparkSession, source: str, responses: DataFrame, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Business-area tags per device, kept current as events arrive.

    Each event takes the areas that the stored lookups give its coordinates when
    it arrives. The lookups are prepared once per run and have one row per
    coordinate, so they can't multiply events.
    """
    areas = stored(coordinate_areas(responses), "coordinate-areas")
    events = event_coordinates(with_user_key(parquet_stream(spark, source, max_files_per_trigger)))
    located = events.select("user_key", "lng", "lat").join(areas, ["lng", "lat"]).select("user_key", F.explode("areas").alias("area"))
    running = located.groupBy("user_key", "area").agg(F.count(F.lit(1)).alias("events"))
    run_until_caught_up(running.writeStream.outputMode("update").foreachBatch(batch_writer(paths.output)), paths.checkpoint)
    return newest_rows(spark, paths.output, ["user_key", "area"]).select(
        "user_key", "area", F.concat(F.lit(BUSINESS_TAG_PREFIX), "area").alias("tag"), "events"
    )


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(user_key, tag, weight)``: a batch's tags of a device and their counts as two lists, in one row.

    A device with many events so stays cheap, and its long key is not repeated for each tag.
    """
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["user_key", "tag"]).aggregate([([], "count_all")])
        lists = counts.group_by("user_key", use_threads=False).aggregate([("tag", "list"), ("count_all", "list")])
        yield from lists.rename_columns(["user_key", "tag", "weight"]).to_batches()


def _add_to_profile(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new tag counts to a device's profile in the state store, and gives the whole profile."""
    profile = dict(zip(*state.get)) if state.exists else {}
    for batch in batches:
        for tag, weight in zip(batch["tag"], batch["weight"]):
            profile[tag] = profile.get(tag, 0) + int(weight)
    state.update((list(profile), list(profile.values())))
    yield pd.DataFrame({"user_key": [key[0]], "tag": [list(profile)], "weight": [list(profile.values())]})


def stream_profile_upsert(
    spark: SparkSession,
    source: str,
    stop_words: DataFrame,
    store: ProfileStore,
    paths: StreamPaths,
    base_version: int,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps device profiles in the store current as event files arrive.

    Each device's whole profile lives in the state store, so a batch reads and
    writes the profiles of its own devices alone. They are appended to ``store``
    under family fff as version ``base_version + batch id + 1``; a replayed batch
    writes the same profiles again. Returns the long form of the newest profiles
    this stream wrote.
    """
    events = parquet_stream(spark, source, max_files_per_trigger)
    tags = event_tags(events, stop_words).select("user_key", "tag")
    lists = "tag array<string>, weight array<bigint>"
    counts = tags.mapInArrow(_count_in_task, f"user_key string, {lists}")
    # The lists travel whole and are taken apart where the device's state is.
    moved = counts.repartition("user_key").select("user_key", F.inline(F.arrays_zip("tag", "weight")))
    profiles = moved.groupBy("user_key").applyInPandasWithState(
        _add_to_profile, f"user_key string, {lists}", lists, "update", GroupStateTimeout.NoTimeout
    )

    first_run = store.written_rows().where(F.col("version") > base_version).isEmpty()
    batches = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append(batch_id)
        nested = batch.select("user_key", F.array_sort(F.arrays_zip("tag", "weight")).alias("tags"))
        store.append(nested, base_version + batch_id + 1, DEFAULT_FAMILY)

    run_until_caught_up(profiles.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint)
    written = store.written_rows().where(F.col("version") > base_version)
    # A batch holds each device once, so after a first one there are no older profiles to leave out.
    alone = first_run and len(batches) == 1
    return latest_weights(written, DEFAULT_FAMILY, one_row_each=alone).select("user_key", "tag", "weight")
