"""Device identity, tag profile and profile store jobs."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import STATE_DIR_CONF, ensure_checkpoint_dir, lasting_dir, new_output_dir
from adlens.operators import geo as GEO
from adlens.operators import identity as ID
from adlens.operators import profiles as PR
from adlens.sources import profile_store as PS
from adlens.sources.adlog import rejected_lines, typed_events
from adlens.sources.sinks import write_parquet
from adlens.sources.stop_words import stop_list
from adlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.user_profiles(_events(spark, data_dir), _stop(spark, data_dir))


def user_key_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's device key and the id column it came from."""
    return ID.user_key_assign(_events(spark, data_dir))


def events_with_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events carrying any non-empty device id, with the number of such ids."""
    return ID.events_with_device_id(_events(spark, data_dir))


def user_id_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which id column supplies user keys, with devices and events per column."""
    return ID.user_id_type_mix(_events(spark, data_dir))


def top_devices_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty device keys with the most events."""
    return ID.top_devices_by_events(_events(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: events, first/last request time, apps and provinces seen."""
    return ID.user_activity_summary(_events(spark, data_dir))


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and events per request hour."""
    return ID.hourly_active_devices(_events(spark, data_dir))


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list, distinct and untrimmed."""
    return stop_list(_stop(spark, data_dir))


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profile tags of every event with a device key."""
    return PR.event_tags(_events(spark, data_dir), _stop(spark, data_dir))


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of every event."""
    return PR.keyword_tags(_events(spark, data_dir), _stop(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted tag profile per device key, in long form."""
    return _profiles(spark, data_dir)


def profile_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile rendered as one '(tag,weight),...' text cell."""
    return PR.profile_text(_profiles(spark, data_dir))


def tag_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct devices per profile tag."""
    return PR.tag_event_counts(_profiles(spark, data_dir))


def user_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's three heaviest tags."""
    return PR.user_top_tags(_profiles(spark, data_dir))


def audience_segment(
    spark: SparkSession, data_dir: str, segment: tuple[str, ...] = PR.DEFAULT_SEGMENT
) -> DataFrame:
    """Devices holding every tag of a segment, by default iOS on wifi."""
    return PR.audience_segment(_profiles(spark, data_dir), segment)


def audience_lookalike(
    spark: SparkSession, data_dir: str, segment: tuple[str, ...] = PR.DEFAULT_SEGMENT
) -> DataFrame:
    """Similarity of every device to a segment's devices, by default iOS on wifi.

    The profiles feed the seed selection, the norms, the centroid and the
    scores. They are written once to the session's checkpoint folder, so the
    event table is scanned once instead of once per use.
    """
    ensure_checkpoint_dir(spark)
    profiles = _profiles(spark, data_dir).checkpoint()
    seeds = PR.audience_segment(profiles, segment)
    return PR.audience_lookalike(profiles, seeds)


def _store(spark: SparkSession, data_dir: str) -> PS.ProfileStore:
    """The stored profile table as a read-only base, plus the versions that jobs appended to the state folder."""
    return PS.ProfileStore(
        spark, write_path=lasting_dir(spark, "profile_store"), base_paths=[table_path(data_dir, "profile_store")]
    )


def _add_version(store: PS.ProfileStore, profiles: DataFrame, version: int) -> None:
    """Stores long-form profiles as family fff."""
    if not store.spark.conf.get(STATE_DIR_CONF, None):
        log.warning("%s is not set: no later run will read the profiles written to %s", STATE_DIR_CONF, store.write_path)
    store.append(PR.nest_profiles(profiles), version, PS.DEFAULT_FAMILY)


def _append(store: PS.ProfileStore, profiles: DataFrame, version: int | None) -> DataFrame:
    """Stores long-form profiles, one row per device and tag, as family fff, and reads them back.

    ``version`` defaults to one above the highest stored, which then holds each device
    once. A given one may be there already and hold a device twice.
    """
    v = version if version is not None else store.max_version() + 1
    _add_version(store, profiles, v)
    written = store.written_rows().where(F.col("version") == v)
    return PS.latest_weights(written, one_row_each=version is None).select("user_key", "tag", "weight")


def profile_build_store(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Builds profiles and appends them to the store as family fff, version V.

    V defaults to one above the highest stored version. The store's existing
    files are only read; the new version goes to new files.
    """
    return _append(_store(spark, data_dir), _profiles(spark, data_dir), version)


def profile_store_read(spark: SparkSession, data_dir: str, family: str = PS.DEFAULT_FAMILY) -> DataFrame:
    """Newest stored profile of every user from one column family."""
    return _store(spark, data_dir).latest(family)


def profile_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest row per (user, family), written to a new folder and read back."""
    out = new_output_dir(spark, "profile_store_compact")
    _store(spark, data_dir).compacted().write.parquet(out)
    return spark.read.parquet(out)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose weight changed, appeared or vanished against the store."""
    old = PS.latest_weights(_store(spark, data_dir).rows(), PS.DEFAULT_FAMILY)
    return PR.profile_drift(_profiles(spark, data_dir), old)


def profile_merge_decay(
    spark: SparkSession, data_dir: str, decay: Decimal = PR.DEFAULT_DECAY, version: int | None = None
) -> DataFrame:
    """Merges today's profiles into the newest stored ones with decay, as a new version.

    Each device's newest fff weights are multiplied by ``decay`` and floored,
    today's event counts are added, and tags that reach 0 are dropped. The
    merged profiles are appended to the store as family fff, version V (one
    above the highest stored by default), and read back in long form.
    """
    store = _store(spark, data_dir)
    old = PS.latest_weights(store.rows(), PS.DEFAULT_FAMILY)
    return _append(store, PR.merge_with_decay(_profiles(spark, data_dir), old, decay), version)


def log_to_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns delivered log lines into stored profiles: ``(user_key, tag, weight, updated)``.

    Lines with too few fields go to a quarantine folder. The others are typed, once
    each however often a line was delivered, and written as an event table. The
    profiles of its devices become the store's next version of family fff and replace
    the stored ones whole; other devices keep theirs. Returns all current profiles,
    and whether this run wrote them. A second run over the same lines gives the same.
    """
    out = new_output_dir(spark, "log_to_profile_store")
    lines = read_table(spark, data_dir, "adlog_lines")
    write_parquet(rejected_lines(lines).select("src_file", "line_no", "line", "n_fields"), f"{out}/rejected_lines")
    write_parquet(typed_events(lines.select("line").distinct()), f"{out}/ad_events")

    store = _store(spark, data_dir)
    version = store.max_version() + 1
    profiles = PR.user_profiles(spark.read.parquet(f"{out}/ad_events"), _stop(spark, data_dir))
    _add_version(store, profiles, version)
    current = PS.compact(store.rows().where(F.col("family") == PS.DEFAULT_FAMILY))
    tags = current.select("user_key", (F.col("version") == version).alias("updated"), F.inline("tags"))
    return tags.where("tag IS NOT NULL AND weight IS NOT NULL").groupBy("user_key", "tag").agg(
        F.max("weight").alias("weight"), F.any_value("updated").alias("updated")
    )


def business_area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles that also carry business-area tags.

    The event tags of ``user_profiles`` plus one ``BA<area>`` tag per business
    area found from the device's event coordinates and the stored lookups;
    its weight is the number of the device's events located there. The BA
    prefix is used by no other tag, so the union cannot merge two tags.
    """
    events = read_table(spark, data_dir, "ad_events")
    areas = GEO.business_area_tagging(events, read_table(spark, data_dir, "geo_responses"))
    return _profiles(spark, data_dir).unionByName(
        areas.select("user_key", "tag", F.col("events").alias("weight"))
    )
