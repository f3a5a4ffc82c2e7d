"""What jobs keep between runs: profile versions, the lookup cache and streams."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.operators import profiles as PR
from adlens.plans import profiles, reports, responses, streams
from adlens.schema import PROFILE_STORE_SCHEMA
from adlens.sources.profile_store import latest_weights
from tests.test_streaming import _drop, _parts, _rows


@pytest.fixture()
def state_dir(spark, scratch_dir):
    spark.conf.set("adlens.state.dir", f"{scratch_dir}/state")
    yield f"{scratch_dir}/state"
    spark.conf.unset("adlens.state.dir")


def test_built_profiles_are_read_and_built_upon(spark, sf0001, state_dir):
    before = {r["user_key"] for r in profiles.profile_store_read(spark, sf0001).collect()}
    today = _rows(profiles.profile_build_store(spark, sf0001), 2)
    read = profiles.profile_store_read(spark, sf0001)
    fresh = {r["user_key"]: r["tags"] for r in read.collect()}
    assert {u for u, _, _ in today} | before == set(fresh)
    assert all((tag, weight) in {tuple(t) for t in fresh[user]} for user, tag, weight in today)
    assert profiles.profile_drift(spark, sf0001).where("new_weight IS NOT NULL").isEmpty()

    # The store holds today's counts: each merge adds today's again to nine tenths of what was there.
    weight = {(u, t): w for u, t, w in today}
    for _ in range(2):
        merged = {(u, t): w for u, t, w in _rows(profiles.profile_merge_decay(spark, sf0001), 2)}
        now = {(u, t): w for u, t, w in today}
        for key, w in now.items():
            weight[key] = int(weight[key] * Decimal("0.9")) + w
            assert merged[key] == weight[key]
    versions = {int(name.split("=")[1]) for name in os.listdir(f"{state_dir}/profile_store") if name.startswith("version=")}
    assert len(versions) == 3 and max(versions) - min(versions) == 2


def test_a_new_version_is_read_back_without_a_shuffle(spark, sf0001, state_dir):
    for job in (profiles.profile_build_store, profiles.profile_merge_decay):
        assert "Exchange" not in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_a_version_that_is_written_twice_holds_each_profile_once(spark, sf0001, state_dir):
    first = _rows(profiles.profile_build_store(spark, sf0001, version=10**6), 2)
    assert first == _rows(_user_profiles(spark, sf0001), 2)
    assert _rows(profiles.profile_build_store(spark, sf0001, version=10**6), 2) == first


def test_new_weights_without_a_shuffle_are_those_with_one(spark):
    """Made-up rows: no tags, an empty list, a tag without a name and another family."""
    tags = [[("Ka", 2), (None, 1)], None, [], [("Kb", None)], [("Kc", 4)]]
    rows = [(f"d{i}" if i else None, "ff" if i == 4 else "fff", t, 7) for i, t in enumerate(tags)]
    stored = spark.createDataFrame(rows, PROFILE_STORE_SCHEMA)
    got = _rows(latest_weights(stored, one_row_each=True), 2)
    assert got == _rows(latest_weights(stored), 2) and len(got) == 3


def test_the_same_log_lines_again_change_no_profile(spark, sf0001, state_dir):
    first = _rows(profiles.log_to_profile_store(spark, sf0001), 4)
    assert _rows(profiles.log_to_profile_store(spark, sf0001), 4) == first
    assert len(os.listdir(f"{state_dir}/profile_store")) >= 2


def test_without_a_state_folder_runs_are_independent(spark, sf0001):
    before = _rows(profiles.profile_drift(spark, sf0001), 2)
    profiles.profile_build_store(spark, sf0001).count()
    assert _rows(profiles.profile_drift(spark, sf0001), 2) == before


def test_lookup_cache_keeps_earlier_entries(spark, sf0001, scratch_dir, state_dir):
    table = pd.read_parquet(f"{sf0001}/geo_responses.parquet")
    half = len(table) // 2
    for name, part in (("first", table[:half]), ("second", table[half:])):
        os.makedirs(f"{scratch_dir}/{name}")
        part.to_parquet(f"{scratch_dir}/{name}/geo_responses.parquet", index=False)
    want = _rows(responses.geo_cache_latest(spark, sf0001), 2)
    spark.conf.set("adlens.state.dir", f"{state_dir}-2")
    responses.geo_cache_latest(spark, f"{scratch_dir}/first")
    assert _rows(responses.geo_cache_latest(spark, f"{scratch_dir}/second"), 2) == want


def _user_profiles(spark, data_dir):
    return PR.user_profiles(
        spark.read.parquet(f"{data_dir}/ad_events.parquet"), spark.read.parquet(f"{data_dir}/stop_words.parquet")
    )


@pytest.mark.parametrize("job, batch_job, table", [
    (streams.stream_funnel_by_region, reports.funnel_by_region, "ad_events"),
    (streams.stream_new_devices, lambda s, d: profiles.user_activity_summary(s, d).select("user_key", "first_seen", "events"), "ad_events"),
    (streams.stream_poi_report, responses.poi_report, "poi_responses"),
    (streams.stream_profile_upsert, _user_profiles, "ad_events"),
    (streams.stream_business_area_tags, responses.business_area_tagging, "ad_events"),
])
def test_streams_go_on_where_they_stopped(spark, sf0001, scratch_dir, state_dir, job, batch_job, table):
    for other in ("stop_words", "profile_store", "geo_responses"):
        _drop(pd.read_parquet(f"{sf0001}/{other}.parquet"), f"{scratch_dir}/{other}.parquet", 0)
    first, second = _parts(sf0001, table, 2)
    _drop(first, f"{scratch_dir}/{table}.parquet", 0)
    job(spark, scratch_dir)
    _drop(second, f"{scratch_dir}/{table}.parquet", 1)
    got = job(spark, scratch_dir)
    want = batch_job(spark, scratch_dir)
    assert _rows(got.select(want.columns), 2) == _rows(want, 2)
    for folder, _, files in os.walk(f"{state_dir}/{job.__name__}/checkpoint"):
        if folder.endswith("sources/0"):  # what each run took from the source
            assert {"0", "1"} <= set(files)
            taken = open(f"{folder}/1").read()
            assert "part-001" in taken and "part-000" not in taken
    assert _rows(job(spark, scratch_dir).select(want.columns), 2) == _rows(want, 2)  # nothing new arrived
