"""Streaming jobs: files arriving in several runs give the batch result.

Each test splits a table, in row order, into several Parquet files. Most
tests run once after the first file and again, with the same checkpoint, as
more files arrive, the last run taking one file per micro-batch. The final
view must equal the batch job over the whole table, which shows that
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.functions import funnel as FN
from adlens.functions.dates import hour_start, request_time
from adlens.operators import funnel as OP
from adlens.operators import profiles as PR
from adlens.sources.profile_store import ProfileStore
from adlens.streaming import jobs as SJ
from adlens.streaming import views as VIEWS
from tests.rows import events


def _parts(data_dir: str, table: str, n: int = 3) -> list[pd.DataFrame]:
    pdf = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
    size = -(-len(pdf) // n)
    return [pdf.iloc[i * size:(i + 1) * size] for i in range(n)]


def _drop(part: pd.DataFrame, folder: str, i: int) -> None:
    os.makedirs(folder, exist_ok=True)
    part.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def _run_in_three_steps(run, parts, folder):
    """Runs after the first file, after the second, then after two more files one per trigger."""
    _drop(parts[0], folder, 0)
    run(None)
    _drop(parts[1], folder, 1)
    run(None)
    _drop(parts[2], folder, 2)
    _drop(parts[2].iloc[0:0], folder, 3)
    return run(1)


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[:key]))


def test_running_region_funnel(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    parts = _parts(sf001, "ad_events")
    got = _run_in_three_steps(lambda m: SJ.stream_funnel_by_region(spark, src, paths, m), parts, src)
    want = OP.funnel_by_region(spark.read.parquet(os.path.join(sf001, "ad_events.parquet")))
    assert _rows(got, 2) == _rows(want, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])  # odd: some rows are days late
def test_hourly_funnel_counts_late_rows_in_their_hour(spark, data_root, scratch_dir, folder):
    src = os.path.join(scratch_dir, "events")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    data_dir = os.path.join(data_root, folder)
    parts = _parts(data_dir, "ad_events")
    got = _run_in_three_steps(lambda m: SJ.stream_hourly_funnel(spark, src, paths, m), parts, src)
    ev = spark.read.parquet(os.path.join(data_dir, "ad_events.parquet"))
    timed = ev.withColumn("hour", hour_start(request_time())).where("hour IS NOT NULL")
    want = OP.funnel_by_keys(timed, ["hour"])
    assert got.columns == ["hour"] + FN.MEASURES
    assert _rows(got, 1) == _rows(want, 1)


def test_new_devices_emitted_once(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    parts = _parts(sf001, "ad_events")
    got = _run_in_three_steps(lambda m: SJ.stream_new_devices(spark, src, paths, m), parts, src)
    ev = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    from adlens.operators.identity import with_user_key

    want = with_user_key(ev).groupBy("user_key").agg(
        F.min(request_time()).alias("first_seen"), F.count("*").alias("events")
    )
    assert _rows(got, 1) == _rows(want, 1)
    emitted = spark.read.parquet(os.path.join(paths.output, "new_devices"))
    assert emitted.count() == emitted.select("user_key").distinct().count() == want.count()


def test_profile_upsert_matches_batch_profiles(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    stop = spark.read.parquet(os.path.join(sf001, "stop_words.parquet"))
    store = ProfileStore(spark, write_path=os.path.join(scratch_dir, "store"))
    parts = _parts(sf001, "ad_events")
    got = _run_in_three_steps(
        lambda m: SJ.stream_profile_upsert(spark, src, stop, store, paths, base_version=100, max_files_per_trigger=m),
        parts, src,
    )
    want = PR.user_profiles(spark.read.parquet(os.path.join(sf001, "ad_events.parquet")), stop)
    assert _rows(got, 2) == _rows(want, 2)
    versions = sorted(r["version"] for r in store.written_rows().select("version").distinct().collect())
    assert versions[0] > 100 and versions == sorted(set(versions))
    # A run with no new files writes nothing and changes nothing.
    again = SJ.stream_profile_upsert(spark, src, stop, store, paths, base_version=100)
    assert _rows(again, 2) == _rows(want, 2)
    assert sorted(r["version"] for r in store.written_rows().select("version").distinct().collect()) == versions


def test_a_devices_tags_leave_a_task_as_one_row():
    """Tags are made up for this test."""
    rows = [("d1", "Ka"), ("d2", "Ka"), ("d1", "Kb"), ("d1", "Ka"), ("d2", "")]
    batch = pa.RecordBatch.from_pylist([{"user_key": k, "tag": t} for k, t in rows])
    got = [r for b in SJ._count_in_task(iter([batch])) for r in b.to_pylist()]
    assert {r["user_key"]: dict(zip(r["tag"], r["weight"])) for r in got} == {"d1": {"Ka": 2, "Kb": 1}, "d2": {"Ka": 1, "": 1}}
    assert len(got) == 2
    assert [*SJ._count_in_task(iter([batch.slice(0, 0)]))] == []


def test_profile_stream_with_odd_events(spark, scratch_dir):
    """Made-up events: repeated ones, and some with a blank id, no id, or no keywords."""
    rows = [{"imei": "d1", "keywords": "run|walk|run"}] * 3 + [{"imei": "d1", "keywords": None}, {"imei": "  "}, {}, {"idfa": "d2", "keywords": "|stop|run"}]
    src = os.path.join(scratch_dir, "events")
    made = events(spark, rows)
    made.write.parquet(src)
    stop = spark.createDataFrame([("stop",), (None,)], "word string")
    store = ProfileStore(spark, write_path=os.path.join(scratch_dir, "store"))
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    first = SJ.stream_profile_upsert(spark, src, stop, store, paths, base_version=0)
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    got = {(r.user_key, r.tag): r.weight for r in first.collect()}
    assert got == {(r.user_key, r.tag): r.weight for r in PR.user_profiles(made, stop).collect()}
    assert got["d1", "Krun"] == 3 and got["d2", "Krun"] == 1 and {k for k, _ in got} == {"d1", "d2"}

    # The first batch again, as after a restart before it was committed, adds nothing.
    again = SJ.StreamPaths(os.path.join(scratch_dir, "ck2"), paths.output)
    assert {(r.user_key, r.tag): r.weight for r in SJ.stream_profile_upsert(spark, src, stop, store, again, base_version=0).collect()} == got


def test_batches_written_twice_count_once(spark, scratch_dir):
    write = VIEWS.batch_writer(scratch_dir)
    for batch_id in (0, 1, 1, 2):
        write(spark.createDataFrame([(batch_id % 2, batch_id), (5, batch_id)], "k int, total int"), batch_id)
    assert _rows(VIEWS.newest_rows(spark, scratch_dir, ["k"]), 1) == [(0, 2), (1, 1), (5, 2)]
    write(spark.createDataFrame([(0, 2), (5, 2)], "k int, total int"), 2)
    assert _rows(VIEWS.last_view(spark, scratch_dir), 1) == [(0, 2), (5, 2)]


def test_clicks_find_their_impression_in_any_order(spark, scratch_dir):
    """Made-up sessions: the impression before, after and without its click, each in a batch of its own."""
    src = os.path.join(scratch_dir, "events")
    paths = SJ.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    click, shown = {"requestmode": 3, "iseffective": 1}, {"requestmode": 2, "iseffective": 1}
    batches = [
        [{"sessionid": "a", "requestdate": "2024-05-01 10:00:00", **shown}, {"sessionid": "b", "requestdate": "2024/05/01 10:00:07", **click}],
        [{"sessionid": "a", "requestdate": "2024-05-01 10:00:30", **click}, {"sessionid": "c", "requestdate": "no time", **click}],
        [{"sessionid": "b", "requestdate": "2024-05-01 10:00:09", **shown}, {"sessionid": "b", "requestdate": "2024-05-01 10:00:09", **shown},
         {"sessionid": "d", "requestdate": "2024-05-01 10:00:00", **shown}],
    ]
    seen = []
    for i, batch in enumerate(batches):
        events(spark, batch).coalesce(1).write.mode("append").parquet(src)
        seen.append({r.sessionid: (r.has_impression, r.delay_seconds) for r in SJ.stream_click_attribution(spark, src, paths).collect()})
    assert seen == [
        {"b": (False, None)}, {"a": (True, 30), "b": (False, None), "c": (False, None)},
        {"a": (True, 30), "b": (True, -2), "c": (False, None)},
    ]
