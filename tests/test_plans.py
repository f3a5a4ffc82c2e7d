"""Physical plan properties: no Python evaluation, no all-pairs joins, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from adlens.plans import graphs, ingest, profiles, reports, responses

JOB_MODULES = (reports, profiles, responses, ingest, graphs)
SKIP = {"click_propensity_model"}  # fits a model while planning; covered in test_graph_model


def _jobs():
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                yield name, fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The formatted plan, which lists each scan's full ReadSchema and PushedFilters."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_every_job_is_checked():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_all_pairs_joins(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not re.search(r"EvalPython|InPandas|PythonUDF|MapInArrow|MapInPandas", plan), plan
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan), plan


def test_funnel_reads_only_its_columns(spark, sf0001):
    plan = _formatted(reports.funnel_by_region(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {
        "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
        "isbid", "iswin", "adorderid", "winprice", "adpayment",
    }


def test_profile_scan_pushes_id_filter(spark, sf0001):
    plan = _formatted(profiles.user_profiles(spark, sf0001))
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert any("imei" in p and "androididsha1" in p for p in pushed)


def test_suite_scans_events_once(spark, sf0001):
    plan = _formatted(reports.funnel_report_suite(spark, sf0001))
    assert len(re.findall(r"Scan parquet", plan)) == 2  # the tree line and its detail section


PRE_AGGREGATED = [
    "funnel_by_region", "user_profiles", "user_id_type_mix", "hourly_active_devices", "tag_event_counts",
    "user_activity_summary", "poi_report", "geo_lookup_backlog", "duplicate_line_report", "funnel_by_app",
]


@pytest.mark.parametrize("name", PRE_AGGREGATED)
def test_aggregates_combine_before_the_shuffle(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert re.search(r"partial_(count|sum|min|max)", plan), plan


@pytest.mark.parametrize("name", ["user_profiles", "keyword_tags", "funnel_by_app", "app_coverage_gaps"])
def test_small_lookups_are_broadcast_by_size(spark, sf0001, name):
    """The stop list and the app dictionary are far under the broadcast threshold,
    so Spark's size check picks a broadcast join without any hint."""
    plan = _plan(JOBS[name](spark, sf0001))
    assert "BroadcastHashJoin" in plan, plan
