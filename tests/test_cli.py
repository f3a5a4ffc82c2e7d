"""The command line lists every job and refuses unknown ones."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pandas as pd
import pytest

from adlens.__main__ import jobs, main
from adlens.session import CLUSTER_CONF


def test_jobs_cover_the_plans():
    names = set(jobs())
    assert {"funnel_by_region", "user_profiles", "poi_report", "device_identity_graph", "stream_profile_upsert"} <= names
    assert len(names) >= 65


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "--data", "x", "--out", "y"])


def test_cluster_conf_keeps_adaptive_execution_on():
    assert CLUSTER_CONF["spark.sql.adaptive.enabled"] == "true"
    assert CLUSTER_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def _run(job, data, out, *options):
    cmd = [
        sys.executable, "-m", "adlens", job, "--data", data, "--out", out, *options,
        "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4", "--conf", "spark.master=local[2]",
    ]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(cmd, check=True, timeout=600, cwd=root, capture_output=True)
    return pd.read_parquet(out)


def test_from_log_files_to_a_report(sf0001, scratch_dir):
    lines = pd.read_parquet(os.path.join(sf0001, "adlog_lines.parquet"))["line"].dropna()
    lines = pd.concat([lines, pd.Series(["a,made-up,short,line", ""])], ignore_index=True)
    os.makedirs(f"{scratch_dir}/logs")
    half = len(lines) // 2
    for name, part in (("a.log", lines[:half]), ("b.log", lines[half:])):
        with open(f"{scratch_dir}/logs/{name}", "w", newline="") as f:
            f.writelines(line + "\n" for line in part)
    kept = lines[lines.str.count(",") >= 84]
    data = f"{scratch_dir}/data"
    counts = _run("ingest_log_files", data, f"{scratch_dir}/counts", "--set", f"logs={scratch_dir}/logs")
    assert counts.values.tolist() == [[len(lines), len(kept)]]
    rejected = pd.read_parquet(f"{data}/rejected_lines.parquet")
    assert sorted(rejected["line"]) == sorted(lines[lines.str.count(",") < 84])
    assert set(rejected["src_file"].str.rsplit("/", n=1).str[1]) <= {"a.log", "b.log"}
    report = _run("funnel_by_region", data, f"{scratch_dir}/report")
    assert set(report["provincename"]) == set(kept.str.split(",").str[24])
    by_keys = _run("funnel_by_keys", data, f"{scratch_dir}/keys", "--set", "keys=client,ispname")
    assert list(by_keys.columns[:2]) == ["client", "ispname"]
    assert by_keys["raw_requests"].sum() == report["raw_requests"].sum()


@pytest.mark.parametrize("options", [
    ["audience_segment", "--set", "colour=red"], ["audience_segment", "--set", "segment"],
    ["profile_build_store", "--set", "version=new"], ["ingest_log_files"],
])
def test_unusable_parameters_are_refused(options):
    with pytest.raises(SystemExit):
        main([*options, "--data", "x", "--out", "y"])


def test_run_writes_the_result(sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-cli-"), "out")
    cmd = [
        sys.executable, "-m", "adlens", "funnel_by_region", "--data", sf0001, "--out", out,
        "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4", "--conf", "spark.master=local[2]",
    ]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(cmd, check=True, timeout=600, cwd=root, capture_output=True)
    got = pd.read_parquet(out)
    assert list(got.columns[:2]) == ["provincename", "cityname"]
    assert len(got) > 0
    # An existing output is never replaced.
    again = subprocess.run(cmd, timeout=600, cwd=root, capture_output=True)
    assert again.returncode != 0
