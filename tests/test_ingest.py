"""Raw log ingest, number parsing, app dictionary, audits and sinks."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
from pyspark.sql import functions as F

from adlens.config import output_root
from adlens.operators import apps as APPS
from adlens.operators import quality as QA
from adlens.plans import ingest
from adlens.schema import AD_EVENT_FIELDS, N_LOG_FIELDS, NUMERIC_FIELDS
from adlens.sources import app_catalog as CAT
from adlens.sources import sinks
from adlens.sources.adlog import typed_events

POS = {name: i for i, (name, _) in enumerate(AD_EVENT_FIELDS)}


def _line(**values) -> str:
    fields = [""] * N_LOG_FIELDS
    for name, v in values.items():
        fields[POS[name]] = v
    return ",".join(fields)


def _lines_df(spark, lines):
    """Made-up raw log lines for the tests, all in one hourly file."""
    return spark.createDataFrame(
        [("adlog/2026110310/a.log", i + 1, ln) for i, ln in enumerate(lines)],
        "src_file string, line_no bigint, line string",
    )


def test_field_count_rules(spark):
    base = _line(sessionid="s")
    lines = [
        ",".join(base.split(",")[:84]),   # 84 fields: dropped
        base,                             # 85 fields: kept
        base + ",extra",                  # 86 fields: kept, extra ignored
        "," * 84,                         # 85 empty fields: kept
    ]
    df = _lines_df(spark, lines)
    typed = typed_events(df, keep=["line_no"])
    assert sorted(r["line_no"] for r in typed.collect()) == [2, 3, 4]
    rejects = QA.log_scan_rejects(df).collect()
    assert [(r["line_no"], r["n_fields"]) for r in rejects] == [(1, 84)]
    assert typed.columns == ["line_no"] + [n for n, _ in AD_EVENT_FIELDS]


def test_int_and_double_parsing(spark):
    ints = ["", "7", "+7", " 7", "1.5", "2147483648", "-2147483648", "abc", "７"]
    doubles = ["", " 7", "1e3", "abc", "NaN", "Infinity", "-2.5", ".5", "1.", "0x10"]
    lines = [_line(sessionid=f"i{i}", requestmode=v) for i, v in enumerate(ints)]
    lines += [_line(sessionid=f"d{i}", winprice=v) for i, v in enumerate(doubles)]
    got = {r["sessionid"]: r for r in typed_events(_lines_df(spark, lines)).collect()}
    assert [got[f"i{i}"]["requestmode"] for i in range(len(ints))] == [0, 7, 7, 0, 0, 0, -2147483648, 0, 0]
    assert [got[f"d{i}"]["winprice"] for i in range(len(doubles))] == [
        0.0, 7.0, 1000.0, 0.0, 0.0, 0.0, -2.5, 0.5, 1.0, 0.0,
    ]


def test_catalog_pairs_and_saved_dictionary(spark, scratch_dir):
    catalog = spark.createDataFrame(
        [
            ("0\t Video \tx\ty\ta2\thttp://v",),
            ("0\tClips\tx\ty\ta2",),
            ("0\tHi, there)\tx\ty\ta3\t\t",),
            ("0\tshort\tx\ty\t",),          # five fields, the last empty: dropped
            ("# comment",),
            ("",),
        ],
        "line string",
    )
    pairs = sorted(tuple(r) for r in CAT.catalog_pairs(catalog).collect())
    assert pairs == [("Clips", "a2"), ("Hi, there)", "a3"), ("Video", "a2")]
    path = os.path.join(scratch_dir, "dict")
    CAT.write_dictionary(CAT.catalog_pairs(catalog), path)
    lookup = {r["app_key"]: r["appname"] for r in CAT.load_dictionary(spark, path).collect()}
    assert lookup == {"a2": "Video", "a3": "Hi, there)"}
    conflicts = [tuple(r) for r in APPS.app_dictionary_conflicts(catalog).collect()]
    assert conflicts == [("a2", ["Clips", "Video"], 2)]


def test_saved_dictionary_lines_parse(spark):
    lines = spark.createDataFrame([("(Video,a2)",), ("(Clips,a2)",), ("(Hi, there,a3)",), ("junk",)], "value string")
    got = sorted(tuple(r) for r in CAT.parse_dictionary_lines(lines).collect())
    assert got == [("Clips", "a2"), ("Hi, there", "a3"), ("Video", "a2")]


def test_duplicate_dictionary_keys_do_not_multiply_events(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    catalog = spark.read.parquet(os.path.join(sf001, "app_catalog.parquet"))
    filled = APPS.fill_app_names(events, CAT.resolve_duplicates(CAT.catalog_pairs(catalog)))
    assert filled.count() == events.count()
    by_app = APPS.funnel_by_app(events, catalog).agg(F.sum("raw_requests")).first()[0]
    direct = events.where("requestmode = 1 AND processnode >= 1").count()
    assert by_app == direct


def test_parse_audit_matches_python_rules(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "adlog_lines.parquet"))
    got = {r["column_name"]: (r["empty"], r["invalid"]) for r in QA.log_parse_audit(lines).collect()}

    int_re = re.compile(r"[+-]?[0-9]+")
    dbl_re = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def int_ok(s):
        return int_re.fullmatch(s) is not None and -(2**31) <= int(s) < 2**31

    def dbl_ok(s):
        t = s.strip(" ")
        return dbl_re.fullmatch(t) is not None and math.isfinite(float(t))

    want = {name: [0, 0] for _, name, _ in NUMERIC_FIELDS}
    for (line,) in lines.select("line").toLocalIterator():
        f = line.split(",")
        if len(f) < N_LOG_FIELDS:
            continue
        for pos, name, kind in NUMERIC_FIELDS:
            v = f[pos]
            if v == "":
                want[name][0] += 1
            elif not (int_ok(v) if kind == "int" else dbl_ok(v)):
                want[name][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_event_quality_audit_matches_pandas(spark, odd_dir):
    path = os.path.join(odd_dir, "ad_events.parquet")
    got = {r["column_name"]: (r["nulls"], r["blanks"], r["zeros"]) for r in QA.event_quality_audit(spark.read.parquet(path)).collect()}
    pdf = pd.read_parquet(path)
    space = re.compile(r"[\s\u0085   -     　]*")
    want = {}
    for name, kind in AD_EVENT_FIELDS:
        col = pdf[name]
        nulls = int(col.isna().sum())
        if kind == "string":
            blanks = int(sum(1 for v in col.dropna() if space.fullmatch(v)))
            zeros = 0
        else:
            blanks = 0
            zeros = int((col.dropna() == 0).sum())
        want[name] = (nulls, blanks, zeros)
    assert got == want


def test_partitioned_json_round_trip(spark, scratch_dir):
    counts = spark.createDataFrame(
        [(3, "北京市", "北京市"), (2, "广东省", "深圳市"), (1, "", "")], "ct bigint, provincename string, cityname string"
    )
    out = os.path.join(scratch_dir, "json")
    sinks.write_partitioned_json(counts, out, ["provincename", "cityname"])
    back = sorted(tuple(r) for r in spark.read.json(out).select("ct", "provincename", "cityname").collect())
    assert back == [(1, None, None), (2, "广东省", "深圳市"), (3, "北京市", "北京市")]
    # One file per partition folder.
    files = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".json")]
    assert len(files) == 3


def test_ingest_export_writes_typed_log_and_json(spark, sf0001):
    root = output_root(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    counts = ingest.ingest_region_export(spark, sf0001)
    made = [d for d in os.listdir(root) if d.startswith("ingest-") and d not in before]
    assert len(made) == 1
    out = os.path.join(root, made[0])
    lines = spark.read.parquet(os.path.join(sf0001, "adlog_lines.parquet"))
    n_kept = lines.where(F.size(F.split("line", ",", -1)) >= N_LOG_FIELDS).count()
    assert spark.read.parquet(os.path.join(out, "ad_events")).count() == n_kept
    assert counts.agg(F.sum("ct")).first()[0] == n_kept
    assert spark.read.json(os.path.join(out, "region_counts_json")).agg(F.sum("ct")).first()[0] == n_kept
