"""Identity graph, unified profiles, approximate reports, click model and profile store."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from adlens.operators import approx as APX
from adlens.operators import identity_graph as IG
from adlens.operators import model as MODEL
from adlens.operators import profiles as PR
from adlens.schema import ID_COLUMNS, PROFILE_STORE_SCHEMA
from adlens.sources import profile_store as PS
from tests import rows

_SPACE = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        "
             "        　")


def _blank(v) -> bool:
    return v is None or all(ch in _SPACE for ch in v)


def _components(id_rows: list[list[str]]) -> dict[str, str]:
    """Union-find over ids that share a row; label = smallest id of the group."""
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in id_rows:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def _row_ids(pdf: pd.DataFrame) -> list[list[str]]:
    out = []
    for rec in pdf[ID_COLUMNS].itertuples(index=False):
        ids = sorted({v for v in rec if not _blank(v)})
        if ids:
            out.append(ids)
    return out


def test_identity_graph_hand_built(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "1", "imei": "a", "mac": "b"},
            {"sessionid": "2", "mac": "b", "idfa": "c"},
            {"sessionid": "3", "idfa": "x", "openudid": " "},
            {"sessionid": "4", "androidid": "c", "imeimd5": "d"},
            {"sessionid": "5", "imei": "\t", "mac": "　"},
            {"sessionid": "6", "macsha1": "x"},
            {"sessionid": "7", "idfasha1": "z", "androididsha1": "y"},
        ],
    )
    got = {r["id_value"]: r["component"] for r in IG.device_identity_graph(ev).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "y", "z": "y"}


def test_identity_graph_matches_union_find(spark, odd_dir):
    path = os.path.join(odd_dir, "ad_events.parquet")
    got = {r["id_value"]: r["component"] for r in IG.device_identity_graph(spark.read.parquet(path)).collect()}
    assert got == _components(_row_ids(pd.read_parquet(path, columns=ID_COLUMNS)))


def test_long_chain_converges(spark):
    # A path of 40 ids given in reverse order needs several propagation rounds.
    n = 40
    ev = rows.events(spark, [{"sessionid": str(i), "imei": f"n{i:03d}", "mac": f"n{i + 1:03d}"} for i in reversed(range(n))])
    got = {r["id_value"]: r["component"] for r in IG.device_identity_graph(ev).collect()}
    assert len(got) == n + 1 and set(got.values()) == {"n000"}


def test_unified_profiles_add_device_profiles_per_group(spark, odd_dir):
    ev = spark.read.parquet(os.path.join(odd_dir, "ad_events.parquet"))
    stop = spark.read.parquet(os.path.join(odd_dir, "stop_words.parquet"))
    unified = IG.unified_profiles(PR.user_profiles(ev, stop), IG.device_identity_graph(ev))
    comp = _components(_row_ids(ev.select(*ID_COLUMNS).toPandas()))
    want: dict[tuple[str, str], int] = {}
    for r in PR.event_tags(ev, stop).collect():
        key = (comp[r["user_key"]], r["tag"])
        want[key] = want.get(key, 0) + 1
    got = {(r["component"], r["tag"]): r["weight"] for r in unified.collect()}
    assert got == want


def test_approx_reports_within_bounds(spark, sf001):
    ev = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    stop = spark.read.parquet(os.path.join(sf001, "stop_words.parquet"))

    from adlens.functions.identity import user_key

    exact = ev.select("provincename", "cityname", user_key().alias("k")).where("k IS NOT NULL").groupBy(
        "provincename", "cityname").agg(F.count_distinct("k").alias("exact"))
    joined = APX.approx_devices_by_region(ev).join(exact, ["provincename", "cityname"], "full_outer").collect()
    assert joined and all(abs(r["devices"] - r["exact"]) <= 0.1 * r["exact"] for r in joined)

    billed = ev.where("iseffective = 1 AND isbilling = 1 AND iswin = 1")
    prices = billed.select(
        F.when(F.col("client") == 1, "android").when(F.col("client") == 2, "ios").otherwise("others").alias("os"),
        (F.col("winprice") / 1000).alias("p"),
    ).toPandas()
    for r in APX.approx_price_quantiles_by_os(ev).collect():
        vals = np.sort(prices.loc[prices.os == r["os"], "p"].to_numpy())
        assert r["n"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = np.quantile(vals, max(q - 0.01, 0), method="inverted_cdf")
            hi = np.quantile(vals, min(q + 0.01, 1), method="inverted_cdf")
            assert lo <= got <= hi

    n = ev.count()
    counts = {r["tag"]: r["c"] for r in PR.keyword_tags(ev, stop).groupBy("tag").agg(F.count("*").alias("c")).collect()}
    top = {r["tag"]: r["est"] for r in APX.approx_top_keyword_tags(ev, stop).collect()}
    assert all(abs(est - counts[t]) <= 0.001 * n for t, est in top.items())
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert all(t in top for t, c in counts.items() if c > twentieth + 0.002 * n)


def test_click_model_beats_chance_on_holdout(spark, data_root):
    ev = spark.read.parquet(os.path.join(data_root, "sf0.1", "ad_events.parquet"))
    scores = MODEL.click_propensity_model(ev)
    feats = MODEL.impression_features(ev)
    holdout = feats.where(MODEL.is_holdout())
    assert scores.count() == holdout.count()
    assert holdout.where("label = 1").count() >= 100
    assert scores.where((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0
    assert MODEL.holdout_auc(ev, scores) >= 0.60


def test_store_upsert_and_family_scan(spark, scratch_dir):
    store = PS.ProfileStore(spark, write_path=os.path.join(scratch_dir, "store"))
    schema = "user_key string, tags array<struct<tag:string,weight:bigint>>"
    store.append(spark.createDataFrame([("A", [("x", 1)]), ("B", [("y", 1)])], schema), 1, "fff")
    store.append(spark.createDataFrame([("A", [("x", 5)])], schema), 2, "fff")
    store.append(spark.createDataFrame([("C", [("z", 1)])], schema), 3, "f")
    latest = {r["user_key"]: r["tags"] for r in store.latest("fff").collect()}
    assert {k: (None if v is None else [tuple(t) for t in v]) for k, v in latest.items()} == {
        "A": [("x", 5)], "B": [("y", 1)], "C": None,
    }
    # A retried write of a version adds an identical copy, which readers do not see twice.
    store.append(spark.createDataFrame([("A", [("x", 5)])], schema), 2, "fff")
    assert store.written_rows().where("version = 2").count() == 2
    assert store.latest("fff").where("user_key = 'A'").count() == 1
    assert [tuple(t) for t in store.latest("fff").where("user_key = 'A'").first()["tags"]] == [("x", 5)]
    compacted = sorted((r["user_key"], r["family"], r["version"]) for r in store.compacted().collect())
    assert compacted == [("A", "fff", 2), ("B", "fff", 1), ("C", "f", 3)]
    assert store.max_version() == 3
    assert [f.name for f in store.rows().schema.fields] == PROFILE_STORE_SCHEMA.fieldNames()
