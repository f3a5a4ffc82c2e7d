"""User keys, event tags and tag profiles on hand-built events."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from adlens.operators import identity as ID
from adlens.operators import profiles as PR
from adlens.schema import ID_COLUMNS
from tests import rows

EXPECTED_PROFILES = {
    "A": {"CN100001": 2, "D00010001": 2, "D00020001": 1, "D00020002": 1, "D00030001": 2, "K言情剧": 1,
          "LC01": 1, "LC100": 1, "LNbanner": 1, "ZC北京市": 2, "ZP北京市": 2},
    "S": {"CN100002": 1, "D00010002": 1, "D00020003": 1, "D00030002": 1, "Kabcdefgh": 1, "LC09": 1,
          "ZC深圳市": 1, "ZP广东省": 1},
    "D": {"CN0": 1, "D00010003": 1, "D00020004": 1, "D00030003": 1, "ZP广东省": 1},
}


def _profiles_dict(df):
    out: dict[str, dict[str, int]] = {}
    for r in df.collect():
        out.setdefault(r["user_key"], {})[r["tag"]] = r["weight"]
    return out


def _hand(spark):
    return rows.events(spark, rows.HAND_EVENTS), rows.stop_words(spark, rows.STOP_WORDS)


def test_hand_worked_profiles(spark):
    ev, stop = _hand(spark)
    assert _profiles_dict(PR.user_profiles(ev, stop)) == EXPECTED_PROFILES


def test_every_id_column_resolves_in_priority_order(spark):
    # Event i carries ids in columns i.. of the priority list; its key comes from column i.
    evs = []
    for i in range(len(ID_COLUMNS)):
        evs.append({"sessionid": f"e{i}", **{c: f"{c}-v" for c in ID_COLUMNS[i:]}})
    got = {r["sessionid"]: (r["user_key"], r["id_column"]) for r in ID.user_key_assign(rows.events(spark, evs)).collect()}
    assert got == {f"e{i}": (f"{c}-v", c) for i, c in enumerate(ID_COLUMNS)}
    # The SHA-1 group puts idfa before mac.
    assert ID_COLUMNS.index("idfasha1") < ID_COLUMNS.index("macsha1")


def test_blank_ids_give_no_key(spark):
    evs = [
        {"sessionid": "space", "imei": " "},
        {"sessionid": "tab", "mac": "\t"},
        {"sessionid": "ideographic", "idfa": "　"},
        {"sessionid": "none"},
        {"sessionid": "later", "imei": " ", "androididsha1": "Z"},
    ]
    ev = rows.events(spark, evs)
    keys = {r["sessionid"]: r["user_key"] for r in ID.user_key_assign(ev).collect()}
    assert keys == {"later": "Z"}
    # Any non-empty id counts for the has-id report, white space included.
    with_id = {r["sessionid"]: r["n_ids"] for r in ID.events_with_device_id(ev).collect()}
    assert with_id == {"space": 1, "tab": 1, "ideographic": 1, "later": 2}


def test_keyword_rules(spark):
    evs = [
        {"sessionid": "lone", "imei": "u", "keywords": "言情剧"},
        {"sessionid": "pipes", "imei": "u", "keywords": "abc|abcdefgh|abcdefghi|ab||"},
        {"sessionid": "emoji", "imei": "u", "keywords": "😀😀😀|x"},
        {"sessionid": "stop", "imei": "u", "keywords": "新闻 |新闻联播|电视剧|dup|dup"},
        {"sessionid": "null", "imei": "u", "keywords": None},
        {"sessionid": "only", "imei": "u", "keywords": "|||"},
    ]
    ev = rows.events(spark, evs)
    stop = rows.stop_words(spark, rows.STOP_WORDS)
    got: dict[str, list[str]] = {}
    for r in PR.keyword_tags(ev, stop).collect():
        got.setdefault(r["sessionid"], []).append(r["tag"])
    got = {k: sorted(v) for k, v in got.items()}
    assert got == {
        "pipes": ["Kabc", "Kabcdefgh"],
        "emoji": ["K😀😀😀"],
        "stop": ["Kdup", "K新闻联播"],
    }


def test_fixed_tag_edges(spark):
    evs = [
        {"sessionid": "n", "imei": "u", "adspacetype": -1, "networkmannername": None, "ispname": None,
         "adspacetypename": " ", "client": 9, "adplatformproviderid": 0},
        {"sessionid": "w", "imei": "v", "adspacetype": 100, "networkmannername": "WIFI", "ispname": "移动 ",
         "adspacetypename": "开屏", "client": 2, "provincename": "　", "cityname": "杭州市 "},
    ]
    ev = rows.events(spark, evs)
    tags: dict[str, set[str]] = {}
    for r in PR.event_tags(ev, rows.stop_words(spark, [])).collect():
        tags.setdefault(r["sessionid"], set()).add(r["tag"])
    assert tags["n"] == {"CN0", "D00010004", "D00020005", "D00030004"}
    assert tags["w"] == {"LC100", "LN开屏", "CN0", "D00010002", "D00020001", "D00030004", "ZC杭州市 "}


def test_weights_add_up_to_event_counts(spark, sf0001):
    ev = spark.read.parquet(os.path.join(sf0001, "ad_events.parquet"))
    stop = spark.read.parquet(os.path.join(sf0001, "stop_words.parquet"))
    prof = PR.user_profiles(ev, stop)
    # Every event with a key carries exactly one CN tag.
    cn = prof.where(F.col("tag").startswith("CN")).groupBy("user_key").agg(F.sum("weight").alias("w"))
    counts = ID.device_event_counts(ev)
    mismatch = cn.join(counts, "user_key", "full_outer").where(~F.col("w").eqNullSafe(F.col("events")))
    assert mismatch.count() == 0


def test_profile_text_and_nesting(spark):
    prof = spark.createDataFrame(
        [("u", "b", 2), ("u", "a", 1), ("v", "(x,y)", 3)], "user_key string, tag string, weight bigint"
    )
    text = {r["user_key"]: r["tags_text"] for r in PR.profile_text(prof).collect()}
    assert text == {"u": "(a,1),(b,2)", "v": "((x,y),3)"}
    listed = {r["user_key"]: r["tags_text"] for r in PR.profile_text(prof, style="list").collect()}
    assert listed == {"u": "List((a,1), (b,2))", "v": "List(((x,y),3))"}


def test_top_tags_segment_and_counts(spark):
    prof = spark.createDataFrame(
        [("u", "a", 5), ("u", "b", 5), ("u", "c", 1), ("u", "d", 7),
         ("v", "D00010002", 2), ("v", "D00020001", 4), ("w", "D00010002", 1)],
        "user_key string, tag string, weight bigint",
    )
    top = [(r["user_key"], r["rank"], r["tag"]) for r in PR.user_top_tags(prof).orderBy("user_key", "rank").collect()]
    assert top[:3] == [("u", 1, "d"), ("u", 2, "a"), ("u", 3, "b")]
    seg = [tuple(r) for r in PR.audience_segment(prof).collect()]
    assert seg == [("v", 2)]
    counts = {r["tag"]: (r["events"], r["users"]) for r in PR.tag_event_counts(prof).collect()}
    assert counts["D00010002"] == (3, 2)


def test_profile_drift(spark):
    schema = "user_key string, tag string, weight bigint"
    old = spark.createDataFrame([("u", "a", 1), ("u", "b", 2), ("v", "c", 3)], schema)
    new = spark.createDataFrame([("u", "a", 1), ("u", "b", 5), ("w", "c", 3)], schema)
    got = sorted(tuple(r) for r in PR.profile_drift(new, old).collect())
    assert got == [("u", "b", 2, 5), ("v", "c", 3, None), ("w", "c", None, 3)]


def test_merge_with_decay(spark):
    schema = "user_key string, tag string, weight bigint"
    old = spark.createDataFrame([("u", "a", 10), ("u", "b", 1), ("v", "c", 3), ("u", "d", 7)], schema)
    new = spark.createDataFrame([("u", "a", 2), ("u", "b", 1), ("w", "c", 4)], schema)
    got = sorted(tuple(r) for r in PR.merge_with_decay(new, old).collect())
    # floor(0.9 * 10) + 2, floor(0.9) + 1, floor(6.3), floor(2.7), 0 + 4; nothing reaches 0 here.
    assert got == [("u", "a", 11), ("u", "b", 1), ("u", "d", 6), ("v", "c", 2), ("w", "c", 4)]
    gone = PR.merge_with_decay(new.limit(0), spark.createDataFrame([("u", "a", 1)], schema), 0.5)
    assert gone.count() == 0


def test_lookalike_matches_brute_force_cosine(spark):
    data = [
        ("s1", "a", 3), ("s1", "b", 1), ("s2", "a", 1), ("s2", "c", 2),
        ("x", "a", 2), ("x", "b", 2), ("y", "c", 1), ("z", "d", 4), ("q", "a", 1), ("q", "d", 1),
    ]
    prof = spark.createDataFrame(data, "user_key string, tag string, weight bigint")
    seeds = spark.createDataFrame([("s1",), ("s2",), ("s2",)], "user_key string")
    got = {r["user_key"]: (r["score"], r["in_seed"]) for r in PR.audience_lookalike(prof, seeds).collect()}

    vecs: dict[str, dict[str, float]] = {}
    for u, t, w in data:
        vecs.setdefault(u, {})[t] = float(w)
    unit = {u: {t: w / math.sqrt(sum(x * x for x in v.values())) for t, w in v.items()} for u, v in vecs.items()}
    centroid: dict[str, float] = {}
    for s in ("s1", "s2"):
        for t, w in unit[s].items():
            centroid[t] = centroid.get(t, 0.0) + w
    c_norm = math.sqrt(sum(x * x for x in centroid.values()))
    want = {}
    for u, v in unit.items():
        if set(v) & set(centroid):
            want[u] = (sum(w * centroid.get(t, 0.0) for t, w in v.items()) / c_norm, u in ("s1", "s2"))
    assert set(got) == set(want)
    for u, (score, flag) in want.items():
        assert abs(got[u][0] - score) < 1e-9 and got[u][1] == flag
