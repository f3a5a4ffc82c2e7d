"""Stored POI and business-area responses: flattening, counts and coordinate joins."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from adlens.operators import geo as GEO
from adlens.sources.geo_responses import latest_per_coordinate
from tests import rows

# Made-up geocoding responses for the tests; one line below is deliberately broken JSON.
POI_BODIES = [
    {"status": "1", "regeocode": {"pois": [
        {"id": "p1", "businessarea": "Harbor", "type": "food;cafe;cafe"},
        {"id": "p2", "businessarea": [], "type": "shop;"}]}},
    {"status": 1, "regeocode": {"pois": [
        {"id": "p1", "businessarea": "Harbor", "type": "food"},
        {"id": "p3", "businessarea": "", "type": []},
        {"id": "p4", "businessarea": "Mill", "type": ";"}]}},
    {"status": "1", "regeocode": {"pois": []}},
    {"status": "0", "regeocode": {"pois": [{"id": "p9", "businessarea": "Harbor", "type": "food"}]}},
]


def _poi_responses(spark):
    bodies = [json.dumps(b, ensure_ascii=False) for b in POI_BODIES]
    bodies += ['{"status": "1", "regeocode": {"pois": [', "null", '{"status": "1", "regeocode": null}']
    return spark.createDataFrame(list(enumerate(bodies)), "resp_id bigint, body string")


def test_business_area_text(spark):
    cases = [
        ('{"status":0,"result":{"business":"Harbor,Mill","pois":[]}}', "Harbor;Mill"),
        ('renderReverse&&renderReverse({"status":0,"result":{"business":"Mill"}})', "Mill"),
        ('{"status":0,"result":{"business":"","pois":[{"tag":"shop"},{"tag":""},{"tag":"food"},{"tag":"shop"}]}}',
         "food;shop"),
        ('{"status":2,"result":{"business":"Mill"}}', ""),
        ("not json", ""),
        (None, ""),
    ]
    ts = dt.datetime(2026, 11, 3, 10, 0, 0)
    resp = spark.createDataFrame(
        [("116.1", str(i), ts, body) for i, (body, _) in enumerate(cases)],
        "lng string, lat string, fetched_at timestamp, body string",
    )
    got = {r["lat"]: r["areas"] for r in GEO.business_area_extract(resp).collect()}
    assert got == {str(i): want for i, (_, want) in enumerate(cases)}


def test_valid_coordinates(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "ok", "imei": "a", "long": " 116.4", "lat": "39.9 "},
            {"sessionid": "zero", "imei": "a", "long": "0", "lat": "0"},
            {"sessionid": "empty", "imei": "a", "long": "", "lat": ""},
            {"sessionid": "neg", "imei": "a", "long": "-70.1", "lat": "40"},
            {"sessionid": "nan", "imei": "a", "long": "NaN", "lat": "1"},
            {"sessionid": "dash", "imei": "a", "long": "-", "lat": "1"},
            {"sessionid": "noid", "long": "116.4", "lat": "39.9"},
        ],
    )
    got = [tuple(r) for r in GEO.valid_event_coordinates(ev).collect()]
    assert got == [("ok", 116.4, 39.9)]


def _geo_responses(spark):
    # Made-up stored lookups: a coordinate fetched twice, an error status and an unreadable coordinate.
    t1, t2 = dt.datetime(2026, 11, 3, 10), dt.datetime(2026, 11, 4, 10)
    data = [
        ("116.400000", "39.9", t1, '{"status":0,"result":{"business":"Old"}}'),
        ("116.4", "39.900", t2, '{"status":0,"result":{"business":"New,Park"}}'),
        ("116.4", "39.900", t2, '{"status":0,"result":{"business":"New,Park"}}'),
        ("120.1", "30.2", t1, '{"status":1}'),
        ("bad", "30.2", t1, '{"status":0,"result":{"business":"X"}}'),
    ]
    return spark.createDataFrame(data, "lng string, lat string, fetched_at timestamp, body string")


def test_latest_response_per_numeric_coordinate(spark):
    latest = {(r["lng"], r["lat"]): r["body"] for r in latest_per_coordinate(_geo_responses(spark)).collect()}
    assert set(latest) == {(116.4, 39.9), (120.1, 30.2)}
    assert "New" in latest[(116.4, 39.9)]


def test_business_area_tagging_and_backlog(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "1", "imei": "u", "long": "116.4", "lat": "39.9"},
            {"sessionid": "2", "imei": "u", "long": "116.40", "lat": "39.90"},
            {"sessionid": "3", "imei": "v", "long": "116.4", "lat": "39.9"},
            {"sessionid": "4", "imei": "v", "long": "120.1", "lat": "30.2"},
            {"sessionid": "5", "imei": "w", "long": "121.0", "lat": "31.0"},
        ],
    )
    geo = _geo_responses(spark)
    tags = sorted(tuple(r) for r in GEO.business_area_tagging(ev, geo).collect())
    assert tags == [("u", "New", "BANew", 2), ("u", "Park", "BAPark", 2), ("v", "New", "BANew", 1), ("v", "Park", "BAPark", 1)]
    counts = sorted(tuple(r) for r in GEO.business_area_event_counts(ev, geo).collect())
    assert counts == [("New", 3, 2), ("Park", 3, 2)]
    backlog = sorted(tuple(r) for r in GEO.geo_lookup_backlog(ev, geo).collect())
    assert backlog == [(120.1, 30.2, 1), (121.0, 31.0, 1)]


def test_geo_cache_prefers_newer_fetch(spark):
    geo = _geo_responses(spark)
    cache = GEO.geo_cache(geo.where("lng = '116.400000'"))
    newer = geo.where("lng = '116.4'")
    merged = {(r["lng"], r["lat"]): r["areas"] for r in GEO.geo_cache(newer, cache).collect()}
    assert merged == {(116.4, 39.9): "New;Park"}


def test_json_path_extract(spark):
    resp = spark.createDataFrame(
        [("1", "1", '{"status":0,"result":{"business":"A,B"}}'),
         ("2", "2", 'renderReverse&&renderReverse({"status":0})'),
         ("3", "3", '{"status":0,"result":{"business":7}}'),
         ("4", "4", None)],
        "lng string, lat string, body string",
    )
    got = {r["lng"]: r["value"] for r in GEO.json_path_extract(resp).collect()}
    assert got == {"1": "A,B", "2": None, "3": "7", "4": None}
    assert GEO.json_path_extract(resp, "status").where(F.col("value") == "0").count() == 2


def test_json_numbers_as_written_and_repeated_keys(spark):
    bodies = ['{"result": {"business": 1.50}}', '{"result": {"business": 1e3}}', '{"a": 1, "a": 2, "result": {"business": "x"}}', '{"result": {"business": [1, 2]}}', '{"result": {"business": 1}']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    rows = spark.createDataFrame([(str(i), "1", b) for i, b in enumerate(bodies)], "lng string, lat string, body string")
    got = {r["lng"]: r["value"] for r in GEO.json_path_extract(rows).collect()}
    assert got == {"0": "1.50", "1": "1e3", "2": "x", "3": "[1,2]", "4": None}
