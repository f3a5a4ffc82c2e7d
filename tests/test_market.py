"""Win curves, request forecasts and nearest coordinates on small tables made up for the tests."""

from __future__ import annotations

import math
import os
import random

import duckdb
import numpy as np
import pytest

from adlens.config import stored
from adlens.operators import nearest
from adlens.operators.bidding import bid_win_curve
from adlens.operators.forecast import inventory_forecast
from adlens.operators.nearest import nearest_known
from tests.rows import events


def _bids(provider, price, outcomes):
    bid = {"adplatformproviderid": provider, "bidprice": float(price), "iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 7}
    return [{**bid, "iswin": int(won)} for won in outcomes]


def test_win_rates_never_fall_and_add_up(spark):
    rows = _bids(1, 10, "01") + _bids(1, 20, "0001") + _bids(1, 30, "11") + _bids(2, 10, "1") + _bids(2, 20, "0")
    rows += _bids(1, math.inf, "1") + _bids(1, math.nan, "1") + _bids(1, 0, "1") + _bids(1, -5, "1")
    got = {(r.adplatformproviderid, r.bidprice): (r.bids, r.wins, r.win_rate) for r in bid_win_curve(events(spark, rows)).collect()}
    assert got == {
        (1, 10.0): (2, 1, 2 / 6), (1, 20.0): (4, 1, 2 / 6), (1, 30.0): (2, 2, 1.0), (2, 10.0): (1, 1, 0.5), (2, 20.0): (1, 0, 0.5),
    }
    assert bid_win_curve(events(spark, [])).collect() == []


def test_pools_of_many_batches_make_one_curve(spark):
    """With batches of seven prices, pools must join across batches and tasks."""
    rnd = random.Random(3)
    rows = [r for price in range(1, 200) for r in _bids(1, price, [rnd.random() < 0.3 + price / 800 for _ in range(3)])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = sorted((r.bidprice, r.wins, r.win_rate) for r in bid_win_curve(events(spark, rows)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wins = np.array([w for _, w, _ in got])
    means = [[wins[j:k + 1].mean() / 3 if k >= j else math.inf for k in range(len(wins))] for j in range(len(wins))]
    plain = [max(min(means[j][i:]) for j in range(i + 1)) for i in range(len(wins))]
    assert [rate for _, _, rate in got] == pytest.approx(plain)


def test_forecast_beats_repeating_the_day_before(spark, data_root):
    path = os.path.join(data_root, "sf0.1", "ad_events.parquet")
    forecast = inventory_forecast(spark.read.parquet(path)).toPandas()
    actual = duckdb.sql(f"""
        SELECT strptime(replace(left(requestdate, 10), '/', '-'), '%Y-%m-%d')::DATE AS day, provincename, hour(requestdate[12:]::TIME) AS hour,
        count(*) AS n FROM '{path}' WHERE requestmode = 1 AND processnode = 3 AND length(requestdate) = 19 GROUP BY ALL""")
    ours, repeated = duckdb.sql("""
        SELECT sum((coalesce(a.n, 0) - ad_requests) ** 2), sum((coalesce(a.n, 0) - coalesce(b.n, 0)) ** 2) FROM forecast f
        LEFT JOIN actual a ON (a.day, a.provincename, a.hour) = (f.day::DATE, f.provincename, f.hour)
        LEFT JOIN actual b ON (b.day, b.provincename, b.hour) = (f.day::DATE - 1, f.provincename, f.hour)""").fetchall()[0]
    assert ours <= 0.8 * repeated


def test_forecast_uses_earlier_days_alone(spark):
    def requests(day, province, n):
        return [{"requestmode": 1, "processnode": 3, "provincename": province, "requestdate": f"{day} 08:00:00"}] * n

    rows = requests("2024-05-01", "p", 4) + requests("2024/05/02", "p", 4) + requests("2024-05-03", "q", 9) + requests("soon", "p", 5)
    got = {(str(r.day), r.provincename, r.hour): r.ad_requests for r in inventory_forecast(events(spark, rows)).collect()}
    assert len(got) == 24 and got["2024-05-03", "p", 8] == pytest.approx(4) and got["2024-05-03", "p", 9] == 0
    assert {r.provincename for r in inventory_forecast(events(spark, rows), "2024-05-04").collect()} == {"p", "q"}
    assert inventory_forecast(events(spark, rows), "2024-05-01").collect() == []
    assert inventory_forecast(events(spark, [])).collect() == []


def _km(a, b):
    (lng1, lat1), (lng2, lat2) = np.radians(a), np.radians(b)
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_equals_trying_all(spark):
    rnd = random.Random(5)
    city = [(116 + rnd.random() / 500, 40 + rnd.random() / 500) for _ in range(300)]
    known = city + [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(40)] + [(-179.9, 1.0), (0.0, 0.0), (20.0, 90.0)]
    places = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(150)] + [(179.95, 1.0), (-60.0, -40.0), (0.0, 0.0), (180.0, 0.0)]
    places += [(116 + rnd.random() / 400, 40 + rnd.random() / 400) for _ in range(60)] + [(90.0, 0.0), (0.0, 90.0), (0.0, -90.0)]
    table = spark.createDataFrame([(*k, "area") for k in known + [(500.0, 1.0)]], "lng double, lat double, areas string")
    asked = spark.createDataFrame([(*p, 1) for p in places + [(181.0, 1.0)]], "lng double, lat double, events long")
    got = {(r.lng, r.lat): r for r in nearest_known(asked, table).collect()}
    assert set(got) == set(places)
    for place, row in got.items():
        assert row.distance_km == pytest.approx(min(_km(place, k) for k in known), abs=1e-6)
        assert row.distance_km == pytest.approx(_km(place, (row.near_lng, row.near_lat)), abs=1e-6)
    assert nearest_known(asked, table.limit(0)).collect() == []


def test_equally_near_ones_go_to_the_smallest(spark):
    table = spark.createDataFrame([(12.0, 0.0, "b"), (10.0, 0.0, "a")], "lng double, lat double, areas string")
    asked = spark.createDataFrame([(11.0, 0.0)], "lng double, lat double")
    assert nearest_known(asked, table).first().areas == "a"


def test_open_coordinates_of_a_cube_search_together(spark, monkeypatch):
    rnd, rows = random.Random(6), []

    def counted(df, name):
        rows.append((name, df.count()))
        return stored(df, name)

    monkeypatch.setattr(nearest, "stored", counted)
    asked = [(116 + rnd.random() / 100, 40 + rnd.random() / 100) for _ in range(2000)]
    table = spark.createDataFrame([(116 + i / 50, 40.0, "area") for i in range(20)], "lng double, lat double, areas string")
    assert nearest_known(spark.createDataFrame(asked, "lng double, lat double"), table).count() == 2000
    assert sum(n for name, n in rows if name == "near-cubes") < 200


def test_nearest_with_missing_and_repeated_coordinates(spark):
    table = spark.createDataFrame([(10.0, 1.0, "a")] * 2 + [(10.0, 2.0, None), (None, 1.0, "b"), (10.0, None, "c")], "lng double, lat double, areas string")
    asked = spark.createDataFrame([(10.0, 1.2, None)] * 2 + [(10.0, 1.9, 3), (None, 1.0, 4), (10.0, None, 5)], "lng double, lat double, events long")
    got = sorted((r.lat, r.events, r.near_lat, r.areas) for r in nearest_known(asked, table).collect())
    assert got == [(1.2, None, 1.0, "a"), (1.9, 3, 2.0, None)]
    assert nearest_known(asked.limit(0), table).collect() == []
