"""Audience jobs without exact SQL: estimates, clusters and machine-made traffic."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions.dates import request_time
from adlens.operators import audiences, reach
from adlens.operators.identity import with_user_key
from adlens.operators.profiles import user_profiles
from adlens.operators.traffic import invalid_traffic_devices
from tests.rows import events


def test_reach_of_any_days_is_close(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "ad_events.parquet"))
    seen = with_user_key(table.where("requestmode = 2 AND iseffective = 1")).select(request_time().cast("date").alias("day"), "user_key")
    days = {}
    for day, user in seen.where("day IS NOT NULL").distinct().collect():
        days.setdefault(day, set()).add(user)
    summaries = reach.daily_reach(table)
    got = {(r.first_day, r.last_day): r.devices for r in reach.reach_of_periods(summaries).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), devices in got.items():
        exact = len(set().union(*[users for day, users in days.items() if a <= day <= b]))
        assert abs(devices - exact) <= 0.05 * exact
    apart = sorted(days)[::2]
    exact = len(set().union(*[days[d] for d in apart]))
    assert abs(reach.reach_of_days(summaries, F.col("day").isin(apart)).first().devices - exact) <= 0.05 * exact


def _unit_vectors(profiles):
    rows = profiles.collect()
    users, tags = sorted({r.user_key for r in rows}), sorted({r.tag for r in rows})
    u, t = {k: i for i, k in enumerate(users)}, {k: i for i, k in enumerate(tags)}
    x = np.zeros((len(users), len(tags)))
    for r in rows:
        x[u[r.user_key], t[r.tag]] = r.weight
    return users, tags, x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread(x, label):
    return sum(((x[label == s] - x[label == s].mean(axis=0)) ** 2).sum() for s in np.unique(label))


def test_clusters_are_near_their_means_and_tighter_than_operating_systems(spark, sf001):
    profiles = user_profiles(*(spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("ad_events", "stop_words")))
    users, tags, x = _unit_vectors(profiles)
    got = {r.user_key: r.segment for r in audiences.audience_clusters(profiles).collect()}
    assert sorted(got) == users and set(got.values()) == set(range(8))
    label = np.array([got[u] for u in users])
    means = np.array([x[label == s].mean(axis=0) for s in range(8)])
    away = ((x[:, None] - means) ** 2).sum(axis=2)
    assert (away[np.arange(len(x)), label] <= away.min(axis=1) + 1e-12).mean() >= 0.95
    systems = [i for i, t in enumerate(tags) if t.startswith("D0001")]
    assert _spread(x, label) < _spread(x, x[:, systems].argmax(axis=1))


def test_associations_of_a_small_table(spark):
    held = {"u1": "abc", "u2": "abc", "u3": "ab", "u4": "d", "u5": "d"}
    profiles = spark.createDataFrame([(u, t, 2) for u, tags in held.items() for t in tags], "user_key string, tag string, weight long")
    got = {"".join(r.tags): (r.devices, round(r.lift, 9)) for r in audiences.tag_associations(profiles, Decimal("0.4")).collect()}
    assert got == {"ab": (3, round(5 / 3, 9)), "ac": (2, round(5 / 3, 9)), "bc": (2, round(5 / 3, 9)), "abc": (2, round(25 / 9, 9))}
    assert audiences.tag_associations(profiles.limit(0)).collect() == []


def _traffic():
    """Made-up events: 150 ordinary devices, and three farms that click, run to the clock or never sleep."""
    rnd, start, rows = random.Random(1), datetime(2024, 5, 1), []

    def add(device, at, mode, ip):
        rows.append({"imei": device, "sessionid": f"s{len(rows)}", "requestmode": mode, "iseffective": 1, "provincename": "p",
                     "requestdate": str(at), "ip": ip})

    for d in range(150):
        for _ in range(rnd.randrange(25, 90)):
            at = start + timedelta(days=rnd.randrange(5), hours=rnd.randrange(8, 22), seconds=rnd.randrange(3600))
            add(f"person{d}", at, rnd.choice([1, 1, 1, 1, 2, 2, 2, 3] if rnd.random() < 0.3 else [1, 1, 2]), f"ip{d}-{rnd.randrange(4)}")
    for i in range(200):
        add("clicker", start + timedelta(hours=9 + i % 12, seconds=rnd.randrange(3600)), 3 if i % 2 else 2, "x")
        add("clockwork", start + timedelta(hours=9, seconds=120 * i), 1, "y")
    for i in range(5000):
        add("flood", start + timedelta(hours=9 + i % 5, seconds=rnd.randrange(3600)), 1, "z")
    return rows


def test_farms_are_found_and_people_left_alone(spark):
    found = {r.user_key: r.reasons for r in invalid_traffic_devices(events(spark, _traffic())).collect()}
    assert {"clicker", "clockwork", "flood"} <= set(found)
    assert found["clicker"][0] == "click_share" and "evenness" in found["clockwork"] and "events_an_hour" in found["flood"]
    assert len(found) <= 4
    assert invalid_traffic_devices(events(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_few_devices_of_the_tables_are_reported(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "ad_events.parquet"))
    found = {r.user_key for r in invalid_traffic_devices(table).collect()}
    devices = with_user_key(table).select("user_key").distinct().count()
    assert "000000000000000" in found and len(found) < 0.02 * devices
