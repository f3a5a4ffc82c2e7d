"""Funnel reports: hand-worked values, labels, rollups and cross-report invariants."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.functions import funnel as FN
from adlens.operators import apps
from adlens.operators import funnel as OP
from adlens.plans import reports
from tests import rows


def _by_key(df, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in df.collect()}


def test_hand_worked_region_funnel(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    got = _by_key(OP.funnel_by_region(ev), 2)
    assert got == {
        ("北京市", "北京市"): (1, 1, 1, 1, 1, 1, 0, 2, 3.0, 2.0),
        ("广东省", "深圳市"): (1, 1, 0, 1, 0, 0, 1, 1, 0.5, 0.25),
        ("广东省", ""): (1, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    }


def test_report_columns_and_types(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    df = OP.funnel_by_region(ev)
    assert df.columns == ["provincename", "cityname"] + FN.MEASURES
    types = dict(df.dtypes)
    assert all(types[m] == "bigint" for m in FN.COUNT_MEASURES)
    assert types["ad_spend"] == types["ad_cost"] == "double"


def test_device_and_os_labels(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "a", "devicetype": 1, "client": 1},
            {"sessionid": "b", "devicetype": 2, "client": 2},
            {"sessionid": "c", "devicetype": 5, "client": 3},
            {"sessionid": "d", "devicetype": 0, "client": 0},
        ],
    )
    assert _by_key(OP.funnel_by_device(ev).select("device", "raw_requests"), 1) == {
        ("手机",): (0,), ("平板",): (0,), ("其他",): (0,),
    }
    os_counts = {r["os"]: r["n"] for r in ev.groupBy(FN.os_label().alias("os")).agg(F.count("*").alias("n")).collect()}
    assert os_counts == {"android": 1, "ios": 1, "others": 2}


def test_money_counts_every_billed_price(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "a", "iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 1234.5, "adpayment": 1.0},
            {"sessionid": "b", "iseffective": 0, "isbilling": 1, "iswin": 1, "winprice": 9999.0},
            {"sessionid": "c", "iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 2e12},
            {"sessionid": "d", "iseffective": 1, "isbilling": 1, "iswin": 1, "adpayment": float("inf")},
        ],
    )
    r = OP.funnel_by_region(ev).first()
    assert r["billed_wins"] == 3
    assert r["ad_spend"] == 2e9 + 1.2345
    assert r["ad_cost"] == float("inf")
    assert OP.top_apps_by_spend(ev).first()["ad_spend"] == r["ad_spend"]


def test_null_keys_form_their_own_group(spark):
    ev = rows.events(
        spark,
        [
            {"sessionid": "a", "ispname": None, "requestmode": 1, "processnode": 1},
            {"sessionid": "b", "ispname": "", "requestmode": 1, "processnode": 1},
            {"sessionid": "c", "ispname": None},
        ],
    )
    got = _by_key(OP.funnel_by_carrier(ev).select("ispname", "raw_requests"), 1)
    assert got == {(None,): (1,), ("",): (1,)}


def test_rollup_levels_add_up(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    roll = OP.funnel_region_os_rollup(ev)
    total = roll.where("level = 0").first()
    assert total["raw_requests"] == 3 and total["billed_wins"] == 3
    by_prov = {r["provincename"]: r["raw_requests"] for r in roll.where("level = 1").collect()}
    assert by_prov == {"北京市": 1, "广东省": 2}
    leaf = roll.where("level = 2").groupBy("provincename").agg(F.sum("raw_requests").alias("s"))
    assert {r["provincename"]: r["s"] for r in leaf.collect()} == by_prov


def test_suite_equals_the_three_reports(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    suite = OP.funnel_report_suite(ev)
    region = suite.where("report = 'region'").select("provincename", "cityname", *FN.MEASURES)
    assert sorted(region.collect()) == sorted(OP.funnel_by_region(ev).collect())
    carrier = suite.where("report = 'carrier'").select("ispname", *FN.MEASURES)
    assert sorted(carrier.collect()) == sorted(OP.funnel_by_carrier(ev).collect())


def test_preview_is_first_rows_in_key_order(spark):
    ev = rows.events(
        spark, [{"sessionid": str(i), "provincename": f"p{i % 7}", "cityname": f"c{i}"} for i in range(30)]
    )
    got = [(r["provincename"], r["cityname"]) for r in OP.funnel_region_preview(ev, 5).collect()]
    everything = sorted((r["provincename"], r["cityname"]) for r in OP.funnel_by_region(ev).collect())
    assert got == everything[:5]


def test_event_flags_match_the_report(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    flags = OP.event_funnel_flags(ev)
    sums = flags.agg(*[F.sum(c).alias(c) for c in FN.FLAG_NAMES], F.sum("spend").alias("spend")).first()
    total = OP.funnel_by_keys(ev, []).first()
    for flag, measure in zip(FN.FLAG_NAMES, FN.COUNT_MEASURES):
        assert sums[flag] == total[measure]
    assert abs(sums["spend"] - total["ad_spend"]) < 1e-9


def test_top_apps_by_spend_ranks_per_province(spark):
    rows_ = []
    for prov, spends in {"p1": [5, 9, 1, 9], "p2": [3]}.items():
        for i, s in enumerate(spends):
            rows_.append({"sessionid": f"{prov}{i}", "provincename": prov, "appid": f"a{i}",
                          "iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": s * 1000.0})
    got = [tuple(r) for r in OP.top_apps_by_spend(rows.events(spark, rows_), 3).orderBy("provincename", "rank").collect()]
    assert got == [("p1", 1, "a1", 9.0), ("p1", 2, "a3", 9.0), ("p1", 3, "a0", 5.0), ("p2", 1, "a0", 3.0)]


def test_app_name_backfill(spark):
    dictionary = spark.createDataFrame([("a2", "Video"), ("a3", "Hi, there")], "app_key string, appname string")
    ev = rows.events(
        spark,
        [
            {"sessionid": "1", "appid": "a2", "appname": "News"},
            {"sessionid": "2", "appid": "a2", "appname": ""},
            {"sessionid": "3", "appid": "zz", "appname": ""},
            {"sessionid": "4", "appid": "a2", "appname": " "},
            {"sessionid": "5", "appid": "a3", "appname": None},
        ],
    )
    got = {r["sessionid"]: r["appname"] for r in apps.fill_app_names(ev, dictionary).collect()}
    assert got == {"1": "News", "2": "Video", "3": "others", "4": " ", "5": "Hi, there"}


def test_totals_agree_across_dimensions(spark, sf001):
    ev = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    totals = {}
    for name, df in {
        "region": OP.funnel_by_region(ev),
        "carrier": OP.funnel_by_carrier(ev),
        "network": OP.funnel_by_network(ev),
        "device": OP.funnel_by_device(ev),
        "os": OP.funnel_by_os(ev),
        "provider": OP.funnel_by_provider(ev),
    }.items():
        totals[name] = df.agg(*[F.sum(m).alias(m) for m in FN.COUNT_MEASURES]).first().asDict()
    first = totals["region"]
    assert all(t == first for t in totals.values())
    assert first["raw_requests"] >= first["valid_requests"] >= first["ad_requests"]
    assert first["wins"] <= first["bids"] and first["wins"] <= first["billed_wins"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    ev = spark.read.parquet(os.path.join(sf0001, "ad_events.parquet"))
    one = sorted(OP.funnel_by_region(ev.coalesce(1)).collect())
    many = sorted(OP.funnel_by_region(ev.repartition(13)).collect())
    assert one == many


def test_adhoc_sql_registers_no_view(spark, sf0001):
    before = {t.name for t in spark.catalog.listTables()}
    df = reports.adhoc_log_sql(spark, sf0001)
    assert df.columns == ["adplatformproviderid"]
    assert df.count() == spark.read.parquet(os.path.join(sf0001, "ad_events.parquet")).count()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_rates_on_hand_worked_events(spark):
    ev = rows.events(spark, rows.HAND_EVENTS)
    got = {(r["provincename"], r["cityname"]): r for r in OP.funnel_rates_by_region(ev).collect()}
    beijing = got[("北京市", "北京市")]
    assert beijing["win_rate"] == 1.0 and beijing["click_rate"] == 0.0
    assert beijing["cost_per_click"] is None and beijing["spend_per_mille"] == 3000.0
    shenzhen = got[("广东省", "深圳市")]
    assert shenzhen["win_rate"] == 0.0 and shenzhen["click_rate"] is None
    assert shenzhen["cost_per_click"] == 0.25
