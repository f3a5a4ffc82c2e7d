"""Connected components against plain answers."""

from __future__ import annotations

import random

import pytest

from adlens.operators.components import connected_components


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


@pytest.mark.parametrize("order", ["falling", "random"])
def test_long_chain_in_any_id_order(spark, order):
    ids = list(range(201))
    if order == "falling":
        ids.reverse()
    else:
        random.Random(5).shuffle(ids)
    got = connected_components(_links(spark, list(zip(ids, ids[1:])))).collect()
    assert {r["node"]: r["component"] for r in got} == dict.fromkeys(range(201), 0)


def test_stars_loops_repeats_and_nulls(spark):
    pairs = [(9, i) for i in range(3, 60)] + [(70, 71), (71, 70), (70, 71), (80, 80), (None, 3), (4, None)]
    got = connected_components(_links(spark, pairs)).collect()
    want = {i: 3 for i in range(3, 60)} | {70: 70, 71: 70}
    assert sorted((r["node"], r["component"]) for r in got) == sorted(want.items())


def test_no_links(spark):
    assert connected_components(_links(spark, [])).collect() == []
    assert connected_components(_links(spark, [(1, 1)])).collect() == []
