"""Embedding links against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm import embedding_dedup
from adlens.llm.embedding_dedup import embedding_links, half_codes, passed_filters

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _vectors():
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(60, 24))
    near = np.concatenate([b + rnd.normal(size=(k, 24)) * 0.12 for b, k in zip(base, [40, 12] + [2] * 58)])
    return np.concatenate([rnd.normal(size=(300, 24)), base, near, near[:5], near[:5] * 3]).astype(np.float32)


@pytest.mark.parametrize("part", [1500, 8])
def test_links_match_all_cosines(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", part)
    x = _vectors()
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame([(i + 7, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    degree = close.sum(axis=1) - 1
    assert len(got) == len(x) and all(got[i + 7].n_links <= n for i, n in enumerate(degree))
    assert sum(r.n_links for r in got.values()) >= 0.97 * degree.sum() > 0
    for i, row in enumerate(close):  # equal vectors always link
        assert row[got[i + 7].component_id - 7] or got[i + 7].n_links
        assert got[i + 7].kept == (got[i + 7].component_id == i + 7)


def test_decoding_lists_the_nearest_directions():
    x = np.random.default_rng(2).normal(size=(50, 9))
    codes = half_codes(9, 12)
    every = (x @ codes[0]) @ (codes[1][0][:, None] + codes[1][1][None]).reshape(-1, 9).T
    for n in (1, 20, 40):
        assert (passed_filters(x, codes, n) == np.sort(np.argsort(-every, axis=1)[:, :n], axis=1)).all()


def test_recall_with_the_code_of_a_very_large_table():
    """Pairs at the threshold share a filter even among a hundred million directions."""
    rnd = np.random.default_rng(6)
    a, b = rnd.normal(size=(2, 600, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    codes = half_codes(64, 10_000)
    shared = [len(np.intersect1d(f, g)) > 0 for f, g in zip(passed_filters(a, codes), passed_filters(b, codes))]
    assert np.mean(shared) > 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (9, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0]), (7, [1.0, 2.0, 0.0])]
    got = embedding_links(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    want = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 7)] + [(8, 2, 8, True), (8, 2, 8, True), (9, 2, 8, False)]
    assert sorted(map(tuple, got)) == want
    assert embedding_links(spark.createDataFrame([], SCHEMA)).collect() == []
