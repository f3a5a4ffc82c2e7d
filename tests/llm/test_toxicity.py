"""The toxicity field: exact marginals, held-out accuracy, spans, odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np

from adlens.llm.toxicity import _chains, marginals, toxicity_scores


def test_marginals_match_summing_over_all_taggings():
    rnd = np.random.default_rng(3)
    emissions, chain = rnd.normal(size=9), np.array([-0.7, 0.9])
    chains = _chains(np.array([0, 5, 5, 9]))
    odds, pairs = marginals(emissions, chains, chain)
    for a, b in ((0, 5), (5, 9)):
        weight = np.zeros((2, b - a))
        both, total = np.zeros(b - a), 0.0
        for tags in itertools.product((0, 1), repeat=b - a):
            before = (0, *tags[:-1])
            w = np.exp(sum(t * (e + chain[p]) for t, e, p in zip(tags, emissions[a:b], before)))
            weight[np.array(tags), np.arange(b - a)] += w
            both += w * np.array(tags) * np.array(before)
            total += w
        assert np.allclose(odds[a:b], np.log(weight[1] / weight[0]))
        assert np.allclose(pairs[a:b], both / total)


def test_long_texts_are_one_chain():
    rnd = np.random.default_rng(4)
    first = np.array([0, 128, 128, 700, 703])
    emissions, chain = rnd.normal(size=703), np.array([-3.0, 2.5])
    odds, pairs = marginals(emissions, _chains(first), chain)
    for a, b in ((0, 128), (128, 700), (700, 703)):
        # step[i][j]: weight of tag j after tag i
        steps = [np.array([[1, np.exp(e + chain[0])], [1, np.exp(e + chain[1])]]) for e in emissions[a:b]]
        left, right = [np.array([1.0, 0.0])], [np.ones(2)]
        for s in steps:
            left.append(left[-1] @ s / (left[-1] @ s).sum())
        for s in reversed(steps[1:]):
            right.append(s @ right[-1] / (s @ right[-1]).sum())
        right.reverse()
        joint = [x[:, None] * s * y for x, s, y in zip(left, steps, right)]
        assert np.allclose(odds[a:b], [np.log(j[:, 1].sum() / j[:, 0].sum()) for j in joint])
        assert np.allclose(pairs[a:b], [j[1, 1] / j.sum() for j in joint])


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id").join(docs, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95
    assert np.mean([r.predicted for r in toxic]) > 0.75
    words = [r.text.encode()[s.begin : s.end].decode() for r in toxic for s in r.spans]
    assert len(words) > 30 and all(w.isalpha() for w in words)


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (2, ""), (3, "word " * 60_000), (None, "é")], extra=True)
    none = spark.createDataFrame([(3, None), (None, 1)], "doc_id bigint, toxic int")
    assert [(r.score, r.predicted, r.spans) for r in toxicity_scores(docs, none).collect()] == [(0.0, 0, [])] * 5
    assert toxicity_scores(documents([]), none).collect() == []
