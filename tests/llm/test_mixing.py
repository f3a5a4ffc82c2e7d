"""The source mix: exact targets, budgets met, stable choices."""

from __future__ import annotations

import random
from collections import Counter

from adlens.llm.mixing import mix_report, mixed_documents


def _targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, open_ = {}, float(sum(sizes.values())), set(order)
    while True:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            rest -= target[s]
            open_.discard(s)


def _rows():
    rnd = random.Random(3)
    sources = ["big"] * 700 + ["b"] * 40 + ["c"] * 200 + [None] * 60 + ["ä"] * 100 + ["Z"] * 5
    return [(i, " ".join("w" * rnd.randint(1, 30)), s) for i, s in enumerate(sources)] + [(5000, None, "c"), (5001, " \t", "b")]


def test_budgets_are_met(spark, documents):
    rows = _rows()
    got = {r.doc_id: r for r in mix_report(documents(rows, extra=True)).collect()}
    sizes, taken = Counter(), Counter()
    for doc_id, text, source in rows:
        assert got[doc_id].size == len((text or "").split())
        sizes[source] += got[doc_id].size
        taken[source] += got[doc_id].taken
        assert 0 <= got[doc_id].taken <= 3 * got[doc_id].size
    want = _targets(sizes)
    for doc_id, _, source in rows:
        assert got[doc_id].source_size == sizes[source]
        assert abs(got[doc_id].target - want[source]) < 1e-6 * max(1, want[source])
    for source, size in sizes.items():
        assert abs(taken[source] - want[source]) <= 31  # one document at most
    again = {r.doc_id: r.taken for r in mix_report(documents(rows[::-1]).repartition(5)).collect()}
    assert again == {k: r.taken for k, r in got.items()}


def test_mixed_documents_repeat_rows(spark, documents):
    docs = documents(_rows(), extra=True)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    want = {r.doc_id: r.taken // r.size for r in mix_report(docs).collect() if r.size and r.taken}
    assert {k: n for k, n in counts.items() if k in want} == want


def test_empty_tables_and_texts(spark, documents):
    assert mix_report(documents([])).collect() == []
    assert [r.taken for r in mix_report(documents([(1, ""), (2, None)])).collect()] == [0, 0]
