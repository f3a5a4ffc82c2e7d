"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import re

from adlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [
    (5, "a b"), (3, "ab"), (4, "a  b"), (2, "a\t\nb"), (9, None), (8, ""), (7, " "), (1, "é b"), (6, "éb"),
    (10, "a b"), (11, "x" * 200_000), (12, "x" * 199_999 + " x"), (None, "lonely"), (13, "lonely"), (None, None),
] + [(100 + i, "same text ") for i in range(300)] + [(20, "twice"), (20, "twice")]


def _want(rows):
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id or 0, i))
    out = []
    for bare, members in groups.items():
        best = min(members)
        sha = hashlib.sha256(bare.encode()).hexdigest()
        for m in members:
            out.append((rows[m[3]][0], rows[best[3]][0], len(members), sha))
    return sorted(out, key=str), len(groups)


def test_matches_plain_grouping(spark, documents):
    got = exact_duplicates(documents(ROWS, extra=True).repartition(7)).collect()
    want, groups = _want(ROWS)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert sum(r.kept for r in got) == groups
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_dropping_keeps_one_row_and_all_columns(spark, documents):
    docs = documents(ROWS, extra=True)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == _want(ROWS)[1]


def test_empty_table(spark, documents):
    assert exact_duplicates(documents([])).collect() == []
    assert drop_exact_duplicates(documents([])).collect() == []
