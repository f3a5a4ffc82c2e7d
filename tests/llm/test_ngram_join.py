"""The n-gram join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm import ngram_join
from adlens.llm.ngram_join import near_duplicates, similar_pairs
from adlens.llm.texts import utf8
from adlens.llm.word_hashes import shingle_sets


def _grams(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def _components(rows):
    sets = [_grams(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {
        rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i in range(len(rows))
    }


def _rows():
    """Invented prose: copies with one to many changed words, shared passages, long and short texts."""
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = rnd.choices(words, k=60)
    rows = []
    for group in range(25):
        base = rnd.choices(words, k=rnd.choice([6, 30, 90, 200]))
        for _ in range(rnd.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rnd.choice([0, 1, 2, 5])):
                text[rnd.randrange(len(text))] = rnd.choice(words)
            rows.append(" ".join(text))
    rows += [" ".join(passage + rnd.choices(words, k=k)) for k in (0, 5, 12, 14, 16, 20, 40, 80) for _ in range(3)]
    rows += ["the " * 50, "THE\t" * 70, "a b", "a  B", "a c", "", None, " \n", "x " * 3]
    rows += [" ".join(rnd.choices(words, k=20_000))] * 2
    rnd.shuffle(rows)
    return [(100 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("part_sets", [1000, 3])
def test_components_match_all_pairs(spark, documents, monkeypatch, part_sets):
    monkeypatch.setattr(ngram_join, "PART_SETS", part_sets)
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 9000)
    rows = _rows()
    got = near_duplicates(documents(rows, extra=True).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)


def test_which_grams_are_called_common_changes_no_link(spark, documents, monkeypatch):
    rows = _rows()
    grams = np.unique(np.concatenate(shingle_sets(*utf8(pa.array([t or "" for _, t in rows])), 5)))
    monkeypatch.setattr(ngram_join, "common_grams", lambda *_: grams[::3])
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 9000)
    got = near_duplicates(documents(rows).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)


def test_many_ranges_are_dealt_in_rounds(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 300)
    monkeypatch.setattr(ngram_join, "MOST_RANGES", 6)
    rows = _rows()
    assert len(ngram_join._steps(len(rows) * 20 // 300)) > 1
    got = near_duplicates(documents(rows).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)


def test_sets_that_share_a_key_are_told_apart(spark, documents, monkeypatch):
    rows = _rows()
    some = [ngram_join._set_key(s) for s in shingle_sets(*utf8(pa.array([t or "" for _, t in rows])), 5)[::3] if len(s)]
    monkeypatch.setattr(ngram_join, "clashing_keys", lambda _: frozenset(some))
    got = near_duplicates(documents(rows).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)
    keys = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (2, 7)], "set_key bigint, check bigint")
    monkeypatch.undo()
    assert ngram_join.clashing_keys(keys) == {2}


def test_a_group_of_near_copies_costs_in_proportion(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SETS", 50)
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    compared = []
    for copies in (400, 800):
        rows = []
        for i in range(copies):
            text = list(base)
            text[rnd.randrange(80)] = f"x{i}"
            rows.append((i, " ".join(text)))
        sent = []
        monkeypatch.setattr(ngram_join, "_links", lambda tasks, *rest, of=ngram_join._links: (sent.append(tasks.count()), of(tasks, *rest))[1])
        assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}
        monkeypatch.undo()
        monkeypatch.setattr(ngram_join, "PART_SETS", 50)
        compared.append(sum(sent))
    assert compared[1] < 2.3 * compared[0]


def test_a_passage_of_a_third_of_all_texts_is_spread(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 3000)
    rnd = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=50)) for _ in range(900)]
    docs = documents([(i, t + " " + passage if i % 3 == 0 else t) for i, t in enumerate(texts)]).coalesce(1)
    total = 900 * 46 + 300 * 20
    buckets = total // 3000 + 1
    common = ngram_join.common_grams(docs, 5, total, buckets)
    assert set(common) == set(shingle_sets(*utf8(pa.array([passage])), 5)[0])
    sizes = {}
    for row in ngram_join._dealt_grams(docs, 5, buckets, common).collect():
        sizes[row.range] = sizes.get(row.range, 0) + len(row.grams) // 8
    assert max(sizes.values()) < 1.2 * total / buckets


def test_tree_walk_finds_every_pair():
    rnd = np.random.default_rng(1)
    for _ in range(60):
        base = rnd.choice(200, 40, replace=False)
        sets = [np.unique(np.where(rnd.random(40) < rnd.choice([0, 0.1, 0.4]), rnd.integers(0, 200, 40), base)) for _ in range(25)]
        sets = [s[: rnd.integers(1, 41)] for s in sets]
        sizes = np.array([len(s) for s in sets])
        got = {(i, int(j)) for i, similar in similar_pairs(sizes, sets, 75) for j in similar}
        want = {
            (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        }
        assert got == want


def test_empty_table_and_repeated_rows(spark, documents):
    assert near_duplicates(documents([])).collect() == []
    got = near_duplicates(documents([(3, "one two"), (3, "one two"), (None, "one two"), (1, "")])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 0, 1), (3, 1, 3), (3, 1, 3), (None, 1, 3)]
