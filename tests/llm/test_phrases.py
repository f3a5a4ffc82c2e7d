"""Collocations against a count of every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from adlens.llm import phrases
from adlens.llm.phrases import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def count_all(rows, top, least=10):
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * own[q]}
        found = []
        for p in often.keys() - covered:
            score, k = min((10**6 * often[p] ** 2 // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -often[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "The", "the", "a b"]
    rows = [(rnd.choice(["en", "de", None, "und"]), "".join(
        rnd.choice(words[: rnd.choice([5, 45])]) + rnd.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(60)
    )) for _ in range(300)]
    passage = "one two three four five. six Seven two three"
    return rows + [("en", passage)] * 25 + [("en", None), ("fr", ""), (None, "..,\n"), ("en", passage.replace(" ", "\t") * 9)]


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_matches_a_full_count(spark, top, monkeypatch):
    monkeypatch.setattr(phrases, "FIRST_FRONTIER", 1)  # the frontier has to grow
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS w1", "'x' AS word", "'x' AS `a.b`")
    assert sorted(map(tuple, collocations(docs.repartition(4), top=top).collect())) == count_all(rows, top)


def test_long_texts_are_cut_where_pieces_end(spark, monkeypatch):
    rows = [("en", " ".join(text for _, text in made_up_texts() if text) * 2)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = count_all(rows, 2000)
    texts = phrases._by_language(docs)
    _, seed = phrases.word_counts(texts)
    whole = phrases.phrase_counts(texts, seed).collect()
    batch = texts.toArrow().to_batches()
    monkeypatch.setattr(phrases, "STRETCH", 1000)
    parts = list(phrases._stretches(iter(batch)))
    assert len(parts) > 10 and sum(len(p[0]) for p in parts) == len(rows[0][1].encode())
    assert all(phrases.PIECE_ENDS[p[0][-1]] for p in parts[:-1])
    assert len(whole) and sorted(map(tuple, collocations(docs).collect())) == want


def test_matches_a_full_count_on_the_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, collocations(docs, top=60).collect())) == count_all(rows, 60)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
