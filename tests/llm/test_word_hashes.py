"""Words and n-gram sets against Python's own splitting."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.texts import by_size, utf8
from adlens.llm.word_hashes import Words, shingle_sets

TEXTS = st.lists(st.text(alphabet="aAbé \t\n x", max_size=14), max_size=6)


def _words(text: str) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_words_and_shingles_match_plain_python(texts):
    data, ends = utf8(pa.array(texts, pa.string()))
    words = Words(data, ends)
    plain = [_words(t) for t in texts]
    assert np.diff(words.first).tolist() == [len(w) for w in plain]
    flat = [w for ws in plain for w in ws]
    by_hash = dict(zip(words.hashes().tolist(), flat))
    assert len(by_hash) == len(set(flat)) and [by_hash[h] for h in words.hashes().tolist()] == flat

    sets = shingle_sets(data, ends, 3)
    want = [{tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in plain]
    assert [len(s) for s in sets] == [len(w) for w in want]
    for a, x in zip(sets, want):
        for b, y in zip(sets, want):
            assert len(np.intersect1d(a, b)) == len(x & y)


def test_batches_by_size_keep_every_row():
    texts = ["a" * n for n in (0, 5, 50, 3, 3, 3, 0, 90, 1)]
    batch = pa.record_batch([pa.array(texts)], ["text"]).slice(1)
    parts = list(by_size(iter([batch]), 10))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts[1:]
    assert all(p.num_rows == 1 or sum(map(len, p.column("text").to_pylist())) <= 10 for p in parts)
