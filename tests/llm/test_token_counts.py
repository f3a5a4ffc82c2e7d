"""Token counts against encoding each text in one go."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adlens.llm.token_counts import piece_counts, token_counts
from adlens.llm.tokenizing import tokenizer_file

CONTENT = tokenizer_file("piece_bpe_32k.model")
MODEL = SentencePieceProcessor(model_proto=CONTENT)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet="abé 1.\n\t▁　<s>漢ß", max_size=60), max_size=5), st.integers(1, 20))
def test_parts_add_up(texts, part_bytes):
    assert piece_counts(pa.array(texts, pa.string()), CONTENT, part_bytes).tolist() == [len(MODEL.encode(t)) for t in texts]


def test_counts_every_row(spark, documents):
    rows = [(1, "over the limit " * 30_000), (2, None), (3, ""), (4, "ab </s> cd"), (4, "ab </s> cd"), (None, "x"), (5, " a ")]
    got = token_counts(documents(rows, extra=True), CONTENT, limit=10).collect()
    want = [(i, len((t or "").encode()), n := len(MODEL.encode(t or "")), n > 10) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts(documents([]), CONTENT).collect() == []
