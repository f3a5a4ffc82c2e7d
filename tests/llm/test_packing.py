"""Packing: ids as the tokenizer gives them, full sequences, no gaps or overlaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm.packing import pack, plan_sequences, sequences, token_pieces
from adlens.llm.texts import utf8
from adlens.llm.tokenizing import ByteLevelEncoder, tokenizer_file

CONTENT = tokenizer_file("byte_bpe_50k.json")
ENCODER = ByteLevelEncoder(CONTENT)
TOKENIZER = Tokenizer.from_buffer(CONTENT)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab '1é  　ß\n\t.<|endoftx>漢", max_size=30), max_size=5))
def test_ids_are_those_of_whole_texts(texts):
    texts = [*texts, "it's <|endoftext|> over  there ", ""]
    want = [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in ENCODER(*utf8(pa.array(texts)))] == want


def test_long_pieces_do_not_pile_up():
    encoder = ByteLevelEncoder(CONTENT)
    encoder.MOST_IDS = 1000
    for i in range(20):
        text = "漢字" * 200 + str(i)  # no place to cut
        assert [x.tolist() for x in encoder(*utf8(pa.array([text])))] == [TOKENIZER.encode(text, add_special_tokens=False).ids]
        assert len(encoder._ids) < 3000


def _check(rows, capacity):
    """``rows``: (sequence, offset, length)."""
    held = defaultdict(list)
    for sequence, offset, length in rows:
        held[sequence].append((offset, length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_plan_places_every_piece(counts):
    runs = sorted(plan_sequences(counts, 50))
    rows = []
    for length, n in counts.items():
        own = [r for r in runs if r[0] == length]
        for rank in range(n):
            _, start, each, first, offset = max(r for r in own if r[1] <= rank)
            rows.append((first + (rank - start) // each, offset + (rank - start) % each * length, length))
    used = _check(rows, 50)
    # First fit decreasing, one piece at a time, as a yardstick.
    bins = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        i = next((i for i, room in enumerate(bins) if room >= length), None)
        bins.append(50 - length) if i is None else bins.__setitem__(i, bins[i] - length)
    assert used <= len(bins) * 1.1 + 1


def test_documents_are_packed(spark, documents):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice(["alpha", "bé", "x.", "12"]) for _ in range(rnd.randint(0, 90))) for _ in range(300)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "word " * 700), (None, "no id"), (3, texts[3])]
    rows += [(600 + i, "same") for i in range(200)]
    docs = documents(rows, extra=True)
    packed = pack(token_pieces(docs, CONTENT, 128, with_ids=True), 128)
    got = packed.collect()
    want = Counter()
    for doc_id, text in rows:
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 128 or 128, len(ids), 128), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    used = _check([(r.sequence_id, r.offset, r.length) for r in got], 128)
    assert used <= sum(r.length for r in got) / 128 * 1.02 + 2
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert len(whole) == used
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in got)


def test_ids_are_bytes_until_they_are_packed(spark, documents):
    rows = [(1, "one two"), (2, "one two"), (3, None), (4, "three"), (5, "one two")]
    pieces = token_pieces(documents(rows), CONTENT, with_ids=True)
    want = {i: TOKENIZER.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()} == want
    assert {r.doc_id: r.ids for r in pack(pieces).collect()} == want


def test_empty_table(spark, documents):
    assert pack(token_pieces(documents([]), CONTENT)).collect() == []
