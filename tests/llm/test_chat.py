"""Formatted conversations must read back as the turns they came from.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.chat import ChatTemplate, _Escapes, format_conversations, read_back

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello é [x]"), (1, 3, "user", None),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]<\\/s>"),
    (3, 0, "assistant", "first"), (3, 1, "assistant", "again"),
    (4, 0, "tool[TEXT]", "[/ROLE]"), (4, 1, None, "x"), (4, None, "user", ""), (4, 1, None, "x"),
    (5, 0, "user", "long " * 300_000), (5, 1, "assistant", "[" * 99_999), (None, 3, "user", "lost"),
]


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def ordered(turns):
    return sorted(turns, key=lambda r: [(x is not None, x or type(x)()) if x is not None else (False,) for x in r])


def test_reads_back_what_went_in(spark):
    df = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 AS part", "'x' AS loss", "'x' AS `a.b`").repartition(3)
    got = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    assert len(got) == 6
    for conv_id, turns in groupby(ordered(TURNS), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = [text for role, text in turns if role == "assistant"]
        r = got[conv_id]
        assert (r.n_turns, r.loss_chars) == (len(turns), sum(map(len, learned)))
        assert r.turns_sha256 == sha(*[f"{role}\n{text}\n" for role, text in turns])
        assert r.loss_sha256 == sha(*learned)
    assert {k for k, r in got.items() if not r.in_order} == {3, 4}


def test_segments_and_their_flags(spark):
    rows = format_conversations(spark.createDataFrame(TURNS[:4], SCHEMA)).collect()
    assert "".join(r.text for r in rows) == "[SYS]Be brief.[/SYS][INST]Hi[/INST]<s>Hello é [x]</s>[INST][/INST]"
    assert [r.text for r in rows if r.loss] == ["Hello é [x]"]
    assert [r.part for r in rows] == list(range(12)) and all(r.in_order for r in rows)


def test_own_template(spark):
    template = ChatTemplate(marks={"q": ("<q>", "</q>"), "a": ("<a>", "</a>")}, moves={"start": {"q": "open"}, "open": {"a": "start"}}, learned=frozenset("a"))
    df = spark.createDataFrame([(1, 0, "q", "<a>"), (1, 1, "a", "b")], SCHEMA)
    segments = format_conversations(df, template)
    assert "".join(r.text for r in segments.collect()) == "<q><\\a></q><a>b</a>"
    assert read_back(segments, template).first().turns_sha256 == sha("q\n<a>\na\nb\n")


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["<", "[", "\\", "/s>", "INST]", "/INST]", "s>", "SYS]", "é", " "]), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_mark(text):
    template = ChatTemplate()
    escaped = _Escapes(template).escape(text)
    assert _Escapes(template).unescape(escaped) == text
    assert not any(mark in escaped for mark in template.controls())


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
