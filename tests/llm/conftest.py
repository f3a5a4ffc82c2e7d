"""Helpers for small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def make(rows, *, extra: bool = False):
        rows = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
        if extra:  # columns that operators use names of for themselves
            for name in ("row", "size", "node", "copies", "kept", "length", "score", "digest", "token", "cut"):
                df = df.selectExpr("*", f"'x' AS {name}")
        return df

    return make
