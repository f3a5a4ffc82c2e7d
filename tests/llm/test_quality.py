"""The quality discriminant: held-out accuracy on the labelled documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from adlens.llm.quality import N_STATISTICS, good_documents, quality_scores, statistics


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "Plain words here."), (3, "Plain words here."), (None, "x" * 300_000)], extra=True)
    none = spark.createDataFrame([(3, None), (None, 1), (3, 7)], "doc_id bigint, quality int")
    got = quality_scores(docs, none).collect()
    assert len(got) == 5 and {r.score for r in got} == {0.5} and {r.predicted for r in got} == {1}
    assert good_documents(docs, none).columns == docs.columns and good_documents(docs, none).count() == 5
    assert quality_scores(documents([]), none).collect() == []


def test_statistics_do_not_leak_between_texts():
    texts = ["Abc abc", "", "ABC!! | ###", "é é é"]
    together = statistics(pa.array(texts))
    assert together.shape == (4, N_STATISTICS)
    for text, row in zip(texts, together):
        assert np.allclose(statistics(pa.array([text]))[0], row)
