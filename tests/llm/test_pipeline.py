"""The whole pipeline over a small table."""

from __future__ import annotations

import os

import corpus_pipeline
from adlens.llm.packing import sequences


def test_stages_keep_the_columns_and_drop_copies(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, rows = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), f"test-{i}")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] > rows[3] > 0.5 * rows[0]


def test_any_column_names_and_an_empty_table(spark, documents, sf0001):
    docs = documents([(i, f"Some words of text number {i // 2}, and a few more.") for i in range(40)], extra=True)
    docs = docs.selectExpr("*", "'x' AS `a.b`", "'x' AS `__row_key`", "'x' AS label", "'x' AS kept_`".replace("kept_`", "`b``c`"))
    for rows in (docs, docs.limit(0)):
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = corpus_pipeline.stored(stage(spark, rows, sf0001), f"test-names-{i}")
            assert name == "packing" or out.columns == docs.columns
            rows = out if name != "packing" else rows
        assert rows.isEmpty() == out.isEmpty()


def test_run_packs_everything_that_is_left(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    fill = packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "avg"}).first()[0]
    assert packed.count() > 50 and 1800 < fill <= 2048
    assert packed.where("ids IS NULL OR size(ids) <> length").count() == 0
    (longest,) = sequences(packed).selectExpr("max(size(ids))").first()
    assert longest <= 2048
