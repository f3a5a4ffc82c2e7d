"""The manifest against trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from adlens.llm.merkle import document_manifest, folded_root, proof_digest, row_digest, with_proofs


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The top node, and each leaf's siblings, all those of a level in one string."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, p in zip(paths, places):
            run = p - p % fan_out
            path.append("".join(nodes[run:p] + nodes[p + 1 : run + fan_out]))
        places = [p // fan_out for p in places]
        nodes = [digest(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out, height", [(2, 2), (3, 1), (2, 10)])
def test_matches_trees_built_node_by_node(spark, fan_out, height):
    sizes = {None: 1, "b": 2, "a": 37, "é": 8, "": 5}
    rows = [(i, tree, digest(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string").repartition(5)
    got = {(r.lang, r.doc_id): r for r in with_proofs(df, fan_out=fan_out, height=height).select(
        "*", proof_digest("path").alias("proof"), folded_root("leaf", "path").alias("folded")).collect()}
    trees = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    below = {t: climb([leaf for _, tree, leaf in rows if tree == t], fan_out) for t in trees}
    root, above = climb([below[t][0] for t in trees], fan_out)
    assert len(got) == len(rows)
    for (tree, i), r in got.items():
        assert (r.subroot, r.root, r.folded) == (below[tree][0], root, root)
        assert r.proof == digest(*below[tree][1][i], *above[trees.index(tree)])


def test_a_changed_row_leads_to_another_root(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(9)])
    seen = docs.withColumn("text", F.when(F.col("doc_id") == 4, "text 5").otherwise(F.col("text")))
    now = seen.select("doc_id", row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("now"))
    folded = document_manifest(docs).join(now, "doc_id").select("doc_id", (folded_root("now", "path") == F.col("root")).alias("same"))
    assert {r.doc_id for r in folded.collect() if not r.same} == {4}


def test_values_with_nulls_repeated_rows_and_clashing_columns(spark, documents):
    one = spark.createDataFrame([(None, "é:1")], "a bigint, b string").select(row_digest(F.col("a"), F.col("b")).alias("d"))
    assert one.first().d == digest("-4:é:1")
    docs = documents([(None, None), (1, "x"), (1, "x"), (1, "y"), (None, "")], extra=True)
    docs = docs.selectExpr("*", "'x' AS leaf", "'x' AS root", "'x' AS path", "'x' AS `a.b`")
    rows = document_manifest(docs).select("*", folded_root("leaf", "path").alias("folded")).collect()
    assert len(rows) == 5 and all(r.folded == r.root for r in rows)


def test_single_row_and_empty_table(spark, documents):
    (row,) = document_manifest(documents([(1, "x")])).collect()
    assert row.path == [] and row.leaf == row.subroot == row.root
    assert document_manifest(documents([])).collect() == []
