"""A Merkle manifest: one digest for a whole table, and for every row the way from its digest to it.

The rows of each tree are put in order and dealt into aligned blocks. A block
keeps each level of its part of the tree as one string of hex digests, one after
the other: a parent is the hash of a fixed-width piece of the level below, and a
node's siblings are the pieces left and right of it. The blocks' top nodes are
the leaves of the next, far smaller tree, and so on up to one root.

No task holds more than a block, however many rows a tree has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored

#: Hex digits of a digest.
WIDTH = 64
#: What a row's ``path`` holds for each level: the digests before and after the node in its run.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: each as its number of UTF-8 bytes, ``:`` and its text, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, key, digest, row)`` with their place ``at`` in their tree, by ``key``, and its size ``n``."""
    order = ["tree", "key", "digest"]
    nodes = stored(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
        "manifest-nodes",
    )
    # A task's rows are numbered from 2^33 times its own number on; each tree's stretches are put end to end.
    task = F.shiftright("at", 33)
    runs = nodes.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    upto = F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.select(
        F.col("tree").alias("of"), "task", (upto - F.col("size") - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("n"),
    )
    return nodes.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task"))).select(
        "tree", "digest", "row", (F.col("at") + F.col("shift")).alias("at"), "n"
    )


def _pieces(level: Column, start: Column, count: Column) -> Column:
    return F.substring(level, (start * WIDTH + 1).cast("int"), (count * WIDTH).cast("int"))


def _with_paths(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """``(tree, at, row, path, top)`` for ``nodes(tree, digest, row, at, n)``; ``top`` is the tree's root."""
    size = fan_out**height
    levels = F.array(*[F.lit(k) for k in range(height)])
    # The levels that a tree of n nodes has before one node is left.
    steps = F.filter(levels, lambda k: F.pow(F.lit(float(fan_out)), k) < F.col("n"))

    def parents(level: Column) -> Column:
        runs = F.ceil(F.octet_length(level) / (WIDTH * fan_out)).cast("int")
        run = F.transform(F.sequence(F.lit(0), runs - 1), lambda i: F.sha2(_pieces(level, i * fan_out, F.lit(fan_out)), 256))
        return F.array_join(run, "").cast("binary")

    members = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("at") / size).alias("block")).agg(members.alias("members"))
    bottom = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    blocks = stored(blocks.withColumn(
        "levels", F.aggregate(steps, F.array(bottom), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    ), "manifest-blocks")
    top = F.element_at("levels", -1).cast("string")

    above = blocks.select("tree", top.alias("digest"), F.lit(None).alias("row"), F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"))
    if blocks.where(F.col("n") > size).isEmpty():
        blocks = blocks.withColumn("above", F.array().cast(PATH)).withColumn("top", top)
    else:
        above = _with_paths(above, fan_out, height).select(F.col("tree").alias("of"), F.col("at").alias("block"), F.col("path").alias("above"), "top")
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (blocks["block"] == above["block"])).drop(above["block"])

    def siblings(place: Column, k: Column) -> Column:
        level, own = F.element_at("levels", k + 1), F.floor(place / F.pow(F.lit(float(fan_out)), k))
        run = F.floor(own / fan_out) * fan_out
        return F.struct(
            _pieces(level, run, own - run).cast("string").alias("left"),
            _pieces(level, own + 1, run + fan_out - own - 1).cast("string").alias("right"),
        )

    rows = F.transform("members", lambda m, i: F.struct(
        m["at"].alias("at"), m["row"].alias("row"),
        F.concat(F.transform(steps, lambda k: siblings(i, k)), F.col("above")).alias("path"),
    ))
    return blocks.select("tree", "top", F.explode(rows).alias("m")).select("tree", "m.at", "m.row", "m.path", "top")


def with_proofs(rows: DataFrame, tree: str = "lang", order: str = "doc_id", fan_out: int = 2, height: int = 10) -> DataFrame:
    """``rows``, each with a ``leaf`` digest, plus ``path``, ``subroot`` and ``root``.

    Rows of equal ``tree`` value form one tree, in the order of ``order`` (null
    first; ties by leaf). Every ``fan_out`` consecutive nodes become their hash
    until one is left, the subroot; the last run may be shorter. The subroots, in
    the order of their ``tree`` values, null first, lead to the root likewise.
    A single row is its own subroot and root. ``path`` holds, level by level, the
    digests before and after the node in its run. An empty table gives no rows.

    A block has ``fan_out`` to the power of ``height`` rows.
    """
    named = rows.select(
        F.col(tree).alias("tree"), F.col(order).alias("key"), F.col("leaf").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    leaves = stored(_with_paths(_placed(stored(named, "manifest-leaves")), fan_out, height), "manifest-paths")
    tops = leaves.where("at = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"), F.struct("tree").alias("row")
    )
    upper = stored(_with_paths(_placed(tops), fan_out, height), "manifest-trees").select(
        F.col("row.tree").alias("of"), F.col("path").alias("above"), F.col("top").alias("root")
    )
    return leaves.join(upper, F.col("tree").eqNullSafe(F.col("of"))).select(
        "row.*", F.concat("path", "above").alias("path"), F.col("top").alias("subroot"), "root"
    )


def document_manifest(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, leaf, path, subroot, root)`` for every row of a documents table, one tree per language.

    A leaf covers all five columns of the row, nulls included. Other columns don't count.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    return with_proofs(docs.select("doc_id", "lang", row_digest(*map(F.col, fields)).alias("leaf")))


def proof_digest(path: Column | str) -> Column:
    """One digest for a row's whole path: that of its siblings, lowest level first, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to along ``path``; a row is as the manifest saw it if this is the manifest's root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
