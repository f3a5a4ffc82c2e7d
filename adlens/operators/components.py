"""Connected components of an undirected edge list, by repeated contraction.

Every round each node picks, among itself and its neighbours, the node with
the smallest random rank, and the edges are renamed to the picked nodes.
Picks follow edges, so components stay apart, and a round leaves a constant
fraction of the nodes on average: the number of rounds grows with the
logarithm of the node count, however long the chains are and however their
ids are ordered. The edge list shrinks with the nodes, so all rounds together
cost a small multiple of the first.

Each round's picks and edges are written to the session's output folder.
That cuts the lineage and gives the planner real sizes. Hub nodes make join
keys skewed; adaptive execution splits those partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import stored


def _undirected(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link of ``edges(src, dst)`` joins to another.

    ``component`` is the smallest node of the component. Self-links, repeated
    links and links with a null end add nothing, so a node without a link to
    another one has no row.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(*_undirected(F.col("src"), F.col("dst")))
    links = stored(links.distinct(), "component-links")
    rounds: list[DataFrame] = []
    while rounds == [] or not links.isEmpty():
        def rank(c: str, salt: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(salt), F.col(c)).alias("rank"), F.col(c).alias("node"))

        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        picks = (
            both.groupBy("src").agg(F.min(rank("dst")).alias("near"))
            .select(F.col("src").alias("node"), F.least(rank("src"), F.col("near"))["node"].alias("pick"))
        )
        picks = stored(picks, "component-picks")
        rounds.append(picks)
        renamed = (
            links.join(picks.select(F.col("node").alias("src"), F.col("pick").alias("a")), "src")
            .join(picks.select(F.col("node").alias("dst"), F.col("pick").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(*_undirected(F.col("a"), F.col("b"))).distinct()
        )
        links = stored(renamed, "component-links")

    # A node's label is the label of its pick in the next, smaller graph.
    labels = rounds.pop()
    while rounds:
        labels = rounds.pop().join(
            labels.select(F.col("node").alias("pick"), F.col("pick").alias("next")), "pick", "left"
        ).select("node", F.coalesce("next", "pick").alias("pick"))
    smallest = labels.groupBy("pick").agg(F.min("node").alias("component"))
    return labels.join(smallest, "pick").select("node", "component")
