"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random draw, the hash of its id. A source's
budget is met by taking the documents whose draw lies under a threshold, so no
rows are sorted, a larger budget takes all that a smaller one took, and runs
agree. The threshold comes from histograms: the words of each source are summed
by the leading bits of the draw, the bucket in which the budget runs out is
found, and only that bucket is looked at more finely in the next pass.

All passes but the filter work on ``(source, draw, size)``; a histogram has at
most ``2 ** BITS`` rows for a source, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored

#: Bits of the draw that one histogram looks at, and the number of histograms.
BITS, LEVELS = 10, 4
WORD = r"[^\x20\x09-\x0D]+"


def _prefix(level: int) -> Column:
    """The draw's leading bits, as far as the histogram of ``level`` sees them."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - BITS * (level + 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn. All
    sizes together are shared out by weight; a source that would pass
    ``max_repeats`` times its size stops there, and the others share the rest
    by weight. The driver sees two sums in each round, never the sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights)))]
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    limit = F.col("source_size") * max_repeats
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        capped, open_weight = sizes.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (capped or 0)) / open_weight if open_weight else level
    return sizes.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def source_cuts(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """How often the mix takes each source's documents: ``source, source_size, target, repeats, cut``.

    Every document is taken ``repeats`` times, and once more if its draw lies
    under ``cut``. Takes ``docs(doc_id, source, size)``.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    target, size = F.col("target"), F.col("source_size")
    repeats = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long")
    cuts = stored(
        source_targets(sizes, weights, max_repeats).withColumn("repeats", repeats)
        .withColumn("left", target - F.col("repeats") * size).withColumn("cut", F.lit(0).cast("long")),
        "source-cuts",
    )
    known = ["source_size", "target", "repeats"]
    for level in range(LEVELS):
        inside = F.lit(True) if level == 0 else _prefix(level - 1) == F.col("cut")
        same = docs["source"].eqNullSafe(cuts["source"])
        histogram = (
            docs.join(cuts, same).where(inside)
            .groupBy(cuts["source"], *known, "left", _prefix(level).alias("bucket")).agg(F.sum("size").alias("size"))
        )
        so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        # The budget runs out in the last bucket that begins within it.
        boundary = (
            histogram.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .where(F.col("before") <= F.col("left")).groupBy("source", *known)
            .agg(F.max(F.struct("bucket", "size", "left", "before")).alias("last"))
        )
        left = F.col("last.left") - F.col("last.before")
        last_bucket = F.col("last.bucket")
        if level == LEVELS - 1:  # as fine as it gets: all of the bucket or nothing, whichever is nearer
            last_bucket = last_bucket + (2 * left > F.col("last.size")).cast("long")
        cuts = stored(boundary.select("source", *known, left.alias("left"), last_bucket.alias("cut")), "source-cuts")
    return cuts.drop("left")


def copies_in_mix(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``cuts`` and ``copies``, the number of times the mix takes each row."""
    columns = [cuts[c] for c in cuts.columns if c != "source"]
    copies = F.col("repeats") + (_prefix(LEVELS - 1) < F.col("cut")).cast("long")
    return docs.join(cuts, docs["source"].eqNullSafe(cuts["source"])).select(docs["*"], *columns).withColumn("copies", copies)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the words of each whole text, 0 for null."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Every document with the words that the mix takes of it, repeats counted.

    Columns: ``doc_id, size, source_size, target, taken``. Documents without
    words have size 0; rows that repeat an id share its draw and are taken
    together; an empty table gives no rows.
    """
    sized = stored(document_sizes(docs), "document-sizes")
    return copies_in_mix(sized, source_cuts(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with all its columns, each row as often as the mix takes it.

    A null source is a source of its own. Null texts and those without words have
    size 0 and are taken or left by their draw alone; rows that share an id, or have
    none, share a draw. An empty table stays empty.
    """
    cuts = source_cuts(stored(document_sizes(docs), "document-sizes"))
    taken = copies_in_mix(docs.select(F.struct("*").alias("doc"), "doc_id", "source"), cuts).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
