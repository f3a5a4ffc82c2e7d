"""Near-duplicate embeddings by spherical-cap filters from a random product code.

A filter is a direction; it holds the vectors within a cap around it. The
directions form a product code: a random rotation, two halves, and a small
random code for each half. A direction is any pair of half-directions, so a
vector's inner products with thousands of directions are sums of a few dozen
numbers, and the directions that exceed the cap's edge are read off two short
sorted lists. The edge is each vector's own: ``FILTERS`` directions exceed it.

Vectors that are close pass many of the same filters. The vectors of a filter
meet in one task, where all their cosines are computed in double precision. The
number of directions follows the number of vectors, so filters stay small and
the work for a vector stays the same as a table grows. Filters that hold more
are cut into parts, and each pair of parts is a task; equal vectors are one
vector with a weight from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.operators.components import connected_components

#: Filters that each vector passes.
FILTERS = 20
#: Vectors in one part of a filter.
PART_VECTORS = 1500


def half_codes(dimension: int, directions: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and ``directions`` unit vectors for each half of the rotated space."""
    rnd = np.random.default_rng(seed + dimension)
    rotation = np.linalg.qr(rnd.normal(size=(dimension, dimension)))[0]
    codes = rnd.normal(size=(2, directions, dimension))
    codes[0, :, (dimension + 1) // 2 :] = 0
    codes[1, :, : (dimension + 1) // 2] = 0
    codes /= np.maximum(np.linalg.norm(codes, axis=2, keepdims=True), 1e-300)
    return rotation, codes / math.sqrt(2)


def passed_filters(x: np.ndarray, codes: tuple[np.ndarray, np.ndarray], n: int = FILTERS) -> np.ndarray:
    """For each row of ``x`` the sorted numbers of the ``n`` directions with the largest inner products."""
    rotation, (left, right) = codes
    turned = x @ rotation
    some = min(n, len(left))
    order, value = [], []
    for half in (left, right):
        products = turned @ half.T
        top = np.argpartition(-products, some - 1, axis=1)[:, :some]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(products, top, axis=1), axis=1, kind="stable"), axis=1)
        order.append(top)
        value.append(np.take_along_axis(products, top, axis=1))
    # The i-th and j-th best halves make a direction that (i + 1) * (j + 1) - 1 others exceed at least.
    i, j = np.nonzero(np.outer(np.arange(1, some + 1), np.arange(1, some + 1)) <= n)
    best = np.argsort(-(value[0][:, i] + value[1][:, j]), axis=1, kind="stable")[:, :n]
    rows = np.arange(len(x))[:, None]
    return np.sort(order[0][rows, i[best]] * len(left) + order[1][rows, j[best]], axis=1)


def _task_links(task: tuple[int, int, int], rows: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, ...] | None:
    """``(vector, root, links)`` of one filter or pair of its parts; a link counts in the first filter that its ends share."""
    here, part, other = task
    x = rows["embedding"].astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= threshold
    close &= np.outer(rows["own"] == part, rows["own"] == other)
    np.fill_diagonal(close, False)
    close |= close.T
    some = np.flatnonzero(close.any(axis=1))
    if not len(some):
        return None
    close, filters = close[np.ix_(some, some)], rows["filters"][some]
    owner, place = np.nonzero(filters < here)
    numbers, column = np.unique(filters[owner, place], return_inverse=True)
    held = np.zeros((len(some), len(numbers)), np.float32)
    held[owner, column] = 1
    new = close & (held @ held.T == 0)
    # A walk over the rows joins each one's group with those of the rows close to it.
    label = np.arange(len(some))
    for i in range(len(some)):
        groups = np.unique(label[np.append(np.flatnonzero(close[i]), i)])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    ids = rows["vector"][some]
    return ids, ids[label], new @ rows["weight"][some]


def _wide(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    """A binary column whose values have one length, as a table of numbers."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + rows + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind).reshape(rows, -1)


def _links(threshold: float, kind: type):
    names = ["filter", "part", "other"]

    def task_links(batch: pa.RecordBatch) -> tuple[np.ndarray, ...] | None:
        rows = {c: batch.column(c).to_numpy() for c in ("own", "vector", "weight")}
        rows |= {c: _wide(batch.column(c), k, batch.num_rows) for c, k in (("embedding", kind), ("filters", np.int64))}
        return _task_links(tuple(batch.column(c)[0].as_py() for c in names), rows, threshold)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The links of all tasks in a sorted partition; a task that goes on in the next batch waits for it."""
        last: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.concat_batches([*last, batch])
            task = np.stack([batch.column(c).to_numpy() for c in names])
            begin = np.flatnonzero(np.concatenate([[True], (task[:, 1:] != task[:, :-1]).any(axis=0)])).tolist()
            last = [batch.slice(begin[-1])]
            yield from together(batch.slice(a, b - a) for a, b in zip(begin, begin[1:]))
        yield from together(last)

    def together(tasks) -> Iterator[pa.RecordBatch]:
        found = [f for f in map(task_links, tasks) if f]
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["vector", "root", "links"])

    return links


def embedding_links(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine is ``threshold`` or more; no pair
    below it ever is, and a pair above it is missed only if no filter holds
    both. Vectors that are null, empty or zero, or hold a null or a number that isn't
    finite, are linked with nothing, and neither are vectors of different
    lengths. Repeated rows are vectors of their own with the same id.
    """
    single = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    kind = np.float32 if single else np.float64
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    fine = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    rows = stored(rows.withColumn("embedding", F.when(fine, F.col("embedding"))), "vectors")
    distinct = stored(
        rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("least_id"))
        .withColumn("vector", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    # As many directions as vectors, at least 1024.
    directions = max(32, math.ceil(math.sqrt(distinct.count())))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple] = {}
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for d in np.unique(sizes).tolist():
                codes.setdefault(d, half_codes(d, directions))
                for at in np.array_split(np.flatnonzero(sizes == d), 1 + (sizes == d).sum() // 500):
                    some = batch.take(pa.array(at))
                    x = some.column("embedding").flatten().to_numpy().reshape(-1, d)
                    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
                    filters = passed_filters(unit, codes[d]) * 65536 + d
                    yield pa.record_batch(
                        [some.column("vector"), some.column("weight"), pa.array([v.tobytes() for v in x]), pa.array([f.tobytes() for f in filters]),
                         pa.array(list(filters), pa.list_(pa.int64()))],
                        ["vector", "weight", "embedding", "filters", "filter"],
                    )

    # A vector travels with its few filters: they tell which one of them counts a link.
    passed = stored(distinct.select("vector", "embedding", "weight").mapInArrow(
        decode, "vector bigint, weight bigint, embedding binary, filters binary, filter array<bigint>"
    ), "passed-filters")
    held = passed.withColumn("filter", F.explode("filter"))
    parts = held.groupBy("filter").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"), F.count("*").alias("n"))
    tasks = (
        held.join(parts.where("n > 1"), "filter").withColumn("own", F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("filter", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"), "own", "vector", "weight", "embedding", "filters")
    )
    task = ["filter", "part", "other"]
    found = stored(
        tasks.repartition(*task).sortWithinPartitions(*task).mapInArrow(_links(threshold, kind), "vector bigint, root bigint, links bigint"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("root").alias("src"), F.col("vector").alias("dst")))
    counts = found.groupBy("vector").agg(F.sum("links").alias("links"))
    named = distinct.join(groups.withColumnRenamed("node", "vector"), "vector", "left").withColumn(
        "component", F.coalesce("component", "vector")
    )
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = named.join(least, "component").join(counts, "vector", "left").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
