"""Packing tokenised documents into sequences of a fixed length, best fit first.

All that packing needs to know about the corpus is how many pieces there are of
each length, a table with as many rows as a sequence has places. From it the
driver plans whole runs of equal sequences at once:

* pieces of over a third of a sequence, of which two fit at most, are matched
  greedily: the longest left takes the longest partner that still fits;
* shorter pieces, longest first, go where the smallest gap that holds them is.

Each piece then finds its place from its length and its number among the pieces
of that length. Common lengths are numbered in many small groups, so neither a
task nor the driver handles more pieces at once when the corpus grows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from adlens.config import stored
from adlens.llm.texts import by_size, id_and_text, utf8
from adlens.llm.tokenizing import byte_level_encoder

#: Pieces of one length that are numbered together.
GROUP_ROWS = 1000


def token_pieces(
    docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut to ``capacity``.

    Only documents of more than ``capacity`` ids are cut. All their pieces are
    full but the first. ``with_ids`` adds the ids themselves as ``ids``, four
    bytes each, lowest first: Spark moves and sorts bytes far faster than arrays.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(ids: np.ndarray) -> list[tuple]:
        raw = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
        size = len(raw) // 4
        starts = [0, *range(size % capacity or capacity, size, capacity)]
        parts = [(a, b, raw[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], size])]
        return [(piece, a, b - a, zlib.crc32(own)) + (own,) * with_ids for piece, (a, b, own) in enumerate(parts)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(content.value)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        for batch in by_size(batches, 4 << 20):
            # A mix holds copies of a document side by side; they are encoded once.
            texts = batch.column("text").dictionary_encode()
            pieces = [cut(ids) for ids in encoder(*utf8(texts.dictionary))]
            rows = zip(batch.column("doc_id").to_pylist(), texts.indices.to_pylist())
            out = [(doc_id, *piece) for doc_id, text in rows for piece in pieces[text]]
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.record_batch(columns, names[: len(columns)])

    return id_and_text(docs).mapInArrow(encode, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, rank, per_sequence, sequence, offset)`` per run.

    A run starts with the ``rank``-th piece of its length and puts
    ``per_sequence`` pieces side by side from ``offset`` on into each sequence
    from ``sequence`` on. It ends where the next run of that length starts.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    rank = dict.fromkeys(counts, 0)
    left = dict(counts)
    gaps: list[int] = []  # sorted gaps that some sequences have
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number of sequences)
    made = 0

    def put(length: int, each: int, first: int, n: int, offset: int) -> None:
        runs.append((length, rank[length], each, first, offset))
        rank[length] += each * n
        left[length] -= each * n

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((first, n))

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((x for x in reversed(large[: bisect_left(large, capacity - length + 1)]) if left[x] > (x == length)), 0)
            n = min(left[length], left[partner]) if partner else left[length]
            if partner == length:
                n = left[length] // 2
                put(length, 2, made, n, 0)
            else:
                put(length, 1, made, n, 0)
                if partner:
                    put(partner, 1, made, n, length)
            keep(capacity - length - partner, made, n)
            made += n

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = groups[gap].pop()
                if not groups[gap]:
                    gaps.pop(at)
            else:
                gap, first, n = capacity, made, -(-left[length] // (capacity // length))
                made += n
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                put(length, each, first, full, capacity - gap)
                keep(gap - each * length, first, full)
            if full < n and left[length]:  # fewer than ``each`` are left, for one more sequence
                some = left[length]
                put(length, some, first + full, 1, capacity - gap)
                keep(gap - some * length, first + full, 1)
                full += 1
            keep(gap, first + full, n - full)
    return runs


def _numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with ``rank``, the number of each among those of its length, from 0."""
    spark = pieces.sparkSession
    split = spark.createDataFrame([(k, -(-n // GROUP_ROWS)) for k, n in counts.items()], "length bigint, parts bigint")
    # One row per length, of which there are no more than places in a sequence.
    grouped = pieces.join(F.broadcast(split), "length").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    return grouped.withColumn("place", place).join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("place")).drop(
        "part", "base", "place", "row"
    )


def _id_arrays(ids: pa.Array) -> pa.Array:
    data, ends = utf8(ids)
    return pa.ListArray.from_arrays(pa.array((ends // 4).astype(np.int32)), pa.array(data.view("<i4")))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; other columns stay, and binary ``ids`` become arrays.

    Every ``length`` lies between 1 and ``capacity``. Sequences hold whole
    pieces without a gap from place 0 on. An empty table gives no rows.
    """
    with_ids = ("ids", "binary") in pieces.dtypes
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    lengths, ranks, each, first, offset = runs.T
    wide = 1 << 48  # more than any rank
    keys = lengths * wide + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(keys, length * wide + rank, "right") - 1
            nth = rank - ranks[run]
            at = batch.schema.get_field_index("rank")
            out = batch.remove_column(at)
            if with_ids:
                out = out.set_column(out.schema.get_field_index("ids"), "ids", _id_arrays(out.column("ids")))
            out = out.append_column("sequence_id", pa.array(first[run] + nth // each[run]))
            yield out.append_column("offset", pa.array(offset[run] + nth % each[run] * length))

    columns = [c for c in pieces.columns if c != "row"]
    kept = [StructField("ids", ArrayType(IntegerType())) if with_ids and f.name == "ids" else f for f in pieces.schema if f.name != "row"]
    schema = StructType(kept).add("sequence_id", "long").add("offset", "long")
    return _numbered(pieces, counts).select(*columns, "rank").mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, for pieces packed with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
