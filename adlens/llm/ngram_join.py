"""Near-duplicate texts: an exact Jaccard join of word n-gram sets with prefix trees.

Texts that share an n-gram set are one set from the start, whatever their
number. The join then has three steps:

1. *Counting.* N-grams are dealt out by hash, and each one's number of sets is
   counted. A set can only have a partner if enough of its n-grams are shared
   with some other set; for ordinary prose this leaves the actual near copies.
   The n-grams of a passage that a large part of the corpus holds are known
   beforehand and need no count, so their sets are spread over all tasks.
2. *Candidates.* The n-grams are ordered, rarest first. Two similar sets share
   one of the first few, so each set goes to the blocks of those n-grams. Blocks
   that begin with the same set are one block.
3. *Prefix trees.* A block's sets, most common n-gram first, form a tree. It is
   walked once for all sets of the block together: the overlaps up to a node hold
   for everything below it, and a set leaves the walk where the lengths that are
   left can't bring it to the threshold any more.

A block that is too large for one task is cut into parts. Each part is compared
within itself and with a few sets that stand for the whole block, which joins
most near copies of one text. Only sets outside the block's main component then
meet all its other parts. What comes out are links that keep every component
together, at most one for each set of a task, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.llm.texts import by_size, columns_of, id_and_text, utf8
from adlens.llm.word_hashes import U, mix, shingle_sets
from adlens.operators.components import connected_components

#: N-grams that one counting task holds, as a rule.
TASK_GRAMS = 1_500_000
#: Most n-grams that are spread over all counting tasks, and the number of sets that stands for theirs.
MOST_COMMON, COMMON_SETS = 1_000_000, 2**31 - 1
#: Sets and n-grams in one part of a block, and the sets that stand for a block of several parts.
PART_SETS, PART_GRAMS, BLOCK_HEADS = 1000, 1_000_000, 20
#: Most ranges that one round deals rows out to; more ranges take more rounds.
MOST_RANGES = 2000


def _number(grams: np.ndarray, salt: int) -> int:
    """One number for a whole set: the sum of its spread-out hashes, with its size."""
    return int((mix(grams ^ U(salt)).sum(dtype=np.uint64) + U(len(grams))).view(np.int64)) if len(grams) else 0


def _check(grams: np.ndarray) -> int:
    return _number(grams, 0x2545F4914F6CDD1D)


def _set_key(grams: np.ndarray, clashes: frozenset[int] = frozenset()) -> int:
    """The set's number, or its second one where different sets have the same first one."""
    key = _number(grams, 0x5851F42D4C957F2D)
    return _check(grams) if key in clashes else key


def clashing_keys(keys: DataFrame) -> frozenset[int]:
    """Keys that different sets share: none as a rule, and a few among ten billion sets."""
    found = keys.groupBy("set_key").agg(F.min("check").alias("a"), F.max("check").alias("b")).where("a <> b")
    return frozenset(r["set_key"] for r in found.select("set_key").collect())


def gram_set_keys(docs: DataFrame, n: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, check)``: rows with both numbers the same have the same n-grams."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            sets = shingle_sets(*utf8(batch.column("text")), n)
            numbers = (pa.array([of(s) for s in sets], pa.int64()) for of in (len, _set_key, _check))
            yield pa.record_batch([batch.column("doc_id"), *numbers], ["doc_id", "n_shingles", "set_key", "check"])

    return id_and_text(docs).mapInArrow(keys, "doc_id bigint, n_shingles bigint, set_key bigint, check bigint")


def common_grams(docs: DataFrame, n: int, total: int, buckets: int) -> np.ndarray:
    """The n-grams, sorted, that would fill a good part of a counting task each; ``MOST_COMMON`` at most.

    A random part of the documents shows which they are. That decides where
    they are handled and their place in the order, never which links are found.
    """
    every = 4 * math.isqrt(buckets)
    least = max(TASK_GRAMS // 30, total // MOST_COMMON)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            sets = shingle_sets(*utf8(batch.column("text")), n)
            yield pa.record_batch([pa.array(np.concatenate(sets).view(np.int64))], ["gram"])

    counts = id_and_text(docs.sample(1 / every, seed=5)).mapInArrow(grams, "gram bigint").groupBy("gram").count()
    found = counts.where(F.col("count") * every >= least).orderBy(F.desc("count")).limit(MOST_COMMON).collect()
    return np.sort(np.array([r["gram"] for r in found], np.int64).view(np.uint64))


def _among(grams: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of ``grams`` are in the sorted ``some``."""
    if not len(some):
        return np.zeros(len(grams), bool)
    return some[np.minimum(np.searchsorted(some, grams), len(some) - 1)] == grams


def _dealt(to: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each range in ``to``: its sets (key, size, number of n-grams here) and its part of all ``columns``.

    ``owner`` gives the place of each n-gram's set in ``keys`` and ``sizes``; a set's n-grams stand together.
    """
    order = np.argsort(to, kind="stable")
    to, owner = to[order], owner[order]
    begin = np.flatnonzero(np.diff(to, prepend=-1))
    rows = []
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(to)]):
        at = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
        own = owner[a:b][at]
        head = np.stack([keys[own], sizes[own], np.diff(at, append=b - a)]).astype(np.int64)
        rows.append((int(to[a]), head.tobytes(), *(c[order[a:b]].tobytes() for c in columns.values())))
    kinds = (pa.int32(), *[pa.binary()] * (1 + len(columns)))
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["range", "sets", *columns])


def _gram_range(grams: np.ndarray, keys: np.ndarray, common: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each n-gram; the ``common`` ones go by the hash of their set as well."""
    spread, place = _among(grams, common), grams.copy()
    place[spread] = mix(grams[spread] ^ keys[spread].view(np.uint64))
    return ((place >> U(32)) * U(ranges) >> U(32)).astype(np.int64)


def _set_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((mix(keys.view(np.uint64)) >> U(32)) * U(ranges) >> U(32)).astype(np.int64)


def _steps(ranges: int) -> list[int]:
    """How many ranges share one number in each round; the last round tells all apart."""
    rounds = 1
    while MOST_RANGES**rounds < ranges:
        rounds += 1
    width = math.ceil(ranges ** (1 / rounds))
    return [width**k for k in reversed(range(rounds))]


def _dealt_on(rows: DataFrame, steps: list[int], ranges: int, range_of, columns: dict[str, type]) -> DataFrame:
    """``rows`` dealt out to all ranges, after a first round that told apart every ``steps[0]`` of them.

    A task takes many rows of a few wide ranges together before it deals them
    on. The number of rows therefore follows that of n-grams, not the ranges'.
    """
    kinds = ", ".join(f"{c} binary" for c in columns)
    for before, step in zip(steps, steps[1:]):
        def deal(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            def dealt(some: list[pa.RecordBatch]) -> pa.RecordBatch:
                head, *own = _joined(some, *columns.items())
                owner = np.repeat(np.arange(head.shape[1]), head[2])
                parts = dict(zip(columns, own))
                return _dealt(range_of(head[0][owner], parts) // step, owner, head[0], head[1], parts)

            some, held = [], 0
            for batch in batches:
                for row in range(batch.num_rows):
                    some.append(batch.slice(row, 1))
                    held += len(batch.column("sets")[row].as_buffer()) + len(batch.column("grams")[row].as_buffer())
                    if held > 8 << 20:
                        yield dealt(some)
                        some, held = [], 0
            if some:
                yield dealt(some)

        rows = rows.repartition(-(-ranges // before), "range").mapInArrow(deal, f"range int, sets binary, {kinds}")
    return rows


def _dealt_grams(docs: DataFrame, n: int, buckets: int, common: np.ndarray, clashes: frozenset[int] = frozenset()) -> DataFrame:
    """Each set's n-grams by hash range; a set that a task meets again isn't sent again."""
    steps = _steps(buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_size(batches, 4 << 20):
            keys, sets = [], []
            for grams in shingle_sets(*utf8(batch.column("text")), n):
                key = _set_key(grams, clashes)
                if len(grams) and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(grams)
            if not sets:
                continue
            sizes, keys = np.array([len(s) for s in sets]), np.array(keys)
            grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            yield _dealt(_gram_range(grams, keys[owner], common, buckets) // steps[0], owner, keys, sizes, {"grams": grams})

    rows = id_and_text(docs).mapInArrow(deal, "range int, sets binary, grams binary")
    return _dealt_on(rows, steps, buckets, lambda keys, own: _gram_range(own["grams"], keys, common, buckets), {"grams": np.uint64})


def _joined(tables: Iterator[pa.RecordBatch], *kinds: tuple[str, type]) -> tuple[np.ndarray, ...]:
    """``sets`` of all rows (key, size and number of n-grams of each set) and the binary columns named."""
    heads, columns = [], [[] for _ in kinds]
    for batch in tables:
        heads += [np.frombuffer(x, np.int64).reshape(3, -1) for x in batch.column("sets").to_pylist()]
        for out, (name, kind) in zip(columns, kinds):
            out += [np.frombuffer(x, kind) for x in batch.column(name).to_pylist()]
    return np.concatenate(heads, axis=1), *map(np.concatenate, columns)


def _count(ranges: int, step: int, common: np.ndarray):
    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For one hash range: the n-grams that several sets have, by range of sets, with the number of sets."""
        head, gram = _joined(tables, ("grams", np.uint64))
        owner = np.repeat(np.arange(head.shape[1]), head[2])
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        times = np.diff(first, append=len(gram))
        number = np.repeat(np.arange(len(first)), times)
        known = _among(gram[first], common)
        again = (times > 1)[number] | known[number]
        # The same set may have come from several tasks; it counts once.
        keys, example, key_of = np.unique(head[0], return_index=True, return_inverse=True)
        pairs = np.unique(key_of[owner[again]] * len(first) + number[again])
        owner, number = pairs // len(first), pairs % len(first)
        sets = np.where(known, COMMON_SETS, np.bincount(number, minlength=len(first)))
        owner, number = owner[sets[number] > 1], number[sets[number] > 1]
        if len(owner):
            columns = {"grams": gram[first[number]], "counts": sets[number].astype(np.int32)}
            yield _dealt(_set_range(keys, ranges)[owner] // step, owner, keys, head[1][example], columns)

    return count


def _select(percent: int):
    def select(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For one range of sets: those with enough shared n-grams."""
        head, gram, count = _joined(tables, ("grams", np.int64), ("counts", np.int32))
        keys, example, key_of = np.unique(head[0], return_index=True, return_inverse=True)
        size = head[1][example]
        owner = np.repeat(key_of, head[2])
        keep = 100 * np.bincount(owner, minlength=len(keys)) >= percent * size
        gram, count, owner = gram[keep[owner]], count[keep[owner]], owner[keep[owner]]
        order = np.argsort(owner, kind="stable")
        has = np.flatnonzero(keep)
        for at in range(0, len(has), 1000):
            some = has[at : at + 1000]
            ends = np.searchsorted(owner[order], np.append(some, some[-1] + 1))
            own = order[ends[0] : ends[-1]]
            lists = [pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(x[own])) for x in (gram, count)]
            yield pa.record_batch([pa.array(keys[some]), pa.array(size[some]), *lists], ["set_key", "size", "grams", "counts"])

    return select


def shared_grams(docs: DataFrame, n: int, percent: int, total: int, clashes: frozenset[int] = frozenset()) -> DataFrame:
    """Sets that may have a partner: ``(set_key, size, grams, counts)`` with the shared n-grams alone.

    A partner holds at least ``percent`` of a set's n-grams, so a set with
    fewer shared ones has none. ``total`` is the number of n-grams of all sets.
    """
    buckets = total // TASK_GRAMS + 1
    ranges = buckets // 4 + 1
    common = common_grams(docs, n, total, buckets)
    steps = _steps(ranges)
    counted = _dealt_grams(docs, n, buckets, common, clashes).groupBy("range").applyInArrow(
        _count(ranges, steps[0], common), "range int, sets binary, grams binary, counts binary"
    )
    counted = _dealt_on(counted, steps, ranges, lambda keys, _: _set_range(keys, ranges), {"grams": np.uint64, "counts": np.int32})
    return counted.groupBy("range").applyInArrow(
        _select(percent), "set_key bigint, size bigint, grams array<bigint>, counts array<int>"
    )


def _rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``(gram, set_key, size)``: of each set the first n-grams, rarest first, among which a partner shares one."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, keys, sizes = [], [], []
            columns = (batch.column(c) for c in ("set_key", "size", "grams", "counts"))
            for key, size, gram, count in zip(*columns):
                gram, count = gram.values.to_numpy(), count.values.to_numpy()
                # At most size - ceil(percent * size) are missing in a partner; those nobody shares come first.
                most = size.as_py() + -percent * size.as_py() // 100 + 1 - (size.as_py() - len(gram))
                own = gram[np.lexsort((gram, count))[: max(most, 0)]]
                grams.append(own)
                keys += [key.as_py()] * len(own)
                sizes += [size.as_py()] * len(own)
            yield pa.record_batch(
                [pa.array(np.concatenate([np.empty(0, np.int64), *grams])), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())],
                ["gram", "set_key", "size"],
            )

    return sets.mapInArrow(first, "gram bigint, set_key bigint, size bigint")


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(block, set_key, parts, own)``: the sets to compare; a block is named by its smallest set."""
    rare = stored(_rare_grams(sets, percent), "rare-grams")
    shared = rare.groupBy("gram").agg(F.min("set_key").alias("block"), F.count("*").alias("sets")).where("sets > 1")
    members = stored(rare.join(shared, "gram").select("block", "set_key", "size").distinct(), "blocks")
    parts = members.groupBy("block").agg(
        F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("size") / PART_GRAMS)).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    return members.join(parts, "block").select("block", "set_key", "parts", own.alias("own"))


def _first_tasks(blocks: DataFrame) -> DataFrame:
    """``(block, part, other, set_key)``: every part with itself and the sets that stand for its block."""
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("set_key", F.lit(1)), "set_key"))
    heads = blocks.where("parts > 1").withColumn("place", place).where(F.col("place") <= BLOCK_HEADS)
    heads = heads.select("block", "set_key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).where("part <> own")
    return blocks.select("block", "own", "set_key").unionByName(heads.select("block", F.col("part").alias("own"), "set_key")).select(
        "block", F.col("own").alias("part"), F.lit(-1).alias("other"), "set_key"
    )


def _last_tasks(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """``(block, part, other, set_key)`` for the pairs of parts that may still hold a link between two components.

    Sets in a block's largest component don't meet again. The others, in parts of
    their own, meet each other and all of them.
    """
    large = blocks.where("parts > 1").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    large = stored(large, "large-blocks")
    main = large.groupBy("block", "component").count().groupBy("block").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("sets"), F.max("count").alias("most")
    )
    rest = F.ceil((F.col("sets") - F.col("most")) * F.col("parts") / F.col("sets")).cast("int")
    large = large.join(main.where("most < sets"), "block").withColumn("rest", rest)
    outside = F.col("component") != F.col("main")
    part = F.when(outside, F.pmod(F.xxhash64("set_key"), F.col("rest"))).otherwise(F.col("own") + F.col("rest")).cast("int")
    # Parts below ``rest`` hold the sets outside the main component.
    large = large.withColumn("here", part).withColumn("with", F.explode(
        F.when(outside, F.sequence(F.lit(0), F.col("rest") + F.col("parts") - 1)).otherwise(F.sequence(F.lit(0), F.col("rest") - 1))
    ))
    return large.select("block", F.least("here", "with").alias("part"), F.greatest("here", "with").alias("other"), "set_key")


def similar_pairs(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the sets with a Jaccard similarity of ``percent`` or more, itself included.

    ``sets`` hold the n-grams that several sets have, ``sizes`` count all. The
    tree isn't built: its nodes are stretches of the sorted list of sets.
    """
    width = np.array([len(s) for s in sets])
    grams, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), width)
    common = np.bincount(token, minlength=len(grams))
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-common, kind="stable")] = np.arange(len(grams))
    token = rank[token]
    paths = [np.sort(t) for t in np.split(token, np.cumsum(width)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i4").tobytes())
    by_token = np.argsort(token, kind="stable")
    holders, begin = owner[by_token], np.searchsorted(token[by_token], np.arange(len(grams) + 1))

    everyone = np.arange(len(sets))
    nodes = [(0, len(sets), 0, np.zeros(len(sets), np.int64), everyone)]
    while nodes:
        low, high, depth, overlap, active = nodes.pop()
        first, last = paths[order[low]], paths[order[high - 1]]
        most = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:most] != last[depth:most])
        upto = depth + int(differ[0]) if len(differ) else most
        # The tokens on the way to the node's fork, for all sets still in the walk.
        run = first[depth:upto]
        found = np.bincount(np.concatenate([holders[begin[t] : begin[t + 1]] for t in run] or [everyone[:0]]), minlength=len(sets))
        overlap = overlap + found[active]
        below = np.array(order[low:high])
        left = np.minimum(width[below].max() - upto, width[active] - overlap)
        # |A and B| >= p * |A or B| means |A and B| * (100 + p) >= p * (|A| + |B|).
        stay = (overlap + left) * (100 + percent) >= percent * (sizes[active] + sizes[below].min())
        overlap, active = overlap[stay], active[stay]
        if not len(active):
            continue
        while low < high and len(paths[order[low]]) == upto:
            own = order[low]
            yield own, active[overlap * (100 + percent) >= percent * (sizes[active] + sizes[own])]
            low += 1
        while low < high:  # a child for each next token
            token_here = paths[order[low]][upto]
            end = low + 1
            while end < high and paths[order[end]][upto] == token_here:
                end += 1
            nodes.append((low, end, upto, overlap, active))
            low = end


def _link_block(percent: int):
    def link(block: pa.Table) -> pa.Table:
        keys = block.column("set_key").to_numpy()
        sets = [g.values.to_numpy() for g in block.column("grams").combine_chunks()]
        label = np.arange(len(keys))
        for own, similar in similar_pairs(block.column("size").to_numpy(), sets, percent):
            groups = np.unique(label[np.append(similar, own)])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
        linked = np.flatnonzero(label != np.arange(len(keys)))
        return pa.table({"src": pa.array(keys[label[linked]]), "dst": pa.array(keys[linked])})

    return link


def _links(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    rows = tasks.join(sets.select("set_key", "size", "grams"), "set_key")
    return stored(rows.groupBy("block", "part", "other").applyInArrow(_link_block(percent), "src bigint, dst bigint"), "set-links")


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_key, component)`` of all sets that are linked with another one."""
    blocks = stored(_blocks(sets, percent), "block-members")
    groups = connected_components(_links(_first_tasks(blocks), sets, percent)).withColumnRenamed("node", "set_key")
    if blocks.where("parts > 1").isEmpty():
        return groups
    groups = stored(groups, "first-groups")
    more = _links(_last_tasks(blocks, groups), sets, percent)
    # Most of these links lie within a component that is known already.
    for end in ("src", "dst"):
        more = more.join(groups.withColumnRenamed("set_key", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    more = stored(more.where("src <> dst"), "more-links")
    if more.isEmpty():
        return groups
    known = groups.select(F.col("component").alias("src"), F.col("set_key").alias("dst"))
    return connected_components(known.unionByName(more)).withColumnRenamed("node", "set_key")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two texts are linked when their sets of distinct ``n``-grams of words have
    a Jaccard similarity of ``percent`` / 100 or more; no link is left out. A
    component carries its smallest ``doc_id``. Words end at ASCII white space,
    and A-Z count as a-z. A text with fewer than ``n`` words has one n-gram, all
    its words. Texts without words, null ones too, are linked with nothing.
    """
    keys = stored(gram_set_keys(docs, n), "gram-sets")
    clashes = clashing_keys(keys)
    if clashes:
        keys = keys.withColumn("set_key", F.when(F.col("set_key").isin(*clashes), F.col("check")).otherwise(F.col("set_key")))
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    sets = stored(shared_grams(docs, n, percent, int(total), clashes), "shared-grams")
    groups = similar_groups(sets, percent)
    # Smallest id per set, then per component; each document finds it through its set.
    smallest = keys.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"))
    smallest = smallest.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    named = smallest.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = smallest.select("set_key", "component").join(named, "component").select("set_key", "component_id")
    return keys.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with all its columns, and of each group of similar texts the document with the smallest id.

    Groups are connected: a text that goes is similar to another one of its
    group, but it may differ from the one that stays by more than the threshold.
    Rows are told apart by ``doc_id``: those that share one stay or go together,
    and rows without one stay. Null and empty texts stay, and so does an empty table.
    """
    dropped = near_duplicates(docs, n, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*columns_of(docs))
