"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Phrases grow word by word, and only where that can matter. The count of a
phrase's beginning bounds the score of everything that begins so: a phrase occurs
no more often than its first two words do, and its score is at most the share of
the first word's occurrences that go on with the second. So:

1. all words and all pairs of words are counted;
2. each language's best pairs are the frontier, down to some score. Triples are
   counted where the bounds of both their pairs reach that score, or where they
   decide whether a pair of the frontier stays;
3. a language is settled once enough phrases at or above the frontier's score
   stay. Otherwise its frontier grows and step 2 is repeated.

Words are told apart by 64-bit numbers, which are checked to differ for all words
of the corpus. Counting therefore is exact, and phrases are short rows of numbers
until the few best ones get their words back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.llm.texts import by_size, utf8
from adlens.llm.word_hashes import U, Words, byte_mask, mix

#: Bytes that end a piece of text, which no phrase crosses, and those that end a word.
PIECE_ENDS = byte_mask([10, 11, 12, 13, *b".,;:!?"])
WORD_ENDS = PIECE_ENDS | byte_mask([9, 32])
WORD_SPLIT = r"[.,;:!?\x20\x09-\x0D]+"
#: Bytes of text that a task looks at together.
STRETCH = 4 << 20
#: Most bits of the tables that tell tasks which pairs may lead on.
MOST_BITS = 2**28
#: The first frontier, in multiples of the phrases wanted, and its growth.
FIRST_FRONTIER, GROWTH = 2, 8


def _by_language(docs: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("group"))


def _keys(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return mix(hashes ^ groups.view(np.uint64))


def word_counts(texts: DataFrame) -> tuple[DataFrame, int]:
    """``(lang, word, key, n)`` for ``texts(text, lang, group)``, and the seed under which all keys differ."""
    raw = texts.select("lang", "group", F.explode(F.split("text", WORD_SPLIT)).alias("word")).where("word <> ''")
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = raw.groupBy("lang", "group", "word").count().groupBy("lang", "group", lower.alias("word"))
    counts = stored(counts.agg(F.sum("count").alias("n")), "word-counts")
    seed = 0
    while True:
        def keys(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, ends = utf8(batch.column("word"))
                own = _keys(Words(data, ends, WORD_ENDS, seed).hashes(), batch.column("group").to_numpy())
                yield pa.record_batch(
                    [batch.column("lang"), batch.column("word"), pa.array(own.view(np.int64)), batch.column("n")],
                    ["lang", "word", "key", "n"],
                )

        words = stored(counts.mapInArrow(keys, "lang string, word string, key bigint, n bigint"), "words")
        if words.groupBy("key").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, ends and groups of texts, about ``STRETCH`` at a time; a longer text is cut where pieces end."""
    for batch in by_size(batches, STRETCH):
        data, ends = utf8(batch.column("text"))
        groups = batch.column("group").to_numpy()
        if batch.num_rows > 1 or len(data) <= STRETCH:
            yield data, ends, groups
            continue
        cuts = np.flatnonzero(PIECE_ENDS[data]) + 1
        at = 0
        while at < len(data):
            near = int(np.searchsorted(cuts, at + STRETCH, "right"))
            near -= near > 0 and cuts[near - 1] > at
            upto = int(cuts[near]) if near < len(cuts) else len(data)
            yield data[at:upto], np.array([0, upto - at]), groups
            at = upto


def _pair_places(w1: np.ndarray, w2: np.ndarray, bits: int) -> np.ndarray:
    return mix(w1 * U(3) + w2) & U(bits - 1)


class Frontier:
    """Which pairs of words lead on, as three tables of bits: a pair may be let through wrongly, never held back.

    A triple counts if its first two words may begin and its last two may end one
    with a score that matters, or if either pair is itself in the frontier.
    """

    def __init__(self, pairs: DataFrame):
        """``pairs(w1, w2, begins, ends, own)``; the tables' size follows the number of pairs up to ``MOST_BITS``."""
        self.bits = min(MOST_BITS, max(2**16, 1 << (16 * pairs.count()).bit_length()))
        bits, names = self.bits, ["begins", "ends", "own"]

        def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = _pair_places(*(batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2")), bits)
                bit = U(1) << (place & U(63))
                flags = [np.where(batch.column(c).to_numpy(zero_copy_only=False), bit, U(0)) for c in names]
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in (place >> U(6), *flags)], ["slot", *names])

        slots = pairs.mapInArrow(marks, "slot bigint, begins bigint, ends bigint, own bigint").groupBy("slot")
        found = slots.agg(*[F.bit_or(c).alias(c) for c in names]).toArrow()
        tables = np.zeros((3, bits // 64), np.uint64)
        for table, name in zip(tables, names):
            table[found.column("slot").to_numpy()] = found.column(name).to_numpy().view(np.uint64)
        self.tables = pairs.sparkSession.sparkContext.broadcast(tables)

    def leads(self, w1: np.ndarray, w2: np.ndarray) -> list[np.ndarray]:
        place = _pair_places(w1, w2, self.bits)
        return [table[place >> U(6)] >> (place & U(63)) & U(1) == 1 for table in self.tables.value]


def phrase_counts(texts: DataFrame, seed: int, frontier: Frontier | None = None) -> DataFrame:
    """``(w1, w2, n)`` for all pairs of words within pieces, or ``(w1, w2, w3, n)`` for triples on the frontier."""
    names = ["w1", "w2"] if frontier is None else ["w1", "w2", "w3"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ends, groups in _stretches(batches):
            words = Words(data, ends, WORD_ENDS, seed)
            text = np.repeat(np.arange(len(groups)), np.diff(words.first))
            keys, word = np.unique(_keys(words.hashes(), groups[text]), return_inverse=True)
            piece = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[words.start]
            first = np.flatnonzero((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]))
            if frontier is not None:
                begins, closes, own = frontier.leads(keys[word[first]], keys[word[first + 1]])
                near = np.flatnonzero(np.diff(first) == 1)  # two pairs that overlap are a triple
                first = first[near[begins[near] & closes[near + 1] | own[near] | own[near + 1]]]
            if not len(first):
                continue
            # A phrase is one number, made of its words' places in the short list of keys.
            phrase = word[first] * len(keys) + word[first + 1]
            if frontier is not None:
                pairs, pair = np.unique(phrase, return_inverse=True)
                phrase = pair * len(keys) + word[first + 2]
            phrase, n = np.unique(phrase, return_counts=True)
            parts = [phrase // len(keys), phrase % len(keys)]
            if frontier is not None:
                parts[:1] = [pairs[parts[0]] // len(keys), pairs[parts[0]] % len(keys)]
            yield pa.record_batch([*(pa.array(keys[p].view(np.int64)) for p in parts), pa.array(n)], [*names, "n"])

    counts = texts.select("text", "group").mapInArrow(count, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n"))


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts below 10^15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _scored_pairs(pairs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(lang, w1, w2, a, l, r, score, begin, end)``; the last two bound the scores of triples that begin or end so."""
    one, two = (words.select(F.col("key").alias(k), F.col("n").alias(n), *more) for k, n, more in (("w1", "l", ["lang"]), ("w2", "r", [])))
    return pairs.where(F.col("n") >= least).withColumnRenamed("n", "a").join(one, "w1").join(two, "w2").select(
        "lang", "w1", "w2", "a", "l", "r", cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"),
        cut_score(F.col("a"), F.col("a"), F.col("l")).alias("begin"), cut_score(F.col("a"), F.col("a"), F.col("r")).alias("end"),
    )


def _scored_triples(triples: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``(lang, w1, w2, w3, a, l, r, score)`` by the lower-scoring cut, the first one if both score the same."""
    first = pairs.select("lang", "w1", "w2", F.col("l").alias("n1"), F.col("a").alias("n12"))
    last = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23"), F.col("r").alias("n3"))
    found = triples.where(F.col("n") >= least).withColumnRenamed("n", "a").join(first, ["w1", "w2"]).join(last, ["w2", "w3"])
    cuts = [
        F.struct(cut_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, (left, right) in enumerate([("n1", "n23"), ("n12", "n3")])
    ]
    return found.withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def _edges(phrases: DataFrame, place: int) -> DataFrame:
    """``(lang, edge)``: the score at ``place`` among each language's phrases, 0 where there are fewer."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    top = phrases.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= place)
    return top.groupBy("lang").agg(F.when(F.count("*") == place, F.min("score")).otherwise(0).alias("edge"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are split at ``. , ; : ! ?`` and line breaks, then into words at blanks
    and tabs; A-Z count as a-z. ``a`` counts a phrase's occurrences, at least
    ``least``, and ``n`` all words of its language. Cut in two, its parts occur
    ``l`` and ``r`` times, and its score is 1000000 * a * a / (l * r), rounded
    down; of a triple's two cuts the lower-scoring one counts. A pair is left out
    if a triple that holds it occurs ``share`` percent as often or more.

    Rows go by score, then ``a``, then phrase. A null ``lang`` is ``und``, null
    texts are empty, repeated rows count, and an empty table gives no rows.
    """
    texts = _by_language(docs)
    words, seed = word_counts(texts)
    often = words.where(F.col("n") >= least)
    pairs = stored(_scored_pairs(phrase_counts(texts, seed), often, least), "scored-pairs")
    frontier = FIRST_FRONTIER * top
    while True:
        edges = stored(_edges(pairs, frontier), "frontier-edges")
        near = pairs.join(edges, "lang")
        # A triple's score is at most the share that its first two words have of the first one's occurrences.
        flags = [(F.col(c) >= F.col("edge")).alias(name) for c, name in (("begin", "begins"), ("end", "ends"), ("score", "own"))]
        triples = phrase_counts(texts, seed, Frontier(near.select("w1", "w2", *flags).where("begins OR ends")))
        triples = stored(_scored_triples(triples, pairs, least), "scored-triples")
        within = triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
        longer = within.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
        stay = near.where("score >= edge").join(longer, ["w1", "w2"], "left").where(
            F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))
        )
        columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
        settled = stay.withColumn("w3", F.lit(None).cast("long")).select(*columns).unionByName(
            triples.join(edges, "lang").where("score >= edge").select(*columns)
        )
        settled = stored(settled, "settled-phrases")
        enough = settled.groupBy("lang").count()
        open_ones = edges.where("edge > 0").join(enough.where(F.col("count") >= top), "lang", "left_anti")
        if open_ones.isEmpty():
            break
        frontier *= GROWTH

    # All phrases that tie with the last one get their words, which decide between them.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = settled.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    for i in ("1", "2", "3"):
        chosen = chosen.join(often.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    chosen = chosen.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    last = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = chosen.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
