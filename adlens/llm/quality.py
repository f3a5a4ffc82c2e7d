"""Text quality by a regularised quadratic discriminant on document statistics.

Each text becomes a short vector: the shares of several kinds of characters,
the lengths of its words and how much repeats, transformed so that the values
of ordinary prose spread evenly. Each class is a normal distribution of such
vectors. Its covariance is shrunk towards a multiple of the unit matrix, so few
labels suffice. The score compares the two log-densities.

Spark sums the vectors and their products over all labelled rows; the driver
sees these sums alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.llm.texts import by_size, columns_of, id_and_text, utf8
from adlens.llm.training_rows import held_out, training_labels
from adlens.llm.word_hashes import Words

#: Kinds of bytes whose share is a statistic: capitals, digits, marks of prose, other marks, all but ASCII.
_KINDS = np.array([
    3 if b in b".,;'\"-()\n" else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
    else 4 if 32 < b < 127 and not chr(b).isalpha() else 0
    for b in range(128)
] + [5] * 128)
N_STATISTICS = 9


def statistics(texts: pa.Array) -> np.ndarray:
    """``N_STATISTICS`` numbers for every text, all 0 for a text without words."""
    data, ends = utf8(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(ends))
    kinds = np.bincount(owner * 6 + _KINDS[data], minlength=6 * n).reshape(n, 6)
    words = Words(data, ends)
    count = np.diff(words.first)
    of_word = np.repeat(np.arange(n), count)
    size = words.stop - words.start
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)  # the same word twice in a row
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    one = (size == 1) & (_KINDS[data[words.start]] == 4)  # marks that stand alone
    share = lambda flags, of: np.bincount(of, flags, n) / np.maximum(count, 1)
    out = np.sqrt(kinds[:, 1:] / np.maximum(np.diff(ends), 1)[:, None])
    mean = share(size, of_word)
    columns = [*out.T, np.log1p(mean), np.sqrt(share(again, of_word)), np.sqrt(share(one, of_word)), 0.1 * np.log1p(count)]
    return np.where(count[:, None] > 0, np.stack(columns, axis=1), 0.0)


class Discriminant(NamedTuple):
    """For each class its mean, the inverse Cholesky factor of its covariance, and its constant term."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [
            c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(vectors: DataFrame, labels: DataFrame, shrinkage: float = 0.02) -> Discriminant | None:
    """Fits both classes on all rows of ``vectors(doc_id, x)`` with a label; None if a class has none."""
    x = [F.col("x")[i] for i in range(N_STATISTICS)]
    sums = [F.sum(x[i]) for i in range(N_STATISTICS)]
    sums += [F.sum(x[i] * x[j]) for i in range(N_STATISTICS) for j in range(N_STATISTICS)]
    rows = vectors.join(labels, "doc_id").groupBy("label").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()
    if len(rows) < 2:
        return None
    means, factors, constants = [], [], []
    for row in sorted(rows, key=lambda r: r["label"]):
        sums = np.array(row["sums"]) / row["n"]
        mean, second = sums[:N_STATISTICS], sums[N_STATISTICS:].reshape(N_STATISTICS, N_STATISTICS)
        covariance = second - np.outer(mean, mean)
        level = max(np.trace(covariance) / N_STATISTICS, 1e-6)
        covariance = (1 - shrinkage) * covariance + shrinkage * level * np.eye(N_STATISTICS)
        cholesky = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(cholesky))
        constants.append(np.log(row["n"]) - np.log(np.diag(cholesky)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def _vectors(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            values = statistics(batch.column("text"))
            x = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), x], ["doc_id", "x"])

    return id_and_text(docs).mapInArrow(measure, "doc_id bigint, x array<double>")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, quality)`` outside the held-out third; nulls
    and other values than 0 and 1 are left out. Without labels of both classes
    every score is 0.5. Null and empty texts get the score of their statistics,
    all 0.
    """
    vectors = stored(_vectors(docs), "document-statistics")
    model = fit(vectors, training_labels(labels, "quality"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, N_STATISTICS)
            found = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    scored = vectors.mapInArrow(score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the documents that score below ``threshold``.

    Repeated ids stay or go by their best text; rows without an id stay.
    """
    scores = quality_scores(docs, labels, threshold).groupBy("doc_id").agg(F.max("predicted").alias("predicted"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*columns_of(docs))
