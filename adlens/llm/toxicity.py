"""Toxic spans and scores from a linear-chain conditional random field.

Every word of a text is clean or toxic. A word speaks for itself through its
whole form and its first letters, and for its neighbours through the chain. The
labels are on documents, so the training words get theirs by a test: a form is
toxic if toxic training documents hold it far more often than chance allows.
The field learns from these labelled words. The forward-backward algorithm then
gives each word of any text its probability of being toxic; the odds of all its
words make a document's score, and words above one half are its spans.

A text's chain is handled in stretches of ``CHAIN`` words, a line of long prose,
so that one NumPy step handles the same place of thousands of stretches. What the
words of one stretch say about the next is passed on until nothing changes, so
the result is that of one chain over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import by_size, id_and_text, utf8
from adlens.llm.training_rows import held_out, training_labels
from adlens.llm.word_hashes import NOT_LETTERS, U, Words

CHAIN = 128
#: A word's forms: all of it, and its first bytes (0: it has no more than those).
PREFIXES = (None, 4, 5, 6)
_SLOTS = 1 << 22


def word_forms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts, and the hashes of their forms, one row per kind of form."""
    words = Words(*utf8(texts), NOT_LETTERS)
    return words, np.stack([words.hashes(p) * U(2) + U(i > 0) for i, p in enumerate(PREFIXES)])


class Field(NamedTuple):
    """A fitted field: weights of known forms, the chain's log-odds, and the score's scale."""

    forms: np.ndarray  # sorted hashes
    weights: np.ndarray
    chain: np.ndarray  # for a toxic word: after the start or a clean word, and after a toxic one
    scale: np.ndarray

    def emissions(self, forms: np.ndarray) -> np.ndarray:
        """What its forms say for each word being toxic."""
        out = np.zeros(forms.shape[1])
        known = np.zeros(_SLOTS, bool)
        known[self.forms % U(_SLOTS)] = True
        for row in forms:
            at = np.flatnonzero(known[row % U(_SLOTS)])  # most forms are unknown; this finds the rest fast
            place = np.minimum(np.searchsorted(self.forms, row[at]), len(self.forms) - 1)
            out[at] += np.where(self.forms[place] == row[at], self.weights[place], 0.0)
        return out


def _chains(first: np.ndarray) -> np.ndarray:
    """Word numbers by place and stretch, -1 where a stretch has ended; none spans two texts.

    The first row holds the word before each stretch, -1 at the start of a text.
    """
    sizes = np.diff(first)
    n = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), n)
    begin = first[text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    places = begin + np.arange(-1, CHAIN)[:, None]
    return np.where((places >= first[text]) & (places < first[text + 1]), places, -1)


def marginals(emissions: np.ndarray, chains: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word being toxic, and the probability of a toxic pair ending at it.

    Messages are log-odds, so long chains can't underflow. Places past a
    text's end are neutral.
    """
    after_clean, after_toxic = chain
    here = np.where(chains >= 0, emissions[chains] if len(emissions) else 0.0, 0.0)
    goes_on = chains[0] >= 0  # from the stretch before
    # Infinite where no message has come yet. The word before a text counts as clean.
    forward, backward = np.full(chains.shape, -np.inf), np.full(chains.shape, np.inf)
    backward[-1] = 0.0

    def from_left(t: int) -> np.ndarray:
        # log P(toxic, so far) - log P(clean, so far), summed over the word before
        f = forward[t - 1]
        return np.logaddexp(after_clean, f + after_toxic) - np.logaddexp(0.0, f) + here[t]

    def from_right(t: int) -> np.ndarray:
        b = backward[t + 1] + here[t + 1]
        found = np.logaddexp(0.0, after_toxic + b) - np.logaddexp(0.0, after_clean + b)
        return np.where(chains[t + 1] >= 0, found, 0.0)

    places = range(1, len(chains))
    while _pass_on(forward, places, from_left):
        forward[0] = np.where(goes_on, np.roll(forward[-1], 1), -np.inf)
    places = range(len(chains) - 2, -1, -1)
    while _pass_on(backward, places, from_right):
        backward[-1] = np.where(np.roll(goes_on, -1), np.roll(backward[0], -1), 0.0)
    odds = forward[1:] + backward[1:]
    # P(toxic, toxic) = P(this toxic) * P(the one before toxic | this toxic and all before)
    pair = _sigmoid(odds) * _sigmoid(forward[:-1] + after_toxic - after_clean)
    inside = chains[1:] >= 0
    out, pairs = np.zeros(len(emissions)), np.zeros(len(emissions))
    out[chains[1:][inside]], pairs[chains[1:][inside]] = odds[inside], pair[inside]
    return out, pairs


def _pass_on(messages: np.ndarray, places: range, message: Callable[[int], np.ndarray]) -> bool:
    """Renews the messages place by place until they stay as they were; True if the last one changed."""
    for t in places:
        new = message(t)
        same = np.abs(new - messages[t]).max(initial=0.0) < 1e-9
        messages[t] = new
        if same:
            return False
    return True


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _tell_tale(forms: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All forms in several settings, and which of them toxic texts hold too often for chance.

    A setting is the two words around a form. Copies of a text have the same
    settings, so they don't make chance look like proof.
    """
    around = np.zeros(forms.shape[1], np.uint64)
    around[1:] = forms[0, :-1]
    around[:-1] ^= forms[0, 1:] * U(3)
    rows = np.stack([forms.ravel(), np.tile(around, len(forms)), np.tile(toxic[text].astype(np.uint64), len(forms))])
    rows = rows[:, rows[0] > U(1)]  # 0 and 1 stand for words without the form
    order = np.lexsort(rows[::-1])  # of equal settings, one in a clean text comes first
    rows = rows[:, order]
    rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
    known, number = np.unique(rows[0], return_inverse=True)
    times, bad = np.bincount(number), np.bincount(number, rows[2].astype(float))
    # Log-likelihood gain of a rate of its own over the common rate, against the number of forms tried.
    rate, own = np.clip(rows[2].mean(), 1e-6, 1 - 1e-6), np.clip(bad / times, 1e-9, 1 - 1e-9)
    gain = bad * np.log(own / rate) + (times - bad) * np.log((1 - own) / (1 - rate))
    return known[times > 1], ((own > 0.9) & (gain > np.log(len(known)) + 1))[times > 1]


def fit_field(texts: list[str], toxic: np.ndarray, steps: int = 60, penalty: float = 1e-3) -> Field | None:
    """Fits a field to labelled texts; None without texts of both classes or toxic forms."""
    if not len(toxic) or toxic.min() == toxic.max():
        return None
    words, forms = word_forms(pa.array(texts, pa.string()))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    known, bad = _tell_tale(forms, text, toxic)
    if not bad.any():
        return None
    place = np.minimum(np.searchsorted(known, forms), len(known) - 1)
    found = known[place] == forms
    target = ((found & bad[place]).any(axis=0) & (toxic[text] == 1)).astype(float)
    chains = _chains(words.first)
    before = np.where(chains[:-1] >= 0, target[chains[:-1]], 0) * (chains[1:] >= 0)
    inside = chains[1:] >= 0
    follow = np.zeros(len(target))
    follow[chains[1:][inside]] = (before * target[chains[1:]])[inside]

    weights, chain = np.zeros(len(known)), np.array([-3.0, -3.0])
    speed = [np.full(len(known), 1e-8), np.full(2, 1e-8)]
    for _ in range(steps):  # gradient ascent on the log-likelihood, with a step size per weight
        emissions = np.where(found, weights[place], 0.0).sum(axis=0)
        odds, pairs = marginals(emissions, chains, chain)
        miss = target - _sigmoid(odds)
        slope = np.bincount(place[found], np.broadcast_to(miss, found.shape)[found], len(known)) - penalty * weights
        toxic_pairs = (follow - pairs).sum()
        chain_slope = np.array([miss.sum() - toxic_pairs, toxic_pairs])
        for x, g, s in ((weights, slope, speed[0]), (chain, chain_slope, speed[1])):
            s += g * g
            x += 0.5 * g / np.sqrt(s)
    used = np.abs(weights) > 1e-3
    field = Field(known[used], weights[used], chain, np.array([0.0, 1.0]))
    evidence = _evidence(marginals(field.emissions(forms), chains, chain)[0], words.first)
    return field._replace(scale=_logistic(evidence, toxic))


def _evidence(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log of the sum of all words' odds in each text; -12 for texts without words."""
    sums = np.concatenate([[0.0], np.cumsum(np.exp(np.clip(odds, -30, 12)))])
    return np.log(np.maximum(sums[first[1:]] - sums[first[:-1]], np.exp(-12)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Offset and slope of a one-variable logistic regression, by Newton steps."""
    at = np.array([0.0, 0.1])
    design = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(30):
        p = _sigmoid(design @ at)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, design.T @ (y - p) - 0.05 * at), -2, 2)
    return at


def training_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` labelled texts of each class, chosen by the hash of their id."""
    known = training_labels(labels, "toxic")
    order = F.xxhash64("doc_id")
    some = known.where("label = 1").orderBy(order).limit(per_class).unionByName(known.where("label = 0").orderBy(order).limit(per_class))
    # No more than 2 * per_class rows.
    rows = id_and_text(docs).join(F.broadcast(some), "doc_id").select("text", "label").collect()
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], float)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_class: int = 1500) -> DataFrame:
    """``(doc_id, held_out, score, predicted, spans)`` for every row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, toxic)`` outside the held-out third, from
    ``per_class`` documents of each class at most. ``spans`` lists the byte
    offsets (begin, end) of the toxic words in the UTF-8 text. Texts without
    words, null ones too, score as texts without evidence. If the labels can't
    train a field, every score is 0.
    """
    field = fit_field(*training_texts(docs, labels, per_class))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2 << 20):
            ends = utf8(batch.column("text"))[1]
            found, spans = np.zeros(batch.num_rows), [[]] * batch.num_rows
            if field:
                words, forms = word_forms(batch.column("text"))
                odds, _ = marginals(field.emissions(forms), _chains(words.first), field.chain)
                found = _sigmoid(field.scale[0] + field.scale[1] * _evidence(odds, words.first))
                bad = np.flatnonzero(odds > 0)
                spans = [[] for _ in found]
                for w, i in zip(bad, np.searchsorted(words.first, bad, "right") - 1):
                    spans[i].append({"begin": int(words.start[w] - ends[i]), "end": int(words.stop[w] - ends[i])})
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    scored = id_and_text(docs).mapInArrow(score, "doc_id bigint, score double, spans array<struct<begin: bigint, end: bigint>>")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
