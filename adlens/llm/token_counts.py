"""Token counts of whole texts under a SentencePiece model.

Arrow batches are re-cut to an even number of bytes, so that a task's memory
doesn't depend on which texts meet in a batch. Longer texts are split at single
spaces between two words: the model writes such a space as the mark that begins
the next word, and no piece reaches across it, so the parts' counts add up to
the count of the whole. Only the numbers go back to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import by_size, id_and_text, utf8
from adlens.llm.tokenizing import safe_cuts


@lru_cache(maxsize=2)
def _model(content: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


def piece_counts(texts: pa.Array, content: bytes, part_bytes: int) -> np.ndarray:
    """Tokens of each text, encoded in parts of about ``part_bytes``."""
    data, ends = utf8(texts)
    cuts = safe_cuts(data, ends)
    # The first safe cut after each multiple of ``part_bytes``, and the texts' own ends.
    chosen = cuts[np.diff(cuts // part_bytes, prepend=0) > 0]
    raw = data.tobytes()
    parts, owner = [], []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        inner = chosen[np.searchsorted(chosen, a) : np.searchsorted(chosen, b)]
        # The space at a cut is left out: the encoder puts one before every part.
        parts += [raw[x:y].decode() for x, y in zip([a, *(inner + 1)], [*inner, b])]
        owner += [i] * (len(inner) + 1)
    sizes = [len(ids) for ids in _model(content).encode(parts, num_threads=1)]
    return np.bincount(owner, sizes, len(texts)).astype(np.int64)


def token_counts(
    docs: DataFrame, model: bytes, limit: int = 4096, batch_bytes: int = 1 << 20, part_bytes: int = 1 << 16
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs(doc_id, text)``.

    ``model`` is the content of a model file. Null and empty texts have no
    tokens; repeated rows are counted each.
    """
    content = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, batch_bytes):
            text = batch.column("text")
            n_bytes = np.diff(utf8(text)[1])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(piece_counts(text, content.value, part_bytes))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = id_and_text(docs).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
