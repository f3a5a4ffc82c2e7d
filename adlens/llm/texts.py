"""Text columns inside Arrow functions: views on their bytes, batches by size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import stored

#: The six ASCII white-space characters, as a character class for Java patterns.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` of every row, null texts as empty ones; other columns go."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, for a select that takes names with dots as they are."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


#: Name of the column that ``with_row_key`` adds.
ROW_KEY = "__row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one, ``kept``, and the place of each row in its files, a key that survives recomputation.

    Rows that don't come straight from files are written to some first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select(F.struct(*columns_of(docs)).alias("kept"), place.alias(ROW_KEY))
    except AnalysisException:
        docs = stored(docs, "documents")
        return docs.select(F.struct(*columns_of(docs)).alias("kept"), place.alias(ROW_KEY))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and where each begins and the last ends."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    ends = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def by_size(batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text; a longer text is alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
