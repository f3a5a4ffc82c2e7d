"""Lenient number parsing: unparseable text becomes null, callers choose a default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits: the only int text that ingest accepts.
INT_TEXT = r"^[+-]?[0-9]+\z"
# A decimal or exponent number without suffixes, NaN or infinities.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(c: Column) -> Column:
    """Int value of the text, or null when it is not a sign and digits fitting 32 bits."""
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Finite double value of the text after trimming spaces, or null."""
    t = F.trim(c)
    v = F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)  # '1e999' is read as infinity


def is_int_text(c: Column) -> Column:
    return F.coalesce(parse_int(c).isNotNull(), F.lit(False))


def is_double_text(c: Column) -> Column:
    return F.coalesce(parse_double(c).isNotNull(), F.lit(False))


def positive_coordinate(c: Column) -> Column:
    """The coordinate as a finite double above 0, else null.

    The text is trimmed of spaces first; '', '-', 'NaN', 0 and negatives give null.
    """
    v = parse_double(c)
    return F.when(v > 0, v)
