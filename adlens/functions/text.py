"""String predicates and splitting rules used across the log and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Unicode white space (tab, space, U+3000 and the rest).
_NON_SPACE = r"\P{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the value holds a character other than Unicode white space.

    Null counts as blank, so the result is never null.
    """
    return F.coalesce(_col(c).rlike(_NON_SPACE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for null, '' and values made only of Unicode white space."""
    return ~not_blank(c)


def is_present(c: Column | str) -> Column:
    """True when the value is non-null and not ''; white space counts as present."""
    c = _col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def control_trim(c: Column | str) -> Column:
    """Removes characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_all(c: Column | str, sep: str) -> Column:
    """Splits at every occurrence of a literal separator, keeping empty pieces."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Splits at a literal separator after removing trailing separators.

    Leading and inner empty pieces stay; a value made only of separators, or
    empty, gives an empty array.
    """
    import re

    stripped = F.regexp_replace(_col(c), re.escape(sep) + r"+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )
