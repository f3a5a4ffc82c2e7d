"""Device identity: which id column names an event's user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import is_present, not_blank
from adlens.schema import ID_COLUMNS


def user_key() -> Column:
    """First non-blank device id in priority order, unchanged; null when none."""
    return F.coalesce(*[F.when(not_blank(c), F.col(c)) for c in ID_COLUMNS])


def id_column() -> Column:
    """Name of the column that supplies ``user_key``; null when none does."""
    return F.coalesce(*[F.when(not_blank(c), F.lit(c)) for c in ID_COLUMNS])


def has_device_id() -> Column:
    """True when any id column is non-null and not ''; white space counts.

    Written as a plain OR of ``c != ''`` so that the Parquet reader can use it
    as a pushed filter; it is null rather than false when every id is null,
    which a filter treats the same way.
    """
    return reduce(lambda a, b: a | b, [F.col(c) != F.lit("") for c in ID_COLUMNS])


def present_id_count() -> Column:
    """Number of id columns that are non-null and not ''."""
    return reduce(lambda a, b: a + b, [is_present(c).cast("int") for c in ID_COLUMNS])
