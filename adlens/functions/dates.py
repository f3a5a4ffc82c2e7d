"""Request-time parsing.

Request times are wall-clock text without a zone, written either
``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``. They are read into
``timestamp_ntz`` so that no session time zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both layouts put every part at a fixed position; the separator must repeat.
_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EITHER = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# (start, length) of year, month, day, hour, minute and second in the text.
_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def _from_parts(c: Column, pattern: str, whole_hour: bool = False) -> Column:
    """One regex test of the layout, then each part cut out by position.

    Cutting by position costs far less than a regex capture per part, and
    impossible dates such as Feb 30 still give null.
    """
    y, mo, d, h, mi, s = [F.substring(c, pos, n).try_cast("int") for pos, n in _PARTS]
    # make_timestamp would roll second 60 into the next minute; as text it is invalid.
    valid = c.rlike(pattern) & (s < 60)
    if whole_hour:
        mi, s = F.lit(0), F.lit(0)
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)"))
    return F.when(valid, ts)


def request_time(c: Column | str = "requestdate") -> Column:
    """Timestamp of text in either accepted layout, or null (invalid dates too)."""
    c = F.col(c) if isinstance(c, str) else c
    return _from_parts(c, _EITHER)


def request_time_dashed(c: Column | str = "requestdate") -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text only, or null."""
    c = F.col(c) if isinstance(c, str) else c
    return _from_parts(c, _DASH)


def request_hour(c: Column | str = "requestdate") -> Column:
    """The ``timestamp_ntz`` hour of a request time in either layout, or null.

    Null whenever ``request_time`` is null, so an invalid minute or second
    still discards the row.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(request_time(c).isNotNull(), _from_parts(c, _EITHER, whole_hour=True))


def hour_start(ts: Column) -> Column:
    """The ``timestamp_ntz`` hour that holds ``ts`` (no time zone involved)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


_EPOCH = "1970-01-01 00:00:00"


def ntz_to_utc_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals ``ts`` (for event-time windows, which
    need a zoned timestamp); no session time zone is involved."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return F.timestamp_micros(micros)


def utc_instant_to_ntz(instant: Column) -> Column:
    """Inverse of ``ntz_to_utc_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))
