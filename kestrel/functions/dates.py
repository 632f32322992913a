"""Date and time helpers that behave the same for TIMESTAMP and TIMESTAMP_NTZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_diff(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Microseconds from ``start`` to ``end`` (no time-zone arithmetic for NTZ values)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Seconds with fractions from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def date_sequence(start: ColumnLike, end: ColumnLike) -> Column:
    """Inclusive array of days; NULL when either bound is NULL."""
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))


def epoch_micros(col: str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, whatever the session's zone."""
    c = F.col(col)
    seconds = F.unix_date(F.to_date(c)).cast("bigint") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
