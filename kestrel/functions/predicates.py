"""Predicates that return a boolean Column for ``df.filter`` or a flag column.

SQL three-valued logic applies: a comparison with NULL is NULL, and ``filter`` drops it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


_OPS = {
    "<": Column.__lt__,
    "<=": Column.__le__,
    ">": Column.__gt__,
    ">=": Column.__ge__,
    "==": Column.__eq__,
    "!=": Column.__ne__,
}


def filter_compare(col: ColumnLike, op: str, other: Any) -> Column:
    """Compare a column with a literal or another Column."""
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}")
    return _OPS[op](_col(col), other)


def filter_boolean(preds: Sequence[Column], how: str = "and") -> Column:
    """AND or OR of several predicates."""
    if not preds:
        raise ValueError("no predicates")
    if how not in ("and", "or"):
        raise ValueError("how must be 'and' or 'or'")
    return reduce(Column.__and__ if how == "and" else Column.__or__, preds)


def filter_like(col: ColumnLike, pattern: str) -> Column:
    """SQL LIKE (``%`` and ``_`` wildcards), case-sensitive."""
    return _col(col).like(pattern)


def filter_isin(col: ColumnLike, values: Iterable[Any]) -> Column:
    return _col(col).isin(list(values))


def filter_contains(col: ColumnLike, text: str) -> Column:
    return _col(col).contains(text)


def filter_startswith(col: ColumnLike, text: str) -> Column:
    return _col(col).startswith(text)


def filter_endswith(col: ColumnLike, text: str) -> Column:
    return _col(col).endswith(text)


def filter_null(col: ColumnLike) -> Column:
    return _col(col).isNull()


def filter_not_null(col: ColumnLike) -> Column:
    return _col(col).isNotNull()


def filter_regex(col: ColumnLike, pattern: str) -> Column:
    """Unanchored Java regular-expression search."""
    return _col(col).rlike(pattern)


def filter_between(col: ColumnLike, low: Any, high: Any) -> Column:
    """Both ends included."""
    return _col(col).between(low, high)
