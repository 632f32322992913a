"""Scalar Column expressions: branches, arithmetic, casts, concatenation and logs.

All are native Catalyst expressions, so they stay inside whole-stage code generation.
Divisions use ``try_divide``: under ANSI mode a plain ``/`` raises on a zero divisor.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First true condition wins; a NULL condition counts as not true and falls through."""
    if not branches:
        raise ValueError("no branches")
    cond, value = branches[0]
    expr = F.when(cond, value)
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default)


def pick_greater(a: ColumnLike, b: ColumnLike, if_a: ColumnLike, otherwise: ColumnLike) -> Column:
    """``if_a`` where ``a > b``; ties and NULL comparisons take ``otherwise``."""
    return F.when(_col(a) > _col(b), _col(if_a)).otherwise(_col(otherwise))


def share_of_total(df: DataFrame, col: str, out: str) -> DataFrame:
    """Each value divided by the column total, NULL when the total is 0.

    The total is an uncorrelated scalar subquery, so the plan stays lazy and distributed.
    """
    total = df.agg(F.sum(col)).scalar()
    return df.withColumn(out, F.try_divide(F.col(col), total))


def arithmetic(a: ColumnLike | Any, op: str, b: ColumnLike | Any) -> Column:
    """``+ - * / **``; division by zero gives NULL rather than an error."""
    left = _col(a) if isinstance(a, (str, Column)) else F.lit(a)
    right = _col(b) if isinstance(b, (str, Column)) else F.lit(b)
    if op == "+":
        return left + right
    if op == "-":
        return left - right
    if op == "*":
        return left * right
    if op == "/":
        return F.try_divide(left, right)
    if op == "**":
        return F.pow(left, right)
    raise ValueError(f"unknown operator {op!r}")


def natural_log(col: ColumnLike) -> Column:
    """Natural logarithm; NULL for values <= 0 and for NULL."""
    return F.log(_col(col))


def round_values(col: ColumnLike, scale: int = 0, half_even: bool = False) -> Column:
    return F.bround(_col(col), scale) if half_even else F.round(_col(col), scale)


def cast_values(col: ColumnLike, dtype: str, strict: bool = False) -> Column:
    """Cast; unless ``strict``, unparseable values become NULL instead of raising."""
    return _col(col).cast(dtype) if strict else _col(col).try_cast(dtype)


def coalesce_values(*cols: ColumnLike) -> Column:
    return F.coalesce(*[_col(c) for c in cols])


def concat_columns(*parts: ColumnLike | Any) -> Column:
    """Concatenate columns (names or Columns) and literals as text; NULL if any part is NULL.

    A ``str`` part is a column name; wrap literal text in ``text()``.
    """
    cols = [(_col(p) if isinstance(p, (str, Column)) else F.lit(str(p))).cast("string") for p in parts]
    return F.concat(*cols)


def text(value: str) -> Column:
    """A string literal, for use among ``concat_columns`` parts."""
    return F.lit(value)


def format_percent(col: ColumnLike, decimals: int = 2) -> Column:
    """printf-style percent label such as ``12.50%``."""
    return F.format_string(f"%.{decimals}f%%", _col(col).cast("double"))


def with_constant(df: DataFrame, name: str, value: Any) -> DataFrame:
    return df.withColumn(name, F.lit(value))
