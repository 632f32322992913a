"""Projections, renames, sorting and row limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep and reorder columns (the scan then reads only these)."""
    return df.select(*cols)


def select_expr(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Project SQL expressions with aliases, e.g. ``'price * 2 AS double_price'``."""
    return df.selectExpr(*exprs)


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns at once (a simultaneous mapping, so swaps work); names not in
    the table are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def sort_rows(df: DataFrame, by: Sequence[str | Column], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Sort on one or more keys, each ascending or descending. NULLs come first when
    ascending and last when descending."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    keys = [
        (F.col(c) if isinstance(c, str) else c).asc_nulls_first() if asc else (F.col(c) if isinstance(c, str) else c).desc_nulls_last()
        for c, asc in zip(by, ascending)
    ]
    return df.orderBy(*keys)


def head(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None, ascending: bool | Sequence[bool] = True) -> DataFrame:
    """First ``n`` rows; with ``order_by`` a top-k (planned as a per-task top-k and a
    final merge, never a full sort). Without an order the rows are arbitrary."""
    if order_by is None:
        return df.limit(n)
    return sort_rows(df, order_by, ascending).limit(n)
