"""Keyed window functions.

Every window here is partitioned by caller keys, so each key's rows are sorted within one
task and different keys run in parallel. Frames are always stated as ROWS: the default
RANGE frame would merge rows with equal order values. For orders over a whole table use
``kestrel.operators.ordering.global_ranks``, which avoids a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str] | str | None
Order = Sequence[Column | str] | Column | str


def _keys(keys: Keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _order(order_by: Order) -> list[Column | str]:
    return [order_by] if isinstance(order_by, (str, Column)) else list(order_by)


def _window(keys: Keys, order_by: Order | None = None):
    ks = _keys(keys)
    if not ks:
        raise ValueError("keyed windows need keys; use ordering.global_ranks for a whole-table order")
    w = Window.partitionBy(*ks)
    return w.orderBy(*_order(order_by)) if order_by is not None else w


def rank(df: DataFrame, order_by: Order, keys: Keys, out: str = "rank") -> DataFrame:
    """Ties share the lowest rank and leave gaps."""
    return df.withColumn(out, F.rank().over(_window(keys, order_by)))


def dense_rank(df: DataFrame, order_by: Order, keys: Keys, out: str = "dense_rank") -> DataFrame:
    """Ties share a rank, no gaps."""
    return df.withColumn(out, F.dense_rank().over(_window(keys, order_by)))


def row_number(df: DataFrame, keys: Keys, order_by: Order, out: str = "row_number") -> DataFrame:
    """1-based position within the group; order by a unique key for a deterministic result."""
    return df.withColumn(out, F.row_number().over(_window(keys, order_by)))


def lag(df: DataFrame, col: str, keys: Keys, order_by: Order, n: int = 1, out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"{col}_lag{n}", F.lag(col, n).over(_window(keys, order_by)))


def lead(df: DataFrame, col: str, keys: Keys, order_by: Order, n: int = 1, out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"{col}_lead{n}", F.lead(col, n).over(_window(keys, order_by)))


def percent_rank(df: DataFrame, col: str, keys: Keys, out: str = "percent_rank") -> DataFrame:
    """``(rank - 1) / (n - 1)`` over non-NULL values of ``col``; 0 for a one-value group,
    NULL for a NULL value."""
    w = _window(keys)
    n = F.count(col).over(w)
    r = F.rank().over(_window(keys, F.col(col).asc_nulls_last()))
    return df.withColumn(
        out, F.when(F.col(col).isNotNull(), F.when(n > 1, (r - 1) / (n - 1)).otherwise(F.lit(0.0)))
    )


def average_rank_pct(df: DataFrame, col: str, keys: Keys, out: str = "pct") -> DataFrame:
    """Average rank of ties divided by the number of non-NULL values (pandas
    ``rank(pct=True)``); NULL for a NULL value. 10, 20, 20, 40 give 0.25, 0.625, 0.625, 1."""
    ks = _keys(keys)
    if not ks:
        raise ValueError("keyed windows need keys; use ordering.global_ranks (average_rank / n) for a whole table")
    n = F.count(col).over(Window.partitionBy(*ks))
    r = F.rank().over(Window.partitionBy(*ks).orderBy(F.col(col).asc_nulls_last()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*ks, col))
    avg_rank = r + (ties - 1) / 2.0
    return df.withColumn(out, F.when(F.col(col).isNotNull(), avg_rank / n))


def rolling_sum(df: DataFrame, col: str, keys: Keys, order_by: Order, size: int, out: str | None = None) -> DataFrame:
    """Sum of this row and the ``size - 1`` preceding rows; short leading frames allowed;
    NULLs skipped (NULL when every value in the frame is NULL)."""
    w = _window(keys, order_by).rowsBetween(1 - size, 0)
    return df.withColumn(out or f"{col}_sum{size}", F.sum(col).over(w))


def cumulative_sum(df: DataFrame, col: str, keys: Keys, order_by: Order, out: str | None = None) -> DataFrame:
    w = _window(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or f"cum_{col}", F.sum(col).over(w))


def group_total(df: DataFrame, col: str, keys: Keys, out: str | None = None) -> DataFrame:
    """Group sum on every row. Without keys the total is a scalar subquery, not a
    single-partition window."""
    name = out or f"total_{col}"
    if not _keys(keys):
        return df.withColumn(name, df.agg(F.sum(col)).scalar())
    return df.withColumn(name, F.sum(col).over(_window(keys)))


def group_mean(df: DataFrame, col: str, keys: Keys, out: str | None = None) -> DataFrame:
    name = out or f"mean_{col}"
    if not _keys(keys):
        return df.withColumn(name, df.agg(F.avg(col)).scalar())
    return df.withColumn(name, F.avg(col).over(_window(keys)))


def moving_average(df: DataFrame, col: str, keys: Keys, order_by: Order, size: int = 20, out: str | None = None) -> DataFrame:
    """Mean of non-NULL values over this row and the ``size - 1`` preceding rows."""
    w = _window(keys, order_by).rowsBetween(1 - size, 0)
    return df.withColumn(out or f"ma{size}_{col}", F.avg(col).over(w))


def forward_fill(df: DataFrame, col: str, keys: Keys, order_by: Order, out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward; leading NULLs stay NULL."""
    w = _window(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or f"{col}_ffill", F.last(col, ignorenulls=True).over(w))


def backward_fill(
    df: DataFrame, col: str, keys: Keys, order_by: Sequence[tuple[str, bool]], out: str | None = None
) -> DataFrame:
    """Carry the next non-NULL value backward; trailing NULLs stay NULL.

    ``order_by`` is a list of ``(column, ascending)`` pairs with NULLs first for ascending
    keys. The fill is a forward fill over the exactly reversed order, which keeps the frame
    growing (a frame from the current row to the end is quadratic in group size).
    """
    reversed_order = [
        (F.col(c).desc_nulls_last() if asc else F.col(c).asc_nulls_first()) for c, asc in order_by
    ]
    w = _window(keys, reversed_order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or f"{col}_bfill", F.last(col, ignorenulls=True).over(w))
