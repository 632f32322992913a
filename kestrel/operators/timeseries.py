"""Time-series operators: padding daily series and time since the last event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pad_dates(
    df: DataFrame,
    keys: Sequence[str] | str,
    date: str,
    start: str,
    fill_cols: Sequence[str],
    fill: object = 0,
) -> DataFrame:
    """One row per entity per day, from the entity's start to the table's last date.

    ``start`` per entity is the least non-NULL value of column ``start`` over its rows;
    entities whose start is NULL or after the last date are left out. Days run from the
    later of start and the table's first date to its last date, inclusive. Stored values of
    ``fill_cols`` are kept and missing days (and NULL values) get ``fill``; stored rows
    dated before the start are dropped. The output carries ``start`` on every row.

    Days are generated per entity (``explode(sequence(...))``), so no calendar is crossed
    with all entities; the table bounds are scalar subqueries.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    bounds = df.agg(F.min(date).alias("b"), F.max(date).alias("e"))
    bnd = bounds.select(F.struct("b", "e")).scalar()
    starts = df.groupBy(*keys).agg(F.min(start).alias("_start"))
    starts = starts.where(F.col("_start").isNotNull() & (F.col("_start") <= bnd["e"]))
    grid = starts.select(
        *keys,
        F.col("_start"),
        F.explode(F.sequence(F.greatest(F.col("_start"), bnd["b"]), bnd["e"], F.expr("INTERVAL 1 DAY"))).alias(date),
    )
    stored = df.select(*keys, date, *fill_cols)
    joined = grid.join(stored, [*keys, date], "left")
    return joined.select(
        *keys,
        date,
        F.col("_start").alias(start),
        *[F.coalesce(F.col(c), F.lit(fill).cast(df.schema[c].dataType)).alias(c) for c in fill_cols],
    )


def time_since_event(
    df: DataFrame,
    date: str,
    is_event: Column,
    keys: Sequence[str] | str,
    order_by: Sequence[Column | str] | None = None,
    out: str = "days_since",
    label: str = "label",
) -> DataFrame:
    """Days from the latest strictly earlier event row of the same entity to this row's
    date (NULL if none), and a text label such as ``'50 days'`` or ``'NA days'``.

    An event row measures to the previous event, not to itself: the frame ends one row
    before the current row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = (
        Window.partitionBy(*keys)
        .orderBy(*(order_by or [F.col(date)]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.last(F.when(is_event, F.col(date)), ignorenulls=True).over(w)
    with_days = df.withColumn(out, F.datediff(F.col(date), prev))
    return with_days.withColumn(
        label, F.concat(F.coalesce(F.col(out).cast("string"), F.lit("NA")), F.lit(" days"))
    )
