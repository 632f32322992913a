"""Ordered per-key operations that stay parallel when one key holds a large share of rows.

A window partitioned by key sorts each key's rows in a single task, so a key holding a
third of the table becomes a third of the work in one task. Here rows are instead
range-partitioned on ``(key, order...)``: a hot key spans many range slices, each slice
is processed locally, and what crosses a slice boundary (the last non-NULL value, the
row count, the last and first rows) comes from a summary with one row per slice and
key, joined back. The slice assignment is checkpointed once so that both branches see
the same slices. NULL keys form a group, as in a window.

``order`` is a list of ``(column, ascending)`` pairs; ascending keys sort NULLs first and
descending keys NULLs last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.runtime import pinned

Order = Sequence[tuple[str, bool]]


def sort_columns(order: Order, reverse: bool = False) -> list[Column]:
    out = []
    for c, asc in order:
        if reverse:
            asc = not asc
        out.append(F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last())
    return out


def _sliced(df: DataFrame, keys: Sequence[str], sort: Sequence[Column], buckets: int | None) -> DataFrame:
    n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *[F.col(k).asc() for k in keys], *sort)
    return pinned(ranged.withColumn("_slice", F.spark_partition_id()))


def _with_carry(local: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a summary with one row per slice and key to the slice's rows; NULL keys match."""
    on = ["_slice", *keys]
    renamed = carry.withColumnsRenamed({k: f"_of_{k}" for k in on})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in on]
    return local.join(renamed, same).drop(*[f"_of_{k}" for k in on])


def ordered_fill(
    df: DataFrame, cols: Mapping[str, str], keys: Sequence[str], order: Order, reverse: bool = False, buckets: int | None = None
) -> DataFrame:
    """Add, for each ``column: new name`` of ``cols``, the last non-NULL value at or before each
    row within its key (a forward fill), or with ``reverse`` the first non-NULL at or after it
    (a backward fill, computed as a forward fill over the exactly reversed order)."""
    keys = list(keys)
    sort = sort_columns(order, reverse)
    w = Window.partitionBy("_slice", *keys).orderBy(*sort)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    local = _sliced(df, keys, sort, buckets).withColumns(
        {"_rn": F.row_number().over(w)} | {f"_local_{c}": F.last(c, ignorenulls=True).over(so_far) for c in cols}
    )
    summary = local.groupBy("_slice", *keys).agg(*[F.max_by(f"_local_{c}", "_rn").alias(f"_last_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_slice", *keys, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    filled = _with_carry(local, carry, keys).withColumns({out: F.coalesce(f"_local_{c}", f"_carry_{c}") for c, out in cols.items()})
    return filled.drop("_slice", "_rn", *[f"_{kind}_{c}" for kind in ("local", "carry") for c in cols])


def ordered_sequence(
    df: DataFrame, keys: Sequence[str], order: Order, carry_cols: Sequence[str], seq: str = "seq",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``seq`` (1-based position within the key) and ``prev_<c>`` / ``next_<c>`` (the
    value of ``c`` on the previous and next row of the key, NULL at the ends)."""
    keys = list(keys)
    sort = sort_columns(order)
    w = Window.partitionBy("_slice", *keys).orderBy(*sort)
    local = _sliced(df, keys, sort, buckets).withColumn("_rn", F.row_number().over(w))
    for c in carry_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w)).withColumn(f"_lead_{c}", F.lead(c).over(w))
    summary = local.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.min_by(c, "_rn").alias(f"_first_{c}") for c in carry_cols],
        *[F.max_by(c, "_rn").alias(f"_last_{c}") for c in carry_cols],
    )
    w_s = Window.partitionBy(*keys).orderBy("_slice")
    carry = summary.select(
        "_slice",
        *keys,
        "_cnt",
        F.coalesce(F.sum("_cnt").over(w_s.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        *[F.lag(f"_last_{c}").over(w_s).alias(f"_prev_{c}") for c in carry_cols],
        *[F.lead(f"_first_{c}").over(w_s).alias(f"_next_{c}") for c in carry_cols],
    )
    j = _with_carry(local, carry, keys)
    first, last = F.col("_rn") == 1, F.col("_rn") == F.col("_cnt")
    out = j.withColumn(seq, (F.col("_off") + F.col("_rn")).cast("int"))
    for c in carry_cols:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}")))
        out = out.withColumn(f"next_{c}", F.when(last, F.col(f"_next_{c}")).otherwise(F.col(f"_lead_{c}")))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def in_blocks(df: DataFrame, seq: str, before: int, after: int, size: int = 10_000) -> DataFrame:
    """Spread rows numbered by ``seq`` (from 1 within their key) over blocks of ``size`` rows, for
    windows of a few neighbours that needn't hold a whole key in one task.

    Adds ``block`` and ``own``. A block also gets copies (``own`` false) of the ``before`` rows
    ahead of it and the ``after`` rows behind it: window by key and ``block``, then keep own rows.
    """
    if max(before, after) > size:
        raise ValueError("a block must be as long as the neighbourhood")
    at = F.col(seq) - 1
    home, place = F.floor(at / size), at % size
    blocks = F.array(home, F.when(place >= size - before, home + 1), F.when(place < after, home - 1))
    spread = df.withColumn("block", F.explode(F.array_compact(blocks)))
    return spread.withColumn("own", F.col("block") == home)
