"""Joins, unions and multiset comparisons.

Join strategy is left to the planner: it broadcasts a side whose estimated or (with
adaptive execution) measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise. Explicit broadcasts are reserved for sides with
a size bound known in advance (literal lookups, threshold grids).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str] | Column


def join_inner(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Matching rows only; NULL keys never match."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    return left.join(right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep both sides; join keys given by name are coalesced into one column."""
    return left.join(right, on, "full")


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product. Output grows as the product of the inputs: use it only when one
    side is small by construction."""
    return left.crossJoin(right)


def join_theta(left: DataFrame, right: DataFrame, condition: Column, small_right: bool = False) -> DataFrame:
    """Join on an arbitrary condition (a nested-loop join); ``small_right`` broadcasts the
    right side, which the caller guarantees is bounded."""
    return left.join(F.broadcast(right) if small_right else right, condition, "inner")


def join_lookup(
    df: DataFrame, dim: DataFrame, left_on: str, right_on: str, suffix: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Left lookup on differently named keys; looked-up columns get ``suffix``.

    Call once per side of a pair table (for ``item_i`` and ``item_j``).
    """
    cols = [c for c in (keep or dim.columns) if c != right_on]
    d = dim.select(F.col(right_on).alias("_lk"), *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return df.join(d, df[left_on] == d["_lk"], "left").drop("_lk")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column position, keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)


#: Buckets that rows are hashed to when two tables are compared by digest.
DIGEST_BUCKETS = 4096


def _bucket(cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(DIGEST_BUCKETS)).cast("int")


def bucket_digests(df: DataFrame) -> DataFrame:
    """One row per bucket of ``df``: its number of rows and a 128-bit digest that doesn't depend on their order.

    Two hashes of each row are added up in halves, so repeated rows count and no sum overflows.
    Hashes skip NULLs; which columns are NULL is therefore hashed as well.
    """
    cols = df.columns
    missing = [F.isnull(c) for c in cols]
    hashes = [F.xxhash64(F.lit(seed), *cols, *missing) for seed in (1, 2)]
    halves = [part for h in hashes for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    return df.groupBy(_bucket(cols).alias("_bucket")).agg(
        F.struct(F.count(F.lit(1)), *[F.sum(part) for part in halves]).alias("_digest")
    )


def differing_rows(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables that lie in buckets whose digests differ; all others match one to one.

    Equal tables shuffle one row per bucket and task, not their rows. Columns are matched by position.
    """
    if len(a.columns) != len(b.columns):
        raise ValueError("tables differ in width")
    b = b.toDF(*a.columns)
    ours, theirs = bucket_digests(a), bucket_digests(b).toDF("_bucket", "_other")
    # at most one row per bucket, so both sides can have a copy
    differing = F.broadcast(ours.join(theirs, "_bucket", "full").where(~F.col("_digest").eqNullSafe(F.col("_other"))).select("_bucket"))
    rows = (df.withColumn("_bucket", _bucket(a.columns)).join(differing, "_bucket", "left_semi").drop("_bucket") for df in (a, b))
    return tuple(rows)


def except_all(a: DataFrame, b: DataFrame, mostly_equal: bool = False) -> DataFrame:
    """Multiset difference: a row stored k times in ``a`` and m times in ``b`` appears
    max(k - m, 0) times. NULLs compare equal.

    With ``mostly_equal`` only rows in buckets with different digests are shuffled, for one more
    pass over both tables; their columns must have the same types."""
    if mostly_equal:
        a, b = differing_rows(a, b)
    return a.exceptAll(b)


def frames_compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``(only_left, only_right, equal)`` comparing two tables as multisets.

    Digests per bucket rule out the equal parts. Of the rest, each side is counted per distinct
    row, so repeated rows aren't shuffled one by one; NULLs compare equal.
    """
    cols = a.columns
    a, b = differing_rows(a, b)
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = None
    for c in cols:
        e = ca[c].eqNullSafe(cb[c])
        cond = e if cond is None else cond & e
    j = ca.join(cb, cond, "full")
    na, nb = F.coalesce(F.col("_na"), F.lit(0)), F.coalesce(F.col("_nb"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum(F.greatest(na - nb, F.lit(0))), F.lit(0)).cast("bigint").alias("only_left"),
        F.coalesce(F.sum(F.greatest(nb - na, F.lit(0))), F.lit(0)).cast("bigint").alias("only_right"),
    ).withColumn("equal", (F.col("only_left") == 0) & (F.col("only_right") == 0))


def frames_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same rows with the same multiplicities (runs a job)."""
    return bool(frames_compare(a, b).first()["equal"])
