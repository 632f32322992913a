"""Array and map helpers, as native higher-order functions (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_mean(col: str | Column) -> Column:
    """Mean of a numeric array as double; NULL for an empty array or a NULL element."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(c).cast("double"))


def columns_to_map(cols: Sequence[str], value_type: str = "double") -> Column:
    """One ``name -> value`` map per row, with all values cast to ``value_type``."""
    parts = [F.create_map(F.lit(c), F.col(c).cast(value_type)) for c in cols]
    return parts[0] if len(parts) == 1 else F.map_concat(*parts)


def explode_map(df: DataFrame, col: str, names: tuple[str, str] = ("key", "value")) -> DataFrame:
    """One row per map entry; the map column is replaced by ``names``."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(F.col(col)).alias(*names))


def explode_array(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row per array element; rows with empty or NULL arrays disappear."""
    return df.withColumn(out, F.explode(F.col(col)))
