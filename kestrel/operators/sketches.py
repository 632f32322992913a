"""Quantile summaries that can be stored and merged.

A KLL sketch holds a small sample of the values it has seen, whatever their number, and two
sketches merge into one with the same accuracy. With summaries stored per period, quantiles of any
span of periods come from the summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch; ranks are then off by less than 1% of the number of values, in 99 of 100 cases.
SKETCH_SIZE = 400


def value_summaries(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Per group, the number ``n`` of its values and their ``sketch``. NULL and NaN are left out."""
    v = F.col(value).cast("double")
    return df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"))


def span_summaries(summaries: DataFrame, keys: Sequence[str], period: Column, length: int) -> DataFrame:
    """Replace ``n`` and ``sketch`` of each row by those of the span of ``length`` periods that ends with it.

    ``period`` numbers the periods; those without a row count as part of a span.
    """
    span = Window.partitionBy(*keys).orderBy(period).rangeBetween(1 - length, 0)
    return summaries.withColumns({"n": F.sum("n").over(span), "sketch": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(span)})


def sketch_quantiles(sketch: str, probs: Sequence[float]) -> Column:
    """Approximate quantiles as an array; each is one of the values."""
    return F.kll_sketch_get_quantile_double(F.col(sketch), F.array(*map(F.lit, probs)))
