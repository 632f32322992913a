"""Stored summaries against the values they stand for."""

import math
import os

import numpy as np
import pytest

from kestrel.operators.sketches import sketch_quantiles, span_summaries, value_summaries
from kestrel.plans.prices import price_span_quartiles


def rank_error(values, q, p):
    """How far the ranks that ``q`` holds among ``values`` are from ``p``, as a share of all ranks."""
    first, last = np.searchsorted(values, q), np.searchsorted(values, q, "right")
    assert last > first
    return max(first + 1 - math.ceil(p * len(values)), math.floor(p * len(values)) - last, 0) / len(values)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_spans_within_stated_error(spark, tables, folder):
    root = os.path.join(tables, folder)
    quotes = spark.read.parquet(f"{root}/prices.parquet").where("price IS NOT NULL AND NOT isnan(price)").selectExpr("ticker", "price", "year(date) * 12 + month(date) AS m").toPandas()
    of_ticker = {t: q for t, q in quotes.groupby("ticker")}
    got = price_span_quartiles(spark, root).collect()
    assert len(got) == len(quotes[["ticker", "m"]].drop_duplicates()) == len({(r.ticker, r.month) for r in got})
    for r in got[:: max(1, len(got) // 300)]:
        last = r.month.year * 12 + r.month.month
        q = of_ticker[r.ticker]
        values = np.sort(q.price[(q.m > last - 12) & (q.m <= last)].to_numpy())
        assert r.n_prices == len(values) and r.q1 <= r.median <= r.q3
        assert max(rank_error(values, v, p) for v, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75))) <= 0.05


def test_large_groups_keep_the_rank_error(spark):
    df = spark.range(400_000).selectExpr("id % 4 AS period", "pow(hash(id) % 1000003, 3) AS v").repartition(16)
    spans = span_summaries(value_summaries(df, "v", ["period"]).selectExpr("*", "'k' AS k"), ["k"], df["period"], 3)
    rows = spans.select("period", "n", sketch_quantiles("sketch", (0.1, 0.5, 0.9)).alias("q")).collect()
    values = df.toPandas()
    for r in rows:
        held = np.sort(values.v[(values.period <= r.period) & (values.period > r.period - 3)].to_numpy())
        assert r.n == len(held)
        assert max(rank_error(held, q, p) for q, p in zip(r.q, (0.1, 0.5, 0.9))) < 0.02
