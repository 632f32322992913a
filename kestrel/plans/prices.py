"""Jobs over daily quotes (``prices``): cleaning, yearly summaries, window metrics, ranks
and approximate quantiles.

Rows arrive in no order, with exact repeats (collapsed first) and late corrections that
repeat a quote key with a different price (kept as separate rows unless the job
quarantines them). One ticker may hold most quotes, so no window sees all quotes of a
ticker: positions and running totals come from sums per day, ranks from counts per price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.arrays import columns_to_map, explode_map
from kestrel.operators.ordering import value_positions
from kestrel.operators.profiling import approx_quantiles
from kestrel.operators.relational import join_right
from kestrel.operators.sequences import in_blocks
from kestrel.operators.sketches import sketch_quantiles, span_summaries, value_summaries
from kestrel.runtime import fresh_dir, pinned
from kestrel.sources.tables import SCHEMAS, read_table

KEY = ["ticker", "exchange", "date", "period"]
COLUMNS = ["ticker", "exchange", "date", "period", "year", "price", "trade_vol"]


def _distinct_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prices").distinct()


def price_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, exchange and year: rows, first and last price, range, volume, return.

    First and last price are taken by ``min_by``/``max_by`` over a struct of the order
    columns, so the job is one partial-then-final aggregate instead of a sorted window.
    """
    df = _distinct_prices(spark, root)
    order = F.struct("date", "period", "price", "trade_vol")
    priced_order = F.when(F.col("price").isNotNull(), order)
    agg = df.groupBy("ticker", "exchange", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min_by("price", priced_order).alias("first_price"),
        F.max_by("price", priced_order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("trade_vol").cast("bigint").alias("total_vol"),
    )
    return agg.withColumn("yearly_return", F.try_divide(F.col("last_price"), F.col("first_price")) - 1)


PRICE_YEARLY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices)
SELECT ticker, exchange, year, CAST(count(*) AS BIGINT) AS n_rows,
       arg_min(price, (date, period, price, trade_vol)) FILTER (WHERE price IS NOT NULL) AS first_price,
       arg_max(price, (date, period, price, trade_vol)) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS min_price, max(price) AS max_price, CAST(sum(trade_vol) AS BIGINT) AS total_vol,
       arg_max(price, (date, period, price, trade_vol)) FILTER (WHERE price IS NOT NULL)
         / arg_min(price, (date, period, price, trade_vol)) FILTER (WHERE price IS NOT NULL) - 1 AS yearly_return
FROM d GROUP BY ticker, exchange, year
"""


def price_rank_pct(spark: SparkSession, root: str) -> DataFrame:
    """Average-rank percentile of each price within its ticker and year."""
    df = _distinct_prices(spark, root)
    ranks = value_positions(df, "price", ["ticker", "year"])
    ranks = ranks.select("ticker", "year", "price", ((F.col("before") + (F.col("cnt") + 1) / 2) / F.col("n")).alias("pct"))
    return df.join(ranks, ["ticker", "year", "price"], "left").select("ticker", "exchange", "date", "period", "year", "price", "pct")


PRICE_RANK_PCT_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices)
SELECT ticker, exchange, date, period, year, price,
       CASE WHEN price IS NOT NULL THEN
         (rank() OVER (PARTITION BY ticker, year ORDER BY price ASC NULLS LAST)
          + (count(*) OVER (PARTITION BY ticker, year, price) - 1) / 2.0)
         / count(price) OVER (PARTITION BY ticker, year) END AS pct
FROM d
"""


def _places(quotes: DataFrame) -> DataFrame:
    """Quotes with ``seq`` (position within the ticker), ``pair_seq`` (position within ticker and
    exchange, latest day first), ``volume_so_far`` and the ticker's totals."""
    within = [F.col(c).asc_nulls_first() for c in ("period", "price", "trade_vol")]
    day = Window.partitionBy("ticker", "date").orderBy(F.col("exchange").asc_nulls_first(), *within)
    placed = quotes.select(
        "*", F.row_number().over(day).alias("in_day"),
        F.sum("trade_vol").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("day_volume"),
        F.row_number().over(Window.partitionBy("ticker", "date", "exchange").orderBy(*within)).alias("in_pair_day"),
    )
    ticker = Window.partitionBy("ticker")
    earlier = ticker.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = quotes.groupBy("ticker", "date").agg(F.count("*").alias("n"), F.sum("trade_vol").alias("volume"), F.count("trade_vol").alias("n_volumes"))
    days = sums.select(
        "ticker", "date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.sum("volume").over(earlier).alias("volume_before"),
        F.sum("n").over(ticker).alias("n_quotes"), F.sum("volume").over(ticker).alias("total_vol"), F.sum("n_volumes").over(ticker).alias("n_volumes"),
    )
    later = Window.partitionBy("ticker", "exchange").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    pair_days = quotes.groupBy("ticker", "exchange", "date").agg(F.count("*").alias("n"))
    pair_days = pair_days.select("ticker", "exchange", "date", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_later"))
    return placed.join(days, ["ticker", "date"]).join(pair_days, ["ticker", "exchange", "date"]).withColumns({
        "seq": F.col("n_before") + F.col("in_day"),
        "pair_seq": F.col("n_later") + F.col("in_pair_day"),
        "volume_so_far": F.coalesce(F.col("volume_before") + F.col("day_volume"), "volume_before", "day_volume"),
    })


def price_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers, neighbouring prices, percentile rank, rolling and cumulative volume,
    per-ticker totals and a 20-row moving average."""
    df = _distinct_prices(spark, root)
    ranks = value_positions(df, "price", ["ticker", "year"])
    rank = F.when(F.col("n") > 1, F.col("before") / (F.col("n") - 1)).otherwise(0.0)
    placed = _places(df).join(ranks.select("ticker", "year", "price", rank.alias("perc_price")), ["ticker", "year", "price"], "left")
    w = Window.partitionBy("ticker", "block").orderBy("seq")
    near = in_blocks(placed, "seq", before=19, after=1).select(
        "*",
        F.lag("price").over(w).alias("last_day_px"),
        F.lead("price").over(w).alias("next_day_px"),
        F.sum("trade_vol").over(w.rowsBetween(-3, 0)).alias("volume_3day"),
        F.avg("price").over(w.rowsBetween(-19, 0)).alias("ma20"),
    )
    return near.where("own").select(
        "ticker",
        "exchange",
        "date",
        "period",
        "price",
        "trade_vol",
        (F.col("n_quotes") - F.col("seq") + 1).cast("int").alias("days_lookback"),
        F.col("pair_seq").cast("int").alias("example_2"),
        "last_day_px",
        "next_day_px",
        "perc_price",
        "volume_3day",
        F.col("volume_so_far").alias("cum_total_vol"),
        "ma20",
        "total_vol",
        F.try_divide("total_vol", "n_volumes").alias("avg_trade_vol"),
    )


PRICE_WINDOW_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices)
SELECT ticker, exchange, date, period, price, trade_vol,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST, exchange DESC NULLS LAST, period DESC NULLS LAST, price DESC NULLS LAST, trade_vol DESC NULLS LAST) AS INTEGER) AS days_lookback,
       CAST(row_number() OVER (PARTITION BY ticker, exchange ORDER BY date DESC NULLS LAST, period ASC NULLS FIRST, price ASC NULLS FIRST, trade_vol ASC NULLS FIRST) AS INTEGER) AS example_2,
       lag(price) OVER o AS last_day_px,
       lead(price) OVER o AS next_day_px,
       CASE WHEN price IS NOT NULL THEN
         CASE WHEN count(price) OVER (PARTITION BY ticker, year) > 1
              THEN (rank() OVER (PARTITION BY ticker, year ORDER BY price ASC NULLS LAST) - 1) / (count(price) OVER (PARTITION BY ticker, year) - 1)
              ELSE 0.0 END END AS perc_price,
       CAST(sum(trade_vol) OVER (o ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS volume_3day,
       CAST(sum(trade_vol) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_total_vol,
       avg(price) OVER (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
       CAST(sum(trade_vol) OVER (PARTITION BY ticker) AS BIGINT) AS total_vol,
       avg(trade_vol) OVER (PARTITION BY ticker) AS avg_trade_vol
FROM d
WINDOW o AS (PARTITION BY ticker ORDER BY date ASC NULLS FIRST, exchange ASC NULLS FIRST, period ASC NULLS FIRST, price ASC NULLS FIRST, trade_vol ASC NULLS FIRST)
"""


def price_approx_quantiles(spark: SparkSession, root: str, relative_error: float = 0.05) -> DataFrame:
    """Approximate quartiles of price per ticker, within ``relative_error * n`` ranks,
    from a mergeable quantile sketch per ticker (bounded memory however long the history)."""
    df = read_table(spark, root, "prices").where(F.col("price").isNotNull())
    q = approx_quantiles(df, ["price"], [0.25, 0.5, 0.75], relative_error, groups=["ticker"])
    return q.select("ticker", "p", "value")


def clean_quotes(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quotes into (clean, conflicts): exact repeats collapse; a key whose distinct
    rows disagree (a correction) goes entirely to conflicts."""
    distinct = prices.distinct()
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    clean = counted.where(F.col("_rows") == 1).drop("_rows")
    conflicts = counted.where(F.col("_rows") > 1).drop("_rows")
    return clean, conflicts


def load_prices_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean quote table (one row per ticker, exchange, date, period) and a
    quarantine of conflicting corrections; return the clean table as written."""
    target = out_dir or fresh_dir(spark, "prices_clean")
    prices = spark.read.schema(SCHEMAS["prices"]).parquet(f"{root.rstrip('/')}/prices.parquet")
    clean, conflicts = clean_quotes(prices)
    clean.select(*COLUMNS).write.mode("errorifexists").parquet(f"{target}/quotes")
    conflicts.select(*COLUMNS).write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.schema(SCHEMAS["prices"]).parquet(f"{target}/quotes")


LOAD_PRICES_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices),
k AS (SELECT ticker, exchange, date, period FROM d GROUP BY ALL HAVING count(*) = 1)
SELECT d.ticker, d.exchange, d.date, d.period, d.year, d.price, d.trade_vol
FROM d JOIN k USING (ticker, exchange, date, period)
"""


def price_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close of every trading day per ticker and exchange, and its return on the previous
    trading day's. The window sees one row per day, not per quote."""
    quotes = read_table(spark, root, "prices").where("price IS NOT NULL")
    closes = quotes.groupBy("ticker", "exchange", "date").agg(F.max(F.struct("period", "price"))["price"].alias("close"))
    days = Window.partitionBy("ticker", "exchange").orderBy("date")
    dated = closes.select("*", F.lag("date").over(days).alias("prev_date"), F.lag("close").over(days).alias("prev_close"))
    return dated.withColumn("daily_return", F.try_divide("close", "prev_close") - 1)


PRICE_DAILY_RETURNS_SQL = """
WITH c AS (SELECT ticker, exchange, date, max_by(price, (period, price)) AS close FROM prices WHERE price IS NOT NULL GROUP BY ALL)
SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close, close / nullif(lag(close) OVER w, 0) - 1 AS daily_return
FROM c WINDOW w AS (PARTITION BY ticker, exchange ORDER BY date)
"""


def unusual_volume_quotes(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Quotes whose volume lies outside the interquartile fences of their ticker and exchange.
    Quartiles are volumes of the pair within ``n / accuracy`` ranks of the exact ones."""
    quotes = _distinct_prices(spark, root)
    quartiles = quotes.groupBy("ticker", "exchange").agg(F.percentile_approx("trade_vol", [0.25, 0.75], accuracy).alias("q"))
    quartiles = quartiles.select("ticker", "exchange", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    outside = (F.col("trade_vol") < F.col("q1") - reach) | (F.col("trade_vol") > F.col("q3") + reach)
    return quotes.join(quartiles, ["ticker", "exchange"]).where(outside).select(
        "ticker", "exchange", "date", "period", "price", "trade_vol", "q1", "q3"
    )


def price_month_summaries(quotes: DataFrame) -> DataFrame:
    """One price summary per ticker and month, to be stored; quotes of later months add rows."""
    return value_summaries(quotes.withColumn("month", F.trunc("date", "month")), "price", ["ticker", "month"])


def price_span_quartiles(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Price quartiles per ticker over the ``months`` that end with each month that has a price.

    Quotes are read once, for the stored monthly summaries; every span is answered from these."""
    stored = pinned(price_month_summaries(read_table(spark, root, "prices")), "price-months")
    number = F.year("month") * 12 + F.month("month")
    spans = span_summaries(stored, ["ticker"], number, months)
    q = spans.withColumn("q", sketch_quantiles("sketch", (0.25, 0.5, 0.75)))
    return q.select("ticker", "month", F.col("n").alias("n_prices"), *[F.col("q")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])


def quote_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every corrected quote, the columns in which its versions differ and between which values.

    Only quotes with several distinct rows are taken apart into column names and values."""
    columns = ["year", "price", "trade_vol"]
    # adding 0.0 makes -0.0 and 0.0 the same text
    versions = _distinct_prices(spark, root).withColumn("price", F.col("price") + F.lit(0.0))
    corrected = versions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_versions")).where("n_versions > 1")
    entries = explode_map(versions.join(corrected, KEY).select(*KEY, "n_versions", columns_to_map(columns, "string").alias("entries")), "entries", ("column_name", "value"))
    values = entries.groupBy(*KEY, "n_versions", "column_name", "value").agg(F.lit(1).alias("one"))
    number = F.col("value").cast("double")
    audit = values.groupBy(*KEY, "column_name", "n_versions").agg(
        F.count("value").alias("n_values"), F.bool_or(F.isnull("value")).alias("has_null"), F.min(number).alias("lowest"), F.max(number).alias("highest")
    )
    return audit.where(F.col("n_values") + F.col("has_null").cast("int") > 1)


QUOTE_CORRECTION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices),
v AS (SELECT *, count(*) OVER (PARTITION BY ticker, exchange, date, period) AS n_versions FROM d),
u AS (SELECT ticker, exchange, date, period, n_versions, unnest(['year', 'price', 'trade_vol']) AS column_name,
             unnest([year::DOUBLE, price, trade_vol::DOUBLE]) AS value FROM v WHERE n_versions > 1)
SELECT ticker, exchange, date, period, column_name, n_versions, count(DISTINCT value) AS n_values, bool_or(value IS NULL) AS has_null,
       min(value) AS lowest, max(value) AS highest
FROM u GROUP BY ALL HAVING count(DISTINCT value) + bool_or(value IS NULL)::INT > 1
"""


def quote_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """For every ticker on every exchange, the trading days without a quote since its first date.

    An exchange trades on the days on which any ticker has a price there. Days are numbered per exchange,
    so what a ticker has is a list of numbers, no longer than the calendar."""
    prices = read_table(spark, root, "prices")
    quoted = prices.where("price IS NOT NULL").select("ticker", "exchange", "date").distinct()
    calendar = quoted.groupBy("exchange").agg(F.sort_array(F.collect_set("date")).alias("days"))
    numbers = calendar.select("exchange", F.posexplode("days").alias("day", "date"))
    present = quoted.join(numbers, ["exchange", "date"]).groupBy("ticker", "exchange").agg(F.sort_array(F.collect_list("day")).alias("present"))
    pairs = prices.groupBy("ticker", "exchange").agg(F.min("date").alias("first_date")).join(present, ["ticker", "exchange"], "left")

    # pairs on an exchange without a trading day stay, with an empty calendar
    known = join_right(calendar, pairs, "exchange").withColumns({c: F.coalesce(c, F.array().cast(t)) for c, t in (("days", "array<date>"), ("present", "array<int>"))})
    first, end = F.size(F.filter("days", lambda d: d < F.col("first_date"))), F.size("days")
    expected = F.when(end > first, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))
    missing = known.withColumn("missing", F.array_except(expected, "present"))
    edges = F.concat(F.array(first - 1), "present", F.array(end))
    gaps = F.zip_with(F.slice(edges, 2, F.size(edges) - 1), F.slice(edges, 1, F.size(edges) - 1), lambda later, earlier: later - earlier - 1)
    return missing.select(
        "ticker", "exchange", "first_date", F.size(expected).cast("bigint").alias("expected_days"), F.size("missing").cast("bigint").alias("missing_days"),
        F.transform("missing", lambda i: F.get("days", i)).alias("missing_dates"), F.greatest(F.array_max(gaps), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


QUOTE_COMPLETENESS_REPORT_SQL = """
WITH q AS (SELECT DISTINCT ticker, exchange, date FROM prices WHERE price IS NOT NULL),
p AS (SELECT ticker, exchange, min(date) AS first_date FROM prices GROUP BY ALL),
c AS (SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS day FROM (SELECT DISTINCT exchange, date FROM q)),
e AS (SELECT p.ticker, p.exchange, c.date, c.day, q.date IS NULL AS missing
      FROM p JOIN c ON c.exchange = p.exchange AND c.date >= p.first_date
      LEFT JOIN q ON q.ticker = p.ticker AND q.exchange = p.exchange AND q.date = c.date),
m AS (SELECT *, day - row_number() OVER (PARTITION BY ticker, exchange ORDER BY day) AS run FROM e WHERE missing),
g AS (SELECT ticker, exchange, max(n) AS longest FROM (SELECT ticker, exchange, count(*) AS n FROM m GROUP BY ticker, exchange, run) GROUP BY ALL),
t AS (SELECT ticker, exchange, count(*) AS expected, count(*) FILTER (missing) AS n_missing, list(date ORDER BY date) FILTER (missing) AS dates FROM e GROUP BY ALL)
SELECT p.*, coalesce(expected, 0) AS expected_days, coalesce(n_missing, 0) AS missing_days, coalesce(dates, []) AS missing_dates, coalesce(longest, 0) AS longest_gap
FROM p LEFT JOIN t USING (ticker, exchange) LEFT JOIN g USING (ticker, exchange)
"""
