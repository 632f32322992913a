"""Jobs over advertising spend and sales per market (``ad_spend``)."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import case_when, natural_log, share_of_total
from kestrel.ml.features import assemble_features
from kestrel.operators.profiling import correlation_matrix
from kestrel.operators.reshape import melt
from kestrel.sources.files import from_rows, read_csv
from kestrel.sources.tables import SCHEMAS, read_table

MEASURES = ["tv", "radio", "newspaper", "sales"]


def spend_features(ads: DataFrame) -> DataFrame:
    """TV share of total TV spend, a condition code, log of TV, TV plus 10 and a selection
    flag (three-valued: NULL when unknown)."""
    shared = share_of_total(ads, "tv", "tv_norm")
    cond = case_when(
        [((F.col("tv") > 100) & (F.col("radio") < 40), 1), (F.col("sales") > 10, 2)], default=3
    )
    return shared.select(
        "market_id",
        "tv_norm",
        cond.cast("int").alias("cond"),
        natural_log("tv").alias("log_tv"),
        (F.col("tv") + 10).alias("tv_plus_10"),
        ((F.col("newspaper") < 20) & (F.col("tv") > 100)).alias("selected"),
    )


def ad_spend_features_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the advertising CSV (header, declared schema) and derive the market features."""
    return spend_features(read_csv(spark, csv_path, header=True, schema=SCHEMAS["ad_spend"]))


AD_SPEND_FEATURES_SQL = """
SELECT market_id, tv / nullif((SELECT sum(tv) FROM ad_spend), 0) AS tv_norm,
       CAST(CASE WHEN tv > 100 AND radio < 40 THEN 1 WHEN sales > 10 THEN 2 ELSE 3 END AS INTEGER) AS cond,
       CASE WHEN tv > 0 THEN ln(tv) END AS log_tv, tv + 10 AS tv_plus_10, newspaper < 20 AND tv > 100 AS selected
FROM ad_spend
"""


def ad_spend_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per market and measure; NULL values are kept as rows."""
    ads = read_table(spark, root, "ad_spend")
    return melt(ads, MEASURES, ("measure", "value"), ids=["market_id"])


AD_SPEND_LONG_SQL = " UNION ALL ".join(
    f"SELECT market_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ad_spend" for m in MEASURES
)


def ad_spend_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of TV, radio, newspaper and sales."""
    return correlation_matrix(read_table(spark, root, "ad_spend"), MEASURES)


AD_SPEND_CORRELATION_SQL = """
WITH d AS (SELECT tv, radio, newspaper, sales FROM ad_spend
           WHERE tv IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL AND sales IS NOT NULL),
v AS (SELECT a.name AS col_a, b.name AS col_b, a.val AS x, b.val AS y, a.rid
      FROM (SELECT rid, name, val FROM (SELECT row_number() OVER () AS rid, * FROM d) UNPIVOT (val FOR name IN (tv, radio, newspaper, sales))) a
      JOIN (SELECT rid, name, val FROM (SELECT row_number() OVER () AS rid, * FROM d) UNPIVOT (val FOR name IN (tv, radio, newspaper, sales))) b
      ON a.rid = b.rid)
SELECT col_a, col_b,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END END AS corr
FROM v GROUP BY col_a, col_b
"""


#: Budgets to forecast: name, TV, radio and newspaper spend.
PLANNED_BUDGETS = [("none", 0.0, 0.0, 0.0), ("tv", 150.0, 0.0, 0.0), ("radio", 0.0, 25.0, 0.0), ("mixed", 150.0, 25.0, 30.0)]


def ad_budget_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales that a least-squares fit over all complete markets expects of the planned budgets."""
    spend = MEASURES[:3]
    markets = read_table(spark, root, "ad_spend").dropna(subset=MEASURES)
    model = LinearRegression(labelCol="sales", solver="normal", standardization=False).fit(assemble_features(markets, spend))
    plans = from_rows(spark, PLANNED_BUDGETS, "plan string, tv double, radio double, newspaper double")
    predicted = sum((F.col(c) * float(b) for c, b in zip(spend, model.coefficients)), F.lit(float(model.intercept)))
    error = F.col("sales") - predicted
    fit = markets.agg(
        F.count("*").alias("n_markets"),
        F.when(F.min("sales") < F.max("sales"), 1 - F.sum(error * error) / (F.var_pop("sales") * F.count("*"))).alias("r_squared"),
    )
    of_fit = fit.select(F.struct("*")).scalar()
    return plans.select("*", predicted.alias("predicted_sales"), of_fit["n_markets"].alias("n_markets"), of_fit["r_squared"].alias("r_squared"))
