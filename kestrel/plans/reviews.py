"""Jobs over product reviews (``reviews``): rating descriptions and per-product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.labels import rating_label
from kestrel.sources.tables import read_table

DESCRIPTIONS = ["Poor", "Fair", "Average", "Good", "Excellent"]


def review_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: reviews, mean valid (1 to 5) rating and reviews per rating description.

    One partial-then-final aggregate: a heavily reviewed product sends one partial row
    per task to the shuffle."""
    r = read_table(spark, root, "reviews")
    label = rating_label("star_rating")
    valid = F.when(F.col("star_rating").between(1, 5), F.col("star_rating"))
    return r.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.avg(valid).alias("mean_stars"),
        *[F.count(F.when(label == d, 1)).cast("bigint").alias(f"n_{d.lower()}") for d in DESCRIPTIONS],
    )


REVIEW_PRODUCT_SUMMARY_SQL = """
WITH r AS (SELECT product_id, star_rating,
                  CASE star_rating WHEN 1 THEN 'Poor' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Average' WHEN 4 THEN 'Good' ELSE 'Excellent' END AS d
           FROM reviews)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_reviews,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS mean_stars,
       CAST(count(*) FILTER (WHERE d = 'Poor') AS BIGINT) AS n_poor, CAST(count(*) FILTER (WHERE d = 'Fair') AS BIGINT) AS n_fair,
       CAST(count(*) FILTER (WHERE d = 'Average') AS BIGINT) AS n_average, CAST(count(*) FILTER (WHERE d = 'Good') AS BIGINT) AS n_good,
       CAST(count(*) FILTER (WHERE d = 'Excellent') AS BIGINT) AS n_excellent
FROM r GROUP BY product_id
"""


def review_rating_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (marketplace, star rating) pairs with the rating described in words."""
    r = read_table(spark, root, "reviews").select("marketplace", "star_rating").distinct()
    return r.select("marketplace", "star_rating", rating_label("star_rating").alias("rating_description"))


REVIEW_RATING_LABELS_SQL = """
SELECT DISTINCT marketplace, star_rating,
       CASE star_rating WHEN 1 THEN 'Poor' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Average' WHEN 4 THEN 'Good' ELSE 'Excellent' END AS rating_description
FROM reviews
"""


def review_marketplace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per marketplace, normalised (trimmed, upper-cased, so 'us' and 'US' and 'de ' and
    'DE' meet): reviews, products reviewed, mean valid (1 to 5) rating and the share of
    reviews with an invalid or missing rating."""
    r = read_table(spark, root, "reviews")
    market = F.upper(F.trim(F.col("marketplace")))
    valid = F.col("star_rating").between(1, 5)
    return r.groupBy(market.alias("marketplace")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.count_distinct("product_id").cast("bigint").alias("n_products"),
        F.avg(F.when(valid, F.col("star_rating"))).alias("mean_stars"),
        F.avg(F.when(valid, 0.0).otherwise(1.0)).alias("invalid_share"),
    )


REVIEW_MARKETPLACE_SUMMARY_SQL = """
SELECT upper(trim(marketplace)) AS marketplace, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS mean_stars,
       avg(CASE WHEN star_rating BETWEEN 1 AND 5 THEN 0.0 ELSE 1.0 END) AS invalid_share
FROM reviews GROUP BY 1
"""
