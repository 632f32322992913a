"""Jobs over product recall reports (``recalls``): cleanup, JSON postal fields and text
filters on the city. Rows equal in recall_number are copies, so de-duplication by
recall_number keeps the data intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json import json_fields, json_inventory, json_path
from kestrel.functions.predicates import (
    filter_contains,
    filter_endswith,
    filter_isin,
    filter_like,
    filter_null,
    filter_regex,
    filter_startswith,
)
from kestrel.operators.cleaning import drop_duplicates, drop_null
from kestrel.sources.tables import read_table

# Report-date window, both ends included, as zone-less timestamps.
REPORT_WINDOW = ("2013-01-01 00:00:00", "2015-01-11 00:00:00")


def _unique_recalls(spark: SparkSession, root: str) -> DataFrame:
    return drop_duplicates(read_table(spark, root, "recalls"), "recall_number")


def recall_report_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Reports with full address parts, one per recall number, in the report-date window,
    newest first, with short column names."""
    # rows equal in recall_number are copies, so filtering before the de-duplication is
    # equivalent and lets both filters reach the Parquet scan
    lo, hi = REPORT_WINDOW
    df = drop_null(read_table(spark, root, "recalls"), ["postal_code", "city", "country", "address_1"])
    df = df.where(
        F.col("report_date").between(F.expr(f"TIMESTAMP_NTZ '{lo}'"), F.expr(f"TIMESTAMP_NTZ '{hi}'"))
    )
    df = drop_duplicates(df, "recall_number")
    out = df.select(
        F.col("recall_number").alias("id"),
        "report_date",
        "city",
        F.col("product_type").alias("type"),
        "product_description",
    )
    return out.orderBy(F.col("report_date").desc(), F.col("id").asc())


RECALL_REPORT_CLEANUP_SQL = """
SELECT DISTINCT recall_number AS id, report_date, city, product_type AS type, product_description
FROM recalls
WHERE postal_code IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND address_1 IS NOT NULL
  AND report_date BETWEEN TIMESTAMP '2013-01-01 00:00:00' AND TIMESTAMP '2015-01-11 00:00:00'
ORDER BY report_date DESC, id ASC
"""


def recall_postal_fields(spark: SparkSession, root: str) -> DataFrame:
    """Zipcode, ZipCodeType, City and State from each report's postal JSON (NULL when the
    field is absent or the text is not valid JSON)."""
    df = _unique_recalls(spark, root).select("recall_number", "postal_json")
    out = json_fields(df, "postal_json", ["Zipcode", "ZipCodeType", "City", "State"], ["zipcode", "zip_code_type", "city", "state"])
    return out.select(
        "recall_number", "zipcode", "zip_code_type", "city", "state",
        json_path("postal_json", "$.ZipCodeType").alias("zip_code_type_path"),
    )


RECALL_POSTAL_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT recall_number, postal_json FROM recalls)
SELECT recall_number,
       CASE WHEN json_valid(postal_json) THEN postal_json ->> '$.Zipcode' END AS zipcode,
       CASE WHEN json_valid(postal_json) THEN postal_json ->> '$.ZipCodeType' END AS zip_code_type,
       CASE WHEN json_valid(postal_json) THEN postal_json ->> '$.City' END AS city,
       CASE WHEN json_valid(postal_json) THEN postal_json ->> '$.State' END AS state,
       CASE WHEN json_valid(postal_json) THEN postal_json ->> '$.ZipCodeType' END AS zip_code_type_path
FROM r
"""


def recall_json_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field path in the postal JSON of the recalls, with its types and how many recalls have it."""
    texts = _unique_recalls(spark, root).select("recall_number", "postal_json")
    return json_inventory(texts, "recall_number", "postal_json").withColumnRenamed("n_texts", "n_recalls")


RECALL_JSON_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT recall_number, postal_json FROM recalls),
v AS (SELECT recall_number, replace(regexp_replace(t.fullkey, '\\[[0-9]+\\]', '[*]', 'g'), '"', '') AS path,
             CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
      FROM (SELECT * FROM r WHERE json_valid(postal_json)), json_tree(postal_json) t
      UNION ALL SELECT recall_number, '$', 'invalid' FROM r WHERE NOT json_valid(postal_json))
SELECT path, type, count(DISTINCT recall_number) AS n_recalls, count(*) AS n_values FROM v GROUP BY path, type
"""


def recall_city_filters(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive text tests on the city of each report."""
    df = _unique_recalls(spark, root)
    city = F.col("city")
    return df.select(
        "recall_number",
        filter_contains(city, "TOR").alias("has_tor"),
        filter_startswith(city, "SIL").alias("starts_sil"),
        filter_endswith(city, "BEL").alias("ends_bel"),
        filter_like(city, "KA%").alias("like_ka"),
        filter_regex(city, "[A-Z]*DU$").alias("regex_du"),
        filter_isin(city, ["TORGO", "MARNE"]).alias("in_list"),
        filter_null(city).alias("is_null"),
    )


RECALL_CITY_FILTERS_SQL = """
WITH r AS (SELECT DISTINCT recall_number, city FROM recalls)
SELECT recall_number, contains(city, 'TOR') AS has_tor, starts_with(city, 'SIL') AS starts_sil,
       ends_with(city, 'BEL') AS ends_bel, city LIKE 'KA%' AS like_ka, regexp_matches(city, '[A-Z]*DU$') AS regex_du,
       city IN ('TORGO', 'MARNE') AS in_list, city IS NULL AS is_null
FROM r
"""
