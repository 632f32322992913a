"""Data quality of the raw tables: what is missing, how many values there are, their range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import format_percent
from kestrel.operators.profiling import select_numeric
from kestrel.operators.reshape import count_unique
from kestrel.sources.tables import SCHEMAS, read_table

#: Tables in the report. Vessel tracks are left out: they are a sensor feed whose gaps are known.
TABLES = ["installs", "apps", "mail_lines", "point_lines", "prices", "positions", "activity", "credit", "recalls", "games", "reviews", "ad_spend"]


def column_quality(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, missing values and their percent, exact distinct
    values, and mean, least and greatest value of numeric columns. Distinct values are counted
    column by column, each over a scan of that column alone."""
    numeric = set(select_numeric(df).columns)

    def figures(c: str) -> F.Column:
        x = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
        return F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), (F.count(F.lit(1)) - F.count(c)).alias("n_missing"),
            F.avg(x).alias("mean_value"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        )

    distinct = count_unique(df).select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_distinct")) for c in df.columns])))
    rows = df.agg(F.array(*[figures(c) for c in df.columns]).alias("columns")).select(F.inline("columns")).join(distinct, "column_name")
    percent = format_percent(F.try_divide(F.lit(100.0) * F.col("n_missing"), "n_rows"), 0)
    return rows.select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_missing",
        F.when(F.col("n_rows") > 0, percent).alias("missing_percent"), "n_distinct", "mean_value", "min_value", "max_value",
    )


def table_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every column of the tables in ``TABLES``."""
    return reduce(DataFrame.unionAll, [column_quality(read_table(spark, root, name), name) for name in TABLES])


def _column_sql(table: str, column: str, kind: str) -> str:
    x = f"CAST({column} AS DOUBLE)" if kind in ("int", "bigint", "double") else "CAST(NULL AS DOUBLE)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
       CAST(floor(100.0 * (count(*) - count({column})) / nullif(count(*), 0) + 0.5) AS INTEGER) || '%' AS missing_percent,
       count(DISTINCT {column}) AS n_distinct, avg({x}) AS mean_value, min({x}) AS min_value, max({x}) AS max_value
FROM {table}"""


TABLE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _column_sql(table, *field.split()) for table in TABLES for field in SCHEMAS[table].split(", ")
)
