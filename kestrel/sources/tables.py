"""Explicit schemas for the analytics tables and a Parquet loader that applies them.

Reading with a declared schema skips footer-merging inference, fixes column types across
files, and lets the scan prune to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "installs": (
        "install_id bigint, userid string, appid string, installed_at timestamp_ntz, "
        "received_at timestamp_ntz, platform string, country string"
    ),
    "apps": "appid string, app_name string, category string, price double, released_on date",
    "mail_lines": "line_id bigint, source string, line_no int, body string",
    "point_lines": "line_id bigint, line string",
    "prices": (
        "ticker string, exchange string, date date, period int, year int, price double, "
        "trade_vol bigint"
    ),
    "positions": (
        "mmsi bigint, name string, timestamplast timestamp_ntz, longitude double, "
        "latitude double, speed double"
    ),
    "vessel_tracks": "mmsi bigint, reported_at timestamp_ntz, longitude double, latitude double",
    "activity": (
        "user_id bigint, date date, first_login date, sessions int, minutes double, purchase int"
    ),
    "credit": (
        "applicant_id bigint, account_balance double, dependents int, age_years int, "
        "credit_amount double, age_class string, occupation string, defaulted int"
    ),
    "recalls": (
        "recall_number string, report_date timestamp_ntz, postal_code string, city string, "
        "country string, address_1 string, product_type string, product_description string, "
        "postal_json string"
    ),
    "games": (
        "game_id bigint, game_date date, home_team_name string, away_team_name string, "
        "home_final_runs int, away_final_runs int, winner string"
    ),
    "reviews": (
        "review_id bigint, marketplace string, product_id string, star_rating int, "
        "review_date date, review_body string"
    ),
    "ad_spend": "market_id bigint, tv double, radio double, newspaper double, sales double",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``).

    Known tables are read with their declared schema; any other table falls back to the
    Parquet footer schema.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
