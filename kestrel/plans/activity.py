"""Jobs over daily user activity (``activity``): padding to a daily grid, days since the
last purchase, and per-user running totals. Exact repeated rows are collapsed first, so
each user has at most one row per date; every window is partitioned by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.timeseries import pad_dates, time_since_event
from kestrel.sources.tables import read_table


def _distinct_activity(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Activity with exact repeats collapsed. Rows equal in (user_id, date) are copies, so
    projecting the needed columns first gives the same rows and a narrower scan."""
    df = read_table(spark, root, "activity")
    return (df.select(*cols) if cols else df).distinct()


def activity_padding(spark: SparkSession, root: str) -> DataFrame:
    """One row per user per day from the user's first login to the table's last date,
    missing days (and NULL minutes) filled with zeros."""
    df = _distinct_activity(spark, root)
    out = pad_dates(df, "user_id", "date", "first_login", ["sessions", "minutes", "purchase"], fill=0)
    return out.select("user_id", "date", "first_login", "sessions", "minutes", "purchase")


ACTIVITY_PADDING_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM d),
s AS (SELECT user_id, min(first_login) AS start FROM d GROUP BY user_id),
g AS (SELECT s.user_id, s.start, CAST(unnest(generate_series(greatest(s.start, b.lo), b.hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM s, b WHERE s.start IS NOT NULL AND s.start <= b.hi)
SELECT g.user_id, g.date, g.start AS first_login, CAST(coalesce(d.sessions, 0) AS INTEGER) AS sessions,
       CAST(coalesce(d.minutes, 0) AS DOUBLE) AS minutes, CAST(coalesce(d.purchase, 0) AS INTEGER) AS purchase
FROM g LEFT JOIN d ON d.user_id = g.user_id AND d.date = g.date
"""


def days_since_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Days since the user's previous purchase day, as a number and a text label."""
    df = _distinct_activity(spark, root, ["user_id", "date", "purchase"])
    out = time_since_event(df, "date", F.col("purchase") == 1, "user_id", out="days_since", label="label")
    return out.select("user_id", "date", "purchase", F.col("days_since").cast("int"), "label")


DAYS_SINCE_PURCHASE_SQL = """
WITH d AS (SELECT DISTINCT user_id, date, purchase FROM activity),
p AS (SELECT *, max(CASE WHEN purchase = 1 THEN date END) OVER (PARTITION BY user_id ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT user_id, date, purchase, CAST(date - prev AS INTEGER) AS days_since,
       coalesce(CAST(date - prev AS VARCHAR), 'NA') || ' days' AS label
FROM p
"""


def user_activity_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running and total sessions, mean minutes and a seven-row rolling sum of minutes."""
    df = _distinct_activity(spark, root, ["user_id", "date", "sessions", "minutes"])
    w = Window.partitionBy("user_id").orderBy("date")
    w_all = Window.partitionBy("user_id")
    return df.select(
        "user_id",
        "date",
        "sessions",
        F.sum("sessions").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cum_sessions"),
        F.sum("sessions").over(w_all).cast("bigint").alias("total_sessions"),
        F.avg("minutes").over(w_all).alias("mean_minutes"),
        F.sum("minutes").over(w.rowsBetween(-6, 0)).alias("minutes_7"),
    )


USER_ACTIVITY_RUNNING_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity)
SELECT user_id, date, sessions,
       CAST(sum(sessions) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_sessions,
       CAST(sum(sessions) OVER (PARTITION BY user_id) AS BIGINT) AS total_sessions,
       avg(minutes) OVER (PARTITION BY user_id) AS mean_minutes,
       sum(minutes) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS minutes_7
FROM d
"""


def purchase_training_table(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per user and calendar day, recent activity known by then, and whether the user buys within the next ``days``.

    A user has one row per day, so a window over a user is no longer than the calendar."""
    activity = _distinct_activity(spark, root)
    end = activity.agg(F.max("date")).scalar()
    daily = pad_dates(activity, "user_id", "date", "first_login", ["sessions", "minutes", "purchase"], fill=0)
    user = Window.partitionBy("user_id").orderBy("date")
    recent, earlier, later = (user.rowsBetween(*rows) for rows in ((1 - days, 0), (Window.unboundedPreceding, -1), (1, days)))
    bought = F.col("purchase") == 1
    table = daily.select(
        "user_id", "date", F.date_diff("date", "first_login").alias("days_since_login"),
        F.sum("sessions").over(recent).alias("sessions_7d"), F.sum("minutes").over(recent).alias("minutes_7d"),
        F.date_diff("date", F.max(F.when(bought, F.col("date"))).over(earlier)).alias("days_since_purchase"),
        F.coalesce(F.max(bought.cast("int")).over(later), F.lit(0)).alias("buys_next_7d"),
    )
    return table.where(F.col("date") <= F.date_sub(end, days))


PURCHASE_TRAINING_TABLE_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM a),
s AS (SELECT user_id, min(first_login) AS start FROM a GROUP BY user_id HAVING min(first_login) IS NOT NULL),
g AS (SELECT user_id, start, CAST(unnest(generate_series(greatest(start, lo), hi - 7, INTERVAL 1 DAY)) AS DATE) AS date FROM s, b WHERE start <= hi - 7),
r AS (SELECT a.user_id, a.date, a.sessions, a.minutes, a.purchase FROM a JOIN s ON s.user_id = a.user_id AND a.date >= s.start)
SELECT g.user_id, g.date, (g.date - start)::INTEGER AS days_since_login,
       coalesce(sum(sessions) FILTER (r.date BETWEEN g.date - 6 AND g.date), 0)::BIGINT AS sessions_7d,
       coalesce(sum(minutes) FILTER (r.date BETWEEN g.date - 6 AND g.date), 0) AS minutes_7d,
       (g.date - max(r.date) FILTER (r.date < g.date AND purchase = 1))::INTEGER AS days_since_purchase,
       coalesce(max(purchase = 1) FILTER (r.date BETWEEN g.date + 1 AND g.date + 7), false)::INTEGER AS buys_next_7d
FROM g LEFT JOIN r ON r.user_id = g.user_id GROUP BY g.user_id, g.date, start
"""
