"""Jobs over app install events (``installs``) and the app catalogue (``apps``).

``installs`` is delivered with re-deliveries: rows with equal ``install_id`` are exact
copies. Counts of installs are therefore distinct ``install_id`` counts, and row-level
outputs de-duplicate on ``install_id``. One app holds about a tenth of all rows, so every
per-app job aggregates before any per-app window or join: after aggregation that app is a
few hundred rows, not a tenth of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import micros_between, whole_seconds_between
from kestrel.operators.reshape import pivot_table
from kestrel.operators.sequences import ordered_sequence
from kestrel.operators.similarity import interaction_matrix, nearest_items
from kestrel.operators.similarity import item_similarity as _item_similarity
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

PLATFORMS = ["android", "ios", "web"]

# Country code to name lookup used to label installs.
COUNTRY_NAMES = [
    ("US", "United States"),
    ("DE", "Germany"),
    ("BR", "Brazil"),
    ("IN", "India"),
    ("JP", "Japan"),
    ("FR", "France"),
    ("GB", "United Kingdom"),
    ("NG", "Nigeria"),
]


def _installs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "installs")


def _unique_installs(spark: SparkSession, root: str) -> DataFrame:
    """One row per install_id (re-deliveries are identical copies)."""
    return _installs(spark, root).dropDuplicates(["install_id"])


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine, co-install count, Jaccard and lift for every pair of apps sharing a user,
    with the catalogue names of both apps (NULL for apps missing from the catalogue)."""
    sim = _item_similarity(_installs(spark, root), "userid", "appid")
    apps = read_table(spark, root, "apps").select("appid", "app_name")
    out = (
        sim.join(apps.toDF("item_i", "name_i"), "item_i", "left")
        .join(apps.toDF("item_j", "name_j"), "item_j", "left")
    )
    return out.select(
        "item_i", "item_j", "name_i", "name_j", F.col("dot").cast("bigint").alias("dot"), "cosine", "jaccard", "lift"
    )


ITEM_SIMILARITY_SQL = """
WITH e AS (SELECT DISTINCT userid, appid FROM installs WHERE userid IS NOT NULL AND appid IS NOT NULL),
n AS (SELECT appid, count(*) AS n FROM e GROUP BY appid),
tot AS (SELECT count(DISTINCT userid) AS nu FROM e),
p AS (SELECT a.appid AS item_i, b.appid AS item_j, count(*) AS dot
      FROM e a JOIN e b ON a.userid = b.userid AND a.appid < b.appid GROUP BY 1, 2)
SELECT p.item_i, p.item_j, ai.app_name AS name_i, aj.app_name AS name_j, CAST(p.dot AS BIGINT) AS dot,
       p.dot / sqrt(ni.n * nj.n) AS cosine,
       p.dot / (ni.n + nj.n - p.dot) AS jaccard,
       tot.nu * p.dot / (ni.n * nj.n) AS lift
FROM p JOIN n ni ON ni.appid = p.item_i JOIN n nj ON nj.appid = p.item_j CROSS JOIN tot
LEFT JOIN apps ai ON ai.appid = p.item_i LEFT JOIN apps aj ON aj.appid = p.item_j
"""


def similar_apps_top10(spark: SparkSession, root: str) -> DataFrame:
    """For every app, its ten most similar apps by cosine of their installing users."""
    edges = pinned(interaction_matrix(_installs(spark, root), "userid", "appid"), "edges")
    return nearest_items(edges, 10).select(
        F.col("item").alias("appid"),
        F.col("position").cast("int"),
        F.col("similar_item").alias("similar_appid"),
        F.col("score").alias("cosine"),
        F.col("dot").cast("bigint"),
    )


SIMILAR_APPS_TOP10_SQL = """
WITH e AS (SELECT DISTINCT userid, appid FROM installs WHERE userid IS NOT NULL AND appid IS NOT NULL),
n AS (SELECT appid, count(*) AS n FROM e GROUP BY appid),
p AS (SELECT a.appid AS a, b.appid AS b, count(*) AS dot FROM e a JOIN e b ON a.userid = b.userid AND a.appid <> b.appid GROUP BY 1, 2),
s AS (SELECT p.a, p.b, p.dot, p.dot / sqrt(na.n * nb.n) AS cosine FROM p JOIN n na ON na.appid = p.a JOIN n nb ON nb.appid = p.b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY cosine DESC, dot DESC, b ASC) AS pos FROM s)
SELECT a AS appid, CAST(pos AS INTEGER) AS position, b AS similar_appid, cosine, CAST(dot AS BIGINT) AS dot
FROM r WHERE pos <= 10
"""


def daily_app_installs(spark: SparkSession, root: str) -> DataFrame:
    """Installs per app per day and each app's running total over its days."""
    ins = _installs(spark, root).where(F.col("appid").isNotNull())
    daily = ins.groupBy("appid", F.to_date("installed_at").alias("day")).agg(
        F.count_distinct("install_id").alias("installs")
    )
    w = Window.partitionBy("appid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("appid", "day", "installs", F.sum("installs").over(w).cast("bigint").alias("cum_installs"))


DAILY_APP_INSTALLS_SQL = """
WITH d AS (SELECT appid, CAST(installed_at AS DATE) AS day, count(DISTINCT install_id) AS installs
           FROM installs WHERE appid IS NOT NULL GROUP BY 1, 2)
SELECT appid, day, CAST(installs AS BIGINT) AS installs,
       CAST(sum(installs) OVER (PARTITION BY appid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_installs
FROM d
"""


def installs_with_app_names(spark: SparkSession, root: str) -> DataFrame:
    """Every install with the catalogue's app name and category (NULL for unknown apps)."""
    ins = _unique_installs(spark, root).select("install_id", "userid", "appid", "installed_at")
    apps = read_table(spark, root, "apps").select("appid", "app_name", "category")
    return ins.join(apps, "appid", "left").select(
        "install_id", "userid", "appid", "installed_at", "app_name", "category"
    )


INSTALLS_WITH_APP_NAMES_SQL = """
WITH i AS (SELECT DISTINCT install_id, userid, appid, installed_at FROM installs)
SELECT i.install_id, i.userid, i.appid, i.installed_at, a.app_name, a.category
FROM i LEFT JOIN apps a ON a.appid = i.appid
"""


def app_catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue apps never installed, and installed apps missing from the catalogue."""
    counts = (
        _installs(spark, root)
        .where(F.col("appid").isNotNull())
        .groupBy("appid")
        .agg(F.count_distinct("install_id").alias("installs"))
    )
    apps = read_table(spark, root, "apps").select("appid", "app_name", F.lit(True).alias("_in"))
    j = apps.join(counts, "appid", "full")
    return j.select(
        "appid",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalogue"),
        F.coalesce(F.col("installs"), F.lit(0)).cast("bigint").alias("installs"),
        "app_name",
    )


APP_CATALOGUE_COVERAGE_SQL = """
WITH c AS (SELECT appid, count(DISTINCT install_id) AS installs FROM installs WHERE appid IS NOT NULL GROUP BY appid)
SELECT coalesce(a.appid, c.appid) AS appid, a.appid IS NOT NULL AS in_catalogue,
       CAST(coalesce(c.installs, 0) AS BIGINT) AS installs, a.app_name
FROM apps a FULL OUTER JOIN c ON a.appid = c.appid
"""


def app_install_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per app: rows received, distinct installs and users, first and last install time and
    the mean arrival delay of distinct installs."""
    ins = _installs(spark, root)
    # one row per (appid, install_id): copies are identical, so min() just picks the value
    per_id = ins.groupBy("appid", "install_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("userid").alias("userid"),
        F.min("installed_at").alias("installed_at"),
        F.min(micros_between("installed_at", "received_at")).alias("delay_us"),
    )
    return per_id.groupBy("appid").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_installs"),
        F.count_distinct("userid").cast("bigint").alias("n_users"),
        F.min("installed_at").alias("first_installed_at"),
        F.max("installed_at").alias("last_installed_at"),
        (F.avg("delay_us") / F.lit(1_000_000.0)).alias("mean_delay_seconds"),
    )


APP_INSTALL_STATS_SQL = """
WITH d AS (SELECT DISTINCT install_id, appid, userid, installed_at, received_at FROM installs),
r AS (SELECT appid, count(*) AS n_rows FROM installs GROUP BY appid)
SELECT d.appid, CAST(any_value(r.n_rows) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_installs,
       CAST(count(DISTINCT d.userid) AS BIGINT) AS n_users,
       min(d.installed_at) AS first_installed_at, max(d.installed_at) AS last_installed_at,
       avg(epoch_us(d.received_at) - epoch_us(d.installed_at)) / 1000000.0 AS mean_delay_seconds
FROM d JOIN r ON d.appid IS NOT DISTINCT FROM r.appid
GROUP BY d.appid
"""


def _users_per_country_app(spark: SparkSession, root: str) -> DataFrame:
    ins = _installs(spark, root).where(F.col("appid").isNotNull() & F.col("userid").isNotNull())
    return ins.groupBy("country", "appid").agg(F.count_distinct("userid").alias("users"))


def top_apps_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The ten apps with the most installing users in each country (ties by appid)."""
    users = _users_per_country_app(spark, root)
    w = Window.partitionBy("country").orderBy(F.col("users").desc(), F.col("appid").asc())
    ranked = users.withColumn("position", F.row_number().over(w)).where(F.col("position") <= 10)
    return ranked.select("country", F.col("position").cast("int"), "appid", F.col("users").cast("bigint"))


TOP_APPS_PER_COUNTRY_SQL = """
WITH u AS (SELECT country, appid, count(DISTINCT userid) AS users FROM installs
           WHERE appid IS NOT NULL AND userid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY users DESC, appid ASC) AS position FROM u)
SELECT country, CAST(position AS INTEGER) AS position, appid, CAST(users AS BIGINT) AS users FROM r WHERE position <= 10
"""


def app_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Standard and dense rank of apps by installing users within each country."""
    users = _users_per_country_app(spark, root)
    w = Window.partitionBy("country").orderBy(F.col("users").desc())
    return users.select(
        "country",
        "appid",
        F.col("users").cast("bigint"),
        F.rank().over(w).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    )


APP_POPULARITY_RANK_SQL = """
WITH u AS (SELECT country, appid, count(DISTINCT userid) AS users FROM installs
           WHERE appid IS NOT NULL AND userid IS NOT NULL GROUP BY 1, 2)
SELECT country, appid, CAST(users AS BIGINT) AS users,
       CAST(rank() OVER (PARTITION BY country ORDER BY users DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY users DESC) AS INTEGER) AS dense_rank
FROM u
"""


def monthly_platform_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct installs per month, one column per platform (NULL when none)."""
    ins = _installs(spark, root).where(F.col("platform").isin(PLATFORMS))
    monthly = ins.select(
        F.trunc(F.to_date("installed_at"), "month").alias("month"), "platform", "install_id"
    )
    out = pivot_table(monthly, "month", "platform", "install_id", agg="count_distinct", values=PLATFORMS)
    return out.select("month", *[F.col(p).cast("bigint").alias(p) for p in PLATFORMS])


MONTHLY_PLATFORM_PIVOT_SQL = """
SELECT CAST(date_trunc('month', installed_at) AS DATE) AS month,
       CAST(nullif(count(DISTINCT install_id) FILTER (WHERE platform = 'android'), 0) AS BIGINT) AS android,
       CAST(nullif(count(DISTINCT install_id) FILTER (WHERE platform = 'ios'), 0) AS BIGINT) AS ios,
       CAST(nullif(count(DISTINCT install_id) FILTER (WHERE platform = 'web'), 0) AS BIGINT) AS web
FROM installs WHERE platform IN ('android', 'ios', 'web') GROUP BY 1
"""


def installs_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows, distinct ids, users, apps and countries, and the time ranges.

    Each distinct count de-duplicates a one-column scan on its own and joins the result
    as a scalar subquery, instead of expanding every row once per distinct column.
    """
    ins = _installs(spark, root)

    def n_distinct(c: str):
        return ins.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1))).scalar()

    base = ins.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("installed_at").alias("min_installed_at"),
        F.max("installed_at").alias("max_installed_at"),
        F.min("received_at").alias("min_received_at"),
        F.max("received_at").alias("max_received_at"),
    )
    return base.select(
        F.col("n_rows").cast("bigint"),
        n_distinct("install_id").cast("bigint").alias("n_install_ids"),
        n_distinct("userid").cast("bigint").alias("n_users"),
        n_distinct("appid").cast("bigint").alias("n_apps"),
        n_distinct("country").cast("bigint").alias("n_countries"),
        "min_installed_at",
        "max_installed_at",
        "min_received_at",
        "max_received_at",
    )


INSTALLS_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT install_id) AS BIGINT) AS n_install_ids,
       CAST(count(DISTINCT userid) AS BIGINT) AS n_users, CAST(count(DISTINCT appid) AS BIGINT) AS n_apps,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       min(installed_at) AS min_installed_at, max(installed_at) AS max_installed_at,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at
FROM installs
"""


def country_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Installs and users per country name from a small literal code lookup.

    The filter on the lookup's codes reaches the Parquet scan; aggregation runs per code
    before the (broadcast, eight-row) lookup join.
    """
    lookup = spark.createDataFrame(COUNTRY_NAMES, "code string, country_name string")
    codes = [c for c, _ in COUNTRY_NAMES]
    ins = _installs(spark, root).where(F.col("country").isin(codes)).select("install_id", "userid", "country")
    per_code = ins.dropDuplicates(["install_id"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("userid").alias("users")
    )
    j = per_code.join(F.broadcast(lookup), per_code["country"] == lookup["code"], "inner")
    return j.groupBy("country_name").agg(
        F.sum("installs").cast("bigint").alias("installs"), F.sum("users").cast("bigint").alias("users")
    )


COUNTRY_LOOKUP_JOIN_SQL = """
WITH l(code, country_name) AS (VALUES ('US', 'United States'), ('DE', 'Germany'), ('BR', 'Brazil'), ('IN', 'India'),
                                      ('JP', 'Japan'), ('FR', 'France'), ('GB', 'United Kingdom'), ('NG', 'Nigeria'))
SELECT l.country_name, CAST(count(DISTINCT i.install_id) AS BIGINT) AS installs,
       CAST(count(DISTINCT i.userid) AS BIGINT) AS users
FROM installs i JOIN l ON i.country = l.code GROUP BY l.country_name
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day of event time: events, events arriving over an hour late, their share and
    the largest delay in whole seconds."""
    ded = _unique_installs(spark, root).select(
        F.to_date("installed_at").alias("day"), micros_between("installed_at", "received_at").alias("delay_us")
    )
    agg = ded.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("delay_us") > 3_600_000_000, 1)).alias("n_late"),
        F.max("delay_us").alias("max_us"),
    )
    return agg.select(
        "day",
        F.col("n_events").cast("bigint"),
        F.col("n_late").cast("bigint"),
        F.try_divide(F.col("n_late").cast("double"), F.col("n_events")).alias("late_share"),
        F.floor(F.col("max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT install_id, installed_at, received_at FROM installs)
SELECT CAST(installed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(installed_at) > 3600000000) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(installed_at) > 3600000000) / count(*) AS late_share,
       CAST(floor(max(epoch_us(received_at) - epoch_us(installed_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""


def user_install_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each user's installs numbered in time order, with the previous and next app and the
    whole seconds since the previous install.

    Rows are range-partitioned on (user, time, id), so one user's installs can span many tasks
    (``operators.sequences``)."""
    ded = _unique_installs(spark, root).where(F.col("userid").isNotNull()).select(
        "userid", "install_id", "appid", "installed_at"
    )
    seq = ordered_sequence(
        ded, ["userid"], [("installed_at", True), ("install_id", True)], ["appid", "installed_at"]
    )
    return seq.select(
        "userid",
        "install_id",
        "appid",
        "seq",
        "prev_appid",
        "next_appid",
        whole_seconds_between(F.col("prev_installed_at"), F.col("installed_at")).alias("seconds_since_prev"),
    )


USER_INSTALL_SEQUENCE_SQL = """
WITH d AS (SELECT DISTINCT install_id, userid, appid, installed_at FROM installs WHERE userid IS NOT NULL)
SELECT userid, install_id, appid,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       lag(appid) OVER w AS prev_appid, lead(appid) OVER w AS next_appid,
       CAST(floor((epoch_us(installed_at) - epoch_us(lag(installed_at) OVER w)) / 1000000) AS BIGINT) AS seconds_since_prev
FROM d WINDOW w AS (PARTITION BY userid ORDER BY installed_at, install_id)
"""


def app_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct installs and installing users per month and catalogue category (NULL for
    apps missing from the catalogue or without a category), with each category's share of
    the month's installs.

    Installs are first reduced to one row per install; the catalogue lookup happens on
    the de-duplicated rows and the month totals are a window over the small aggregate."""
    ins = _unique_installs(spark, root).select(
        "install_id", "userid", "appid", F.trunc(F.to_date("installed_at"), "month").alias("month")
    )
    apps = read_table(spark, root, "apps").select("appid", "category")
    per = ins.join(apps, "appid", "left").groupBy("month", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("installs"), F.count_distinct("userid").cast("bigint").alias("users")
    )
    month_total = F.sum("installs").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("installs") / month_total)


APP_CATEGORY_MONTHLY_SQL = """
WITH i AS (SELECT DISTINCT install_id, userid, appid, CAST(date_trunc('month', installed_at) AS DATE) AS month FROM installs),
c AS (SELECT i.month, a.category, count(*) AS installs, count(DISTINCT i.userid) AS users
      FROM i LEFT JOIN apps a ON a.appid = i.appid GROUP BY i.month, a.category)
SELECT month, category, CAST(installs AS BIGINT) AS installs, CAST(users AS BIGINT) AS users,
       installs / sum(installs) OVER (PARTITION BY month) AS share
FROM c
"""


def catalogue_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, revenue and idle days of every catalogue app, to decide what to promote or delist.
    Idle days count from an app's last install to the latest install of any app."""
    ins = _installs(spark, root)
    sold = ins.where("appid IS NOT NULL").groupBy("appid").agg(
        F.count_distinct("userid").alias("buyers"), F.max("installed_at").alias("last_installed_at")
    )
    latest = ins.agg(F.to_date(F.max("installed_at"))).scalar()
    buyers = F.coalesce("buyers", F.lit(0))
    return read_table(spark, root, "apps").join(sold, "appid", "left").select(
        "appid", "app_name", "category", "price", buyers.alias("buyers"), (F.col("price") * buyers).alias("revenue"),
        "last_installed_at", F.date_diff(latest, F.to_date("last_installed_at")).alias("days_idle"),
    )


CATALOGUE_SALES_REPORT_SQL = """
WITH s AS (SELECT appid, count(DISTINCT userid) AS buyers, max(installed_at) AS last_installed_at FROM installs GROUP BY appid)
SELECT a.appid, app_name, category, price, coalesce(buyers, 0) AS buyers, price * coalesce(buyers, 0) AS revenue, last_installed_at,
       CAST(date_diff('day', CAST(last_installed_at AS DATE), (SELECT CAST(max(installed_at) AS DATE) FROM installs)) AS INTEGER) AS days_idle
FROM apps a LEFT JOIN s ON s.appid = a.appid
"""


def install_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users by the week of their first install, and the share of them that install again in
    each following week. Weeks in which nobody returned are kept."""
    weeks = _installs(spark, root).where("userid IS NOT NULL").select("userid", F.trunc("installed_at", "week").alias("week")).distinct()
    # a user has one row per active week
    placed = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
    active = placed.groupBy("cohort_week", "week").agg(F.count("*").alias("users"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("users").alias("cohort_users"))
    n_weeks = (F.date_diff(weeks.agg(F.max("week")).scalar(), F.col("cohort_week")) / 7).cast("int")
    following = cohorts.where(n_weeks > 0).withColumn("week_number", F.explode(F.sequence(F.lit(1), n_weeks)))
    following = following.withColumn("week", F.date_add("cohort_week", F.col("week_number") * 7))
    returning = F.coalesce("users", F.lit(0))
    return following.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week_number", "cohort_users", returning.alias("returning_users"), (returning / F.col("cohort_users")).alias("share")
    )


INSTALL_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userid, CAST(date_trunc('week', installed_at) AS DATE) AS week FROM installs WHERE userid IS NOT NULL),
u AS (SELECT userid, min(week) AS cohort_week FROM w GROUP BY userid),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM u GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_users, unnest(range(1, (date_diff('day', cohort_week, (SELECT max(week) FROM w)) // 7) + 1)) AS k FROM c),
a AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS k, count(*) AS n FROM w JOIN u USING (userid) GROUP BY 1, 2)
SELECT cohort_week, CAST(k AS INTEGER) AS week_number, cohort_users, coalesce(n, 0) AS returning_users, coalesce(n, 0) / cohort_users AS share
FROM g LEFT JOIN a USING (cohort_week, k)
"""
