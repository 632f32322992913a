"""Jobs over vessel position reports (``positions``): gap filling, latest positions,
repeated-report checks and mean longitudes.

Reports per vessel are skewed and arrive in no order, with exact repeats. The vessel
order is timestamplast, then longitude, latitude and speed ascending with NULLs first.
Fills check the size of the largest vessel first; when one vessel has more reports than a
task should sort, the reports are range-partitioned on (vessel, order) and spread over
many tasks (``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import except_all, frames_compare
from kestrel.operators.sequences import ordered_fill, ordered_sequence
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

ORDER = ["timestamplast", "longitude", "latitude", "speed"]


def _distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "positions").distinct()


def vessel_position_fill(spark: SparkSession, root: str) -> DataFrame:
    """Forward-fill longitude and latitude from each vessel's latest earlier report."""
    df = _distinct_positions(spark, root)
    order = [(c, True) for c in ORDER]
    df = ordered_fill(df, {"longitude": "longitude_filled", "latitude": "latitude_filled"}, ["mmsi"], order)
    return df.select("mmsi", "timestamplast", "longitude", "latitude", "longitude_filled", "latitude_filled")


VESSEL_POSITION_FILL_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions)
SELECT mmsi, timestamplast, longitude, latitude,
       last(longitude IGNORE NULLS) OVER w AS longitude_filled,
       last(latitude IGNORE NULLS) OVER w AS latitude_filled
FROM d
WINDOW w AS (PARTITION BY mmsi ORDER BY timestamplast ASC NULLS FIRST, longitude ASC NULLS FIRST,
             latitude ASC NULLS FIRST, speed ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def vessel_position_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backward-fill longitude from each vessel's next later report (a forward fill over
    the exactly reversed order)."""
    df = _distinct_positions(spark, root)
    out = ordered_fill(df, {"longitude": "longitude_bfill"}, ["mmsi"], [(c, True) for c in ORDER], reverse=True)
    return out.select("mmsi", "timestamplast", "longitude", "longitude_bfill")


VESSEL_POSITION_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions)
SELECT mmsi, timestamplast, longitude,
       first(longitude IGNORE NULLS) OVER (PARTITION BY mmsi ORDER BY timestamplast ASC NULLS FIRST, longitude ASC NULLS FIRST,
             latitude ASC NULLS FIRST, speed ASC NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS longitude_bfill
FROM d
"""


def upsert_latest(table: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Merge a batch of distinct ``reports`` into the table of latest positions and return it as stored.

    The table has one row per ``mmsi``. Beside each last known value stands its place in the vessel's order, so
    the later report wins whichever batch comes first; ``table`` is None for the first batch. Copies of a report
    must come in the same batch to count once.
    """
    order = [F.col(c).alias(f"by_{c}") for c in ORDER]
    values = {c: F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))) for c in ("longitude", "latitude", "name")}
    rows = reports.select("mmsi", "timestamplast", *[v.alias(c) for c, v in values.items()], F.lit(1).cast("bigint").alias("n_reports"))
    if table is not None:
        rows = rows.unionByName(table)
    latest = [F.max(c).alias(c) for c in ("timestamplast", *values)]
    return pinned(rows.groupBy("mmsi").agg(*latest, F.sum("n_reports").alias("n_reports")), "latest-positions")


def vessel_latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vessel's latest known position with gaps filled from earlier reports, from a table that takes in
    all months but the last at once and then the last."""
    reports = _distinct_positions(spark, root)
    last = F.trunc("timestamplast", "month") >= F.trunc(reports.agg(F.max("timestamplast")).scalar(), "month")
    table = upsert_latest(upsert_latest(None, reports.where(~last)), reports.where(last))
    return table.select("mmsi", "timestamplast", *[F.col(f"{c}.value").alias(c) for c in ("longitude", "latitude", "name")], "n_reports")


VESSEL_LATEST_POSITION_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions)
SELECT mmsi, max(timestamplast) AS timestamplast,
       arg_max(longitude, (timestamplast, longitude, latitude, speed)) FILTER (WHERE longitude IS NOT NULL) AS longitude,
       arg_max(latitude, (timestamplast, longitude, latitude, speed)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
       arg_max(name, (timestamplast, longitude, latitude, speed)) FILTER (WHERE name IS NOT NULL) AS name,
       CAST(count(*) AS BIGINT) AS n_reports
FROM d GROUP BY mmsi
"""


def vessel_mean_longitude(spark: SparkSession, root: str) -> DataFrame:
    """Number of reported (non-NULL) longitudes per vessel and their mean.

    The per-vessel list is never materialised: its length and mean are the count and
    average of the same values, computed by a partial aggregate, so a vessel with very
    many reports never has to fit in one task's memory.
    """
    df = _distinct_positions(spark, root)
    return df.groupBy("mmsi").agg(
        F.count("longitude").cast("bigint").alias("n_values"), F.avg("longitude").alias("mean_longitude")
    )


VESSEL_MEAN_LONGITUDE_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions)
SELECT mmsi, CAST(count(longitude) AS BIGINT) AS n_values, avg(longitude) AS mean_longitude FROM d GROUP BY mmsi
"""


def position_repeat_copies(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies of repeated reports: the table minus its distinct rows, as a multiset."""
    df = read_table(spark, root, "positions")
    return except_all(df, df.distinct())


POSITION_REPEAT_COPIES_SQL = """
SELECT * FROM positions EXCEPT ALL SELECT DISTINCT * FROM positions
"""


def position_snapshot_equality(spark: SparkSession, root: str) -> DataFrame:
    """Multiset comparison of the stored table with its de-duplicated copy."""
    df = read_table(spark, root, "positions")
    return frames_compare(df, df.distinct())


POSITION_SNAPSHOT_EQUALITY_SQL = """
WITH a AS (SELECT * FROM positions EXCEPT ALL SELECT DISTINCT * FROM positions),
b AS (SELECT DISTINCT * FROM positions EXCEPT ALL SELECT * FROM positions)
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS only_left, CAST((SELECT count(*) FROM b) AS BIGINT) AS only_right,
       (SELECT count(*) FROM a) = 0 AND (SELECT count(*) FROM b) = 0 AS equal
"""


GAP_HOURS = 6


def vessel_report_gaps(spark: SparkSession, root: str, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Coverage gaps: every pair of consecutive reports of a vessel (in the vessel order)
    more than ``gap_hours`` apart, with the positions on both sides of the gap.

    The previous report comes from the ordered-sequence operator, which spreads a vessel
    with a very large share of reports over many tasks."""
    df = _distinct_positions(spark, root).select("mmsi", "timestamplast", "longitude", "latitude", "speed")
    seq = ordered_sequence(df, ["mmsi"], [(c, True) for c in ORDER], ["timestamplast", "longitude", "latitude"])
    gap_s = F.timestamp_diff("MICROSECOND", F.col("prev_timestamplast"), F.col("timestamplast")) / F.lit(1_000_000.0)
    gaps = seq.where(F.col("prev_timestamplast").isNotNull()).withColumn("gap_seconds", gap_s)
    return gaps.where(F.col("gap_seconds") > gap_hours * 3600).select(
        "mmsi",
        F.col("prev_timestamplast").alias("gap_start"),
        F.col("timestamplast").alias("gap_end"),
        (F.col("gap_seconds") / 3600.0).alias("gap_hours"),
        F.col("prev_longitude").alias("longitude_before"),
        F.col("prev_latitude").alias("latitude_before"),
        F.col("longitude").alias("longitude_after"),
        F.col("latitude").alias("latitude_after"),
    )


VESSEL_REPORT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions),
s AS (SELECT mmsi, timestamplast, longitude, latitude,
             lag(timestamplast) OVER w AS pt, lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
      FROM d WINDOW w AS (PARTITION BY mmsi ORDER BY timestamplast ASC NULLS FIRST, longitude ASC NULLS FIRST,
                          latitude ASC NULLS FIRST, speed ASC NULLS FIRST))
SELECT mmsi, pt AS gap_start, timestamplast AS gap_end, (epoch_us(timestamplast) - epoch_us(pt)) / 3600000000.0 AS gap_hours,
       plon AS longitude_before, plat AS latitude_before, longitude AS longitude_after, latitude AS latitude_after
FROM s WHERE pt IS NOT NULL AND (epoch_us(timestamplast) - epoch_us(pt)) / 1000000.0 > 6 * 3600
"""
