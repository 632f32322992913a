"""Meetings of vessels at sea, from their track reports (``vessel_tracks``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import epoch_micros
from kestrel.operators.range_joins import BLOCK_ROWS, join_near
from kestrel.sources.tables import read_table

EARTH_KM = 6371.0


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Distance along the surface of a sphere between two positions in degrees."""
    half = [F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    chord = half[0] * half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1] * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_space_coordinates(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add ``x``, ``y``, ``z`` in km from the Earth's centre. Unlike degrees, these are close together for
    close positions everywhere, across the 180th meridian and at the poles too."""
    lon_r, lat_r = F.radians(lon), F.radians(lat)
    return df.withColumns({"x": EARTH_KM * F.cos(lat_r) * F.cos(lon_r), "y": EARTH_KM * F.cos(lat_r) * F.sin(lon_r), "z": EARTH_KM * F.sin(lat_r)})


def contacts(reports: DataFrame, km: float, minutes: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every two reports of different vessels at most ``km`` and ``minutes`` apart.

    ``reports`` has distinct rows of ``mmsi``, ``reported_at``, ``longitude`` and ``latitude``; the result has
    these with ``_a`` (smaller ``mmsi``) and ``_b``, and ``km``.
    """
    placed = with_space_coordinates(reports.select("mmsi", "reported_at", "longitude", "latitude")).withColumn("at", epoch_micros("reported_at"))
    a, b = (placed.toDF(*[f"{c}_{side}" for c in placed.columns]) for side in "ab")
    distance = great_circle_km("longitude_a", "latitude_a", "longitude_b", "latitude_b")
    micros = int(minutes * 60_000_000)
    close = (F.col("mmsi_a") < F.col("mmsi_b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= micros) & (distance <= km)
    within = [("at_a", "at_b", micros), *((f"{c}_a", f"{c}_b", km) for c in "xyz")]
    return join_near(a, b, within, close, block_rows).withColumn("km", distance)


def vessel_encounters(spark: SparkSession, root: str, km: float = 1.0, minutes: float = 10.0) -> DataFrame:
    """Pairs of vessels that came within ``km`` and ``minutes`` of each other: how often, when and how close.

    Repeated reports count once; reports without a valid position are left out."""
    fixed = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    reports = read_table(spark, root, "vessel_tracks").where(fixed).distinct()
    return contacts(reports, km, minutes).groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.min(F.least("reported_at_a", "reported_at_b")).alias("first_at"),
        F.max(F.greatest("reported_at_a", "reported_at_b")).alias("last_at"),
        F.min("km").alias("closest_km"),
    )


VESSEL_ENCOUNTERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM vessel_tracks WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
p AS (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.reported_at AS at_a, b.reported_at AS at_b,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
      FROM r a JOIN r b ON a.mmsi < b.mmsi AND b.reported_at BETWEEN a.reported_at - INTERVAL 10 MINUTE AND a.reported_at + INTERVAL 10 MINUTE)
SELECT mmsi_a, mmsi_b, count(*) AS n_contacts, min(least(at_a, at_b)) AS first_at, max(greatest(at_a, at_b)) AS last_at, min(km) AS closest_km
FROM p WHERE km <= 1 GROUP BY mmsi_a, mmsi_b
"""
