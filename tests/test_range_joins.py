"""Joins within large groups and neighbourhoods, against comparing every two rows."""

import itertools
import math
import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from kestrel.plans import encounters
from tests.oracle import assert_same


def test_contacts_at_meridian_pole_and_limits(spark):
    start = datetime(2026, 3, 29, 1, 55)
    degree = 1 / (encounters.EARTH_KM * math.pi / 180)
    reports = [
        (1, start, 179.999, 10.0), (2, start + timedelta(minutes=10), -179.999, 10.0), (3, start + timedelta(minutes=10, seconds=1), -179.999, 10.0),
        (4, start, 10.0, 89.999), (5, start, -170.0, 89.999), (6, start, 50.0, 0.0), (7, start, 50.0, 0.999999 * degree), (8, start, 50.0, -1.000001 * degree),
    ]
    df = spark.createDataFrame(reports, "mmsi long, reported_at timestamp_ntz, longitude double, latitude double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = {(r.mmsi_a, r.mmsi_b) for r in encounters.contacts(df, 1.0, 10.0).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(1, 2), (2, 3), (4, 5), (6, 7)}


def test_encounters_match_sql_without_a_nested_loop(spark, tables):
    root = os.path.join(tables, "sf0.01")
    found = encounters.vessel_encounters(spark, root)
    assert found.count() > 10
    assert_same(found, encounters.VESSEL_ENCOUNTERS_SQL, root, rel=1e-6)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
