"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "installs", "apps", "mail_lines", "point_lines", "prices", "positions", "activity",
    "credit", "recalls", "games", "reviews", "ad_spend", "vessel_tracks",
]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if v is None or v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v) is True):
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = _rows(got), _rows(want)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
