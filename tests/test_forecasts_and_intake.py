"""Jobs whose result SQL can't state: checked against independent fits, error bounds and small files."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import ad_spend, credit, intake, prices
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_equals_least_squares(spark, folder):
    root = os.path.join(data_dir(), folder)
    markets = pd.read_parquet(f"{root}/ad_spend.parquet").dropna(subset=ad_spend.MEASURES)
    x = np.column_stack([np.ones(len(markets)), markets[["tv", "radio", "newspaper"]]])
    fit, *_ = np.linalg.lstsq(x, markets["sales"], rcond=None)
    error, spread = markets["sales"] - x @ fit, markets["sales"] - markets["sales"].mean()
    rows = ad_spend.ad_budget_forecast(spark, root).collect()
    assert [r.plan for r in rows] == ["none", "tv", "radio", "mixed"]
    for r in rows:
        assert r.predicted_sales == pytest.approx(fit @ [1, r.tv, r.radio, r.newspaper], rel=1e-6)
        assert r.n_markets == len(markets)
        assert r.r_squared == pytest.approx(1 - (error**2).sum() / (spread**2).sum(), rel=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_unusual_volumes_keep_the_error_bound(spark, folder):
    root = os.path.join(data_dir(), folder)
    quotes = pd.read_parquet(f"{root}/prices.parquet").drop_duplicates()
    found = {k: g for k, g in prices.unusual_volume_quotes(spark, root).toPandas().groupby(["ticker", "exchange"])}
    assert found
    for key, group in quotes.groupby(["ticker", "exchange"]):
        volumes = np.sort(group["trade_vol"].dropna().to_numpy(np.int64))
        if key not in found:
            continue
        q1, q3 = found[key]["q1"].iloc[0], found[key]["q3"].iloc[0]
        for q, share in ((q1, 0.25), (q3, 0.75)):
            low, high = np.searchsorted(volumes, q, "left") + 1, np.searchsorted(volumes, q, "right")
            assert low <= high
            assert max(low - share * len(volumes), share * len(volumes) - high) <= 0.05 * len(volumes)
        reach = 1.5 * (q3 - q1)
        assert len(found[key]) == ((volumes < q1 - reach) | (volumes > q3 + reach)).sum()


def test_prediction_sets_cover_both_outcomes(spark):
    root = os.path.join(data_dir(), "sf0.1")
    sets = credit.default_prediction_sets(spark, root).toPandas()
    sets = sets.merge(pd.read_parquet(f"{root}/credit.parquet", columns=["applicant_id", "defaulted"]), on="applicant_id")
    assert sets["p"].between(0, 1).all() and set(sets["role"]) == {"calibration", "test"}
    known, test = sets[sets["role"] == "calibration"], sets[sets["role"] == "test"]
    for label, column in ((0, "limit_0"), (1, "limit_1")):
        p = known.loc[known["defaulted"] == label, "p"]
        misfits = np.sort(1 - p if label else p)
        assert set(sets[column]) == {misfits[-(-9 * (len(misfits) + 1) // 10) - 1]}
    defaulted = test["defaulted"] == 1
    assert test.loc[defaulted, "may_default"].mean() >= 0.8
    assert test.loc[~defaulted, "may_repay"].mean() >= 0.8
    assert test.loc[defaulted, "p"].mean() > test.loc[~defaulted, "p"].mean()


def test_text_files_are_split_into_tables_and_quarantine(spark, tmp_path):
    # made-up lines for this test
    (tmp_path / "spam.txt").write_bytes("Win big\r\n\n \t\r\nçà 😀\n".encode())
    (tmp_path / "ham.txt").write_bytes(b"")
    (tmp_path / "points.txt").write_bytes(b"1\t2\n-3\t4\n5,6\n1\t2\t3\n\n99999999999999999999\t1\n7\t8\r\n")
    report = intake.take_in_text_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("ham.txt", 0, 0, 0, 0), ("points.txt", 7, 2, 5, 41), ("spam.txt", 4, 2, 2, 15)]
    read = lambda name: sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / name)).collect()))
    assert read("messages") == [("Win big\r", 1), ("çà 😀", 1)]
    assert read("points") == [(-3, 4), (1, 2)]
    assert read("quarantine") == [
        ("points.txt", ""), ("points.txt", "1\t2\t3"), ("points.txt", "5,6"), ("points.txt", "7\t8\r"),
        ("points.txt", "99999999999999999999\t1"), ("spam.txt", ""), ("spam.txt", " \t\r"),
    ]
