"""Keyed merges: reruns and overlapping batches never duplicate a key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import loads
from kestrel.plans.loads import merge_batch, merge_installs_upsert
from kestrel.runtime import fresh_dir
from kestrel.sources.tables import read_table
from tests.conftest import data_dir


def test_merging_a_batch_again_changes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.001")
    target = fresh_dir(spark, "merge_test")
    before = merge_installs_upsert(spark, root, out_dir=target)
    snapshot = before.collect()
    installs = read_table(spark, root, "installs").where(F.col("userid").isNotNull() & F.col("appid").isNotNull())
    first_day = installs.agg(F.min(F.to_date("received_at"))).first()[0]
    batch = installs.where(F.to_date("received_at") == F.lit(first_day))
    merge_batch(spark, target, batch, first_day.isoformat())
    # an overlapping batch (two days at once) under a new id adds nothing either
    merge_batch(spark, target, installs.limit(50), "overlap")
    current = spark.read.schema(
        "install_id bigint, userid string, appid string, installed_at timestamp_ntz, received_at timestamp_ntz, "
        "platform string, country string, batch string"
    ).parquet(target).drop("batch")
    assert sorted(current.collect()) == sorted(snapshot)
    assert current.count() == current.select("install_id").distinct().count()


def test_one_merge_of_many_days_equals_merging_day_by_day(spark, tmp_path):
    rows = [(i % 40, f"u{i % 40}", "app", f"2026-01-0{1 + i // 20} 10:00:00") for i in range(100)]
    raw = spark.createDataFrame(rows, "install_id long, userid string, appid string, received_at string")
    installs = raw.selectExpr("install_id", "userid", "appid", "cast(null as timestamp_ntz) installed_at", "cast(received_at as timestamp_ntz) received_at", "'web' platform", "'NO' country")
    dated = loads.by_day(installs)
    at_once, daily = str(tmp_path / "once"), str(tmp_path / "daily")
    loads.merge_batches(spark, at_once, dated)
    for day in range(1, 6):
        loads.merge_batches(spark, daily, dated.where(f"batch = '2026-01-0{day}'"))
    a, b = (sorted(map(tuple, spark.read.parquet(p).selectExpr("install_id", "cast(batch as string)").collect())) for p in (at_once, daily))
    assert a == b and len(a) == 40


def test_an_unreadable_target_stops_the_merge(spark, tmp_path):
    target = tmp_path / "target" / "batch=x"
    target.mkdir(parents=True)
    (target / "part-0.parquet").write_text("no parquet")
    row = spark.createDataFrame([(1,)], "install_id long").selectExpr("install_id", "'u' userid", "'a' appid", "cast(null as timestamp_ntz) installed_at", "cast(null as timestamp_ntz) received_at", "'web' platform", "'NO' country")
    with pytest.raises(Exception, match="(?i)parquet"):
        loads.merge_batch(spark, str(tmp_path / "target"), row, "y")
    assert not (tmp_path / "target" / "batch=y").exists()
