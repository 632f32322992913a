"""Ingestion of install events delivered again in later files. All rows are made up."""

import glob

from pyspark.sql import functions as F

from kestrel.streaming.installs import STATE_ON_DISK, ingest_installs, read_ingested


def _deliver(spark, folder, first: int, last: int) -> None:
    """Installs ``first`` to ``last``; those divisible by ten have no user."""
    ids = spark.range(first, last).withColumnRenamed("id", "install_id")
    user = F.when(F.col("install_id") % 10 != 0, F.format_string("u%d", F.col("install_id") % 7))
    at = F.timestamp_add("HOUR", F.col("install_id"), F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'"))
    rows = ids.select("install_id", user.alias("userid"), F.lit("a").alias("appid"), at.alias("installed_at"), at.alias("received_at"),
                      F.lit("ios").alias("platform"), F.lit("DE").alias("country"))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_seen_ids_are_kept_on_disk_over_a_restart(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    _deliver(spark, source, 0, 200)
    assert ingest_installs(spark, source, out, state_partitions=2).count() == 180
    _deliver(spark, source, 100, 300)
    found = ingest_installs(spark, source, out, state_partitions=2)
    assert found.count() == found.select("install_id").distinct().count() == 270
    assert read_ingested(spark, out, "quarantine").count() == 30
    # what a batch added to the state, not all of it
    assert glob.glob(f"{out}/_checkpoint/state/0/*/*.changelog")
    assert not glob.glob(f"{out}/_checkpoint/state/0/*/*.delta")
    assert {name: spark.conf.get(name, None) for name in STATE_ON_DISK} == before
