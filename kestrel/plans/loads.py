"""Batch loads keyed by install_id: daily merges that never create duplicates.

A merge appends the rows of a batch whose key is not yet in the target and leaves
existing keys alone. Nothing is deleted or overwritten: running a batch again finds all
its keys present and appends nothing, and overlapping batches never duplicate a key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.runtime import fresh_dir
from kestrel.sources.tables import SCHEMAS, read_table

INSTALL_COLUMNS = ["install_id", "userid", "appid", "installed_at", "received_at", "platform", "country"]


def _target_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """The target's rows, or None if there is no target yet; any other error stops the job."""
    try:
        return spark.read.schema(SCHEMAS["installs"] + ", batch string").parquet(target)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_batches(spark: SparkSession, target: str, rows: DataFrame, key: str = "install_id") -> None:
    """Append to ``target`` the rows whose ``key`` it doesn't have yet; existing keys stay as they are.

    ``rows`` has a ``batch`` column and may hold one batch or many: a key is inserted by the
    earliest batch with it, as if the batches were merged one after the other. Large batches
    are written by several tasks.
    """
    first = rows.groupBy(key).agg(F.min("batch").alias("batch"))
    new = rows.join(first, [key, "batch"]).dropDuplicates([key])
    present = _target_rows(spark, target)
    if present is not None:
        new = new.join(present.select(key), key, "left_anti")
    new.select(*INSTALL_COLUMNS, "batch").hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(target)


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: str, key: str = "install_id") -> None:
    """Merge one batch under the name ``batch_id``."""
    merge_batches(spark, target, batch.withColumn("batch", F.lit(batch_id)), key)


def by_day(installs: DataFrame) -> DataFrame:
    """``installs`` with the calendar day of ``received_at`` as ``batch``."""
    return installs.withColumn("batch", F.date_format(F.to_date("received_at"), "yyyy-MM-dd"))


def merge_installs_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load installs with user and app into a target keyed by install_id by daily merges,
    then merge the last day again (a no-op); return the target."""
    target = out_dir or fresh_dir(spark, "installs_target")
    installs = read_table(spark, root, "installs").where(F.col("userid").isNotNull() & F.col("appid").isNotNull())
    merge_batches(spark, target, by_day(installs))
    last_day = installs.agg(F.max(F.to_date("received_at"))).first()[0]
    if last_day is not None:
        day = last_day.isoformat()
        merge_batch(spark, target, installs.where(F.to_date("received_at") == F.lit(last_day)), day)
    return _target_rows(spark, target).select(*INSTALL_COLUMNS)


MERGE_INSTALLS_UPSERT_SQL = """
SELECT DISTINCT install_id, userid, appid, installed_at, received_at, platform, country
FROM installs WHERE userid IS NOT NULL AND appid IS NOT NULL
"""
