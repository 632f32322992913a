"""Session-level helpers: where jobs may write, and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write below this folder, which a
    cluster points at shared storage. The setting is read, never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that write intermediate tables"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/kestrel/{name}-{uuid.uuid4().hex}"


def pinned(df: DataFrame, name: str = "pinned") -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint folder and read it back,
    cutting its lineage.

    Needed when a plan assigns rows to slices from ``spark_partition_id()`` after a range
    shuffle and then reads that assignment from two branches: range bounds are sampled
    from rows whose order after an earlier shuffle is not fixed, so re-running the shuffle
    could put a row in a different slice. The written table lives on the shared storage
    named by ``spark.checkpoint.dir``, so it survives lost executors. The shuffle files behind
    it are removed once it is written, so a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        # a frame keeps the setting it was made under, so the write needs a new one
        df.select("*").write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let tables stored inside the block pass at most ``rows`` rows at once to Python.

    A batch is held by the executor and by its Python worker, so rows of many kilobytes need
    small batches. A session that asks for still smaller ones keeps them.
    """
    before = spark.conf.get(_BATCH_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)
