"""Streaming jobs over install events arriving as Parquet files in arrival order.

Shared shape of every job:

* the stream is read with the declared schema (no inference on a stream);
* event time is ``installed_at``; watermarks need an instant, so the zone-less value is
  converted through epoch microseconds (no session time zone involved) and converted
  back on output;
* windowed jobs drop re-deliveries with ``dropDuplicatesWithinWatermark`` on
  ``install_id``, whose state is bounded by the 7-day watermark; ingestion keeps every
  seen id, since it must never let a late re-delivery through;
* nothing already written is deleted or overwritten: ingestion uses Spark's file sink,
  whose commit log makes each micro-batch's files visible exactly once; aggregations run
  in update mode and append the current value of every key a batch changed, tagged with
  the batch id, to a changelog. A batch replayed after a failure appends identical rows
  again, and the final table keeps, per key, one row from the latest batch, so replays
  never change the result; the checkpoint makes a restart resume where the last
  committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from kestrel.sources.tables import SCHEMAS

WATERMARK = "7 days"
INSTALL_COLUMNS = ["install_id", "userid", "appid", "installed_at", "received_at", "platform", "country"]
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def ntz_to_instant(c: Column | str) -> Column:
    """Zone-less timestamp to an instant with the same wall-clock value in UTC."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col))


def instant_to_ntz(c: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))


def read_install_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Install events from the Parquet files of ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS["installs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop re-deliveries (same install_id) within the 7-day event-time watermark; adds the
    instant ``event_time`` used by watermarks and windows."""
    timed = stream.withColumn("event_time", ntz_to_instant("installed_at"))
    return timed.withWatermark("event_time", WATERMARK).dropDuplicatesWithinWatermark(["install_id"])


def _run(
    query_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
    max_batches: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query into ``sink``; with ``available_now`` process everything
    present and stop, otherwise stop after ``max_batches`` micro-batches.

    ``state_partitions`` sizes the state store of a new query: Spark takes the number of
    state partitions from ``spark.sql.shuffle.partitions`` at the first start and keeps it
    in the checkpoint for every restart, so it is set only while the query runs.
    """
    spark = query_df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        writer = query_df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
        _await(writer, available_now, max_batches)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _append(
    query_df: DataFrame, path: str, checkpoint_dir: str, available_now: bool, max_batches: int | None,
    state_partitions: int | None, partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of a streaming query to the Parquet table ``path``, each exactly once. The other
    arguments are those of ``_run``."""
    spark = query_df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        writer = query_df.writeStream.format("parquet").partitionBy(*partition_by).outputMode("append")
        _await(writer.option("path", path).option("checkpointLocation", checkpoint_dir), available_now, max_batches)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _await(writer, available_now: bool, max_batches: int | None) -> None:
    """Start ``writer``; with ``available_now`` process everything present and stop,
    otherwise stop after ``max_batches`` micro-batches with input."""
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            query.awaitTermination(1)
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if max_batches is not None and len(done) >= max_batches:
                break
            if query.exception() is not None:
                raise query.exception()
    finally:
        query.stop()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let new streaming queries started inside the block keep their state in RocksDB, on local disk.

    Spark's default store holds all state in memory, twice, and copies it for every batch. That is
    faster for state that a watermark bounds, but not for state that only grows.
    """
    previous = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _batch_writer(target: str, columns: Sequence[str] | None = None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*columns) if columns else batch
        out.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(target)

    return write


def _latest_per_key(spark: SparkSession, changelog: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the row written by the latest batch."""
    rows = spark.read.schema(schema + ", _batch long").parquet(changelog)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch")


# --- ingest -------------------------------------------------------------------------------

def ingest_installs(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, max_batches: int | None = None,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Append de-duplicated installs to ``<out_dir>/events`` (partition ``kind=installs``);
    rows without user or app go to ``kind=quarantine``. Returns the installs as written.

    A re-delivery is any row whose install_id was seen before, however late it arrives,
    so the seen ids are kept as keyed state without a watermark (no row is ever dropped
    as late). The state grows with the number of distinct ids, so it is kept on disk, spread
    over the state-store partitions.
    Restarting with the same ``out_dir`` resumes from the checkpoint: no row is lost and
    none is written twice.
    """
    ded = read_install_stream(spark, source_dir, files_per_batch).dropDuplicates(["install_id"])
    kind = F.when(F.col("userid").isNotNull() & F.col("appid").isNotNull(), "installs").otherwise("quarantine")
    events = ded.select(*INSTALL_COLUMNS, kind.alias("kind"))
    with _state_on_disk(spark):
        _append(events, f"{out_dir}/events", f"{out_dir}/_checkpoint", available_now, max_batches, state_partitions, ["kind"])
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str, kind: str = "installs") -> DataFrame:
    """The ingested installs (or, with ``kind='quarantine'``, the set-aside rows); only
    files committed by the sink are read."""
    events = spark.read.schema(SCHEMAS["installs"] + ", kind string").parquet(f"{out_dir}/events")
    return events.where(F.col("kind") == kind).select(*INSTALL_COLUMNS)


# --- hourly installs and users per app ----------------------------------------------------

HOURLY_SCHEMA = "appid string, window_start timestamp, window_end timestamp, userid string, n long"


def hourly_app_installs(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, max_batches: int | None = None,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Installs and installing users per app and hour of event time.

    The stream keeps one counter per (app, hour, user) in watermark-bounded state, so the
    distinct-user count stays exact; the final table adds the counters per (app, hour).
    """
    ded = deduplicated(read_install_stream(spark, source_dir, files_per_batch)).where(F.col("appid").isNotNull())
    counts = ded.groupBy("appid", F.window("event_time", "1 hour"), "userid").agg(F.count(F.lit(1)).alias("n"))
    flat = counts.select(
        "appid", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "userid", "n"
    )
    _run(flat, _batch_writer(f"{out_dir}/changes"), f"{out_dir}/_checkpoint", "update", available_now, max_batches, state_partitions)
    return read_hourly(spark, out_dir)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest_per_key(spark, f"{out_dir}/changes", ["appid", "window_start", "userid"], HOURLY_SCHEMA)
    agg = latest.groupBy("appid", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("installs"), F.count("userid").cast("bigint").alias("users")
    )
    return agg.select(
        "appid", instant_to_ntz("window_start").alias("window_start"), instant_to_ntz("window_end").alias("window_end"),
        "installs", "users",
    )


# --- sliding platform counts --------------------------------------------------------------

SLIDING_SCHEMA = "platform string, window_start timestamp, window_end timestamp, installs long"


def sliding_platform_counts(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, max_batches: int | None = None,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Installs per platform over one-day windows sliding every six hours (windows start at
    multiples of 6 hours from the epoch)."""
    ded = deduplicated(read_install_stream(spark, source_dir, files_per_batch))
    counts = ded.groupBy("platform", F.window("event_time", "1 day", "6 hours")).agg(
        F.count(F.lit(1)).alias("installs")
    )
    flat = counts.select(
        "platform", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "installs"
    )
    _run(flat, _batch_writer(f"{out_dir}/changes"), f"{out_dir}/_checkpoint", "update", available_now, max_batches, state_partitions)
    return read_sliding(spark, out_dir)


def read_sliding(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest_per_key(spark, f"{out_dir}/changes", ["platform", "window_start"], SLIDING_SCHEMA)
    return latest.select(
        "platform", instant_to_ntz("window_start").alias("window_start"), instant_to_ntz("window_end").alias("window_end"),
        F.col("installs").cast("bigint"),
    )


# --- running per-app totals ---------------------------------------------------------------

TOTALS_SCHEMA = "appid string, userid string, n long, first_at timestamp, last_at timestamp"


def app_running_totals(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, max_batches: int | None = None,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Per-app installs, distinct users and first and last install time since the stream
    began. State holds one row per (app, user), which is what an exact distinct-user
    count needs; totals only grow from one batch to the next."""
    ded = deduplicated(read_install_stream(spark, source_dir, files_per_batch)).where(F.col("appid").isNotNull())
    per_user = ded.groupBy("appid", "userid").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    _run(per_user, _batch_writer(f"{out_dir}/changes"), f"{out_dir}/_checkpoint", "update", available_now, max_batches, state_partitions)
    return read_totals(spark, out_dir)


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest_per_key(spark, f"{out_dir}/changes", ["appid", "userid"], TOTALS_SCHEMA)
    agg = latest.groupBy("appid").agg(
        F.sum("n").cast("bigint").alias("installs"),
        F.count("userid").cast("bigint").alias("users"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return agg.select(
        "appid", "installs", "users",
        instant_to_ntz("first_at").alias("first_installed_at"), instant_to_ntz("last_at").alias("last_installed_at"),
    )
