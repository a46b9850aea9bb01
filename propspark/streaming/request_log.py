"""Request-log streams: exactly-once ingestion and per-instance running metrics.

Both jobs read shipped log lines as a file stream (a folder that receives new
Parquet files, or a glob), keep their progress in a checkpoint below the shared
work folder and can be stopped and restarted at any micro-batch.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators.request_metrics import LAST_N, latency_stats, latest_hours, request_counters
from propspark.session import new_run_folder
from propspark.sources import logs


# Files read per micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 100

_STORED = (
    "line_id BIGINT, instance STRING, ts TIMESTAMP, latency_ms DOUBLE, is_error BOOLEAN, is_cold_start BOOLEAN, "
    "_key STRING, batch_id BIGINT, _day DATE"
)
_TOTALS = ["requests_total", "errors_total", "cold_start_total"]


def _stream_path(path: str) -> str:
    """File streams list a folder or a glob; a single file is turned into a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    schema = "line_id BIGINT, instance STRING, shipped_at TIMESTAMP, line STRING"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(_stream_path(path))


def _line_key():
    """Identity of a shipped text per instance (copies re-shipped under a new line_id share it)."""
    return F.sha2(F.concat_ws("\u0001", F.col("instance"), F.col("line")), 256)


def _store_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store a micro-batch's records and other lines; a replayed batch replaces its own output.

    Copies of a line share its text and so its timestamp: records lie in folders by the
    day of that timestamp, so that copies can be looked up among one day's records.
    """
    records = logs.request_records(batch.withColumn("_key", _line_key()), keep=["_key"])
    day = F.coalesce(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    records.withColumn("_day", day).write.mode("overwrite").partitionBy("_day").parquet(f"{root}/records/batch_id={batch_id}")
    logs.quarantined_lines(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")


def _stored_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{root}/records")


def _first_copies(records: DataFrame) -> DataFrame:
    """One record per shipped text: the copy with the lowest line_id."""
    return records.groupBy("_key").agg(F.min(F.struct(*logs.RECORD_COLUMNS)).alias("r")).select("_key", "r.*")


def _start(stream: DataFrame, handle, root: str, available_now: bool, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_request_log_ingest(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start the ingestion stream into ``root``; returns the StreamingQuery.

    Every micro-batch only appends its own records, in a folder named by its id that a
    replay after a failure overwrites.  Copies shipped again later are merged by
    :func:`read_ingested`, so the lowest line_id counts whatever the order of arrival.
    """
    return _start(read_log_stream(spark, source, files_per_batch), lambda batch, batch_id: _store_batch(batch, batch_id, root), root, available_now)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The request log: one record per shipped text, at its lowest line_id."""
    return _first_copies(_stored_records(spark, root)).select(*logs.RECORD_COLUMNS)


def run_request_log_ingest_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    root = root or new_run_folder(spark, "request_log_stream")
    start_request_log_ingest(spark, source, root).awaitTermination()
    return read_ingested(spark, root)


# Seen texts are kept on disk, and a micro-batch writes down only what it changed.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the queries started within; those before come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _seen_once(lines: DataFrame, forget_after: str | None) -> DataFrame:
    """For every text in a micro-batch: the copy with the lowest line_id so far, and whether the text is new."""
    records = logs.request_records(lines.withColumn("_key", _line_key()), keep=["_key"], first_copy=False)
    keys = ["_key"]
    if forget_after:  # copies of a text have its timestamp
        records, keys = records.withWatermark("ts", forget_after), ["_key", "ts"]
    records = records.withColumn("now", F.current_timestamp())  # the same in a whole micro-batch
    seen = records.groupBy(*keys).agg(F.min(F.struct(*logs.RECORD_COLUMNS)).alias("r"), F.min("now").alias("first"), F.max("now").alias("last"))
    return seen.select("_key", "r.*", (F.col("first") == F.col("last")).alias("is_new"))


def _metrics_batch(root: str, last_n: int):
    """Add a micro-batch to the totals and latest latencies that the one before it left."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = f"{root}/seen/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(seen)
        own = spark.read.schema(batch.schema).parquet(seen)
        totals = request_counters(own.where("is_new"))
        recent = own.drop("is_new")
        if batch_id > 0:
            before = f"batch_id={batch_id - 1}"
            totals = totals.union(spark.read.parquet(f"{root}/snapshots/{before}").select("instance", *_TOTALS))
            recent = recent.union(spark.read.parquet(f"{root}/latest/{before}"))
        # Whole hours are kept, so a copy with a lower line_id can't bring back a record left out before.
        latest = f"{root}/latest/batch_id={batch_id}"
        latest_hours(_first_copies(recent), last_n).write.mode("overwrite").parquet(latest)
        totals = totals.groupBy("instance").agg(*[F.sum(c).alias(c) for c in _TOTALS])
        snapshot = totals.join(latency_stats(spark.read.parquet(latest), last_n), "instance", "left").fillna(0)
        snapshot.write.mode("overwrite").parquet(f"{root}/snapshots/batch_id={batch_id}")

    return handle


def start_request_metrics(
    spark: SparkSession,
    source: str,
    root: str,
    last_n: int = LAST_N,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    forget_after: str | None = None,
):
    """Start the per-instance metrics stream; every micro-batch stores a new snapshot.

    Lifetime totals and the hours with the ``last_n`` latest latencies are tables below
    ``root``, one version per micro-batch.  Texts shipped again count once, and late lines are
    placed by timestamp exactly as a batch run would.

    Which texts were seen is kept in Spark's state store, so a micro-batch costs the same however
    much was read before.  The store grows with the log unless ``forget_after``, such as '30 days', is
    given: texts so much older than the newest are then forgotten, and lines that arrive later than that are left out.
    """
    lines = _seen_once(read_log_stream(spark, source, files_per_batch), forget_after)
    with _settings(spark, _STATE):
        return _start(lines, _metrics_batch(root, last_n), root, available_now, "update")


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored snapshot, one row per instance."""
    snaps = spark.read.parquet(f"{root}/snapshots")
    newest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def run_request_metrics_stream(spark: SparkSession, source: str, root: str | None = None, last_n: int = LAST_N) -> DataFrame:
    root = root or new_run_folder(spark, "request_metrics_stream")
    start_request_metrics(spark, source, root, last_n).awaitTermination()
    return latest_metrics(spark, root)
