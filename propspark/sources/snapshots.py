"""Scored snapshot runs: run identity from file names, row validity, latest runs, writing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.rules import first_failure, snapshot_rules
from propspark.session import ship_by_value
from propspark.sources.tables import CSV_AS_IS, read_csv

# A well-formed snapshot file name: stamp yyyyMMddHHmmss and an 8-digit lowercase hex hash.
RUN_FILE_PATTERN = r"^predictions_([0-9]{14})_([0-9a-f]{8})\.csv\z"

SNAPSHOT_COLUMNS = [
    "user_id",
    "product_id",
    "is_cold_start",
    "interactions",
    "price",
    "avg_rating",
    "popularity_score",
    "user_affinity_match",
    "recommendation_score",
]


def run_stamp(file_name) -> "F.Column":
    return F.regexp_extract(file_name, RUN_FILE_PATTERN, 1)


def run_identity(file_name="file_name"):
    """(accepted, stamp, run_hash, run_at) columns parsed from a snapshot file name."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    accepted = F.coalesce(fn.rlike(RUN_FILE_PATTERN), F.lit(False))
    stamp = F.when(accepted, F.regexp_extract(fn, RUN_FILE_PATTERN, 1))
    run_hash = F.when(accepted, F.regexp_extract(fn, RUN_FILE_PATTERN, 2))
    run_at = F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return accepted, stamp, run_hash, run_at


def read_prediction_snapshots(raw: DataFrame) -> DataFrame:
    """One row per snapshot file: accepted, run_hash, run_at and its row count."""
    per_file = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    accepted, _, run_hash, run_at = run_identity()
    return per_file.select(
        "file_name",
        accepted.alias("accepted"),
        run_hash.alias("run_hash"),
        run_at.alias("run_at"),
        F.col("rows").cast("bigint"),
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows of accepted runs with ``run_hash``, ``stamp`` and ``run_at`` added."""
    accepted, stamp, run_hash, run_at = run_identity()
    return (
        raw.where(accepted)
        .withColumn("stamp", stamp)
        .withColumn("run_hash", run_hash)
        .withColumn("run_at", run_at)
    )


def runs_in_time(raw: DataFrame) -> DataFrame:
    """(run_at, run_file, run_hash) of the accepted runs; of runs with the same stamp, the one with the largest hash."""
    files = raw.select("file_name").distinct()
    accepted, _, run_hash, run_at = run_identity()
    runs = files.where(accepted).select(run_at.alias("run_at"), F.struct(run_hash.alias("run_hash"), F.col("file_name").alias("run_file")).alias("run"))
    return runs.where("run_at IS NOT NULL").groupBy("run_at").agg(F.max("run").alias("run")).select("run_at", "run.run_file", "run.run_hash")


def runs_by_recency(raw: DataFrame) -> list[str]:
    """File names of accepted runs, newest first (stamp, then hash, descending).

    Only the distinct file names reach the driver: one entry per scoring run.
    Filtering the big table by a literal name afterwards lets Parquet skip row
    groups of other runs.
    """
    files = (
        raw.select("file_name")
        .where(run_identity()[0])
        .distinct()
        .withColumn("stamp", run_stamp(F.col("file_name")))
        .orderBy(F.desc("stamp"), F.desc("file_name"))
    )
    return [r["file_name"] for r in files.collect()]


def run_rows(raw: DataFrame, file_name: str | None) -> DataFrame:
    """Rows of one run (none when ``file_name`` is None) with run columns added."""
    if file_name is None:
        return accepted_rows(raw).where(F.lit(False))
    return accepted_rows(raw.where(F.col("file_name") == file_name))


def latest_run_rows(raw: DataFrame, offset: int = 0) -> DataFrame:
    """Rows of the newest accepted run (``offset=1``: the one before it)."""
    runs = runs_by_recency(raw)
    return run_rows(raw, runs[offset] if len(runs) > offset else None)


def with_first_failed_rule(rows: DataFrame) -> DataFrame:
    return rows.withColumn("failed_rule", first_failure(snapshot_rules()))


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows that pass every snapshot rule."""
    return with_first_failed_rule(rows).where(F.col("failed_rule").isNull()).drop("failed_rule")


def stored_predictions(raw: DataFrame) -> DataFrame:
    """The serving view: valid rows of the latest accepted run, nine snapshot columns."""
    return valid_rows(latest_run_rows(raw)).select(*SNAPSHOT_COLUMNS)


def format_predictions(scored: DataFrame, score: str = "recommendation_score") -> DataFrame:
    """The nine snapshot columns in order; ``is_cold_start`` defaults to false.

    ``score`` names the probability column when it is not yet called
    ``recommendation_score``.  The rows are in no order;
    :func:`export_csv` sorts them.
    """
    cold = F.coalesce(F.col("is_cold_start"), F.lit(False)) if "is_cold_start" in scored.columns else F.lit(False)
    return scored.select(
        "user_id",
        "product_id",
        cold.alias("is_cold_start"),
        F.col("interactions").cast("bigint").alias("interactions"),
        F.col("price").cast("double").alias("price"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        F.col("popularity_score").cast("double").alias("popularity_score"),
        F.col("user_affinity_match").cast("int").alias("user_affinity_match"),
        F.col(score).cast("double").alias("recommendation_score"),
    )


def export_csv(predictions: DataFrame, path: str) -> None:
    """Write the nine columns as CSV, sorted by user_id and product_id, both descending, over all files in name order."""
    ordered = predictions.select(*SNAPSHOT_COLUMNS).orderBy(F.desc("user_id"), F.desc("product_id"))
    ordered.write.options(header=True, quoteAll=True, lineSep="\n", **CSV_AS_IS).csv(path)


def _places(files: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each row's number within its file, from 1; a file is read by one task from its beginning."""
    seen: Counter[str] = Counter()
    for names in files:
        yield names.groupby(names).cumcount() + 1 + names.map(seen)
        seen.update(names.value_counts().to_dict())


def read_export(spark, path: str) -> DataFrame:
    """The records of an export by :func:`export_csv` with their ``position``, counted from 1 over all files."""
    ship_by_value(__name__)
    text = spark.read.options(header=True, multiLine=True, lineSep="\n", **CSV_AS_IS).csv(path)
    records = text.select("*", F.col("_metadata.file_name").alias("file"))
    # Only the record counts of the files are put in order; the records stay where they are read.
    before = F.coalesce(F.sum("count").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = records.groupBy("file").count().select("file", before.alias("before"))
    place = F.pandas_udf(_places, "bigint").asNondeterministic()  # so that no filter is applied before the count
    counted = records.withColumn("place", place("file")).join(F.broadcast(files), "file")
    types = dict(f.split(" ") for f in SNAPSHOT_SCHEMA.split(", ")) | {"user_affinity_match": "INT"}
    return counted.select((F.col("before") + F.col("place")).alias("position"), *[F.col(c).try_cast(types[c].lower()).alias(c) for c in SNAPSHOT_COLUMNS])


def snapshot_location(root: str, stamp: str, run_hash: str) -> str:
    """Run folder for a snapshot: ``<root>/predictions_<stamp>_<hash>``."""
    return f"{root.rstrip('/')}/predictions_{stamp}_{run_hash}"


def write_prediction_snapshot(predictions: DataFrame, root: str, stamp: str, run_hash: str) -> str:
    """Write one scoring run as CSV into a new run folder; an existing folder is an error.

    Files are written in parallel by the executors; ``errorifexists`` keeps
    history from ever being overwritten.
    """
    path = snapshot_location(root, stamp, run_hash)
    predictions.select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").options(header=True, **CSV_AS_IS).csv(path)
    return path


SNAPSHOT_SCHEMA = (
    "user_id STRING, product_id STRING, is_cold_start BOOLEAN, interactions BIGINT, price DOUBLE, "
    "avg_rating DOUBLE, popularity_score DOUBLE, user_affinity_match DOUBLE, recommendation_score DOUBLE"
)


def read_snapshot_folder(spark, path: str) -> DataFrame:
    """Read a run folder written by :func:`write_prediction_snapshot`.

    Columns are read as text and matched by header name, then cast, so a file
    with reordered columns still loads correctly.
    """
    text = read_csv(spark, path)
    types = dict(f.split(" ") for f in SNAPSHOT_SCHEMA.split(", "))
    return text.select(*[F.col(c).try_cast(types[c].lower()).alias(c) for c in SNAPSHOT_COLUMNS])
