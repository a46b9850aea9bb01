"""Stored results: the versioned serving table, monitoring reports and the model table.

All stores are plain Parquet folders written by Spark.  A serving-table version
becomes visible only after its row count has been verified and a commit marker
for it has been written, so readers never see a half-written table and a
refused or failed replacement leaves the previous version readable.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propspark.functions.scoring import FEATURES, LogisticModel

KEYS = ["user_id", "product_id"]

# A serving table has so many parts and one more for each ROWS_PER_PART rows.
LEAST_PARTS = 8
ROWS_PER_PART = 2_000_000

_MARKS = "version INT, attempt STRING, folder STRING, parts INT"


class RefusedInput(ValueError):
    """Raised when a serving-table replacement is refused; the old version stays current.

    ``reason`` names the broken rule in one word.
    """

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_rows(rows: DataFrame, root: str) -> None:
    """Add a few rows to a small table.  Each writer has a folder of its own: jobs that append to one folder at once break each other's output."""
    rows.coalesce(1).write.parquet(f"{root.rstrip('/')}/{uuid.uuid4().hex}")


def appended_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows added by :func:`append_rows`; none before the first."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)


@dataclass(frozen=True)
class _Version:
    """A committed version of a serving table: the folders that hold its rows, and the number of parts that users are dealt to."""

    number: int
    folders: list[str]
    parts: int | None


def _committed(spark: SparkSession, table_root: str) -> _Version | None:
    """The latest committed version of a serving table, or None before the first one."""
    marks = appended_rows(spark, f"{table_root}/_committed", _MARKS)
    # Markers without a folder or attempt stand for versions that were written whole into one folder.
    folder = F.coalesce("folder", F.concat(F.lit("version="), "version")).alias("folder")
    versions = marks.select("version", F.coalesce("attempt", folder).alias("attempt"), folder, "parts").groupBy("version", "attempt", "parts").agg(F.collect_list("folder").alias("folders"))
    row = versions.orderBy(F.desc("version"), F.desc("attempt")).first()
    return None if row is None else _Version(row["version"], row["folders"], row["parts"])


def _commit(spark: SparkSession, table_root: str, version: _Version, attempt: str) -> None:
    rows = [(version.number, attempt, folder, version.parts) for folder in version.folders]
    append_rows(spark.createDataFrame(rows, _MARKS), f"{table_root}/_committed")


def _read(spark: SparkSession, table_root: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table_root}/data/{folder}" for folder in folders])


def read_users(spark: SparkSession, table_root: str, users: DataFrame) -> DataFrame | None:
    """The rows of some users (user_id); only the parts that they lie in are read."""
    found = _committed(spark, table_root)
    if found is None or found.parts is None:
        return None if found is None else _read(spark, table_root, found.folders).join(users.select("user_id"), "user_id", "left_semi")
    wanted = {f"part={row[0]}" for row in users.select(_part(found.parts)).distinct().collect()}
    folders = [folder for folder in found.folders if folder.rpartition("/")[2] in wanted]
    rows = _read(spark, table_root, folders) if folders else _read(spark, table_root, found.folders[:1]).where("false")
    return rows.join(users.select("user_id"), "user_id", "left_semi")


def _write_parts(rows: DataFrame, table_root: str, attempt: str, parts: int) -> list[str]:
    """Write rows below a folder of their own, one sub-folder for each part, and return those sub-folders."""
    dealt = rows.withColumn("part", _part(parts)).repartition("part").sortWithinPartitions("part", *KEYS)
    dealt.write.mode("errorifexists").partitionBy("part").parquet(f"{table_root}/data/{attempt}")
    written = rows.sparkSession.read.parquet(f"{table_root}/data/{attempt}").select("part").distinct().collect()
    return [f"{attempt}/part={row['part']}" for row in written]


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")


def _require_new_pairs(rows: DataFrame) -> int:
    """The number of rows; none at all, or a repeated (user_id, product_id), is refused."""
    check = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*KEYS).alias("pairs")).first()
    if not check["rows"]:
        raise RefusedInput("empty", "refusing to replace rows of the serving table with none")
    if check["pairs"] != check["rows"]:
        raise RefusedInput("duplicate", f"refusing rows with repeated pairs: {check['rows']} rows, {check['pairs']} distinct pairs")
    return check["rows"]


def _require_stored(expected: int, stored: int) -> None:
    if stored != expected:
        raise RefusedInput("verification", f"verification failed: wrote {expected} rows, read back {stored}")


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """Largest committed version of a serving table, or None before the first one."""
    found = _committed(spark, table_root)
    return None if found is None else found.number


def read_serving_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    found = _committed(spark, table_root)
    return None if found is None else _read(spark, table_root, found.folders)


def replace_serving_table(spark: SparkSession, new: DataFrame, table_root: str) -> dict:
    """Replace the serving table with ``new``; returns written, inserted, updated, deleted, stored.

    Empty input or a repeated (user_id, product_id) is refused before anything
    is written.  Every attempt writes to a folder of its own, which only the commit
    marker names, so an interrupted one leaves the table as it was and blocks no later
    one.  Users are dealt to parts by hash, and a part is sorted by user, so a user's rows
    sit together, Parquet statistics prune lookups, and an update rewrites few parts.
    """
    rows = _require_new_pairs(new)
    old = _committed(spark, table_root)
    number = 1 if old is None else old.number + 1
    attempt, parts = f"{number}-{uuid.uuid4().hex}", LEAST_PARTS + rows // ROWS_PER_PART
    version = _Version(number, _write_parts(new, table_root, attempt, parts), parts)
    stored = _read(spark, table_root, version.folders)
    _require_stored(rows, stored.count())
    if old is None:
        inserted, updated, deleted = rows, 0, 0
    else:
        before = _read(spark, table_root, old.folders).select(*KEYS, F.lit(True).alias("before"))
        both = stored.select(*KEYS, F.lit(True).alias("after")).join(before, KEYS, "full")
        kinds = [F.count_if(F.expr("before IS NULL")), F.count_if(F.expr("before AND after")), F.count_if(F.expr("after IS NULL"))]
        inserted, updated, deleted = both.agg(*[k.alias(f"n{i}") for i, k in enumerate(kinds)]).first()
    _commit(spark, table_root, version, attempt)
    return {"written": rows, "inserted": inserted, "updated": updated, "deleted": deleted, "stored": rows}


def update_serving_table(spark: SparkSession, changed: DataFrame, table_root: str) -> dict:
    """Put the rows of ``changed`` into the serving table, in place of those with the same pair.

    Only the parts that hold a user of ``changed`` are read and written again; the new version
    takes all others from where they lie.  As with a replacement, readers see the old version until
    the new one is committed, and repeated pairs are refused.  Returns the parts rewritten and kept.
    """
    old = _committed(spark, table_root)
    if old is None or old.parts is None:
        raise RefusedInput("missing", "there is no serving table in parts to update; replace it first")
    _require_new_pairs(changed)
    touched = {f"part={row[0]}" for row in changed.select(_part(old.parts)).distinct().collect()}
    kept = [folder for folder in old.folders if folder.rpartition("/")[2] not in touched]
    read_again = [folder for folder in old.folders if folder not in kept]
    merged = changed
    if read_again:
        stored = _read(spark, table_root, read_again)
        merged = stored.join(changed.select(*KEYS), KEYS, "left_anti").select(*stored.columns).unionByName(changed)
    attempt = f"{old.number + 1}-{uuid.uuid4().hex}"
    written = _write_parts(merged, table_root, attempt, old.parts)
    _require_stored(merged.count(), _read(spark, table_root, written).count())
    _commit(spark, table_root, _Version(old.number + 1, kept + written, old.parts), attempt)
    return {"rewritten": len(written), "kept": len(kept)}


def write_monitoring_reports(reports: DataFrame, root: str) -> None:
    """Append reports, one folder per run hash; a second write of a run adds rows."""
    reports.write.mode("append").partitionBy("run_hash").parquet(root)


def read_monitoring_reports(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Reports as written; with a given schema a run hash of digits stays text."""
    return spark.read.schema(schema).parquet(root)


MODEL_SCHEMA = (
    "version INT, tag STRING, feature_cols ARRAY<STRING>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, "
    "coefficients ARRAY<DOUBLE>, intercept DOUBLE, accuracy DOUBLE, roc_auc DOUBLE, n_train BIGINT, n_test BIGINT"
)

_SERVED = "promotion INT, version INT"
CLAIM_SECONDS = 300


def _claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; of several jobs that try, one succeeds."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(p.getParent())
    return fs.createNewFile(p)


def latest_model_version(spark: SparkSession, models_root: str) -> int:
    """The largest stored version, 0 before the first one."""
    return appended_rows(spark, models_root, MODEL_SCHEMA).agg(F.max("version")).first()[0] or 0


def _write_model(spark: SparkSession, models_root: str, version: int, tag: str, means, scales, coefficients, intercept, accuracy, roc_auc, n_train, n_test) -> DataFrame:
    row = spark.createDataFrame(
        [(version, tag, list(FEATURES), [float(x) for x in means], [float(x) for x in scales], [float(x) for x in coefficients], float(intercept),
          None if accuracy is None else float(accuracy), None if roc_auc is None else float(roc_auc), int(n_train), int(n_test))],
        MODEL_SCHEMA,
    )
    append_rows(row, models_root)
    return row


def append_model(spark: SparkSession, models_root: str, tag: str, means, scales, coefficients, intercept, accuracy, roc_auc, n_train, n_test) -> DataFrame:
    """Append one model version (parameters, scaler and feature order together).

    Each version is claimed before it is written, so jobs that store models at the same time get
    different ones; a job that breaks off leaves a gap.
    """
    version = latest_model_version(spark, models_root) + 1
    while not _claim(spark, f"{models_root.rstrip('/')}_claims/{version}"):
        version += 1
    return _write_model(spark, models_root, version, tag, means, scales, coefficients, intercept, accuracy, roc_auc, n_train, n_test)


def store_first_model(spark: SparkSession, models_root: str, model: LogisticModel) -> None:
    """Store ``model`` as version 1 when the table holds no version yet; jobs that do so at once write the same row."""
    if not latest_model_version(spark, models_root):
        _write_model(spark, models_root, 1, "fixed", model.means, model.scales, model.coefficients, model.intercept, None, None, 0, 0)


def served_model_version(spark: SparkSession, models_root: str) -> int:
    """The version that was promoted last; version 1 before the first promotion."""
    return _promotions(spark, models_root)[1]


def _promotions(spark: SparkSession, models_root: str) -> tuple[int, int]:
    """How many promotions there were, and the version that the last one put into service."""
    last = appended_rows(spark, models_root.rstrip("/") + "_served", _SERVED).orderBy(F.desc("promotion")).first()
    return (last["promotion"], last["version"]) if last else (0, 1)


def promote_model(spark: SparkSession, models_root: str, version: int, instead_of: int) -> bool:
    """Put ``version`` into service if ``instead_of`` is the served one; tells whether it did.

    Promotions are numbered, and each number is claimed by one job, so of several that compared
    their models with the same served version only one succeeds.  The claim of a job that broke off
    before it recorded its promotion lapses after `CLAIM_SECONDS`.
    """
    number, served = _promotions(spark, models_root)
    if served != instead_of:
        return False
    claims = models_root.rstrip("/") + "_claims"
    slot = int(time.time()) // CLAIM_SECONDS
    if _exists(spark, f"{claims}/promotion-{number + 1}-{slot - 1}") or not _claim(spark, f"{claims}/promotion-{number + 1}-{slot}"):
        return False
    append_rows(spark.createDataFrame([(number + 1, version)], _SERVED), models_root.rstrip("/") + "_served")
    return True


def load_model(spark: SparkSession, models_root: str, version: int):
    """Parameters of one stored version; an unknown version is an error."""
    rows = appended_rows(spark, models_root, MODEL_SCHEMA).where(F.col("version") == version).distinct().limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model version {version} not found")
    return rows[0]
