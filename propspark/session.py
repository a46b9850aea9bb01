"""Session-level helpers: where jobs keep their working tables, size-checked broadcasts, and shipping of helpers."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that the library will mark for broadcast.  Catalog-sized
# inputs (hundreds of rows) pass; anything that grows with the event data does
# not, and is joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables: the session's ``spark.checkpoint.dir``.

    A session without that setting may name the folder with
    ``SparkContext.setCheckpointDir``.  Without either there is no folder that all
    executors are known to share, so the job stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder below the work root for one job run."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows now.

    The check reads at most ``max_rows + 1`` rows each time it is asked, so a table
    that has grown is never broadcast on the strength of an earlier answer.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and return it as read back."""
    path = new_run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module: str) -> None:
    """Pickle the functions of a module by value, so executors need no installed copy of it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])
