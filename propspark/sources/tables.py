"""Reading the raw input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Keeps blanks, quotes and backslashes as they are.
CSV_AS_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with headers, every column as text; an empty field is null.

    Callers select columns by name and cast them.  Line breaks within quotes belong to the value,
    so one file is read by one task.
    """
    return spark.read.options(header=True, multiLine=True, **CSV_AS_IS).csv(path)
