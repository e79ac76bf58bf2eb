"""Readers for the input tables and for the current Silver contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.schemas import SILVER_COLUMNS, SNAPSHOT_VERSION

TABLES = (
    "activity_records",
    "feed_pages",
    "feed_replies",
    "landed_pages",
    "targets",
    "silver_history",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_version(history: DataFrame) -> int:
    """The greatest snapshot version; raises on an empty history.

    Reads only the version column; the result is one scalar.
    """
    row = history.agg(F.max(SNAPSHOT_VERSION).alias("v")).first()
    if row is None or row["v"] is None:
        raise ValueError("the snapshot table holds no version")
    return int(row["v"])


def version_rows(history: DataFrame, version: int, keep_version: bool = False) -> DataFrame:
    """Rows of one version; the literal filter reaches the Parquet scan."""
    rows = history.where(F.col(SNAPSHOT_VERSION) == F.lit(version))
    return rows if keep_version else rows.select(*SILVER_COLUMNS)


def current_silver(history: DataFrame, keep_version: bool = False) -> DataFrame:
    """Silver as it is now: the rows of the greatest snapshot version."""
    return version_rows(history, latest_version(history), keep_version)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Silver rows (nine columns) from a data folder's history table."""
    return current_silver(read_table(spark, data_dir, "silver_history"))


# Errors that mean "nothing was written at this path yet".
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Parquet at ``path``, or None when nothing was written there; other errors propagate."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except Exception as err:
        if not any(code in str(err) for code in _NOTHING_THERE):
            raise
        return None


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or no rows when nothing was written there."""
    found = read_parquet_if_present(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)
