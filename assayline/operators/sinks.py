"""Writers: Parquet (flat and partitioned), JSON Lines, and catalog tables.

Named tables are created as external tables at a folder the caller gives,
so a job decides where its files live and never writes into a default
warehouse folder. Writers refuse to touch an existing path unless
``replace=True``; jobs pass it only for folders they created in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.schemas import RECORD_SCHEMA


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a flat Parquet dataset; ``replace`` replaces earlier output there."""
    df.write.mode(_mode(replace)).parquet(path)


def write_partitioned(df: DataFrame, path: str, columns, replace: bool = False, max_records_per_file: int = 5_000_000) -> None:
    """Write a Parquet dataset partitioned by ``columns`` (static replace with ``replace``).

    Rows are first brought together by the partition columns, with small
    values sharing a task and large ones split over several, so the number of
    files grows with the data and not with the number of tasks.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode(_mode(replace))
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*columns)
        .parquet(path)
    )


def write_json_lines(df: DataFrame, path: str, partition_by=None, replace: bool = False) -> None:
    """Write a JSON Lines dataset with null fields as explicit nulls."""
    writer = df.write.mode(_mode(replace)).option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema=RECORD_SCHEMA) -> DataFrame:
    """Read JSON Lines with a declared schema; a malformed line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", replace: bool = False) -> None:
    """Create (or with ``replace``, replace) a named external table stored at ``path``."""
    df.write.format(fmt).mode(_mode(replace)).option("path", path).saveAsTable(name)


def create_table_if_absent(spark: SparkSession, name: str, path: str, query: str, fmt: str = "parquet") -> None:
    """CREATE TABLE IF NOT EXISTS ... AS query: an existing table is left as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}' AS {query}")
