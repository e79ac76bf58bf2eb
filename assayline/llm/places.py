"""Numbering rows in a sorted order without moving them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_rows(rows: DataFrame, order: list[Column], path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``place``: 0, 1, 2 ... over all rows in the given order, and write the rows to ``path``, a new folder.

    Sorted ranges of rows are written with their number in the range; the
    sizes of the ranges, one row each, then give where every range begins.
    Rows that are equal in ``order`` come in any order. ``keep`` names the
    columns to write, by default all.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*(keep or rows.columns))
    # The id's lower 33 bits count the rows of a partition.
    number = F.monotonically_increasing_id()
    ranges.withColumns({"_range": F.spark_partition_id(), "_row": number.bitwiseAND(F.lit((1 << 33) - 1))}).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    begins = sizes.select("_range", before.alias("_begin"))
    return stored.join(F.broadcast(begins), "_range").withColumn("place", F.col("_begin") + F.col("_row")).drop("_range", "_row", "_begin")
