"""Counts, profiles, summaries and estimates over records and Silver rows.

Every grouping here has a map-side partial aggregate, so a key holding a
large share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import is_measurement, parse_number, upper_type
from assayline.operators.ordering import with_position


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, column: str | Column, name: str | None = None) -> DataFrame:
    """Rows per value of a column; null is its own group."""
    c = F.col(column) if isinstance(column, str) else column
    alias = name or (column if isinstance(column, str) else "value")
    return df.groupBy(c.alias(alias)).agg(F.count(F.lit(1)).alias("rows"))


def ranked_counts(df: DataFrame, column: str | Column, name: str) -> DataFrame:
    """Value counts with a unique rank: most rows first, then value, null last."""
    counts = value_counts(df, column, name)
    ranked = with_position(counts, [F.col("rows").desc(), F.col(name).asc_nulls_last()], "rank")
    return ranked.select(name, "rows", "rank")


def type_frequencies(records: DataFrame) -> DataFrame:
    """Rows per upper-cased (not trimmed) measurement type, ranked."""
    return ranked_counts(records, upper_type("standard_type"), "standard_type")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type, rows, nulls and exact distinct values.

    Nulls and the row count come from one plain aggregate. Distinct values are
    counted column by column, each from a scan of that column alone, so a task
    never holds more than one column's values; repeats are removed with a
    partial aggregate before the shuffle.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    meta = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("nulls"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("m")
    ).select("m.*")
    per_column = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count_distinct(F.col(f.name)).alias("distinct_values")).withColumn("position", F.lit(i + 1))
            for i, f in enumerate(fields)
        ],
    )
    # Both sides hold one row per column.
    out = meta.join(F.broadcast(per_column), "position")
    return out.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        "rows",
        "nulls",
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def approx_distinct(column: str | Column, lg_k: int = 14) -> Column:
    """HyperLogLog distinct estimate of a column's non-null values.

    Values are fed as 64-bit hashes, so every value counts (the sketch
    itself would skip empty text). The sketch is exact while small and has
    a relative standard error near 1.04 / sqrt(2**lg_k) beyond.
    """
    c = F.col(column) if isinstance(column, str) else column
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k))


def approx_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: exact nulls and a HyperLogLog distinct estimate, one pass."""
    cols = df.columns
    totals = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[approx_distinct(c, lg_k).alias(f"_d{i}") for i, c in enumerate(cols)],
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_d{i}").cast("long").alias("approx_distinct"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    ).select("r.*")


def measurement_filter(df: DataFrame, kind: str = "IC50", unit: str = "nM", value: str = "standard_value") -> DataFrame:
    """Rows Gold uses: type exactly ``kind``, a value, units exactly ``unit``."""
    return df.where(is_measurement(F.col("standard_type"), F.col(value), F.col("standard_units"), kind, unit))


def raw_measurements(records: DataFrame, kind: str = "IC50", unit: str = "nM") -> DataFrame:
    """Records upper-cased and parsed, then filtered as Gold filters Silver."""
    typed = records.withColumns(
        {"standard_type": upper_type("standard_type"), "standard_value": parse_number("standard_value")}
    )
    return measurement_filter(typed, kind, unit)


def summarize(
    df: DataFrame,
    keys=("assay_id", "target_id"),
    member: str = "molecule_id",
    value: str = "standard_value",
    with_members: bool = True,
    list_name: str = "molecule_ids",
) -> DataFrame:
    """Per group: sorted member list with repeats, distinct members, mean value.

    Rows are first reduced to one row per (group, member) with its row count
    and value sum, so a group with many repeats ships one row per distinct
    member. The mean is per row, over all of the group's non-null values.
    """
    keys = list(keys)
    per_member = df.groupBy(*keys, member).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_cnt"),
    )
    aggs = []
    if with_members:
        aggs.append(
            F.sort_array(
                F.flatten(
                    F.collect_list(F.when(F.col(member).isNotNull(), F.array_repeat(F.col(member), F.col("_rows").cast("int"))))
                )
            ).alias(list_name)
        )
    aggs += [
        F.count(member).alias("count_distinct_mol_id"),
        F.sum("_rows").alias("measurements"),
        F.try_divide(F.sum("_sum"), F.sum("_cnt").cast("double")).alias("avg_standard_value"),
    ]
    return per_member.groupBy(*keys).agg(*aggs)


def gold_summary(df: DataFrame, with_members: bool = True) -> DataFrame:
    """Gold rows from Gold-filtered rows: one per (assay_id, target_id)."""
    cols = ["assay_id", "target_id"] + (["molecule_ids"] if with_members else []) + [
        "count_distinct_mol_id",
        "avg_standard_value",
    ]
    return summarize(df, with_members=with_members).select(*cols)


def target_rollup(df: DataFrame, with_members: bool = True) -> DataFrame:
    """Per target: sorted molecule list with repeats and non-null molecule count.

    The list holds every measurement of the target, so it grows with the
    target's share of the data; ``with_members=False`` keeps only the count.
    """
    per_member = df.groupBy("target_id", "molecule_id").agg(F.count(F.lit(1)).alias("_rows"))
    aggs = []
    if with_members:
        aggs.append(
            F.sort_array(
                F.flatten(
                    F.collect_list(
                        F.when(F.col("molecule_id").isNotNull(), F.array_repeat(F.col("molecule_id"), F.col("_rows").cast("int")))
                    )
                )
            ).alias("molecule_ids")
        )
    aggs.append(
        F.coalesce(F.sum(F.when(F.col("molecule_id").isNotNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("count_mol_id")
    )
    return per_member.groupBy("target_id").agg(*aggs)


def approx_distinct_members(df: DataFrame, keys=("assay_id", "target_id"), member: str = "molecule_id", lg_k: int = 12) -> DataFrame:
    """Per group: exact row count and a HyperLogLog distinct-member estimate."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(member, lg_k).cast("long").alias("approx_distinct_mol_id"),
    )


def approx_quantiles(df: DataFrame, key: str = "target_id", value: str = "standard_value", accuracy: int = 10000) -> DataFrame:
    """Per group: exact n, approximate median and 90th percentile."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_keys(df: DataFrame, key: str, share: float = 0.02) -> DataFrame:
    """Non-null keys holding at least ``share`` of all rows, with their counts.

    Per-key counts come from a partial aggregate (one small row per key and
    task); the total row count is a separate metadata-cheap count.
    """
    total = df.count()
    threshold = share * total
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(threshold))


def gold_order() -> list[Column]:
    """Ascending mean (NaN after all numbers), then assay and target, nulls first."""
    return [F.col("avg_standard_value").asc(), F.col("assay_id").asc_nulls_first(), F.col("target_id").asc_nulls_first()]


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition of a DataFrame, to size shuffles and writes."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
