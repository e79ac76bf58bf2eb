"""Jobs over the Silver table and its snapshot history.

Silver is the greatest version of ``silver_history``; reading it filters on
a literal version, which reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.functions.measures import out_of_range, presence_label, value_negative
from assayline.operators import analytics, quality, sinks, snapshots
from assayline.operators.ordering import top_rows
from assayline.operators.similarity import similar_sets
from assayline.plans.silver_build import to_silver
from assayline.schemas import RECORD_FIELDS, SILVER_COLUMNS, SILVER_SCHEMA, SNAPSHOT_VERSION
from assayline.sources.tables import current_silver, read_silver, read_table, version_rows
from assayline.sources.workspace import run_dir, run_table_name

STATUS = "activity_value_status"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table of a data folder: every Silver version written."""
    return read_table(spark, data_dir, "silver_history")


def gold_rows(spark: SparkSession, data_dir: str, kind: str = "IC50", unit: str = "nM") -> DataFrame:
    """Current Silver rows that Gold uses: ``kind`` measurements with a value, in ``unit``."""
    return analytics.measurement_filter(read_silver(spark, data_dir), kind, unit)


def label_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Silver with activity_value_status: missing when the value is null, else present."""
    return read_silver(spark, data_dir).withColumn(STATUS, presence_label("standard_value"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Silver rows per value presence label."""
    return analytics.value_counts(label_presence(spark, data_dir), STATUS)


def filter_by_type(spark: SparkSession, data_dir: str, kind: str = "KI") -> DataFrame:
    """Id and value of current Silver measurements of one type (exact match)."""
    silver = read_silver(spark, data_dir)
    return silver.where(F.col("standard_type") == F.lit(kind)).select("activity_id", "standard_value")


def partitioned_scan(spark: SparkSession, data_dir: str, kind: str = "IC50") -> DataFrame:
    """Write Silver partitioned by type, then read back only one type's folder."""
    path = f"{run_dir(spark, 'silver_by_type')}/silver"
    sinks.write_partitioned(read_silver(spark, data_dir), path, ["standard_type"], replace=True)
    stored = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return stored.where(F.col("standard_type") == F.lit(kind)).select(*SILVER_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` current Silver rows with the lowest activity ids."""
    return top_rows(read_silver(spark, data_dir), [F.col("activity_id").asc()], n)


def filter_measurements(spark: SparkSession, data_dir: str, kind: str = "IC50", unit: str = "nM") -> DataFrame:
    """The current Silver measurements Gold summarises."""
    return gold_rows(spark, data_dir, kind, unit).select(
        "activity_id", "molecule_id", "target_id", "standard_value", "assay_id"
    )


def target_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: the molecules measured as IC50 in nM, repeats included, and their count."""
    return analytics.target_rollup(gold_rows(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (assay, target) pairs with IC50 measurements in nM; nulls equal."""
    return gold_rows(spark, data_dir).select("assay_id", "target_id").distinct()


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Silver rows whose value is null or below zero."""
    v = F.col("standard_value")
    return quality.count_violations(read_silver(spark, data_dir), "value_null_or_negative", v.isNull() | value_negative(v))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Silver rows whose log potency lies outside 0 to 14 (NaN counts as outside)."""
    return quality.count_violations(read_silver(spark, data_dir), "potency_out_of_range", out_of_range(F.col("log_potency")))


def approx_distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (assay, target): exact rows and an estimate of distinct molecules."""
    return analytics.approx_distinct_members(gold_rows(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: exact count and approximate median and 90th percentile of IC50 values."""
    return analytics.approx_quantiles(gold_rows(spark, data_dir))


def potency_by_target(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 14.0) -> DataFrame:
    """Per target: Silver measurements with a log potency in [lo, hi], their mean and approximate median.

    Out-of-range, NaN and missing potencies are left out; the median comes
    from a quantile sketch (rank error about 1 / 10000 of the group).
    """
    p = F.col("log_potency")
    kept = read_silver(spark, data_dir).where(p.isNotNull() & ~F.isnan(p) & (p >= F.lit(lo)) & (p <= F.lit(hi)))
    return kept.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.avg(p).alias("mean_log_potency"),
        F.percentile_approx(p, 0.5, 10000).alias("median_log_potency"),
    )


def potency_mismatches(spark: SparkSession, data_dir: str, tolerance: float = 0.015) -> DataFrame:
    """Current Silver rows in nM whose log potency contradicts their value.

    A value of v nM has the log potency 9 - log10(v). Differences up to
    ``tolerance`` come from rounding to two decimals.
    """
    v, p = F.col("standard_value"), F.col("log_potency")
    finite = (v > 0) & (v < float("inf"))
    rows = read_silver(spark, data_dir).where((F.col("standard_units") == "nM") & finite & p.isNotNull() & ~F.isnan(p))
    expected = rows.withColumn("expected_log_potency", 9 - F.log10(v))
    return expected.where(F.abs(p - F.col("expected_log_potency")) > tolerance).select(
        "activity_id", "standard_type", "standard_value", "log_potency", "expected_log_potency"
    )


def molecule_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per molecule measured on several targets: the strongest one and how far the next lies behind.

    Targets are compared by their mean IC50 in nM; ties go to the smaller id.
    Values that form no ratio (zero, negative, NaN, infinite) are left out.
    """
    v = F.col("standard_value")
    rows = gold_rows(spark, data_dir).where((v > 0) & (v < float("inf"))).dropna(subset=["molecule_id", "target_id"])
    means = rows.groupBy("molecule_id", "target_id").agg(F.avg(v).alias("best_avg"))
    # A molecule has at most one row per target here, so its window stays small.
    molecule = Window.partitionBy("molecule_id")
    strongest = molecule.orderBy("best_avg", "target_id")
    ranked = means.select(
        "molecule_id",
        F.count(F.lit(1)).over(molecule).alias("targets"),
        F.col("target_id").alias("best_target_id"),
        "best_avg",
        F.lead("best_avg").over(strongest).alias("next_avg"),
        F.row_number().over(strongest).alias("place"),
    )
    return ranked.where("place = 1 AND targets > 1").drop("place").withColumn("selectivity", F.col("next_avg") / F.col("best_avg"))


# Writes and read-backs ----------------------------------------------------------


def similar_targets(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Pairs of targets measured with largely the same molecules."""
    pairs = similar_sets(read_silver(spark, data_dir), "target_id", "molecule_id", threshold, run_dir(spark, "similar_targets"))
    return pairs.select(
        F.col("owner_a").alias("target_a"),
        F.col("owner_b").alias("target_b"),
        F.col("size_a").alias("molecules_a"),
        F.col("size_b").alias("molecules_b"),
        "shared",
        "similarity",
    )


def reconcile(before: DataFrame, after: DataFrame, column: str = STATUS) -> DataFrame:
    """Counts per value on both sides; null matches null; absent counts 0."""
    b = analytics.value_counts(before, column).withColumnRenamed("rows", "rows_before")
    a = analytics.value_counts(after, column).withColumnRenamed("rows", "rows_after")
    joined = b.join(a, b[column].eqNullSafe(a[column]), "full_outer")
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    rows_after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(b[column], a[column]).alias(column),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_after - rows_before).alias("difference"),
    )


def reconcile_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled Silver rows as a named table and compare status counts."""
    labelled = label_presence(spark, data_dir)
    name = run_table_name("labelled_silver")
    sinks.save_table(labelled, name, f"{run_dir(spark, 'labelled')}/table", replace=True)
    return reconcile(labelled, spark.table(name))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables have the same columns and types and every row equally often, in any order."""
    if [(f.name, f.dataType) for f in one.schema] != [(f.name, f.dataType) for f in other.schema]:
        return False
    signed = one.withColumn("_sign", F.lit(1)).unionByName(other.withColumn("_sign", F.lit(-1)))
    return signed.groupBy(*one.columns).agg(F.sum("_sign").alias("_more")).where("_more <> 0").isEmpty()


def silver_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save Silver by path and by name; read it back three ways."""
    silver = read_silver(spark, data_dir)
    out = run_dir(spark, "silver_roundtrip")
    path = f"{out}/by_path"
    sinks.write_parquet(silver, path, replace=True)
    name = run_table_name("silver")
    sinks.save_table(silver, name, f"{out}/by_name", replace=True)
    reads = {
        "path": spark.read.parquet(path),
        "sql": spark.sql(f"SELECT * FROM parquet.`{path}`"),
        "name": spark.table(name),
    }
    for how, df in reads.items():
        if not same_rows(silver, df):
            raise RuntimeError(f"Silver read back by {how} does not match what was written")
    return reads["name"]


def ctas_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from version 0; a second create-if-absent leaves it."""
    hist = history(spark, data_dir)
    view = run_table_name("silver_history_view")
    hist.createOrReplaceTempView(view)
    name = run_table_name("silver_first")
    path = f"{run_dir(spark, 'ctas')}/table"
    cols = ", ".join(SILVER_COLUMNS)
    latest = current_silver(hist, keep_version=True).agg(F.max(SNAPSHOT_VERSION)).first()[0]
    for version in (0, latest):
        sinks.create_table_if_absent(
            spark, name, path, f"SELECT {cols} FROM {view} WHERE {SNAPSHOT_VERSION} = {int(version)}"
        )
    return spark.table(name)


# Snapshots ---------------------------------------------------------------------


def append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append current Silver as a new version; returns the whole history."""
    table = snapshots.SnapshotTable(spark, f"{run_dir(spark, 'snapshots')}/appended", base=history(spark, data_dir))
    version, _ = table.latest()
    table.append(version_rows(table.read(), version))
    return table.read()


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Silver as written at ``version``; an unknown version fails."""
    return snapshots.as_of(history(spark, data_dir), version)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version written: its time and row count."""
    return snapshots.history_summary(history(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the activity ids added, removed or changed since the version before."""
    return snapshots.changes(history(spark, data_dir))


def merge_silver(spark: SparkSession, table: snapshots.SnapshotTable, batch: DataFrame, out: str) -> DataFrame:
    """Merge new and revised records into the table's latest version by activity id, as its next version.

    ``batch`` holds records as received. Equal ones count once, and those
    that break a rule go to ``out``/quarantine with their reason. A record
    whose id is known replaces the whole row. Returns the merged rows with
    ``change``: added, replaced or kept, which the new version stores as well.
    """
    # Measurements are parsed as the batch is stored; both the quarantine and the merge read them from there.
    sinks.write_parquet(quality.with_parsed(batch.select(*RECORD_FIELDS).distinct()), f"{out}/distinct")
    flagged = quality.quarantine_reasons(spark.read.parquet(f"{out}/distinct"), keep_parsed=True)
    quarantined = flagged.where(F.col("reason").isNotNull()).select(*RECORD_FIELDS, "reason")
    sinks.write_parquet(quarantined, f"{out}/quarantine")

    new = to_silver(flagged.where(F.col("reason").isNull()))
    latest = table.latest()
    as_row = lambda df, name: df.select("activity_id", F.struct(*SILVER_COLUMNS).alias(name))
    both = as_row(version_rows(table.read(), latest[0]), "old").join(as_row(new, "new"), "activity_id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept").otherwise("replaced")
    merged = both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")
    version = table.append(merged, latest, also=["change"])
    return table.appended(version, also=["change"])


# Reference SQL (DuckDB dialect, input tables registered as views by name) --------

SILVER_SQL = """(SELECT activity_id, molecule_id, target_id, assay_id, standard_type, standard_value,
        standard_units, log_potency, document_id FROM silver_history
 WHERE snapshot_version = (SELECT max(snapshot_version) FROM silver_history))"""

GOLD_ROWS_SQL = f"""(SELECT * FROM {SILVER_SQL}
 WHERE standard_type = 'IC50' AND standard_value IS NOT NULL AND standard_units = 'nM')"""

LABEL_PRESENCE_SQL = f"""
SELECT *, CASE WHEN standard_value IS NULL THEN 'missing' ELSE 'present' END AS activity_value_status
FROM {SILVER_SQL}
"""

STATUS_COUNTS_SQL = f"""
SELECT activity_value_status, count(*)::BIGINT AS rows FROM ({LABEL_PRESENCE_SQL}) GROUP BY 1
"""

RECONCILE_WRITE_SQL = f"""
SELECT activity_value_status, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
       0::BIGINT AS difference
FROM ({LABEL_PRESENCE_SQL}) GROUP BY 1
"""

FILTER_BY_TYPE_SQL = f"SELECT activity_id, standard_value FROM {SILVER_SQL} WHERE standard_type = 'KI'"

PARTITIONED_SCAN_SQL = f"SELECT * FROM {SILVER_SQL} WHERE standard_type = 'IC50'"

PREVIEW_ROWS_SQL = f"SELECT * FROM {SILVER_SQL} ORDER BY activity_id LIMIT 10"

FILTER_MEASUREMENTS_SQL = f"""
SELECT activity_id, molecule_id, target_id, standard_value, assay_id FROM {GOLD_ROWS_SQL}
"""

TARGET_ROLLUP_SQL = f"""
SELECT target_id,
       coalesce(list_sort(list(molecule_id) FILTER (WHERE molecule_id IS NOT NULL)), []) AS molecule_ids,
       count(molecule_id)::BIGINT AS count_mol_id
FROM {GOLD_ROWS_SQL} GROUP BY 1
"""

DISTINCT_PAIRS_SQL = f"SELECT DISTINCT assay_id, target_id FROM {GOLD_ROWS_SQL}"

CHECK_NON_NEGATIVE_SQL = f"""
SELECT 'value_null_or_negative' AS "check", count_if(standard_value IS NULL OR standard_value < 0)::BIGINT AS violations
FROM {SILVER_SQL}
"""

CHECK_RANGE_SQL = f"""
SELECT 'potency_out_of_range' AS "check", count_if(log_potency < 0 OR log_potency > 14)::BIGINT AS violations
FROM {SILVER_SQL}
"""

SILVER_TABLE_ROUNDTRIP_SQL = f"SELECT * FROM {SILVER_SQL}"

CTAS_IF_ABSENT_SQL = """
SELECT activity_id, molecule_id, target_id, assay_id, standard_type, standard_value,
       standard_units, log_potency, document_id FROM silver_history WHERE snapshot_version = 0
"""

SNAPSHOT_AS_OF_SQL = """
SELECT activity_id, molecule_id, target_id, assay_id, standard_type, standard_value,
       standard_units, log_potency, document_id FROM silver_history WHERE snapshot_version = 1
"""

SNAPSHOT_HISTORY_SQL = """
SELECT snapshot_version, max(written_at) AS written_at, count(*)::BIGINT AS rows
FROM silver_history GROUP BY 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH cur AS (SELECT * FROM silver_history),
     prev AS (SELECT snapshot_version + 1 AS snapshot_version, * EXCLUDE (snapshot_version) FROM silver_history),
     versions AS (SELECT DISTINCT snapshot_version FROM silver_history
                  WHERE snapshot_version - 1 IN (SELECT snapshot_version FROM silver_history))
SELECT coalesce(c.snapshot_version, p.snapshot_version) AS snapshot_version,
       coalesce(c.activity_id, p.activity_id) AS activity_id,
       CASE WHEN p.activity_id IS NULL THEN 'added' WHEN c.activity_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.snapshot_version = p.snapshot_version AND c.activity_id = p.activity_id
WHERE coalesce(c.snapshot_version, p.snapshot_version) IN (SELECT snapshot_version FROM versions)
  AND (p.activity_id IS NULL OR c.activity_id IS NULL
       OR c.molecule_id IS DISTINCT FROM p.molecule_id OR c.target_id IS DISTINCT FROM p.target_id
       OR c.assay_id IS DISTINCT FROM p.assay_id OR c.standard_type IS DISTINCT FROM p.standard_type
       OR c.standard_value IS DISTINCT FROM p.standard_value OR c.standard_units IS DISTINCT FROM p.standard_units
       OR c.log_potency IS DISTINCT FROM p.log_potency OR c.document_id IS DISTINCT FROM p.document_id)
"""

APPROX_DISTINCT_MOLECULES_SQL = f"""
SELECT assay_id, target_id, count(*)::BIGINT AS rows, count(DISTINCT molecule_id)::BIGINT AS approx_distinct_mol_id
FROM {GOLD_ROWS_SQL} GROUP BY 1, 2
"""

POTENCY_MISMATCHES_SQL = f"""
SELECT activity_id, standard_type, standard_value, log_potency, 9 - log10(standard_value) AS expected_log_potency
FROM (SELECT * FROM {SILVER_SQL} WHERE standard_units = 'nM' AND standard_value > 0 AND isfinite(standard_value)
      AND log_potency IS NOT NULL AND NOT isnan(log_potency))
WHERE abs(log_potency - (9 - log10(standard_value))) > 0.015
"""

MOLECULE_SELECTIVITY_SQL = f"""
WITH means AS (
  SELECT molecule_id, target_id, avg(standard_value) AS mean FROM {GOLD_ROWS_SQL}
  WHERE standard_value > 0 AND isfinite(standard_value) AND molecule_id IS NOT NULL AND target_id IS NOT NULL
  GROUP BY 1, 2),
sorted AS (
  SELECT molecule_id, list(struct_pack(mean, target_id) ORDER BY mean, target_id) AS t FROM means GROUP BY 1)
SELECT molecule_id, len(t)::BIGINT AS targets, t[1].target_id AS best_target_id, t[1].mean AS best_avg,
       t[2].mean AS next_avg, t[2].mean / t[1].mean AS selectivity
FROM sorted WHERE len(t) > 1
"""

SIMILAR_TARGETS_SQL = f"""
WITH m AS (SELECT DISTINCT target_id, molecule_id FROM {SILVER_SQL}),
n AS (SELECT target_id, count(*) AS size FROM m GROUP BY 1),
s AS (SELECT a.target_id AS target_a, b.target_id AS target_b, count(*) AS shared
      FROM m a JOIN m b ON a.molecule_id = b.molecule_id AND a.target_id < b.target_id GROUP BY 1, 2)
SELECT target_a, target_b, na.size AS molecules_a, nb.size AS molecules_b, shared, shared / (na.size + nb.size - shared) AS similarity
FROM s JOIN n na ON target_a = na.target_id JOIN n nb ON target_b = nb.target_id
WHERE 10 * shared >= 3 * (na.size + nb.size - shared)
"""
