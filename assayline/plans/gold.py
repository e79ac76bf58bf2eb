"""Gold: IC50 measurements in nM summarised per assay and target.

Gold is built from current Silver. The build labels and saves Silver,
checks the saved table, writes Gold as a named table and runs warn-level
checks on it; the checks report and never stop the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators import analytics, joins, quality, sinks
from assayline.operators.ordering import with_position
from assayline.operators.snapshots import versions_with_previous
from assayline.plans.silver import GOLD_ROWS_SQL, STATUS, gold_rows, history, reconcile
from assayline.functions.measures import presence_label
from assayline.schemas import SNAPSHOT_VERSION
from assayline.sources.tables import read_silver, read_table
from assayline.sources.workspace import run_dir, run_table_name

log = logging.getLogger(__name__)


def gold(spark: SparkSession, data_dir: str, with_members: bool = True) -> DataFrame:
    """Gold computed from Silver, without writing anything."""
    return analytics.gold_summary(gold_rows(spark, data_dir), with_members)


def grain_check(gold_df: DataFrame) -> DataFrame:
    """rows, distinct (assay, target) pairs (nulls equal) and whether they agree."""
    # A struct is never null, so pairs with null members still count, nulls equal.
    pair = F.struct("assay_id", "target_id")
    counts = gold_df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(pair).alias("distinct_pairs"))
    return counts.select("rows", "distinct_pairs", (F.col("rows") == F.col("distinct_pairs")).alias("passed"))


def counts_check(gold_df: DataFrame) -> DataFrame:
    """One (check, violations) row: Gold rows whose distinct molecule count is null or negative."""
    c = F.col("count_distinct_mol_id")
    return quality.count_violations(gold_df, "count_null_or_negative", c.isNull() | (c < 0))


def averages_check(gold_df: DataFrame) -> DataFrame:
    """One (check, violations) row: Gold rows whose mean is null, zero or negative."""
    a = F.col("avg_standard_value")
    return quality.count_violations(gold_df, "average_null_or_not_positive", a.isNull() | (a <= 0))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether Gold holds one row per (assay, target) pair."""
    return grain_check(gold(spark, data_dir, with_members=False))


def check_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows whose distinct molecule count is null or negative (warning only)."""
    return counts_check(gold(spark, data_dir, with_members=False))


def check_gold_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows whose mean is null, zero or negative (warning only)."""
    return averages_check(gold(spark, data_dir, with_members=False))


def gold_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold by ascending mean (NaN last), ties by assay then target, nulls first."""
    return with_position(gold(spark, data_dir), analytics.gold_order())


def gold_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Gold row once, with its target's name, type and organism when known."""
    targets = read_table(spark, data_dir, "targets").select("target_id", "pref_name", "target_type", "organism")
    return joins.enrich(gold(spark, data_dir), targets, "target_id", how="left")


def gold_exclusions(spark: SparkSession, data_dir: str, kind: str = "IC50", unit: str = "nM") -> DataFrame:
    """IC50 rows (after trimming the type) that Gold leaves out, by first reason and unit."""
    silver = read_silver(spark, data_dir)
    t, v, u = F.col("standard_type"), F.col("standard_value"), F.col("standard_units")
    candidates = silver.where(F.trim(t) == F.lit(kind))
    reason = (
        F.when(t != F.lit(kind), F.lit("padded_type"))
        .when(v.isNull(), F.lit("missing_value"))
        .when(~F.coalesce(u == F.lit(unit), F.lit(False)), F.lit("other_units"))
    )
    flagged = candidates.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.groupBy("reason", "standard_units").agg(F.count(F.lit(1)).alias("rows"))


def gold_pipeline(spark: SparkSession, silver: DataFrame, out: str, replace: bool = False) -> dict:
    """Label and save Silver, verify it, write Gold by name, check Gold.

    Returns the names of the tables written and the check reports, all as
    small DataFrames read from what was written.
    """
    nulls = quality.null_counts(silver, ["activity_id", "standard_type", "standard_value", "log_potency"])
    sinks.write_parquet(nulls, f"{out}/null_counts", replace=replace)
    for row in spark.read.parquet(f"{out}/null_counts").collect():
        if row["nulls"]:
            log.warning("Silver column %s has %d nulls", row["column_name"], row["nulls"])

    labelled_name = run_table_name("labelled_silver")
    labelled = silver.withColumn(STATUS, presence_label("standard_value"))
    sinks.save_table(labelled, labelled_name, f"{out}/labelled", replace=replace)
    status = reconcile(labelled, spark.table(labelled_name))
    sinks.write_parquet(status, f"{out}/status_reconcile", replace=replace)

    gold_name = run_table_name("gold")
    summary = analytics.gold_summary(analytics.measurement_filter(spark.table(labelled_name)))
    sinks.save_table(summary, gold_name, f"{out}/gold", replace=replace)
    stored = spark.table(gold_name)
    checks = counts_check(stored).unionByName(averages_check(stored))
    sinks.write_parquet(checks, f"{out}/gold_checks", replace=replace)
    sinks.write_parquet(grain_check(stored), f"{out}/gold_grain", replace=replace)
    for row in spark.read.parquet(f"{out}/gold_checks").collect():
        if row["violations"]:
            log.warning("Gold check %s: %d violations", row["check"], row["violations"])
    grain = spark.read.parquet(f"{out}/gold_grain").first()
    if not grain["passed"]:
        log.warning("Gold has %d rows for %d assay and target pairs", grain["rows"], grain["distinct_pairs"])
    return {"labelled": labelled_name, "gold": gold_name, "out": out}


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and save Silver, write Gold as a named table, run the Gold checks; returns Gold."""
    result = gold_pipeline(spark, read_silver(spark, data_dir), run_dir(spark, "build_gold"), replace=True)
    return spark.table(result["gold"])


def gold_target_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold per assay and target and Gold per target as named tables; returns the latter, read by name."""
    out, rows = run_dir(spark, "gold_tables"), gold_rows(spark, data_dir)
    sinks.save_table(analytics.gold_summary(rows), run_table_name("gold"), f"{out}/per_assay", replace=True)
    name = run_table_name("gold_per_target")
    sinks.save_table(analytics.target_rollup(rows), name, f"{out}/per_target", replace=True)
    return spark.table(name)


def gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Silver version: the (assay, target) pairs it added to Gold, removed from it or changed."""
    return changed_summaries(history(spark, data_dir))


def changed_summaries(silver_history: DataFrame) -> DataFrame:
    """Gold's differences between each version and the one before.

    Every measurement counts for its own version and, as an earlier one, for
    the next, so both sides meet in one aggregation and nothing is joined.
    A pair has changed when its measurements (molecule and value) differ.
    """
    sides = F.array(
        F.struct(F.col(SNAPSHOT_VERSION).alias("version"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct((F.col(SNAPSHOT_VERSION) + 1).alias("version"), F.lit(1).alias("before"), F.lit(0).alias("after")),
    )
    pair = [SNAPSHOT_VERSION, "assay_id", "target_id"]
    compared = (
        analytics.measurement_filter(silver_history)
        .select("assay_id", "target_id", "molecule_id", "standard_value", F.explode(sides).alias("side"))
        .select(F.col("side.version").alias(SNAPSHOT_VERSION), "*", "side.before", "side.after")
        .join(F.broadcast(versions_with_previous(silver_history)), SNAPSHOT_VERSION, "left_semi")
    )
    per_value = compared.groupBy(*pair, "molecule_id", "standard_value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    times = {"before": F.col("before"), "after": F.col("after")}
    # An infinite value times zero would be NaN.
    per_molecule = per_value.groupBy(*pair, "molecule_id").agg(
        F.max(times["before"] != times["after"]).alias("differs"),
        *[F.sum(n).alias(side) for side, n in times.items()],
        *[F.sum(F.when(n > 0, F.col("standard_value") * n)).alias(f"sum_{side}") for side, n in times.items()],
    )
    known = F.col("molecule_id").isNotNull()
    per_pair = per_molecule.groupBy(*pair).agg(
        F.max("differs").alias("differs"),
        *[F.sum(n).alias(side) for side, n in times.items()],
        *[F.count_if(known & (n > 0)).alias(f"molecules_{side}") for side, n in times.items()],
        *[F.sum(f"sum_{side}").alias(f"sum_{side}") for side in times],
    )
    change = F.when(times["before"] == 0, "added").when(times["after"] == 0, "removed").otherwise("changed")
    return per_pair.where("differs").select(
        *pair,
        change.alias("change"),
        *[F.when(n > 0, F.col(f"molecules_{side}")).alias(f"molecules_{side}") for side, n in times.items()],
        *[F.when(n > 0, F.col(f"sum_{side}") / n).alias(f"avg_{side}") for side, n in times.items()],
    )


# Reference SQL (DuckDB dialect, input tables registered as views by name) --------

GOLD_SQL = f"""(SELECT assay_id, target_id,
       coalesce(list_sort(list(molecule_id) FILTER (WHERE molecule_id IS NOT NULL)), []) AS molecule_ids,
       count(DISTINCT molecule_id)::BIGINT AS count_distinct_mol_id,
       avg(standard_value) AS avg_standard_value
FROM {GOLD_ROWS_SQL} GROUP BY 1, 2)"""

BUILD_GOLD_SQL = f"SELECT * FROM {GOLD_SQL}"

CHECK_GRAIN_SQL = f"""
SELECT count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT assay_id, target_id FROM {GOLD_SQL}))::BIGINT AS distinct_pairs,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT assay_id, target_id FROM {GOLD_SQL})) AS passed
FROM {GOLD_SQL}
"""

CHECK_GOLD_COUNTS_SQL = f"""
SELECT 'count_null_or_negative' AS "check",
       count_if(count_distinct_mol_id IS NULL OR count_distinct_mol_id < 0)::BIGINT AS violations FROM {GOLD_SQL}
"""

CHECK_GOLD_AVERAGES_SQL = f"""
SELECT 'average_null_or_not_positive' AS "check",
       count_if(avg_standard_value IS NULL OR avg_standard_value <= 0)::BIGINT AS violations FROM {GOLD_SQL}
"""

GOLD_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_standard_value ASC, assay_id ASC NULLS FIRST, target_id ASC NULLS FIRST)::INT
         AS position, *
FROM {GOLD_SQL}
"""

GOLD_WITH_TARGETS_SQL = f"""
SELECT g.*, t.pref_name, t.target_type, t.organism FROM {GOLD_SQL} g LEFT JOIN targets t ON g.target_id = t.target_id
"""

GOLD_EXCLUSIONS_SQL = """
SELECT reason, standard_units, count(*)::BIGINT AS rows FROM (
  SELECT standard_units, CASE WHEN standard_type <> 'IC50' THEN 'padded_type'
                              WHEN standard_value IS NULL THEN 'missing_value'
                              WHEN standard_units IS DISTINCT FROM 'nM' THEN 'other_units' END AS reason
  FROM silver_history
  WHERE snapshot_version = (SELECT max(snapshot_version) FROM silver_history) AND trim(standard_type) = 'IC50')
WHERE reason IS NOT NULL GROUP BY 1, 2
"""

GOLD_CHANGES_SQL = """
WITH gold AS (
  SELECT snapshot_version AS v, assay_id, target_id, count(DISTINCT molecule_id)::BIGINT AS molecules,
         avg(standard_value) AS mean,
         list(struct_pack(molecule_id, standard_value) ORDER BY molecule_id, standard_value) AS measured
  FROM silver_history WHERE standard_type = 'IC50' AND standard_value IS NOT NULL AND standard_units = 'nM'
  GROUP BY 1, 2, 3),
versions AS (SELECT DISTINCT snapshot_version AS v FROM silver_history
             WHERE snapshot_version - 1 IN (SELECT snapshot_version FROM silver_history)),
new AS (SELECT *, true AS there FROM gold WHERE v IN (FROM versions)),
old AS (SELECT * REPLACE (v + 1 AS v), true AS there FROM gold WHERE v + 1 IN (FROM versions))
SELECT coalesce(new.v, old.v) AS snapshot_version,
       CASE WHEN new.there THEN new.assay_id ELSE old.assay_id END AS assay_id,
       CASE WHEN new.there THEN new.target_id ELSE old.target_id END AS target_id,
       CASE WHEN old.there IS NULL THEN 'added' WHEN new.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.molecules AS molecules_before, new.molecules AS molecules_after, old.mean AS avg_before, new.mean AS avg_after
FROM new FULL OUTER JOIN old ON new.v = old.v AND new.assay_id IS NOT DISTINCT FROM old.assay_id
     AND new.target_id IS NOT DISTINCT FROM old.target_id
WHERE new.measured IS DISTINCT FROM old.measured
"""
