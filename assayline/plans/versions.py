"""Jobs over Silver's version history: Gold kept up to date, periods, profiles and shifts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.operators import analytics, sinks
from assayline.plans.silver import history
from assayline.schemas import SILVER_COLUMNS, SNAPSHOT_TIME, SNAPSHOT_VERSION
from assayline.sources.steps import Steps
from assayline.sources.workspace import run_dir, run_table_name

PAIR = ["assay_id", "target_id"]


def versions_in(silver_history: DataFrame) -> list[int]:
    """All snapshot versions, ascending: one number per write."""
    rows = silver_history.select(SNAPSHOT_VERSION).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


# Gold kept up to date -----------------------------------------------------------------


class IncrementalGold:
    """Gold carried from one Silver version to the next in a named table.

    For every version, the measurements it added to Gold or took from it are
    stored as signed counts. Only the pairs they touch are summarised again,
    from the sum of all stored counts; the other rows of Gold stay as they
    were. ``changed_in`` is the last version that touched a pair. Versions are
    handled once, over any number of runs with the same ``folder``, and a run
    that was cut off continues.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.spark, self.table = spark, table
        self.steps = Steps(spark, folder, restartable=True)

    def _changes(self, silver_history: DataFrame, version: int, before: int | None) -> DataFrame:
        measured = analytics.measurement_filter(silver_history).select(
            SNAPSHOT_VERSION, *PAIR, "molecule_id", "standard_value"
        )
        sides = measured.where(F.col(SNAPSHOT_VERSION).isin([v for v in (version, before) if v is not None]))
        sign = F.when(F.col(SNAPSHOT_VERSION) == version, 1).otherwise(-1)
        counts = sides.groupBy(*PAIR, "molecule_id", "standard_value").agg(F.sum(sign).alias("n"))
        return counts.where("n <> 0")

    def _summaries(self, counts: DataFrame, version: int) -> DataFrame:
        """Gold rows of all pairs in ``counts`` (measurements and how often each occurs)."""
        per_molecule = counts.groupBy(*PAIR, "molecule_id").agg(
            F.sum("n").alias("n"), F.sum(F.col("standard_value") * F.col("n")).alias("total")
        )
        repeated = F.when(F.col("molecule_id").isNotNull(), F.array_repeat("molecule_id", F.col("n").cast("int")))
        return per_molecule.groupBy(*PAIR).agg(
            F.sort_array(F.flatten(F.collect_list(repeated))).alias("molecule_ids"),
            F.count("molecule_id").alias("count_distinct_mol_id"),
            (F.sum("total") / F.sum("n")).alias("avg_standard_value"),
            F.lit(version).cast("long").alias("changed_in"),
        )

    def _next(self, gold: DataFrame | None, changes: list[DataFrame], version: int) -> DataFrame:
        # Null ids form pairs of their own, so pairs are compared null-safe.
        touched = changes[-1].select(*[F.col(c).alias(f"_{c}") for c in PAIR]).distinct()
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR])
        log = reduce(DataFrame.unionByName, changes).join(touched, same, "left_semi")
        current = log.groupBy(*PAIR, "molecule_id", "standard_value").agg(F.sum("n").alias("n")).where("n > 0")
        summaries = self._summaries(current, version)
        return summaries if gold is None else gold.join(touched, same, "left_anti").unionByName(summaries)

    def update(self, silver_history: DataFrame) -> DataFrame:
        """Apply all versions not handled yet and return Gold, read by its name."""
        before, gold, changes, new = None, None, [], False
        for version in versions_in(silver_history):
            new = f"gold{version}" not in self.steps.finished
            changes.append(self.steps.table(f"changes{version}", lambda: self._changes(silver_history, version, before)))
            gold = self.steps.table(f"gold{version}", lambda: self._next(gold, changes, version))
            before = version
        if gold is None:
            raise ValueError("the snapshot table holds no version")
        if new or not self.spark.catalog.tableExists(self.table):
            # The table takes a new folder, so readers of the earlier Gold are not disturbed.
            sinks.save_table(gold, self.table, f"{self.steps.folder}/table/{uuid.uuid4().hex[:12]}", replace=True)
        return self.spark.table(self.table)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after the latest Silver version, carried there version by version."""
    job = IncrementalGold(spark, run_dir(spark, "gold_incremental"), run_table_name("gold_incremental"))
    return job.update(history(spark, data_dir))


# Periods of validity ------------------------------------------------------------------


def validity_periods(silver_history: DataFrame) -> DataFrame:
    """One row per activity and unbroken run of versions that hold it unchanged.

    An activity has one row per version, so its window is as short as the
    history, whatever the number of activities.
    """
    # One row per write: small enough for one task and for a broadcast.
    versions = silver_history.groupBy(SNAPSHOT_VERSION).agg(F.max(SNAPSHOT_TIME).alias("_at"))
    in_order = Window.orderBy(SNAPSHOT_VERSION)
    versions = versions.select(
        SNAPSHOT_VERSION, "_at", F.row_number().over(in_order).alias("_number"), F.lead("_at").over(in_order).alias("_next_at")
    )
    values = [c for c in SILVER_COLUMNS if c != "activity_id"]
    copies = silver_history.select(SNAPSHOT_VERSION, "activity_id", F.struct(*values).alias("_values"))
    copies = copies.join(F.broadcast(versions), SNAPSHOT_VERSION)
    per_activity = Window.partitionBy("activity_id").orderBy("_number")
    goes_on = (F.lag("_number").over(per_activity) == F.col("_number") - 1) & F.lag("_values").over(per_activity).eqNullSafe(
        F.col("_values")
    )
    runs = copies.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn(
        "_run", F.sum("_starts").over(per_activity)
    )
    return runs.groupBy("activity_id", "_run").agg(
        F.min_by(F.struct(SNAPSHOT_VERSION, "_at", "_values"), "_number").alias("_first"),
        F.max_by(F.struct(SNAPSHOT_VERSION, "_next_at"), "_number").alias("_last"),
    ).select(
        "activity_id",
        *[F.col(f"_first._values.{c}").alias(c) for c in values],
        F.col(f"_first.{SNAPSHOT_VERSION}").alias("first_version"),
        F.col(f"_last.{SNAPSHOT_VERSION}").alias("last_version"),
        F.col("_first._at").alias("valid_from"),
        F.col("_last._next_at").alias("valid_to"),
    )


def valid_in(periods: DataFrame, version: int) -> DataFrame:
    """Silver as it was at a version, looked up in its periods."""
    return periods.where((F.col("first_version") <= version) & (F.col("last_version") >= version)).select(*SILVER_COLUMNS)


def silver_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver's periods of validity as a named table and return it."""
    name, out = run_table_name("silver_validity"), run_dir(spark, "silver_validity")
    sinks.save_table(validity_periods(history(spark, data_dir)), name, f"{out}/periods")
    return spark.table(name)


# Profiles that add up -----------------------------------------------------------------


def version_profile(rows: DataFrame) -> DataFrame:
    """Per Silver column: rows, nulls and a sketch of its distinct values."""

    def sketch(name: str) -> Column:
        value = F.col(name)
        return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)

    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in SILVER_COLUMNS],
        *[sketch(c).alias(f"sketch_{c}") for c in SILVER_COLUMNS],
    )
    columns = [
        F.struct(F.lit(c).alias("column_name"), "rows", F.col(f"nulls_{c}").alias("nulls"), F.col(f"sketch_{c}").alias("sketch"))
        for c in SILVER_COLUMNS
    ]
    return totals.select(F.inline(F.array(*columns)))


def range_profiles(spark: SparkSession, silver_history: DataFrame, folder: str) -> DataFrame:
    """Profile every range of versions from one stored profile per version.

    Versions profiled by an earlier run with the same ``folder`` are not read
    again. A value found in several versions counts once.
    """
    steps = Steps(spark, folder, restartable=True)
    profiles = []
    for version in versions_in(silver_history):
        rows = silver_history.where(F.col(SNAPSHOT_VERSION) == version)
        stored = steps.table(f"profile{version}", lambda: version_profile(rows))
        profiles.append(stored.withColumn("version", F.lit(version).cast("long")))
    if not profiles:
        raise ValueError("the snapshot table holds no version")
    every = reduce(DataFrame.unionByName, profiles)
    numbers = every.select("version").distinct()
    ranges = numbers.withColumnRenamed("version", "from_version").join(
        numbers.withColumnRenamed("version", "to_version"), F.col("from_version") <= F.col("to_version")
    )
    return (
        ranges.join(every, F.col("version").between(F.col("from_version"), F.col("to_version")))
        .groupBy("from_version", "to_version", "column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("nulls").alias("nulls"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("approx_distinct"),
        )
    )


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per column, for every range of Silver versions."""
    return range_profiles(spark, history(spark, data_dir), run_dir(spark, "profile_ranges"))


# Shifted values -----------------------------------------------------------------------

# Size of a quantile sketch, and the number of quantiles compared. Together they
# keep the distance within 0.005 of the exact one.
SKETCH_K = 4096
QUANTILES = 1000


def value_shifts(silver_history: DataFrame) -> DataFrame:
    """Largest difference between the value distributions of successive versions, per type and unit.

    Values are reduced to one quantile sketch per version, type and unit; what
    is sorted and compared is the same small number of quantiles of each.
    """
    value, kind = F.col("standard_value"), ["standard_type", "standard_units"]
    versions = silver_history.select(SNAPSHOT_VERSION).distinct()
    # One row per write; the last version is compared with none that follows.
    following = versions.withColumn("_next", F.lead(SNAPSHOT_VERSION).over(Window.orderBy(SNAPSHOT_VERSION)))
    sketches = silver_history.where(value.isNotNull() & ~F.isnan(value)).groupBy(SNAPSHOT_VERSION, *kind).agg(
        F.count(F.lit(1)).alias("_rows"), F.kll_sketch_agg_double("standard_value", SKETCH_K).alias("_sketch")
    )
    ranks = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    # Every sketch counts for its own version and, as the earlier one, for the next.
    sides = F.array(
        F.struct(F.col(SNAPSHOT_VERSION).alias("version"), F.lit(1).alias("sign")),
        F.struct(F.col("_next").alias("version"), F.lit(-1).alias("sign")),
    )
    points = (
        sketches.withColumn("_quantiles", F.kll_sketch_get_quantile_double("_sketch", ranks))
        .join(F.broadcast(following), SNAPSHOT_VERSION)
        .select(*kind, "_rows", "_quantiles", F.inline(sides))
        .where("version IS NOT NULL")
        .select("version", *kind, "_rows", "sign", F.explode("_quantiles").alias("_at"))
    )
    group = ["version", *kind]
    # Quantiles of the one version up to a value, less those of the other.
    ahead = F.sum("sign").over(Window.partitionBy(*group).orderBy("_at"))
    return (
        points.withColumn("_ahead", F.abs(ahead))
        .groupBy(*group)
        .agg(
            F.max(F.when(F.col("sign") < 0, F.col("_rows"))).alias("rows_before"),
            F.max(F.when(F.col("sign") > 0, F.col("_rows"))).alias("rows_after"),
            (F.max("_ahead") / QUANTILES).alias("distance"),
        )
        .where("rows_before IS NOT NULL AND rows_after IS NOT NULL")
        .withColumnRenamed("version", SNAPSHOT_VERSION)
    )


def value_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of measured values moved with each Silver version."""
    return value_shifts(history(spark, data_dir))


# Reference SQL (DuckDB dialect, input tables registered as views by name) --------

GOLD_INCREMENTAL_SQL = """
WITH versions AS (SELECT DISTINCT snapshot_version AS v FROM silver_history),
measured AS (
  SELECT snapshot_version AS v, assay_id, target_id, molecule_id, standard_value FROM silver_history
  WHERE standard_type = 'IC50' AND standard_value IS NOT NULL AND standard_units = 'nM'),
collected AS (
  SELECT v, assay_id, target_id, list(struct_pack(molecule_id, standard_value) ORDER BY molecule_id, standard_value) AS held
  FROM measured GROUP BY 1, 2, 3),
changed AS (
  SELECT c.assay_id, c.target_id, max(c.v) AS changed_in
  FROM collected c LEFT JOIN collected b
    ON b.v = (SELECT max(v) FROM versions WHERE versions.v < c.v)
   AND b.assay_id IS NOT DISTINCT FROM c.assay_id AND b.target_id IS NOT DISTINCT FROM c.target_id
  WHERE b.held IS DISTINCT FROM c.held GROUP BY 1, 2)
SELECT m.assay_id, m.target_id,
       coalesce(list_sort(list(molecule_id) FILTER (WHERE molecule_id IS NOT NULL)), []) AS molecule_ids,
       count(DISTINCT molecule_id)::BIGINT AS count_distinct_mol_id, avg(standard_value) AS avg_standard_value,
       any_value(changed_in)::BIGINT AS changed_in
FROM measured m JOIN changed c
  ON m.assay_id IS NOT DISTINCT FROM c.assay_id AND m.target_id IS NOT DISTINCT FROM c.target_id
WHERE v = (SELECT max(v) FROM versions) GROUP BY 1, 2
"""

SILVER_VALIDITY_SQL = """
WITH versions AS (
  SELECT v, written, row_number() OVER (ORDER BY v) AS number, lead(written) OVER (ORDER BY v) AS next_at
  FROM (SELECT snapshot_version AS v, max(written_at) AS written FROM silver_history GROUP BY 1)),
copies AS (
  SELECT h.* EXCLUDE (snapshot_version, written_at), v, written, number,
         number - row_number() OVER (
           PARTITION BY activity_id, molecule_id, target_id, assay_id, standard_type, standard_value, standard_units,
                        log_potency, document_id ORDER BY v) AS run
  FROM silver_history h JOIN versions ON snapshot_version = v)
SELECT p.*, versions.next_at AS valid_to FROM (
  SELECT activity_id, molecule_id, target_id, assay_id, standard_type, standard_value, standard_units, log_potency, document_id,
         min(v) AS first_version, max(v) AS last_version, min(written) AS valid_from
  FROM copies GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, run) p
JOIN versions ON last_version = v
"""
