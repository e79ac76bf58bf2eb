"""Jobs over the normalised records table (``activity_records``).

Each job takes a session and the folder holding the input tables and
returns a lazy DataFrame; jobs that write put their files in a fresh run
folder under the session's checkpoint folder.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import (
    is_measurement,
    out_of_range,
    parse_error,
    parse_number,
    upper_type,
    value_negative,
)
from assayline.operators import analytics, joins, quality, sinks
from assayline.plans.silver_build import silver_pipeline
from assayline.schemas import RECORD_FIELDS
from assayline.sources.tables import TABLES, read_table
from assayline.sources.workspace import run_dir


# Measurement types and their descriptions, written into the job as literal rows.
TYPE_DESCRIPTIONS = [
    ("IC50", "half maximal inhibitory concentration"),
    ("KI", "inhibition constant"),
    ("EC50", "half maximal effective concentration"),
    ("KD", "dissociation constant"),
]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised records table of a data folder."""
    return read_table(spark, data_dir, "activity_records")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every input table, one row per table."""
    parts = [
        analytics.row_count(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "rows")
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the records: position, type, rows, nulls and exact distinct values."""
    return analytics.table_profile(records(spark, data_dir))


def type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per upper-cased measurement type, ranked from most to least frequent."""
    return analytics.type_frequencies(records(spark, data_dir))


def key_skew_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per target_id; partial aggregation absorbs the hot target."""
    return analytics.value_counts(records(spark, data_dir), "target_id")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "targets").select("target_id", "pref_name", "target_type", "organism")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their target's attributes: a shuffle join with hot-key salting."""
    return joins.enrich(records(spark, data_dir), _targets(spark, data_dir), "target_id", strategy="salted")


def broadcast_join(spark: SparkSession, data_dir: str, max_bytes: int = joins.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The same join with the target table broadcast after a check of its size."""
    return joins.enrich(
        records(spark, data_dir), _targets(spark, data_dir), "target_id", strategy="broadcast", broadcast_max_bytes=max_bytes
    )


def inline_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per upper-cased type, joined to a literal lookup of descriptions."""
    lookup = spark.createDataFrame(TYPE_DESCRIPTIONS, "standard_type string, description string")
    counts = analytics.value_counts(records(spark, data_dir), upper_type("standard_type"), "standard_type")
    # The lookup is a handful of literal rows.
    return counts.join(F.broadcast(lookup), "standard_type").select("standard_type", "description", "rows")


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per physical partition of the records, to size shuffle partitions before a write."""
    return analytics.partition_profile(records(spark, data_dir))


def unit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per upper-cased measurement type and unit as received.

    Units are matched exactly downstream (no case folding, no conversion),
    so this shows which spellings and scales an exact 'nM' filter leaves out.
    """
    recs = records(spark, data_dir)
    return recs.groupBy(upper_type("standard_type").alias("standard_type"), "standard_units").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(parse_number("standard_value").isNotNull(), F.lit(1))).alias("with_value"),
    )


def assay_target_summary(spark: SparkSession, data_dir: str, with_members: bool = True) -> DataFrame:
    """Gold's summary computed from raw records (upper-cased, parsed, filtered)."""
    return analytics.gold_summary(analytics.raw_measurements(records(spark, data_dir)), with_members)


def typed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured value and log potency parsed to numbers, with a flag for texts that do not parse."""
    return records(spark, data_dir).select(
        "activity_id",
        "standard_value",
        parse_number("standard_value").alias("value_num"),
        parse_error("standard_value").alias("value_parse_error"),
        "log_potency",
        parse_number("log_potency").alias("log_potency_num"),
        parse_error("log_potency").alias("log_potency_parse_error"),
    )


def measurement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the null-aware flags the checks and the Gold filter use."""
    v = parse_number("standard_value")
    p = parse_number("log_potency")
    return records(spark, data_dir).select(
        "activity_id",
        v.isNull().alias("value_missing"),
        value_negative(v).alias("value_negative"),
        out_of_range(p).alias("potency_out_of_range"),
        is_measurement(upper_type("standard_type"), v, F.col("standard_units")).alias("ic50_nm"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per record column."""
    return quality.null_counts(records(spark, data_dir), RECORD_FIELDS)


def approx_heavy_targets(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Targets holding at least ``share`` of all records, to plan for skew."""
    return analytics.heavy_keys(records(spark, data_dir), "target_id", share)


def sample_records(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return records(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record column: exact nulls and an estimate of distinct values."""
    return analytics.approx_profile(records(spark, data_dir).select(*RECORD_FIELDS))


def records_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records as JSON Lines (nulls explicit), read back strictly with the schema."""
    path = f"{run_dir(spark, 'records_json')}/records"
    sinks.write_json_lines(records(spark, data_dir).select(*RECORD_FIELDS), path, replace=True)
    return sinks.read_json_lines(spark, path)


# Quality checks ----------------------------------------------------------------


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records lacking an activity, molecule or target id."""
    return quality.check_required(records(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity ids held by more than one record."""
    return quality.check_duplicate_keys(records(spark, data_dir))


def check_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement column, texts that are present but not numbers."""
    return quality.check_numeric(records(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """The gate's report, recorded in the run folder before anything else runs.

    With ``raise_on_failure`` the job raises :class:`QualityGateError` naming
    the first failing check once the report is recorded, as the Silver build
    does; by default it returns the report.
    """
    path = f"{run_dir(spark, 'quality_gate')}/report"
    sinks.write_parquet(quality.gate_report(records(spark, data_dir)), path, replace=True)
    report = spark.read.parquet(path)
    if raise_on_failure:
        quality.enforce(report)
    return report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All record checks, blocking and warning, with their violation counts; never raises."""
    report = quality.evaluate(quality.with_parsed(records(spark, data_dir)), quality.record_rules())
    return report.select("check", "severity", "violations")


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated activity id with its number of rows and of distinct row versions."""
    return quality.duplicate_key_rows(records(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with their first failing rule; clean rows go typed to Silver, the rest to quarantine.

    The flagged rows are written once with their parsed measurements, so
    both tables are cut from that table without parsing again.
    """
    out = run_dir(spark, "quarantine")
    flagged = quality.quarantine_reasons(records(spark, data_dir).select(*RECORD_FIELDS), keep_parsed=True)
    sinks.write_parquet(flagged, f"{out}/flagged", replace=True)
    stored = spark.read.parquet(f"{out}/flagged")
    parsed = {c: F.col(quality.PARSED[c]) for c in quality.PARSED}
    clean = stored.where(F.col("reason").isNull()).select(
        *[
            (upper_type(c) if c == "standard_type" else parsed[c] if c in parsed else F.col(c)).alias(c)
            for c in RECORD_FIELDS
        ]
    )
    sinks.write_parquet(clean, f"{out}/silver", replace=True)
    rows = stored.select(*RECORD_FIELDS, "reason")
    sinks.write_parquet(rows.where(F.col("reason").isNotNull()), f"{out}/quarantine", replace=True)
    return rows


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the records and, only when every check passes, write Silver.

    When one fails, the job raises :class:`GateFailed` naming the first
    failing check and writes nothing but the gate report.
    """
    return silver_pipeline(spark, records(spark, data_dir), run_dir(spark, "build_silver"), replace=True)


# Reference SQL (DuckDB dialect, input tables registered as views by name) --------

# A measurement text parsed by the record number rule; {c} is the column.
NUMBER_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) "
    "WHEN regexp_full_match(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE "
    "WHEN regexp_full_match(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '-(inf|infinity)') THEN '-Infinity'::DOUBLE "
    "WHEN regexp_full_match(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '\\+?(inf|infinity)') THEN 'Infinity'::DOUBLE END"
)
VALUE_SQL = NUMBER_SQL.format(c="standard_value")
POTENCY_SQL = NUMBER_SQL.format(c="log_potency")

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}" for t in TABLES
)

TYPE_FREQUENCIES_SQL = """
SELECT standard_type, rows,
       row_number() OVER (ORDER BY rows DESC, standard_type ASC NULLS LAST)::INT AS rank
FROM (SELECT upper(standard_type) AS standard_type, count(*)::BIGINT AS rows
      FROM activity_records GROUP BY 1)
"""

KEY_SKEW_COUNTS_SQL = "SELECT target_id, count(*)::BIGINT AS rows FROM activity_records GROUP BY 1"

LOOKUP_JOIN_SQL = """
SELECT r.activity_id, r.molecule_id, r.target_id, r.assay_id, r.standard_type, r.standard_value,
       r.standard_units, r.log_potency, r.document_id, t.pref_name, t.target_type, t.organism
FROM activity_records r JOIN targets t ON r.target_id = t.target_id
"""

INLINE_LOOKUP_JOIN_SQL = """
SELECT l.standard_type, l.description, count(*)::BIGINT AS rows
FROM activity_records r
JOIN (VALUES ('IC50', 'half maximal inhibitory concentration'), ('KI', 'inhibition constant'),
             ('EC50', 'half maximal effective concentration'), ('KD', 'dissociation constant'))
     AS l(standard_type, description) ON upper(r.standard_type) = l.standard_type
GROUP BY 1, 2
"""

ASSAY_TARGET_SUMMARY_SQL = f"""
WITH kept AS (
  SELECT assay_id, target_id, molecule_id, {VALUE_SQL} AS v FROM activity_records
  WHERE upper(standard_type) = 'IC50' AND standard_units = 'nM' AND ({VALUE_SQL}) IS NOT NULL)
SELECT assay_id, target_id,
       coalesce(list_sort(list(molecule_id) FILTER (WHERE molecule_id IS NOT NULL)), []) AS molecule_ids,
       count(DISTINCT molecule_id)::BIGINT AS count_distinct_mol_id,
       avg(v) AS avg_standard_value
FROM kept GROUP BY 1, 2
"""

TYPED_MEASUREMENTS_SQL = f"""
SELECT activity_id, standard_value, {VALUE_SQL} AS value_num,
       (standard_value IS NOT NULL AND ({VALUE_SQL}) IS NULL) AS value_parse_error,
       log_potency, {POTENCY_SQL} AS log_potency_num,
       (log_potency IS NOT NULL AND ({POTENCY_SQL}) IS NULL) AS log_potency_parse_error
FROM activity_records
"""

MEASUREMENT_FLAGS_SQL = f"""
SELECT activity_id, v IS NULL AS value_missing, v < 0 AS value_negative,
       (p < 0 OR p > 14) AS potency_out_of_range,
       (upper(standard_type) = 'IC50' AND v IS NOT NULL AND standard_units = 'nM') AS ic50_nm
FROM (SELECT *, {VALUE_SQL} AS v, {POTENCY_SQL} AS p FROM activity_records)
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS nulls FROM activity_records" for c in RECORD_FIELDS
)

CHECK_REQUIRED_SQL = """
SELECT 'required_ids' AS "check",
       count_if(activity_id IS NULL OR molecule_id IS NULL OR target_id IS NULL)::BIGINT AS violations
FROM activity_records
"""

CHECK_DUPLICATE_KEYS_SQL = """
SELECT 'duplicate_ids' AS "check", count(*)::BIGINT AS violations
FROM (SELECT activity_id FROM activity_records GROUP BY 1 HAVING count(*) > 1)
"""

CHECK_NUMERIC_SQL = f"""
SELECT 'standard_value' AS column_name,
       count_if(standard_value IS NOT NULL AND ({VALUE_SQL}) IS NULL)::BIGINT AS violations FROM activity_records
UNION ALL
SELECT 'log_potency', count_if(log_potency IS NOT NULL AND ({POTENCY_SQL}) IS NULL)::BIGINT FROM activity_records
"""

_GATE_COUNTS_SQL = f"""
SELECT 1 AS check_order, 'value_numeric' AS "check", 'fail' AS severity,
       count_if(standard_value IS NOT NULL AND ({VALUE_SQL}) IS NULL)::BIGINT AS violations FROM activity_records
UNION ALL SELECT 2, 'potency_numeric', 'fail',
       count_if(log_potency IS NOT NULL AND ({POTENCY_SQL}) IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 3, 'required_ids', 'fail',
       count_if(activity_id IS NULL OR molecule_id IS NULL OR target_id IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 4, 'duplicate_ids', 'fail', count(*)::BIGINT
       FROM (SELECT activity_id FROM activity_records GROUP BY 1 HAVING count(*) > 1)
"""

QUALITY_GATE_SQL = f"""
WITH g AS ({_GATE_COUNTS_SQL})
SELECT check_order::INT AS check_order, "check", violations, violations = 0 AS passed,
       coalesce(check_order = (SELECT min(check_order) FROM g WHERE violations > 0), false) AS first_failure
FROM g
"""

QUALITY_REPORT_SQL = f"""
SELECT "check", severity, violations FROM ({_GATE_COUNTS_SQL})
UNION ALL SELECT 'null_activity_id', 'warn', count_if(activity_id IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 'null_standard_type', 'warn', count_if(standard_type IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 'null_standard_value', 'warn', count_if(standard_value IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 'null_log_potency', 'warn', count_if(log_potency IS NULL)::BIGINT FROM activity_records
UNION ALL SELECT 'value_null_or_negative', 'warn', count_if(v IS NULL OR v < 0)::BIGINT
       FROM (SELECT {VALUE_SQL} AS v FROM activity_records)
UNION ALL SELECT 'potency_out_of_range', 'warn', count_if(p < 0 OR p > 14)::BIGINT
       FROM (SELECT {POTENCY_SQL} AS p FROM activity_records)
"""

DUPLICATE_KEY_ROWS_SQL = """
SELECT activity_id, count(*)::BIGINT AS rows,
       count(DISTINCT (molecule_id, target_id, assay_id, standard_type, standard_value, standard_units,
                       log_potency, document_id))::BIGINT AS variants
FROM activity_records WHERE activity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT r.*, CASE
  WHEN standard_value IS NOT NULL AND ({VALUE_SQL}) IS NULL THEN 'bad_value'
  WHEN log_potency IS NOT NULL AND ({POTENCY_SQL}) IS NULL THEN 'bad_log_potency'
  WHEN activity_id IS NULL OR molecule_id IS NULL OR target_id IS NULL THEN 'missing_id'
  WHEN activity_id IN (SELECT activity_id FROM activity_records WHERE activity_id IS NOT NULL
                       GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_id' END AS reason
FROM activity_records r
"""

RECORDS_JSON_ROUNDTRIP_SQL = "SELECT * FROM activity_records"

APPROX_HEAVY_TARGETS_SQL = """
SELECT target_id, count(*)::BIGINT AS est_rows FROM activity_records WHERE target_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.02 * (SELECT count(*) FROM activity_records)
"""

UNIT_VARIANTS_SQL = f"""
SELECT upper(standard_type) AS standard_type, standard_units, count(*)::BIGINT AS rows,
       count_if(({VALUE_SQL}) IS NOT NULL)::BIGINT AS with_value
FROM activity_records GROUP BY 1, 2
"""

_PROFILE_TYPES = {"activity_id": "bigint"}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INT AS position, '{c}' AS column_name, '{_PROFILE_TYPES.get(c, 'string')}' AS data_type, "
    f"count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values "
    "FROM activity_records"
    for i, c in enumerate(RECORD_FIELDS)
)
