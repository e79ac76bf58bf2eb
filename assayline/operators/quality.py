"""Data-quality rules, reports and the blocking gate.

Checks are declared as rules and evaluated together: every row-level rule is
a conditional count, and the duplicate-key rule counts key values that occur
more than once. All row-level rules share one global aggregate (each task
sends one row of partial counts); the key rule reads only the key column and
shuffles one (key, count) partial per key, whose map-side aggregation keeps
a hot or null key cheap. The result is a small long-format report (one row
per check).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.measures import out_of_range, parse_number, value_negative
from assayline.schemas import MEASURE_FIELDS, RECORD_FIELDS, REQUIRED_IDS
from assayline.sources.workspace import run_dir

FAIL = "fail"
WARN = "warn"


@dataclass(frozen=True)
class RowRule:
    """Counts rows for which ``predicate`` is true (null counts as false)."""

    name: str
    predicate: Column
    severity: str = FAIL


@dataclass(frozen=True)
class KeyRule:
    """Counts values of ``key`` held by more than one row; nulls form one value."""

    name: str
    key: str
    severity: str = FAIL


class QualityGateError(ValueError):
    """Raised by :func:`enforce` when a blocking check finds violations."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"quality check '{check}' failed with {violations} violations")
        self.check = check
        self.violations = violations


# Rule builders -------------------------------------------------------------


def any_null(columns) -> Column:
    """True when any of the columns is null; works for any column type."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def required_rule(ids=REQUIRED_IDS, name: str = "required_ids") -> RowRule:
    """Rows missing any required id (null; empty text is an id)."""
    return RowRule(name, any_null(ids))


# Columns holding each measurement parsed once, added by :func:`with_parsed`.
PARSED = {c: f"_{c}_num" for c in MEASURE_FIELDS}


def with_parsed(df: DataFrame, columns=MEASURE_FIELDS) -> DataFrame:
    """Add each measurement parsed once, so rules that test it share one parse.

    Parsed columns that ``df`` already has are kept as they are.
    """
    return df.withColumns({PARSED[c]: parse_number(c) for c in columns if PARSED[c] not in df.columns})


def _parsed(column: str) -> Column:
    return F.col(PARSED[column])


def numeric_rule(column: str, name: str | None = None) -> RowRule:
    """Present text that does not parse; needs :func:`with_parsed` columns."""
    return RowRule(name or column, F.col(column).isNotNull() & _parsed(column).isNull())


def duplicate_rule(key: str = "activity_id", name: str = "duplicate_ids") -> KeyRule:
    """Key values, nulls as one value, held by more than one row."""
    return KeyRule(name, key)


def gate_rules() -> list:
    """The four blocking checks, in the order the gate applies them."""
    return [
        numeric_rule("standard_value", "value_numeric"),
        numeric_rule("log_potency", "potency_numeric"),
        required_rule(),
        duplicate_rule(),
    ]


def record_rules() -> list:
    """Blocking checks followed by the warning checks on records.

    Needs the columns of :func:`with_parsed`.
    """
    value = _parsed("standard_value")
    potency = _parsed("log_potency")
    return gate_rules() + [
        RowRule("null_activity_id", F.col("activity_id").isNull(), WARN),
        RowRule("null_standard_type", F.col("standard_type").isNull(), WARN),
        RowRule("null_standard_value", F.col("standard_value").isNull(), WARN),
        RowRule("null_log_potency", F.col("log_potency").isNull(), WARN),
        RowRule("value_null_or_negative", value.isNull() | value_negative(value), WARN),
        RowRule("potency_out_of_range", out_of_range(potency), WARN),
    ]


# Evaluation ----------------------------------------------------------------


def _stack(totals: DataFrame, entries) -> DataFrame:
    """One report row per (order, rule, column) entry of a single-row frame."""
    rows = [
        F.struct(
            F.lit(order).alias("check_order"),
            F.lit(rule.name).alias("check"),
            F.lit(rule.severity).alias("severity"),
            F.col(column).cast("long").alias("violations"),
        )
        for order, rule, column in entries
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def evaluate(df: DataFrame, rules) -> DataFrame:
    """Evaluate rules; returns (check_order, check, severity, violations).

    Row-level rules come from one global aggregate over ``df``. A key rule
    groups the key column alone, so the shuffle carries one small partial
    per key instead of every rule's counts; nulls form one key value.
    """
    rules = list(rules)
    row_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, RowRule)]
    key_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, KeyRule)]
    parts = []
    if row_rules:
        totals = df.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_r{i}") for i, r in row_rules])
        parts.append(_stack(totals, [(i + 1, r, f"_r{i}") for i, r in row_rules]))
    for key in dict.fromkeys(r.key for _, r in key_rules):
        per_key = df.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        repeated = per_key.agg(F.count_if(F.col("_rows") > 1).alias("_repeated"))
        parts.append(_stack(repeated, [(i + 1, r, "_repeated") for i, r in key_rules if r.key == key]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gate_report(df: DataFrame, rules=None) -> DataFrame:
    """The gate's report: passed per check and the first failing check."""
    report = evaluate(with_parsed(df), rules if rules is not None else gate_rules())
    failed = F.col("violations") > 0
    first = F.min(F.when(failed, F.col("check_order"))).over(_whole_report())
    return report.select(
        F.col("check_order").cast("int").alias("check_order"),
        "check",
        "violations",
        (~failed).alias("passed"),
        F.coalesce(F.col("check_order") == first, F.lit(False)).alias("first_failure"),
    )


def _whole_report():
    # The report has one row per rule, so a window over all of it is tiny.
    return Window.partitionBy(F.lit(0))


def enforce(report: DataFrame) -> list:
    """Collect a gate report (one row per rule) and raise at the first failure."""
    rows = sorted(report.collect(), key=lambda r: r["check_order"])
    for row in rows:
        if row["violations"] and row["violations"] > 0:
            raise QualityGateError(row["check"], int(row["violations"]))
    return rows


# Single checks, as small report frames ----------------------------------------


def check_required(df: DataFrame, ids=REQUIRED_IDS) -> DataFrame:
    """One (check, violations) row: rows missing a required id."""
    return evaluate(df, [required_rule(ids)]).select("check", "violations")


def check_duplicate_keys(df: DataFrame, key: str = "activity_id") -> DataFrame:
    """One (check, violations) row: key values held by more than one row."""
    return evaluate(df, [duplicate_rule(key)]).select("check", "violations")


def check_numeric(df: DataFrame, columns=MEASURE_FIELDS) -> DataFrame:
    """One row per measurement column: present texts that are not numbers."""
    report = evaluate(with_parsed(df, columns), [numeric_rule(c) for c in columns])
    return report.select(F.col("check").alias("column_name"), "violations")


def count_violations(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """One (check, violations) row for a row-level predicate."""
    return evaluate(df, [RowRule(name, predicate, WARN)]).select("check", "violations")


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """Nulls per column, one row per column, from one aggregate."""
    columns = list(columns or df.columns)
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)])
        ).alias("r")
    ).select("r.*")


def duplicate_key_rows(df: DataFrame, key: str = "activity_id", columns=RECORD_FIELDS) -> DataFrame:
    """Each repeated non-null key with its row count and distinct row versions.

    Repeated keys are found from the key column alone; only their rows go
    on to the grouping by all columns (adaptive execution broadcasts the
    repeated keys when they are few), and identical rows collapse map-side.
    """
    versions = df.join(repeated_keys(df, key), key, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_key.select(key, "rows", "variants")


def repeated_keys(df: DataFrame, key: str = "activity_id") -> DataFrame:
    """Non-null key values held by more than one row, from the key column alone."""
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key)
    )


def quarantine_reasons(
    df: DataFrame,
    key: str = "activity_id",
    keep_parsed: bool = False,
) -> DataFrame:
    """Every row with the first rule it breaks, or a null reason when clean.

    Repeated keys are computed once and written to the run folder, so Spark
    knows their size when it picks the join. Measurements already parsed by
    :func:`with_parsed` are not parsed again. With ``keep_parsed`` the parsed
    measurement columns are kept as well.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'repeated_keys')}/keys"
    repeated_keys(df, key).write.parquet(path)
    repeated = spark.read.parquet(path).withColumn("_repeated", F.lit(True))
    flagged = with_parsed(df).join(repeated, key, "left")
    bad = {c: F.col(c).isNotNull() & _parsed(c).isNull() for c in MEASURE_FIELDS}
    reason = (
        F.when(bad["standard_value"], F.lit("bad_value"))
        .when(bad["log_potency"], F.lit("bad_log_potency"))
        .when(any_null(REQUIRED_IDS), F.lit("missing_id"))
        .when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("duplicate_id"))
    )
    parsed = [PARSED[c] for c in MEASURE_FIELDS]
    columns = [c for c in df.columns if c not in parsed]
    return flagged.select(*columns, reason.alias("reason"), *(parsed if keep_parsed else []))
