"""Streams agree with their batch jobs; estimates stay within their stated error."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.operators import analytics
from assayline.plans import records, silver
from tests.compare import rows_of, same_rows


def test_approx_distinct_molecules_within_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    est = {(r["assay_id"], r["target_id"]): r for r in silver.approx_distinct_molecules(spark, d).collect()}
    exact = silver.gold_rows(spark, d).groupBy("assay_id", "target_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("molecule_id").alias("n")
    )
    for r in exact.collect():
        e = est[(r["assay_id"], r["target_id"])]
        assert e["rows"] == r["rows"]
        allowed = 1 if r["n"] < 10 else 0.1 * r["n"]
        assert abs(e["approx_distinct_mol_id"] - r["n"]) <= allowed


def test_approx_profile_within_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    df = records.records(spark, d)
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
    for r in records.approx_profile(spark, d).collect():
        n = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_value_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    values = {}
    for r in silver.gold_rows(spark, d).select("target_id", "standard_value").collect():
        values.setdefault(r["target_id"], []).append(r["standard_value"])
    for r in silver.approx_value_quantiles(spark, d).collect():
        vals = sorted(values[r["target_id"]], key=lambda v: (math.isnan(v), v))
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got or (math.isnan(v) and math.isnan(got))]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_sample_records_is_repeatable_and_sized(spark, data_root):
    d = f"{data_root}/sf0.1"
    n = records.records(spark, d).count()
    a = rows_of(records.sample_records(spark, d, 0.01, 7))
    b = rows_of(records.sample_records(spark, d, 0.01, 7))
    assert a == b
    size = sum(a.values())
    assert abs(size - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 5
    assert not (a - rows_of(records.records(spark, d)))


def test_append_snapshot_keeps_history(spark, data_root):
    d = f"{data_root}/sf0.01"
    before = silver.history(spark, d)
    after = silver.append_snapshot(spark, d)
    latest = before.agg(F.max("snapshot_version")).first()[0]
    assert not (rows_of(before) - rows_of(after))
    new = after.where(F.col("snapshot_version") == latest + 1)
    assert rows_of(new.drop("snapshot_version", "written_at")) == rows_of(silver.read_silver(spark, d))
    assert new.select("written_at").distinct().count() == 1
    assert new.first()["written_at"] > before.agg(F.max("written_at")).first()[0]


def test_snapshot_as_of_rejects_unknown_version(spark, data_root):
    with pytest.raises(ValueError):
        silver.snapshot_as_of(spark, f"{data_root}/sf0.01", 99)


def test_partitioned_scan_reads_one_partition(spark, data_root):
    plan = silver.partitioned_scan(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(standard_type" in plan and "IC50" in plan


def test_broadcast_join_ships_targets(spark, data_root):
    plan = records.broadcast_join(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert Counter(rows_of(records.broadcast_join(spark, f"{data_root}/odd"))) == rows_of(records.lookup_join(spark, f"{data_root}/odd"))


def test_potency_by_target_counts_and_median(spark, data_root):
    d = f"{data_root}/sf0.01"
    values = {}
    for r in silver.read_silver(spark, d).select("target_id", "log_potency").collect():
        v = r["log_potency"]
        if v is not None and not math.isnan(v) and 0 <= v <= 14:
            values.setdefault(r["target_id"], []).append(v)
    got = {r["target_id"]: r for r in silver.potency_by_target(spark, d).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        assert got[t]["measurements"] == len(vals)
        assert math.isclose(got[t]["mean_log_potency"], sum(vals) / len(vals), rel_tol=1e-9)
        rank = vals.index(got[t]["median_log_potency"]) + 1
        assert abs(rank - math.ceil(0.5 * len(vals))) <= max(1, 0.01 * len(vals)) + vals.count(got[t]["median_log_potency"])


def test_profile_holds_one_column_at_a_time(spark):
    rows = [(1, "a", 0.5), (1, "A", None), (2, None, 0.5), (None, "a", float("nan"))]
    profile = analytics.table_profile(spark.createDataFrame(rows, "id bigint, kind string, value double"))
    assert {tuple(r) for r in profile.collect()} == {
        (1, "id", "bigint", 4, 1, 2),
        (2, "kind", "string", 4, 1, 2),
        (3, "value", "double", 4, 1, 2),
    }
    # Rows are not repeated for every column.
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
