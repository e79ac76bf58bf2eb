"""Jobs over Silver's versions: carried over several runs, and against exact figures."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.operators.similarity import similar_sets
from assayline.plans import gold, silver, versions
from assayline.schemas import SILVER_COLUMNS, SNAPSHOT_VERSION
from assayline.sources.workspace import run_dir, run_table_name
from tests.compare import diff, rows_of, same_rows


@pytest.fixture(scope="module")
def silver_history(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/silver_history.parquet").cache()


def test_gold_equals_a_rebuild_after_every_version(spark, silver_history):
    folder, table = run_dir(spark, "gold"), run_table_name("gold")
    once = versions.IncrementalGold(spark, run_dir(spark, "gold"), run_table_name("gold")).update(silver_history)
    for version in versions.versions_in(silver_history):
        upto = silver_history.where(F.col(SNAPSHOT_VERSION) <= version)
        kept = versions.IncrementalGold(spark, folder, table).update(upto)
        rebuilt = gold.analytics.gold_summary(gold.analytics.measurement_filter(upto.where(F.col(SNAPSHOT_VERSION) == version)))
        got, expected = rows_of(kept.drop("changed_in")), rows_of(rebuilt)
        assert same_rows(got, expected), diff(got, expected)
    assert same_rows(rows_of(kept), rows_of(once))
    handled = versions.IncrementalGold(spark, folder, table)
    before = dict(handled.steps.finished)
    assert same_rows(rows_of(handled.update(silver_history)), rows_of(once)) and handled.steps.finished == before


def test_pairs_that_vanish_and_return(spark):
    # Made-up measurements: (version, molecule, value); the second version has none.
    rows = [(0, "M1", 5.0), (2, "M1", 5.0), (3, "M1", 5.0), (3, None, float("inf")), (5, None, float("inf")), (5, "M1", 5.0)]
    rows = [(v, "A", None, m, x, "IC50", "nM") for v, m, x in rows] + [(1, "B", "T", "M2", 1.0, "KI", "nM")]
    columns = f"{SNAPSHOT_VERSION} bigint, assay_id string, target_id string, molecule_id string, standard_value double, standard_type string, standard_units string"
    job = versions.IncrementalGold(spark, run_dir(spark, "gold"), run_table_name("gold"))
    got = job.update(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(r) for r in got] == [("A", None, ["M1"], 1, float("inf"), 3)]


def test_periods_hold_every_version(spark, silver_history):
    periods = versions.validity_periods(silver_history).cache()
    for version in versions.versions_in(silver_history):
        expected = silver_history.where(F.col(SNAPSHOT_VERSION) == version).select(*SILVER_COLUMNS)
        assert rows_of(versions.valid_in(periods, version)) == rows_of(expected)


def test_profiles_of_ranges(spark, silver_history):
    folder, numbers = run_dir(spark, "profiles"), versions.versions_in(silver_history)
    versions.range_profiles(spark, silver_history.where(F.col(SNAPSHOT_VERSION) < numbers[-1]), folder).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in versions.range_profiles(spark, silver_history, folder).collect()}
    assert len(got) == 9 * len(list(combinations_with_replacement(numbers, 2)))
    for first, last in combinations_with_replacement(numbers, 2):
        rows = silver_history.where(F.col(SNAPSHOT_VERSION).between(first, last))
        exact = rows.agg(F.count(F.lit(1)), *[f(c) for c in SILVER_COLUMNS for f in (F.count, F.count_distinct)]).first()
        for i, column in enumerate(SILVER_COLUMNS):
            n, nulls, distinct = got[first, last, column]
            assert (n, nulls) == (exact[0], exact[0] - exact[1 + 2 * i])
            assert abs(distinct - exact[2 + 2 * i]) <= max(1, 0.05 * exact[2 + 2 * i])


def test_shift_of_values_is_near_the_exact_distance(spark):
    rng = np.random.default_rng(3)
    values = {("a", 0): rng.lognormal(3, 2, 30_000), ("a", 4): rng.lognormal(3.3, 2, 20_000), ("a", 5): rng.integers(0, 4, 9_000) * 1.0,
              (None, 0): np.array([1.0, 2, np.inf]), (None, 4): np.array([-1.0, np.nan]), ("same", 4): np.arange(5000.0), ("same", 5): np.arange(5000.0)}
    rows = [(v, kind, None, float(x)) for (kind, v), xs in values.items() for x in xs]
    table = spark.createDataFrame(rows, f"{SNAPSHOT_VERSION} bigint, standard_type string, standard_units string, standard_value double")
    got = {(r["standard_type"], r[SNAPSHOT_VERSION]): r for r in versions.value_shifts(table).collect()}
    assert set(got) == {("a", 4), ("a", 5), (None, 4), ("same", 5)}
    for (kind, version), row in got.items():
        a, b = (np.sort(x[~np.isnan(x)]) for x in (values[kind, {4: 0, 5: 4}[version]], values[kind, version]))
        at = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert abs(row["distance"] - exact) <= 0.005 and (row["rows_before"], row["rows_after"]) == (len(a), len(b))


def test_similar_sets_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [rng.choice(60, 20, replace=False) for _ in range(6)]
    sets = {f"s{i}": set(map(int, base[i % 6][rng.random(20) < 0.8])) | set(map(int, rng.choice(400, 4))) for i in range(70)} | {"all": set(range(400)), "": {1}, "one": {1}}
    rows = [(k, str(m) if m else "") for k, members in sets.items() for m in members] * 2 + [("s1", None), (None, "3")]
    table = spark.createDataFrame(rows, "owner string, item string")
    for threshold in (0.3, 0.5, 1.0):
        got = {(r[0], r[1]): (r["size_a"], r["size_b"], r["shared"]) for r in similar_sets(table, "owner", "item", threshold, run_dir(spark, "similar")).collect()}
        assert got == {
            (a, b): (len(x), len(y), len(x & y)) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) >= threshold * len(x | y) - 1e-9
        }


def test_same_rows_compares_types_and_repeats(spark):
    table = lambda rows, kind="double": spark.createDataFrame(rows, f"a string, b {kind}")
    rows = [("x", 1.0), ("x", 1.0), (None, float("nan"))]
    assert silver.same_rows(table(rows), table(rows[::-1]))
    assert not silver.same_rows(table(rows), table([rows[0], rows[2], rows[2]]))
    assert not silver.same_rows(table(rows), table(rows, "float"))
