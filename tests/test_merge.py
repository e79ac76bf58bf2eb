"""Merging a delivery of records into Silver: what is kept, set aside and read on the way."""

from __future__ import annotations

import datetime as dt

import pytest
from assayline.operators.snapshots import SnapshotTable
from assayline.plans.silver import merge_silver
from assayline.schemas import RECORD_FIELDS, RECORD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from assayline.sources.workspace import run_dir


def _record(activity_id, value, molecule="M1", potency=None, kind="ki"):
    return (activity_id, molecule, "T1", "A1", kind, value, "nM", potency, "D1")


# Made up for the test: two of them with texts that are not numbers on purpose.
BATCH = [
    _record(1, "5.0"),
    _record(1, "5.0"),  # equal rows count once
    _record(2, None, kind=None),
    _record(3, "about 5"),
    _record(4, "1", potency="high"),
    _record(None, "7"),
    _record(None, "7"),
    _record(5, "1"),
    _record(5, "2"),
    _record(6, "3", molecule=None),
    _record(7, " NaN "),
]
REASONS = [
    (None, "7", "missing_id"),
    (3, "about 5", "bad_value"),
    (4, "1", "bad_log_potency"),
    (5, "1", "duplicate_id"),
    (5, "2", "duplicate_id"),
    (6, "3", "missing_id"),
]


@pytest.fixture
def merged(spark, monkeypatch):
    out = run_dir(spark, "merge")
    known = [(1, "M0", "T0", "A0", "IC50", 1.0, "nM", 2.0, "D0"), (9, "M9", "T9", None, "KI", None, None, None, None)]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA)
    base = spark.createDataFrame(
        [(4, dt.datetime(2024, 5, 1), *row) for row in known], f"snapshot_version bigint, written_at timestamp_ntz, {columns}"
    )
    table = SnapshotTable(spark, f"{out}/appended", base)
    asked, latest = [], table.latest
    monkeypatch.setattr(table, "latest", lambda: asked.append(1) or latest())
    rows = merge_silver(spark, table, spark.createDataFrame(BATCH, RECORD_SCHEMA), out)
    return out, table, rows, len(asked)


def test_merge_keeps_adds_replaces_and_sets_aside(spark, merged):
    out, table, rows, _ = merged
    assert rows.columns == [*SILVER_COLUMNS, "change"]
    got = {r["activity_id"]: (r["standard_type"], repr(r["standard_value"]), r["molecule_id"], r["change"]) for r in rows.collect()}
    assert got == {
        1: ("KI", "5.0", "M1", "replaced"),
        2: (None, "None", "M1", "added"),
        7: ("KI", "nan", "M1", "added"),
        9: ("KI", "None", "M9", "kept"),
    }
    aside = spark.read.parquet(f"{out}/quarantine")
    assert aside.columns == [*RECORD_FIELDS, "reason"]
    found = [(r["activity_id"], r["standard_value"], r["reason"]) for r in aside.collect()]
    assert sorted(found, key=lambda r: (r[0] or 0, r[1])) == REASONS
    versions = table.read()
    assert {r["snapshot_version"]: r["count"] for r in versions.groupBy("snapshot_version").count().collect()} == {4: 2, 5: 4}
    assert repr(sorted(versions.where("snapshot_version = 5").select(*SILVER_COLUMNS).collect())) == repr(
        sorted(rows.select(*SILVER_COLUMNS).collect())
    )


def test_merge_reads_the_history_for_its_latest_version_once(merged):
    assert merged[3] == 1


def test_merged_rows_are_written_once_and_later_versions_may_lack_the_change(spark, merged):
    out, table, rows, _ = merged
    assert set(rows.inputFiles()) == set(spark.read.parquet(f"{out}/appended").inputFiles())
    again = table.append(rows)
    assert "change" not in table.read().columns
    assert repr(sorted(table.appended(again).collect())) == repr(sorted(rows.select(*SILVER_COLUMNS).collect()))
    assert table.as_of(5).count() == table.as_of(again).count() == 4
