"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.operators import analytics, quality
from assayline.plans import records
from tests.compare import rows_of, same_rows


def _report(df):
    return quality.evaluate(quality.with_parsed(df), quality.record_rules())


def _summary(df):
    return analytics.gold_summary(analytics.raw_measurements(df))


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=23))
def test_reports_and_summaries_ignore_partitioning(spark, data_root, parts):
    records = spark.read.parquet(f"{data_root}/odd/activity_records.parquet")
    spread = records.repartition(parts)
    assert rows_of(_report(spread)) == rows_of(_report(records))
    assert same_rows(rows_of(_summary(spread)), rows_of(_summary(records)))


def test_partition_profile_counts_every_record(spark, data_root):
    profile = records.partition_profile(spark, f"{data_root}/sf0.001").collect()
    total = spark.read.parquet(f"{data_root}/sf0.001/activity_records.parquet").count()
    assert sum(r["rows"] for r in profile) == total
