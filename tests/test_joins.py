"""The salted join gives the plain join's rows while splitting hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayline.operators import joins
from tests.compare import rows_of


def _tables(spark, data_root):
    d = f"{data_root}/odd"
    fact = spark.read.parquet(f"{d}/activity_records.parquet")
    lookup = spark.read.parquet(f"{d}/targets.parquet").select("target_id", "pref_name", "target_type", "organism")
    return fact, lookup


def test_hot_keys_find_the_heavy_target(spark, data_root):
    fact, _ = _tables(spark, data_root)
    hot = {r["target_id"]: r["_salts"] for r in joins.hot_keys(fact, "target_id", sample_fraction=0.5, rows_per_salt=50).collect()}
    assert "TGT00007" in hot and hot["TGT00007"] > 2


def test_salted_inner_join_equals_plain_join(spark, data_root):
    fact, lookup = _tables(spark, data_root)
    hot = joins.hot_keys(fact, "target_id", sample_fraction=0.5, rows_per_salt=50)
    salted = joins.salted_join(fact, lookup, "target_id", "inner", hot=hot)
    plain = fact.join(lookup, "target_id").select(*fact.columns, "pref_name", "target_type", "organism")
    assert rows_of(salted) == rows_of(plain)


def test_salted_left_join_keeps_null_and_unknown_keys(spark, data_root):
    fact, lookup = _tables(spark, data_root)
    hot = joins.hot_keys(fact, "target_id", sample_fraction=0.5, rows_per_salt=50)
    salted = joins.salted_join(fact, lookup, "target_id", "left", hot=hot)
    plain = fact.join(lookup, "target_id", "left").select(*fact.columns, "pref_name", "target_type", "organism")
    assert rows_of(salted) == rows_of(plain)
    assert salted.where(F.col("target_id").isNull()).count() == fact.where(F.col("target_id").isNull()).count()


def test_a_key_is_hot_by_its_size_not_its_share(spark):
    # One key in 200 rows holds 50 times as many rows as the others, yet half a percent of the table.
    fact = spark.range(200_000).selectExpr("IF(id % 200 = 0, -1, id % 20000) AS k")
    hot = joins.hot_keys(fact, "k", rows_per_salt=100, sample_fraction=0.5).collect()
    assert [r["k"] for r in hot] == [-1] and hot[0]["_salts"] >= 8


def test_broadcast_refuses_a_large_lookup(spark, data_root):
    fact, lookup = _tables(spark, data_root)
    with pytest.raises(joins.LookupTooLarge):
        joins.enrich(fact, lookup, "target_id", strategy="broadcast", broadcast_max_bytes=10)
    salted = joins.enrich(fact, lookup, "target_id", broadcast_max_bytes=10)
    assert rows_of(salted) == rows_of(joins.enrich(fact, lookup, "target_id", strategy="broadcast"))
