"""Lookup joins that survive heavily skewed keys.

``broadcast`` ships the lookup whole to every task after checking its size in
bytes, and fails when it is too large. The salted join finds hot keys from a sample of the fact keys, spreads each hot key's
fact rows over several salts (by a hash of the row, so reruns agree) and
copies the matching lookup rows once per salt. Hot keys are few by
construction (each holds millions of rows), so the hot-key table is safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.sources.workspace import run_dir

DEFAULT_BROADCAST_BYTES = 512 << 20


class LookupTooLarge(ValueError):
    """A lookup that was to be sent whole to every task is larger than allowed."""


def lookup_bytes(lookup: DataFrame) -> int:
    """About how many bytes the lookup's values take, from one aggregate."""
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in lookup.columns), F.lit(16))
    return int(lookup.agg(F.sum(size)).first()[0] or 0)


def hot_keys(
    fact: DataFrame,
    key: str,
    rows_per_salt: int = 2_000_000,
    sample_fraction: float = 0.01,
    seed: int = 7,
) -> DataFrame:
    """Keys estimated to hold more than ``rows_per_salt`` rows, with a salt count.

    The estimate comes from a row sample. Each hot key gets as many salts as
    bring its share of a join task down to about ``rows_per_salt`` rows, so a
    key counts as hot by its size, whatever its share of the table.
    """
    sample = fact.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    salts = F.ceil(F.count(F.lit(1)) / F.lit(sample_fraction * rows_per_salt)).cast("int")
    return sample.groupBy(key).agg(salts.alias("_salts")).where(F.col("_salts") > 1)


def salted_join(fact: DataFrame, lookup: DataFrame, key: str, how: str = "inner", hot: DataFrame | None = None, null_spread: int = 1024) -> DataFrame:
    """Equi-join on ``key`` with hot keys split over several tasks.

    ``how`` is ``inner`` or ``left`` (every fact row kept). Fact rows with a
    null key cannot match; for a left join they are spread over
    ``null_spread`` salts instead of all hashing to one partition.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if hot is None:
        # Written once: both sides use it, and the sample is read only once more.
        spark = fact.sparkSession
        path = f"{run_dir(spark, 'hot_keys')}/keys"
        hot_keys(fact, key).write.parquet(path)
        hot = spark.read.parquet(path)
    fact_cols = fact.columns
    lookup_cols = [c for c in lookup.columns if c != key]
    row_hash = F.xxhash64(*fact_cols)
    salted_fact = fact.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(null_spread)))
        .when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, F.col("_salts").cast("long")))
        .cast("int"),
    )
    salted_lookup = lookup.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        ),
    )
    joined = salted_fact.drop("_salts").join(salted_lookup.drop("_salts"), [key, "_salt"], how)
    return joined.select(*fact_cols, *lookup_cols)


def enrich(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    strategy: str = "auto",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Attach lookup columns to fact rows on ``key``; the key appears once.

    strategy: ``broadcast`` (no shuffle of facts; raises
    :class:`LookupTooLarge` beyond ``broadcast_max_bytes``), ``salted``
    (shuffle join with hot-key salting) or ``auto`` (whichever of the two the
    lookup's size allows).
    """
    if strategy not in ("auto", "broadcast", "salted"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy != "salted":
        size = lookup_bytes(lookup)
        if size <= broadcast_max_bytes:
            lookup_cols = [c for c in lookup.columns if c != key]
            return fact.join(F.broadcast(lookup), key, how).select(*fact.columns, *lookup_cols)
        if strategy == "broadcast":
            raise LookupTooLarge(f"the lookup has {size} bytes, more than the {broadcast_max_bytes} allowed")
    return salted_join(fact, lookup, key, how)
