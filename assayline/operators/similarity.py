"""Finding sets that have much in common, without comparing all of them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.ordering import with_position
from assayline.sources.steps import Steps


def similar_sets(rows: DataFrame, owner: str, member: str, threshold: float, folder: str) -> DataFrame:
    """Pairs of owners whose shared members are at least ``threshold`` times the members of either.

    Members are ordered from rare to frequent. Two sets that are similar enough
    share a member among the first few of each, so only sets that meet there
    are compared; a member that nearly every set has brings hardly any together.
    Of two sets to compare, the members of the smaller one are looked up in the
    larger one, so a very large set is never copied.

    Returns owner_a < owner_b, size_a, size_b, shared and similarity. Rows may
    repeat; nulls are left out. Intermediate tables go to ``folder``.
    """
    steps, limit = Steps(rows.sparkSession, folder), Fraction(str(threshold))
    top, bottom = limit.numerator, limit.denominator
    pairs = rows.select(F.col(owner).alias("owner"), F.col(member).alias("member")).dropna()
    pairs = steps.table("members", pairs.distinct)
    frequency = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("frequency"))
    placed = with_position(
        steps.table("frequencies", lambda: pairs.join(frequency, "member")),
        [F.col("owner"), F.col("frequency"), F.col("member")],
        kind="long",
    )
    placed = steps.table("placed", lambda: placed.select("owner", "member", "position"))
    sizes = steps.table("sizes", lambda: placed.groupBy("owner").agg(F.count(F.lit(1)).alias("size"), F.min("position").alias("first")))

    needed = F.ceil(F.col("size") * top / F.lit(bottom))
    early = steps.table(
        "early",
        lambda: placed.join(sizes, "owner")
        .where(F.col("position") - F.col("first") <= F.col("size") - needed)
        .select("owner", "member", "size"),
    )
    a, b = (early.select(F.col("owner").alias(f"owner_{s}"), "member", F.col("size").alias(f"size_{s}")) for s in "ab")
    close = bottom * F.least("size_a", "size_b") >= top * F.greatest("size_a", "size_b")
    columns = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = steps.table(
        "candidates", lambda: a.join(b, "member").where((F.col("owner_a") < F.col("owner_b")) & close).select(*columns).distinct()
    )
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    looked_up = candidates.withColumns(
        {"owner": F.when(a_is_smaller, F.col("owner_a")).otherwise(F.col("owner_b")), "other": F.when(a_is_smaller, F.col("owner_b")).otherwise(F.col("owner_a"))}
    ).join(pairs, "owner")
    shared = (
        looked_up.drop("owner")
        .join(pairs.withColumnRenamed("owner", "other"), ["other", "member"])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return shared.where(bottom * F.col("shared") >= top * either).withColumn("similarity", F.col("shared") / either)
