"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b), root being the smallest node it is connected to.

    Every step gives a node the smallest label among its own and its
    neighbours', then the label of that label, so the number of steps grows
    with the logarithm of a component's diameter. Each step is written to
    ``work``, a new shared folder, which keeps plans short and survives lost
    executors.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).select(
        F.col("a").alias("node"), "root", F.lit(True).alias("changed")
    ).write.parquet(f"{work}/step=0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{work}/step={step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "root")
        near = (
            both.join(labels.select(F.col("node").alias("b"), F.col("root").alias("near")), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("near").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("further"))
        lower.join(jump, "root").select(
            "node", F.least("root", "further").alias("root"), (F.least("root", "further") < F.col("old")).alias("changed")
        ).write.parquet(f"{work}/step={step + 1}")
        step += 1
