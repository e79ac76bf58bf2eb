"""Mixing a corpus to target shares of its sources, languages and topics.

Tokens are summed per cell (source, language, topic). Iterative proportional
fitting then rakes the cells' weights until each of the three marginals has
its target share of a token budget, and documents are sampled with the
probability that gives each cell its weight. A cell with fewer tokens than its
weight asks for is kept whole, and the others make up for it. All steps work on
the table of cells, which has at most one row per combination of the three
values, except for one pass that measures the texts and one that samples them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

AXES = ("source", "lang", "topic")
# Stated target shares: per axis, the share of each value that has one.
Shares = dict[str, dict[str, float]]

log = logging.getLogger(__name__)

# Strings that tell a topic, tried in this order; other texts are "general".
TOPICS = {
    "licences": ("Licensed under", "licensed under", "General Public License", "Copyright", "All rights reserved"),
    "credentials": ("password", "secret", "token =", "api_key", "PRIVATE KEY"),
    "contacts": ("@", "+1 ("),
    "tables": (" | ",),
}
# Mean length of a token; the shares only need lengths relative to each other.
BYTES_PER_TOKEN = 4
# Share of the corpus's tokens that is sampled when no budget is given.
TOKEN_SHARE = 0.5


def topic_of(text: Column) -> Column:
    """The first topic of TOPICS one of whose strings occurs in the text."""
    named = F.when(F.lit(False), F.lit(""))
    for topic, strings in TOPICS.items():
        named = named.when(reduce(Column.__or__, [text.contains(s) for s in strings]), F.lit(topic))
    return named.otherwise(F.lit("general"))


def estimate_tokens(text: Column) -> Column:
    """About how many tokens a text has, from its bytes; 0 for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def wanted_cells(cells: DataFrame, shares: Shares) -> DataFrame:
    """The cells that the stated shares leave any room for."""
    for axis, stated in shares.items():
        if min(stated.values()) < 0 or sum(stated.values()) > 1 + 1e-9:
            raise ValueError(f"shares of {axis} must lie between 0 and 1 and add up to at most 1")
        none = [value for value, share in stated.items() if share == 0]
        known = F.coalesce(F.col(axis).isin(list(stated)), F.lit(False))
        rest = F.lit(sum(stated.values()) < 1 - 1e-9)
        cells = cells.where((known | rest) & ~F.coalesce(F.col(axis).isin(none), F.lit(False)))
    return cells


def value_goals(cells: DataFrame, axis: str, power: float, stated: dict[str, float]) -> DataFrame:
    """Per value of an axis: its tokens (supply) and its target share (goal).

    Values without a stated share divide what the stated ones leave in
    proportion to their tokens raised to ``power``: 1 keeps them as they are,
    0 gives each the same share.
    """
    values = cells.groupBy(axis).agg(F.sum("tokens").alias("supply")).withColumn("goal", F.pow("supply", F.lit(power)))
    share = reduce(lambda found, item: found.when(F.col(axis) == item[0], item[1]), stated.items(), F.when(F.lit(False), 0.0))
    values = values.withColumn("stated", share)
    free = values.agg(F.sum(F.when(F.col("stated").isNull(), F.col("goal")))).first()[0] or 1.0
    left = 1 - sum(stated.values())
    return values.select(axis, "supply", F.coalesce("stated", F.col("goal") * F.lit(left / free)).alias("goal"))


def fill_level(values: DataFrame, budget: float) -> float:
    """Factor by which the goals of an axis add up to ``budget``, none counting for more tokens than its value has."""
    level = 0.0
    while True:
        short = F.col("goal") * F.lit(level) >= F.col("supply")
        used, goals = values.agg(F.sum(F.when(short, F.col("supply"))), F.sum(F.when(~short, F.col("goal")))).first()
        higher = (budget - (used or 0)) / goals if goals else level
        if higher <= level * (1 + 1e-9):
            return level
        level = higher


def rake(
    cells: DataFrame,
    powers: dict[str, float],
    work: str,
    budget: float | None = None,
    tolerance: float = 0.01,
    sweeps: int = 4,
    shares: Shares | None = None,
) -> DataFrame:
    """Fit ``weight`` so that every axis has its target shares of the weighted tokens.

    ``cells`` has the axes and ``tokens``; ``powers`` and ``shares`` say what
    the targets are (see :func:`value_goals`). With a ``budget``, at most the sum
    of ``tokens``, the weighted tokens add up to it and a weight over 1 counts
    as 1: what a cell or value lacks is shared out among the others. Sweeps
    over the axes run in groups of ``sweeps``, each written to ``work``, until
    no marginal is further than ``tolerance`` from its target, relative to it,
    or, where full cells keep the targets out of reach, until the weighted
    tokens hardly move. How far the targets are then is logged. Axis values are compared as they are; a null is a
    value of its own.
    """
    spark = cells.sparkSession
    total = lambda column, axis: F.sum(column).over(Window.partitionBy(axis))
    shares = shares or {}
    cells = wanted_cells(cells, shares)
    fitted = cells.select(*AXES, "tokens", F.lit(1.0).alias("weight"))
    for axis, power in powers.items():
        values = value_goals(cells, axis, power, shares.get(axis, {}))
        # Without a budget, the goals add up to 1.
        goal = F.col("goal") if budget is None else F.least(F.col("goal") * F.lit(fill_level(values, budget)), F.col("supply").cast("double"))
        goals = values.select(F.col(axis).alias("_value"), goal.alias(f"goal_{axis}"))
        fitted = fitted.join(goals, F.col(axis).eqNullSafe(F.col("_value"))).drop("_value")
    mass = F.col("tokens") * (F.col("weight") if budget is None else F.least("weight", F.lit(1.0)))
    step = 0
    while True:
        fitted = fitted.withColumn("before", mass)
        for _ in range(sweeps):
            for axis in powers:
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"goal_{axis}") / total(mass, axis))
        fitted.write.parquet(f"{work}/sweep={step}")
        fitted = spark.read.parquet(f"{work}/sweep={step}")
        off = [F.max(F.abs(F.col(f"sum_{a}") / F.col(f"goal_{a}") - 1)) for a in powers]
        moved = F.sum(F.abs(mass - F.col("before"))) / F.sum(mass)
        *worst, moved = fitted.withColumns({f"sum_{a}": total(mass, a) for a in powers}).agg(*off, moved).first()
        step += 1
        settled = budget is not None and (moved or 0.0) <= tolerance / 100
        distance = max((x or 0.0) for x in worst)
        if settled or distance <= tolerance or step * sweeps >= 200:
            if distance > tolerance:
                log.warning("The mix misses a target share by %.1f %% of it, for lack of tokens", 100 * distance)
            return fitted.select(*AXES, "tokens", "weight")


def mix_documents(
    docs: DataFrame,
    work: str,
    powers: dict[str, float] | None = None,
    seed: int = 17,
    column: str = "mix",
    budget: int | None = None,
    shares: Shares | None = None,
) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares of the tokens.

    ``shares`` states target shares, such as ``{"source": {"web": 0.5, "code":
    0.2}}``; ``powers`` tempers all other values of each axis (see
    :func:`value_goals`). Values that are left no share are left out. About
    ``budget`` tokens are sampled, or TOKEN_SHARE of the corpus's without one.
    No document is repeated: a cell with a weight of 1 or more is kept whole,
    and what it lacks comes from the others. The choice depends on doc_id, text
    and seed alone. Returns the input's rows and columns plus ``column``, a struct of
    topic, tokens, weight and probability. Empty documents stay, with probability 1:
    they have no tokens to mix. Null sources and languages are values of
    their own.
    """
    powers = powers or {"source": 0.8, "lang": 0.8, "topic": 0.9}
    spark = docs.sparkSession
    mixed = docs.withColumn(
        column, F.struct(topic_of(F.coalesce("text", F.lit(""))).alias("topic"), estimate_tokens(F.col("text")).alias("tokens"))
    )
    mixed.groupBy("source", "lang", F.col(f"{column}.topic").alias("topic")).agg(F.sum(f"{column}.tokens").alias("tokens")).where(
        "tokens > 0"
    ).write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    supply = wanted_cells(cells, shares or {}).agg(F.sum("tokens")).first()[0] or 0
    cells = rake(cells, powers, f"{work}/rake", supply * TOKEN_SHARE if budget is None else min(budget, supply), shares=shares)
    chances = cells.select(
        *[F.col(axis).alias(f"_mix_{axis}") for axis in AXES],
        F.col("weight").alias("_mix_weight"),
        F.least("weight", F.lit(1.0)).alias("_mix_probability"),
    )
    same_cell = (
        F.col("source").eqNullSafe(F.col("_mix_source"))
        & F.col("lang").eqNullSafe(F.col("_mix_lang"))
        & F.col(f"{column}.topic").eqNullSafe(F.col("_mix_topic"))
    )
    # 53 bits of a hash make a number in [0, 1) that is the same on every run.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (
        mixed.join(chances, same_cell, "left")
        .where((F.col(f"{column}.tokens") == 0) | (draw < F.col("_mix_probability")))
        .withColumn(
            column,
            F.struct(
                f"{column}.topic",
                f"{column}.tokens",
                F.col("_mix_weight").alias("weight"),
                F.coalesce("_mix_probability", F.lit(1.0)).alias("probability"),
            ),
        )
        .select(*[F.col(c) for c in docs.columns if c != column], column)
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled for training, with topic, tokens, weight and probability."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs, run_dir(spark, "mixing")).select("doc_id", "source", "lang", "mix.*")
