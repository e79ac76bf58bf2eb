"""Removing passages of whole lines that repeat across documents.

From every line on, the shortest run of lines with a minimum length is looked
at, and so is the shortest one up to every line. Both depend on the lines
alone, so a passage pasted into another document has the same runs there
however far it has shifted, and those inside it cover it from its first line to
its last. Lines of runs that occur earlier in the corpus are removed.

Runs are compared by half of their SHA-256, so only digests move, and each
document's text is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

# Lines of a text that are handled together.
BLOCK_LINES = 256


def run_span(lengths: Column, min_chars: int) -> Column:
    """How many of the first lines have ``min_chars`` code points, line breaks included; null if all have fewer."""
    more = lambda run, length: F.struct((run["chars"] + length + 1).alias("chars"), (run["lines"] + 1).alias("lines"))
    return F.aggregate(
        lengths,
        F.struct(F.lit(-1).alias("chars"), F.lit(0).alias("lines")),
        lambda run, length: F.when(run["chars"] >= min_chars, run).otherwise(more(run, length)),
        lambda run: F.when(run["chars"] >= min_chars, run["lines"]),
    )


def placed_runs(docs: DataFrame, text: Column, min_chars: int) -> DataFrame:
    """Return doc_id, backward, start, span (both in lines) and digest of the runs from and up to every line.

    Runs up to a line are those from it on in the text with its lines in
    reverse order. Lines are handled in blocks, each with as many lines after
    it as a run can have, so the time grows with the lines of a text and not
    with their square.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.split(text, "\n", -1).alias("lines"))
    both = lines.select("doc_id", (F.size("lines") - 1).alias("last"), F.posexplode(F.array("lines", F.reverse("lines"))).alias("backward", "lines"))
    blocks = both.select("*", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(BLOCK_LINES))).alias("begin"))
    # Every line counts as one code point at least, its line break.
    parts = blocks.select(
        "doc_id", "last", "backward", "begin", F.slice("lines", F.col("begin") + 1, BLOCK_LINES + min_chars).alias("part")
    ).withColumn("lengths", F.transform("part", F.length))
    spans = F.transform(
        F.slice("lengths", 1, BLOCK_LINES),
        lambda _, at: F.struct(at.alias("at"), run_span(F.slice("lengths", at + 1, min_chars + 1), min_chars).alias("span")),
    )
    # A run of one line is the same in both directions.
    found = parts.withColumn("runs", F.filter(spans, lambda run: run["span"] > F.col("backward")))
    digest = lambda run: F.unhex(F.substring(F.sha2(F.array_join(F.slice("part", run["at"] + 1, run["span"]), "\n"), 256), 1, 32))
    described = F.transform("runs", lambda run: F.struct(run["at"].alias("at"), run["span"].alias("span"), digest(run).alias("digest")))
    at, span = F.col("begin") + F.col("at"), F.col("span")
    backward = F.col("backward") == 1
    return found.select("doc_id", "last", "backward", "begin", F.inline(described)).select(
        "doc_id", backward.alias("backward"), F.when(backward, F.col("last") - at - span + 1).otherwise(at).alias("start"), "span", "digest"
    )


def remove_repeated_passages(docs: DataFrame, work: str, min_chars: int = 120) -> DataFrame:
    """Return doc_id, text without repeated passages, n_lines and n_removed for every row of ``docs``.

    A passage is a run of whole lines with at least ``min_chars`` code points,
    line breaks between them included. Where it occurs more than once, in one
    document or in several, it stays where it comes first (smallest doc_id,
    then position). Null counts as an empty text. Rows without an id keep their
    text; rows repeated with the same id count as one document. Intermediate
    tables go to ``work``, a new shared folder.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    placed_runs(docs, text, min_chars).write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs")
    (
        runs.groupBy("backward", "digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "start")).alias("first"))
        .where("n > 1")
        .select("backward", "digest", F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("first_start"))
        .write.parquet(f"{work}/repeated")
    )
    # Both sides are stored tables here: a passage that very many documents
    # share is then a skewed join partition, which Spark splits.
    repeated = spark.read.parquet(f"{work}/repeated")
    # A run that overlaps its own first occurrence is no repeat of it.
    later = (F.col("doc_id") != F.col("first_id")) | (F.col("start") >= F.col("first_start") + F.col("span"))
    gone = (
        runs.join(repeated, ["backward", "digest"])
        .where(later)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "span")).alias("later"))
        .select("doc_id", F.flatten(F.transform("later", lambda r: F.sequence(r["start"], r["start"] + r["span"] - 1))).alias("gone"))
    )
    lines = F.split("text", "\n", -1)
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.when(F.col("gone").isNull(), numbers).otherwise(F.array_except(numbers, "gone"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .join(gone, "doc_id", "left")
        .withColumn("lines", lines)
        .withColumn("stay", stay)
        .select(
            "doc_id",
            F.when(F.col("gone").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("stay")).cast("long").alias("n_removed"),
        )
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that already occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), run_dir(spark, "line_dedup"))
