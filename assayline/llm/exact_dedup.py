"""Exact de-duplication against a persistent digest index.

The index is a table bucketed and sorted by text digest. A batch of documents
is reduced to one row per distinct text, the texts the index does not hold yet
are found by a sort-merge anti-join (the index side needs no shuffle) and
appended. Only digests, ids and lengths are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir, run_table_name

DIGEST = "text_sha256"

# Equal texts by definition, stated over a `documents` table.
EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", ""), 256)


class DigestIndex:
    """The distinct texts seen so far: digest, the document kept for it and its length.

    ``table`` names a catalog table, created on first use with ``buckets``
    buckets, in the shared folder ``location`` or else in the warehouse. Adding the same batch again changes nothing, so a job that was
    cut off can simply be repeated.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64, location: str | None = None):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({DIGEST} string, keep_id bigint, keep_chars int) "
            f"USING parquet CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS"
            + (f" LOCATION '{location}'" if location else "")
        )

    def add(self, docs: DataFrame, work: str) -> DataFrame:
        """Add a batch (doc_id, text) and say which document stays for every row.

        Of equal texts new to the index, the row with the most code points,
        then the smallest doc_id, stays; a text indexed earlier keeps its
        earlier document. ``group_size`` counts the batch's equal texts. Null
        and empty texts are equal to each other; a row without an id stays
        only when no equal row has one. Rows repeated with the same id share
        their mark. Intermediate tables go to ``work``, a new shared folder.
        """
        text = F.coalesce(F.col("text"), F.lit(""))
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("chars"), text_digest(text).alias(DIGEST)
        ).write.parquet(f"{work}/digests")
        digests = self.spark.read.parquet(f"{work}/digests")

        best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull(), "doc_id"))
        digests.groupBy(DIGEST).agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
            DIGEST,
            F.col("best.doc_id").alias("keep_id"),
            (-F.col("best.less")).alias("keep_chars"),
            "group_size",
        ).write.parquet(f"{work}/groups")
        groups = self.spark.read.parquet(f"{work}/groups")

        # One task per bucket, so that a batch adds one sorted file to each.
        groups.join(self.spark.table(self.table).select(DIGEST).hint("merge"), DIGEST, "left_anti").select(
            DIGEST, "keep_id", "keep_chars"
        ).repartition(self.buckets, DIGEST).write.mode("append").format("parquet").bucketBy(
            self.buckets, DIGEST
        ).sortBy(DIGEST).saveAsTable(self.table)

        indexed = self.spark.table(self.table).select(DIGEST, "keep_id")
        groups.select(DIGEST, "group_size").join(indexed.hint("merge"), DIGEST).write.parquet(f"{work}/kept")
        # Both sides are plain tables here: a digest shared by very many
        # documents is then a skewed join partition, which Spark splits.
        kept = self.spark.read.parquet(f"{work}/kept")
        return digests.join(kept, DIGEST).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            DIGEST,
        )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose texts are equal up to white space and mark the one that stays."""
    work = run_dir(spark, "exact_copies")
    index = DigestIndex(spark, run_table_name("text_digests"), location=f"{work}/index")
    return index.add(read_table(spark, data_dir, "documents"), work)
