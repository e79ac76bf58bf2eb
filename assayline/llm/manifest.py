"""A Merkle manifest of a corpus: one root digest, and a short proof for every document.

Documents are leaves. Per source, three neighbouring digests at a time are
hashed into their parent until one is left; the digests of the sources are
hashed the same way into the root. A document and its proof, the digests
beside its path, are enough to recompute the root and so to show that the
document is in the corpus unchanged.

Levels are computed in windows over blocks of consecutive leaves: fixed-offset
lag and lead columns hold the neighbours of a node, masked by its slot among
its siblings and by the number of leaves, and the row of a first child hashes
the parent. One shuffle serves all levels of a block, and the blocks' digests
are the leaves of the next round, so a source of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.places import place_rows

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels hashed within one block, which then has 3 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined without a separator."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's columns, each with its length in bytes; ``changed`` replaces some of them."""
    values = [changed.get(name, F.col(name)).cast("string") for name in LEAF_COLUMNS]
    framed = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return digest(*[F.coalesce(v, F.lit("-")) for v in framed])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _hash_block(rows: DataFrame, levels: int) -> DataFrame:
    """Hash ``levels`` levels of every block of 3 ** levels leaves.

    Adds ``node``, on a block's first row the digest of the block, and
    ``path``, the digests left and right of a leaf's node at each level.
    """
    window = Window.partitionBy("tree", "block").orderBy("slot")
    rows = rows.withColumn("node", F.col("digest"))
    kept = rows.columns
    for level in range(levels):
        step = 3**level
        # A node stands on the row of its first leaf; a tree with one node left is done.
        standing = (F.col("slot") % step == 0) & (F.col("size") > step)
        child = F.floor(F.col("slot") / step) % 3

        def neighbour(move, offset: int, present: Column) -> Column:
            return F.coalesce(F.when(standing & present, move("node", offset * step).over(window)), F.lit(""))

        rows = rows.withColumns(
            {
                "before2": neighbour(F.lag, 2, child == 2),
                "before1": neighbour(F.lag, 1, child >= 1),
                "after1": neighbour(F.lead, 1, child <= 1),
                "after2": neighbour(F.lead, 2, child == 0),
            }
        )
        beside = F.struct(F.concat("before2", "before1").alias("left"), F.concat("after1", "after2").alias("right"))
        parent = F.when(standing & (child == 0), digest(F.col("node"), F.col("after1"), F.col("after2")))
        rows = rows.withColumns(
            {f"level{level}": F.when(standing, beside), "node": F.when(F.col("size") > step, parent).otherwise(F.col("node"))}
        ).drop("before2", "before1", "after1", "after2")
    # Every leaf takes over what stands on the first leaf of its node.
    path = F.array(*[F.last(f"level{level}", ignorenulls=True).over(window) for level in range(levels)])
    return rows.select(*kept, F.filter(path, lambda beside: beside.isNotNull()).alias("path"))


def hash_trees(leaves: DataFrame, work: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash trees of any size, three nodes at a time.

    ``leaves`` has the columns tree, slot (0, 1, 2 ... within the tree), size
    (leaves of the tree) and digest; others are kept. Adds ``top``, the digest
    the tree ends in, and ``path``, the digests left and right of each leaf's
    node from the leaf up. A tree of one leaf ends in that leaf, with an empty
    path. Intermediate tables go to ``work``, a new shared folder.
    """
    spark, block_size = leaves.sparkSession, 3**levels
    rounds, rows = [], leaves
    while True:
        path = f"{work}/round{len(rounds)}"
        _hash_block(rows.withColumn("block", F.floor(F.col("slot") / block_size)), levels).write.parquet(path)
        rounds.append(spark.read.parquet(path))
        if not rounds[-1].where(F.col("size") > block_size).limit(1).count():
            break
        rows = rounds[-1].where(F.col("slot") % block_size == 0).select(
            "tree", F.col("block").alias("slot"), F.ceil(F.col("size") / block_size).alias("size"), F.col("node").alias("digest")
        )
    above = rounds[-1].where("slot = 0").select("tree", F.lit(0).cast("long").alias("block"), F.col("node").alias("top"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("above"))
    for rows in reversed(rounds):
        joined = rows.join(above, ["tree", "block"])
        full = joined.withColumn("path", F.concat("path", "above")).drop("above", "block", "node")
        above = full.select("tree", F.col("slot").alias("block"), "top", F.col("path").alias("above"))
    return full


def document_proofs(docs: DataFrame, work: str, levels: int = BLOCK_LEVELS, **carried: Column) -> DataFrame:
    """Return doc_id, leaf, subroot (of its source), root and path for every row of ``docs``.

    Within a source leaves are in the order of doc_id, then of their digest;
    sources are in the order of their UTF-8 bytes; nulls come first. Repeated
    rows are leaves of their own. ``carried`` names further columns to compute
    from each document and keep. No documents have no root and no rows.
    Intermediate tables go to ``work``, a new shared folder.
    """
    spark = docs.sparkSession
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        leaf_digest().alias("leaf"), *[c.alias(name) for name, c in carried.items()],
    ).write.parquet(f"{work}/leaves")
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    leaves = place_rows(spark.read.parquet(f"{work}/leaves"), order, f"{work}/placed")

    # A source's tree is known by the place of its first leaf.
    leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")).write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")
    slots = leaves.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", *carried, "tree", (F.col("place") - F.col("tree")).alias("slot"), "size", F.col("leaf").alias("digest")
    )
    trees = hash_trees(slots, f"{work}/trees", levels).withColumnRenamed("top", "subroot")

    subroots = place_rows(trees.where("slot = 0").select("tree", "subroot"), [F.col("tree")], f"{work}/subroots")
    roots = subroots.select(
        F.col("tree").alias("source_tree"), F.lit(0).cast("long").alias("tree"), F.col("place").alias("slot"),
        F.lit(sources.count()).cast("long").alias("size"), F.col("subroot").alias("digest"),
    )
    roots = hash_trees(roots, f"{work}/roots", levels).select(
        F.col("source_tree").alias("tree"), F.col("top").alias("root"), F.col("path").alias("above")
    )
    return trees.join(roots, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "above").alias("path"), *carried
    )


def check_documents(docs: DataFrame, work: str, presented: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and test whether each document as presented belongs to it.

    ``presented`` is the leaf digest of the copy to test, by default that of
    the document itself. Returns doc_id, leaf, subroot, root, proof_sha256
    (digest of the whole proof, read from the leaf up and from left to right),
    folded_root and verified.
    """
    proofs = document_proofs(docs, work, levels, presented=leaf_digest() if presented is None else presented)
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", digest(proof).alias("proof_sha256"), fold(F.col("presented"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
