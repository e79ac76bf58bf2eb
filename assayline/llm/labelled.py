"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int):
    """Up to ``rows`` documents of each class as a pandas frame (text, label), shuffled the same way every time.

    ``labels`` has doc_id and the 0/1 column ``label``; rows with a null in
    either are left out, as are documents without text. Texts are whole, so the
    driver holds at most 2 * ``rows`` documents.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(rows) for c in (0, 1)]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    return (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .where(F.length("text") > 0)
        .select("text", "label", order.alias("order"))
        .toPandas()
        .sort_values(["order", "text"], ignore_index=True)[["text", "label"]]
    )
