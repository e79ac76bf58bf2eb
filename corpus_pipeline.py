"""From raw documents to token files: the stages of the training corpus, in order.

Each stage takes the session, the documents the stage before it kept and the
data folder, which also holds the tables ``labels`` and ``benchmark``. All but
the last return documents with the columns they came with. Rows without a
doc_id pass the stages that drop documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.decontamination import find_benchmark_passages
from assayline.llm.mixing import mix_documents
from assayline.llm.near_dedup import near_duplicates
from assayline.llm.token_files import tokenize_corpus
from assayline.llm.toxicity import LIMIT, learn_toxicity, score_toxicity
from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

_ADDED = "_corpus_pipeline"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``dropped`` (doc_id)."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity network, trained on the folder's labels, rejects."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, _ADDED).where(F.col(_ADDED) < LIMIT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: five-word shingles, 80 % similar."""
    groups = near_duplicates(docs, run_dir(spark, "near_dedup"), words=5, percent=80)
    return _without(docs, groups.where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mix_documents(docs, run_dir(spark, "mixing"), column=_ADDED).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and list each document's place in them."""
    return tokenize_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each reading what the one before it wrote."""
    docs, work = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{work}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
