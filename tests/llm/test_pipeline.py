"""The corpus pipeline: every stage works on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from assayline.llm import decontamination, near_dedup
from assayline.sources.workspace import run_dir


def test_stages_hand_documents_on(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{run_dir(spark, 'stages')}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert 0 < docs.count() < before
        before = docs.count()
    ids = {r[0] for r in docs.select("doc_id").collect()}
    tokens = corpus_pipeline.write_tokens(spark, docs, data_dir).collect()
    assert {r["doc_id"] for r in tokens} == ids and len(tokens) == before
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    assert decontamination.find_benchmark_passages(docs, benchmark).isEmpty()
    groups = near_dedup.near_duplicates(docs, run_dir(spark, "left"), words=5, percent=80).where("NOT kept")
    assert groups.isEmpty()
