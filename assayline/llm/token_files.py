"""Writing a corpus as token ids in packed binary files, and reading them back.

Documents are range-partitioned and sorted by id, encoded in the tasks and
packed (see :mod:`assayline.llm.packing`) into segments of about a million
ids. A segment is one row of a Parquet dataset: its shard, its place in the
shard, the ids and lengths of its documents and the packed ids. Spark's own
writer commits the files, so a repeated task leaves no half-written ones and
any file system Spark reaches can hold them. Documents are never split, so a
task needs memory for one segment or its longest document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.llm.packing import pack_ids, unpack_ids
from assayline.llm.word_ids import word_encoder
from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

SEGMENT_SCHEMA = (
    "shard int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<int>, packed binary"
)
SEGMENT_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, tokenizer_file: str, out: str, end_id: int = 0) -> None:
    """Encode whole texts and write them to ``out`` in ascending doc_id order, ``end_id`` after each document.

    Null texts count as empty; documents without an id come first; repeated
    rows are written as often as they occur. ``tokenizer_file`` describes a
    byte-level BPE tokenizer and is read here, on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = word_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            ids = [i for part in held for i in part[0]]
            counts = np.concatenate([part[1] for part in held])
            tokens = np.concatenate([part[2] for part in held])
            row = [[shard], [written], [len(tokens)], [ids], [counts.astype(np.int32)], [pack_ids(tokens)]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch(
                [pa.array(v, k) for v, k in zip(row, kinds)],
                names=["shard", "first_token", "n_tokens", "doc_ids", "doc_tokens", "packed"],
            )

        size = 0
        for batch in batches:
            chars = np.cumsum(batch.column("n").to_numpy(zero_copy_only=False))
            # About a quarter of a segment at a time, whole documents.
            group = chars // SEGMENT_TOKENS
            cuts = [0, *(np.nonzero(np.diff(group))[0] + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                ids, counts = encoder.encode(part.column("text"))
                ends = np.cumsum(counts)
                held.append((part.column("doc_id").to_pylist(), counts + 1, np.insert(ids, ends, end_id)))
                size += len(ids) + len(counts)
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    written, size, held = written + size, 0, []
        if held:
            yield segment()

    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.length(text).alias("n"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(out)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document, in the files' order of ids: doc_id, start, n_tokens, ids_crc32 and, if wanted, its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard, that is per task that wrote.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    starts = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    placed = files.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("first_token")).alias("start"), "doc_ids", "doc_tokens", "packed"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = unpack_ids(batch.column("packed")[i].as_py())
                counts = batch.column("doc_tokens")[i].values.to_numpy()
                ends = np.cumsum(counts, dtype=np.int64)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts)]
                columns = [
                    batch.column("doc_ids")[i].values,
                    pa.array(batch.column("start")[i].as_py() + ends - counts, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.insert(ends, 0, 0), pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    return placed.mapInArrow(documents, schema)


def tokenize_corpus(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token files in a new run folder and list what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{run_dir(docs.sparkSession, 'tokens')}/files"
    write_token_files(docs, tokenizer_file, out)
    return read_token_files(docs.sparkSession, out, with_ids=False)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document into packed files and return each one's place, length and checksum."""
    return tokenize_corpus(read_table(spark, data_dir, "documents"))
