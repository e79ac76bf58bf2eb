"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into pieces of its length; all other
pieces stay whole. Pieces are placed by the sum-of-squares rule: among all open
sequences, a piece goes where the squared counts of open sequences per room
left become smallest in sum. That keeps every amount of room on offer, so a
fitting place turns up soon. Only the counts per room left matter, so a step
costs the same however many sequences are open.

Each task packs its own share of the pieces. The emptiest sequences it leaves
are opened again and packed anew with those of other tasks, in ever fewer tasks.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.hashing import text_slices
from assayline.llm.word_ids import word_encoder
from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

SEQUENCE_TOKENS = 2048
# Pieces that one task packs, and the part of them that may be packed again.
TASK_PIECES = 50_000
REOPENED = 1 / 4

PIECES = "key bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token ids of whole texts, ``end_id`` after each, in pieces of at most ``size`` ids.

    ``key`` tells the rows apart. ``start`` counts the document's ids before
    the piece; ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned
    32-bit integers. Null texts count as empty, so every row has a piece.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key = word_encoder(tokenizer_json), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts += 1
                n_pieces = -(-counts // size)
                doc = np.repeat(np.arange(len(texts)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                length = np.minimum(counts[doc] - piece * size, size)
                ends = np.cumsum(length)
                columns = [
                    pa.array(key + np.arange(len(doc))),
                    batch.column("doc_id").slice(done, len(texts)).take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * size),
                    pa.array(length),
                    pa.array([zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), length.tolist())], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()), pa.array(ids.view(np.int32))),
                ]
                yield pa.record_batch(columns, names=["key", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                key, done = key + len(doc), done + len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, PIECES)


def place_pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces one after the other: the number of each one's sequence, and its offset there."""
    # By room left: by how much the sum of squares grows when one more open sequence
    # has it (a full one doesn't count), and by how much it falls when one less has it.
    # A new sequence can always be had.
    never = -(1 << 30)
    grows, falls = np.ones(size + 1, np.int64), np.full(size + 1, never, np.int64)
    grows[0] = falls[size] = 0
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, begun = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        left = int((grows[: size + 1 - length] - falls[length:]).argmin())
        room = left + length
        if room == size:
            number, begun = begun, begun + 1
        else:
            number = waiting[room].pop()
            grows[room] -= 2
            falls[room] = falls[room] - 2 if waiting[room] else never
        if left:
            waiting[left].append(number)
            grows[left] += 2
            falls[left] = grows[left] - 2
        sequence[i], offset[i] = number, size - room
    return sequence, offset


def _emptiest(sequence: np.ndarray, lengths: np.ndarray, size: int, most: int) -> np.ndarray:
    """Which pieces lie in the emptiest sequences, of all that are not full, with at most ``most`` pieces together."""
    filled, pieces = np.bincount(sequence, lengths), np.bincount(sequence)
    order = np.argsort(filled, kind="stable")
    again = np.zeros(len(filled), bool)
    again[order[np.cumsum(pieces[order]) <= most]] = True
    return (again & (filled < size))[sequence]


def pack_pieces(pieces: DataFrame, work: str, size: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns key and length.

    A sequence has the key of its first piece as its id and no gap between
    its pieces. Intermediate tables go to ``work``, a new shared folder.
    """
    spark = pieces.sparkSession
    schema = "key bigint, length bigint, sequence_id bigint, offset bigint, again boolean"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.stack([b.column(c).to_numpy() for c in ("key", "length")]) for b in batches]
        key, length = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        sequence, offset = place_pieces(length, size)
        first = np.zeros(sequence.max(initial=-1) + 1, np.int64)
        first[sequence[offset == 0]] = key[offset == 0]
        again = _emptiest(sequence, length, size, int(len(key) * REOPENED))
        columns = [pa.array(c) for c in (key, length, first[sequence], offset, again)]
        yield pa.record_batch(columns, names=["key", "length", "sequence_id", "offset", "again"])

    full = pieces.where(F.col("length") >= size).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, order, placed = pieces.where(F.col("length") < size).select("key", "length"), [F.col("key")], [full]
    while True:
        tasks = math.ceil(rest.count() / task_pieces)
        path = f"{work}/placed{len(placed)}"
        rest.repartition(max(tasks, 1)).sortWithinPartitions(*order).mapInArrow(pack, schema).write.parquet(path)
        found = spark.read.parquet(path)
        last = tasks <= 1 and len(placed) > 1
        placed.append((found if last else found.where("NOT again")).select("key", "sequence_id", "offset"))
        if last:
            break
        # With few pieces left, the longest find their place first.
        rest, order = found.where("again").select("key", "length"), [F.col("length").desc(), F.col("key")]
    places = placed[0]
    for part in placed[1:]:
        places = places.unionByName(part)
    return pieces.join(places, "key")


def pack_documents(docs: DataFrame, tokenizer_file: str, work: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack them: one row per piece with its ids, sequence_id and offset.

    Rows without a doc_id and repeated rows are packed like all others.
    Intermediate tables go to ``work``, a new shared folder.
    """
    cut_documents(docs, tokenizer_file, size).write.parquet(f"{work}/pieces")
    return pack_pieces(docs.sparkSession.read.parquet(f"{work}/pieces"), work, size)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id, its ids and the offsets where its pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("begins")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, their checksums and their places in sequences of 2048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file, run_dir(spark, "sequences"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
