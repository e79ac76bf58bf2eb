"""Packing into sequences: exact round trips, and few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from assayline.llm import sequences
from assayline.sources.workspace import run_dir
from tests.llm.odd_rows import SCHEMA, documents


def _best_place(lengths: list[int], size: int) -> int:
    """How many sequences the rule opens when the sum of squares is worked out in full for every choice."""
    rooms: list[int] = []

    def total(rooms: list[int]) -> int:
        return sum(rooms.count(r) ** 2 for r in set(rooms) if r)

    for length in lengths:
        choices = []
        for i in range(len(rooms) + 1):
            after = rooms + [size] if i == len(rooms) else rooms[:]
            if after[i] >= length:
                after[i] -= length
                choices.append((total(after), after[i], after))
        rooms = min(choices, key=lambda c: c[:2])[2]
    return len(rooms)


def test_pieces_go_where_the_squares_are_smallest():
    rng = random.Random(4)
    for size in (5, 12):
        lengths = [rng.randint(1, size - 1) for _ in range(120)]
        sequence, offset = sequences.place_pieces(np.array(lengths), size)
        assert sequence.max() + 1 == _best_place(lengths, size)
        assert all(o + n <= size for o, n in zip(offset, lengths))
    assert sequences.place_pieces(np.array([], np.int64), 5)[0].tolist() == []


def test_sequences_hold_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), documents() * 3
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("mix", "sequence_id").withColumnRenamed("kept", "length")
    size = 64
    packed = sequences.pack_documents(docs, path, run_dir(spark, "sequences"), size).cache()
    held = {r["sequence_id"]: r for r in sequences.sequences(packed).collect()}
    found: dict = {}
    for r in packed.orderBy("key").collect():
        ids = held[r["sequence_id"]]["ids"][r["offset"] : r["offset"] + r["length"]]
        assert ids == r["ids"] and r["ids_crc32"] == zlib.crc32(np.array(ids, np.uint32)) and r["start"] == r["piece"] * size
        found.setdefault(r["doc_id"], []).extend(ids)
    expected: dict = {}
    for row in rows:
        expected.setdefault(row[0], []).extend([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
    assert found == expected
    total = sum(map(len, expected.values()))
    assert total == sum(len(r["ids"]) for r in held.values()) and max(len(r["ids"]) for r in held.values()) <= size
    assert sequences.pack_documents(docs.limit(0), path, run_dir(spark, "sequences"), size).collect() == []


def test_few_sequences_also_when_many_tasks_pack(spark):
    rng = random.Random(8)
    lengths = [rng.choice([rng.randint(1, 99), 10]) for _ in range(12_000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key bigint, length bigint")
    placed = sequences.pack_pieces(pieces, run_dir(spark, "sequences"), 100, task_pieces=3000).collect()
    ends: dict = {}
    for r in sorted(placed, key=lambda r: r["offset"]):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(placed) == len(lengths) and max(ends.values()) <= 100
    at_once, _ = sequences.place_pieces(np.array(lengths), 100)
    assert len(ends) < 1.02 * (at_once.max() + 1)


def test_pieces_that_never_fit_together(spark):
    pieces = spark.range(5000).selectExpr("id AS key", "60L AS length")
    placed = sequences.pack_pieces(pieces, run_dir(spark, "sequences"), 100, task_pieces=500)
    assert placed.select("sequence_id").distinct().count() == 5000
