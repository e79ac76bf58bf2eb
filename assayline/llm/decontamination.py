"""Finding passages of benchmark items in documents, also when slightly edited.

By the q-gram lemma, a passage within e edits of an item of m characters shares
at least m - q + 1 - q * e of its q-grams, all of them near one diagonal
(position in the text minus position in the item). So shared q-grams are
counted in overlapping bands of diagonals, only bands that reach the bound are
looked at again, and a banded alignment confirms them.

The item's texts are broadcast in blocks of bounded size; documents are never
shuffled. Texts are searched in pieces of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.hashing import SPACE, mix, text_buffer
from assayline.sources.tables import read_table

Q = 12
# Shorter items are found by chance and tell nothing.
MIN_ITEM_BYTES = 40
PIECE_BYTES = 1 << 21
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
# No byte of UTF-8, so it matches nothing.
_OUTSIDE = 0xFF

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[SPACE] = 32


def qgram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the Q bytes that begin at each position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    with np.errstate(over="ignore"):
        return mix(eight[: len(data) - Q + 1] + four[8:] * np.uint64(0x9E3779B97F4A7C15))


def edit_distance_within(item: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """Fewest edits that turn ``item`` into some part of ``region``, if at most ``budget``.

    ``region`` begins about ``budget`` bytes before the item should and ends as
    much after it; only alignments inside that band are tried.
    """
    whole, part = region.tobytes(), item.tobytes()
    if part in whole:
        return 0
    width = len(region) - len(item) + 1
    if width < 1 or not budget:
        return None
    steps = np.arange(width + 1)
    far = len(item) + len(region)
    # cost[k]: the item's first i bytes against a part that ends at region[i + k - 1].
    cost = np.append(np.zeros(width, np.int64), far)
    padded = np.append(region, np.zeros(2, np.uint8))
    for i, byte in enumerate(item):
        replaced = cost[:-1] + (padded[i : i + width] != byte)
        cost[:-1] = np.minimum(replaced, cost[1:] + 1)
        cost[:-1] = (np.minimum.accumulate(cost - steps) + steps)[:-1]
        if cost.min() > budget:
            return None
    return int(cost.min())


def padded_region(data: np.ndarray, low: int, high: int, begin: int, end: int) -> np.ndarray:
    """``data[low:high]``, with bytes that match nothing for what lies outside of the text ``data[begin:end]``."""
    region = np.full(high - low, _OUTSIDE, np.uint8)
    inside, stop = max(low, begin), min(high, end)
    region[inside - low : max(inside, stop) - low] = data[inside : max(inside, stop)]
    return region


class ItemIndex:
    """Q-grams of a block of benchmark items, and each item's edit budget and bound of shared q-grams."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        self.ids, self.items = [], []
        for item_id, text in zip(ids, texts):
            data = _PLAIN[np.frombuffer((text or "").strip().encode(), np.uint8)]
            if len(data) >= MIN_ITEM_BYTES:
                self.ids.append(item_id)
                self.items.append(data)
        size = np.array([len(x) for x in self.items], np.int64)
        self.budget = np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q)
        self.bound = size - Q + 1 - Q * self.budget
        grams = [qgram_codes(x) for x in self.items]
        code = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.longest = int(size.max(initial=0))

    def candidates(self, data: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first positions of the bands in ``data`` that share enough q-grams."""
        codes = qgram_codes(data)
        at = np.nonzero(maybe[(codes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])[0]
        first = np.searchsorted(self.code, codes[at])
        count = np.searchsorted(self.code, codes[at], "right") - first
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[hit], np.repeat(at, count) - self.place[hit] + self.longest
        # Bands are twice the budget wide and overlap by half, so that the
        # diagonals of one passage lie together in one of them.
        half = self.budget[item] + 1
        band = np.concatenate([diagonal // half, diagonal // half + 1])
        key, shared = np.unique(np.tile(item, 2) * (1 << 40) + band, return_counts=True)
        item, band = key >> 40, key & ((1 << 40) - 1)
        enough = shared >= self.bound[item]
        item, band = item[enough], band[enough]
        return item, (band - 1) * (self.budget[item] + 1) - self.longest

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start in bytes, edits) of the best place of every item in every text that holds it."""
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[(self.code >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        data, offsets = text_buffer(texts)
        data = _PLAIN[data]
        found: dict[tuple[int, int], tuple[int, int]] = {}
        overlap = self.longest + 2 * int(self.budget.max(initial=0)) + Q
        for begin in range(0, len(data), PIECE_BYTES):
            items, starts = self.candidates(data[begin : begin + PIECE_BYTES + overlap], maybe)
            for item, start in zip(items.tolist(), (starts + begin).tolist()):
                size, budget = len(self.items[item]), int(self.budget[item])
                text = int(np.searchsorted(offsets, start + budget + size // 2, "right")) - 1
                if not 0 <= text < len(texts):
                    continue
                # Padded at the text's borders, so that the band has its full width there too.
                low, high = start - budget, start + size + 3 * budget + 2
                region = padded_region(data, low, high, int(offsets[text]), int(offsets[text + 1]))
                edits = edit_distance_within(self.items[item], region, budget)
                if edits is not None and edits <= found.get((text, item), (budget, 0))[0]:
                    found[text, item] = edits, max(0, int(low - offsets[text]))
        for (text, item), (edits, start) in found.items():
            yield text, self.ids[item], start, edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """Return doc_id, item_id, near_byte and edits for every document that holds a benchmark item.

    A passage counts when at most ``edit_share`` of the item's bytes were
    edited; case and kinds of white space are no edits. ``near_byte`` is where
    in the text's UTF-8 bytes the aligned region begins. Null texts and items
    hold nothing; items under MIN_ITEM_BYTES are not searched for. Repeated
    rows are reported as often as they occur.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))

    def search(index: ItemIndex) -> DataFrame:
        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(index.search(batch.column("text")))
                text, item, start, edits = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(text, pa.int64()))]
                    + [pa.array(x, pa.int64()) for x in (item, start, edits)],
                    names=["doc_id", "item_id", "near_byte", "edits"],
                )

        schema = "doc_id bigint, item_id bigint, near_byte bigint, edits bigint"
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(passages, schema)

    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(search(ItemIndex([r[0] for r in rows], [r[1] for r in rows], edit_share)))
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the edits between them."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
