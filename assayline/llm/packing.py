"""Patched frame-of-reference packing of token ids, in numpy.

Ids are cut into blocks of 256. A block stores its smallest id, and every
id's distance from it in as many bits as most of them need; the high bits of
the others go to an exception list. An index of block starts makes every block
readable on its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Share of a block's ids that must fit the packed width.
FITTING = 0.9
_MAGIC = 0x524F4650
_BLOCK_INDEX = np.dtype([("start", "<u4"), ("low", "<u4"), ("exceptions", "<u2"), ("width", "u1"), ("pad", "u1")])


def _lanes(width: int):
    """For each value of a block: its word, its shift, and whether it runs over into the next word."""
    for i in range(BLOCK):
        bit = i * width
        yield i, bit >> 6, np.uint64(bit & 63), (bit & 63) + width > 64


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; :func:`unpack_ids` gives them back."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    values = np.zeros(blocks * BLOCK, np.uint64)
    values[:n] = ids
    if n:
        values[n:] = values[n - 1]
    values = values.reshape(blocks, BLOCK)
    low = values.min(axis=1, initial=2**32 - 1)
    values -= low[:, None]

    fitting = np.partition(values, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)] if blocks else low
    width = np.frexp(fitting.astype(np.float64))[1].astype(np.uint64)  # bits of the value
    high = values >> width[:, None]
    where = np.nonzero(high)

    index = np.zeros(blocks, _BLOCK_INDEX)
    words = width.astype(np.int64) * (BLOCK // 64)
    index["start"] = np.cumsum(words) - words
    index["low"], index["width"] = low, width
    index["exceptions"] = np.bincount(where[0], minlength=blocks)
    packed = np.zeros(int(words.sum()), np.uint64)
    for w in np.unique(width[width > 0]):
        rows = np.nonzero(width == w)[0]
        lanes = np.ascontiguousarray((values[rows] & ((np.uint64(1) << w) - np.uint64(1))).T)
        out = np.zeros((int(w) * BLOCK // 64, len(rows)), np.uint64)
        for i, word, shift, over in _lanes(int(w)):
            out[word] |= lanes[i] << shift
            if over:
                out[word + 1] |= lanes[i] >> (np.uint64(64) - shift)
        packed[index["start"][rows].astype(np.int64)[:, None] + np.arange(out.shape[0])] = out.T
    head = np.array([_MAGIC, n, blocks, len(where[0])], "<u4")
    return b"".join(
        x.tobytes() for x in (head, index, packed, where[1].astype(np.uint8), high[where].astype("<u4"))
    )


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`pack_ids` packed, as unsigned 32-bit integers."""
    magic, n, blocks, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 4))
    if magic != _MAGIC:
        raise ValueError("not a block of packed ids")
    index = np.frombuffer(data, _BLOCK_INDEX, blocks, 16)
    at = 16 + index.nbytes
    width = index["width"].astype(np.int64)
    packed = np.frombuffer(data, "<u8", int(width.sum()) * (BLOCK // 64), at)
    at += packed.nbytes
    position = np.frombuffer(data, np.uint8, exceptions, at)
    high = np.frombuffer(data, "<u4", exceptions, at + exceptions).astype(np.uint64)

    values = np.zeros((blocks, BLOCK), np.uint64)
    for w in np.unique(width[width > 0]):
        rows = np.nonzero(width == w)[0]
        words = packed[index["start"][rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 64)].T.copy()
        lanes = np.empty((BLOCK, len(rows)), np.uint64)
        for i, word, shift, over in _lanes(int(w)):
            lanes[i] = words[word] >> shift
            if over:
                lanes[i] |= words[word + 1] << (np.uint64(64) - shift)
        values[rows] = (lanes & np.uint64((1 << int(w)) - 1)).T
    block = np.repeat(np.arange(blocks), index["exceptions"])
    values[block, position] |= high << width[block].astype(np.uint64)
    values += index["low"].astype(np.uint64)[:, None]
    return values.reshape(-1)[:n].astype(np.uint32)
