"""Hashes of the words of whole batches of texts, in numpy.

A batch's texts lie one after the other in one Arrow buffer. Word boundaries
and word hashes are found for the whole buffer at once, without making a
Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# Bytes hashed at a time; a longer word or text only needs a longer piece.
PIECE_BYTES = 1 << 20

# Bytes that separate words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_AS_IS = np.arange(256, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_of(factor: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(n, factor & _MASK, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        _powers[:] = [_powers_of(_FACTOR, n), _powers_of(pow(_FACTOR, -1, 1 << 64), n)]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its len + 1 offsets into them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    found = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut an array into slices of whole texts with about ``limit`` bytes each, so that work on one stays small."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin among them (len + 1 numbers).

    Words are what the separators leave; A to Z count as a to z.
    """
    data, offsets = text_buffer(texts)
    starts, ends = _word_bounds(~separators[data], offsets)
    return span_hashes(data, starts, ends, _LOWER), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray = _AS_IS) -> np.ndarray:
    """64-bit hashes of ascending, disjoint byte spans; ``value`` says what each byte counts as."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        # Whole words up to the piece's size, at least one.
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + PIECE_BYTES, "right")))
        base, stop = starts[done], ends[upto - 1]
        power, inverse = _power_tables(int(stop - base) + 1)
        with np.errstate(over="ignore"):
            sums = np.zeros(stop - base + 1, np.uint64)
            np.cumsum((value[data[base:stop]] + np.uint64(1)) * power[: stop - base], out=sums[1:])
            a, b = starts[done:upto] - base, ends[done:upto] - base
            hashes[done:upto] = (sums[b] - sums[a]) * inverse[a]
        done = upto
    return mix(hashes)


def _word_bounds(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    # A text's border also ends a word.
    borders = offsets[(offsets > 0) & (offsets < len(word))]
    first[borders] = word[borders]
    last[borders - 1] = word[borders - 1]
    return np.nonzero(first)[0], np.nonzero(last)[0] + 1
