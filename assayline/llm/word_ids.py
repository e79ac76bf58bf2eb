"""Token ids of whole texts, asking the tokenizer once for each distinct word.

BPE tokenizers first cut a text where white space begins and where punctuation
follows a letter, and merge only inside the parts. So the ids of a text are
those of its parts, each with the white space before it. Borders, hashes and
ids of the parts of many texts are found over their Arrow buffer at once;
only a part not seen before becomes a Python string.
"""

from __future__ import annotations

import json
import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayline.llm.hashing import SPACE, span_hashes, text_buffer, text_slices

# Distinct parts of texts that a Python worker remembers.
REMEMBERED_PARTS = 1_500_000
SLICE_BYTES = 1 << 20

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space outside ASCII ends right before each position, which is 3 or more."""
    a, b, c = data[at - 3], data[at - 2], data[at - 1]
    general = ((b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | ((b == 0x81) & (c == 0x9F))
    return (
        ((b == 0xC2) & ((c == 0x85) | (c == 0xA0)))
        | ((a == 0xE2) & general)
        | ((a == 0xE1) & (b == 0x9A) & (c == 0x80))
        | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    )


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of the texts in a buffer begin; together they cover every byte."""
    space = SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
    # The accented letters of two bytes; the two signs among them are none.
    last = data[1:-1]
    accented = (data[:-2] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    cut[2:] |= _PUNCTUATION[data[2:]] & accented
    # White space of several characters is one part, also where only its end is in ASCII.
    wide = np.nonzero(cut[3:] & space[3:] & (data[2:-1] >= 0x80))[0] + 3
    cut[wide[_after_wide_space(data, wide)]] = False
    if len(data) > 2 and data[0] == 0xC2 and data[1] in (0x85, 0xA0):
        cut[2] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.nonzero(cut)[0]


class WordEncoder:
    """Encodes texts part by part and remembers the ids of each part."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Such a token may span several parts, so texts that hold one are encoded whole.
        self.added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        # Hashes in ascending order and the code of each; per code, the part's size in
        # bytes and where its ids end. The first code is that of an empty part.
        self.hashes = np.full(1, 2**64 - 1, np.uint64)
        self.codes = np.zeros(1, np.int32)
        self.sizes = np.zeros(1, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(2, np.int64)

    def _encode_strings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def _codes_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of every part, learning new ones, and which parts share a hash with a part of another length."""
        hashes, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        # The last hash is the greatest there is, so every place lies inside.
        place = np.searchsorted(self.hashes, hashes)
        codes = self.codes[place]
        new = np.nonzero(self.hashes[place] != hashes)[0]
        if len(new):
            a, b = starts[first[new]], ends[first[new]]
            ids, counts = self._encode_strings([data[i:j].tobytes().decode() for i, j in zip(a.tolist(), b.tolist())])
            codes[new] = len(self.codes) + np.arange(len(new))
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.codes = np.insert(self.codes, place[new], codes[new])
            self.sizes = np.concatenate([self.sizes, (b - a).astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        codes = codes[inverse]
        return codes, np.nonzero(self.sizes[codes] != ends - starts)[0]

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self.codes) > REMEMBERED_PARTS:
            self._forget()
        starts = part_starts(data, offsets)
        codes, clashes = self._codes_of(data, starts, np.append(starts[1:], len(data)))
        begin, count = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        upto = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])]
        counts = np.diff(upto[np.searchsorted(starts, offsets)])

        whole = np.zeros(len(texts), bool)
        whole[np.searchsorted(offsets, starts[clashes], "right") - 1] = True
        for token in self.added:
            whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if whole.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.nonzero(whole)[0].tolist():
                parts[i], (counts[i],) = self._encode_strings([texts[i].as_py()])
            ids = np.concatenate(parts)
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and how many each text has; null counts as empty."""
        found = [self._encode_slice(part) for part in text_slices(texts, SLICE_BYTES)]
        if not found:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([ids for ids, _ in found]), np.concatenate([counts for _, counts in found])


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
