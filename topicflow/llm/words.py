"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a longest run of characters other than ASCII white space
(space and U+0009 to U+000D).
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACES = np.array([9, 10, 11, 12, 13, 32])
_BATCH_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[_SPACES] = 0
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes`` and byte ``starts``/``ends`` in
    ``data`` of each word; text i has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def follow(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of each ``a`` followed by the ``b`` beside it."""
    return mix(a * np.uint64(0xE7037ED1A0B428DB) + b)


def _hash(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    space = np.isin(data, _SPACES)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, ends, data)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.full(place.max() + 1, _ODD)
    powers[0] = 1
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data[starts[0]:]]
    sums = np.add.reduceat(codes * np.cumprod(powers)[place], starts - starts[0])
    return Words(mix(sums), first, starts, ends, data)


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Words]:
    """Words of the texts, in order, a few MB of whole texts at a time.

    A null text has no words. ``lower`` hashes A-Z as a-z.
    """
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _BATCH_BYTES, "right")) - 1)
            yield _hash(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower)
            i = j


def hash_all(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin
    (one more entry than texts)."""
    hashes, first, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for words in hash_words(texts, lower):
        hashes.append(words.hashes)
        first.append(words.first[1:] + total)
        total += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(first)
