"""Counting keys over a whole corpus and handing the counts back to the
documents that asked.

A corpus has far more n-grams than documents, so one row for each would cost
more than the texts. Instead documents are dealt into chunks by a hash of
their id; a chunk reduces its keys to distinct sorted 64-bit hashes with
counts, packs them into binary columns by key range, and the ranges are
summed over all chunks. A range holds hashes, so it gets an even share however
frequent a key is. The chunk receives one count for each of its distinct keys,
in order, and meets its texts again by a cogroup; Spark shuffles the texts once
for all uses of the same chunks.
"""
from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_PER_CHUNK = 2000
_COUNTS = "chunk long, range long, counts binary, distinct long"
_REPEATED = "chunk long, range long, keys binary"
_ASKED = pa.schema([("chunk", pa.int64()), ("range", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def in_chunks(docs: DataFrame, key: str, per_chunk: int = DOCUMENTS_PER_CHUNK) -> tuple[DataFrame, int]:
    """``docs`` with a column ``chunk``, and the number of chunks (a power of
    two that gives about ``per_chunk`` documents each)."""
    chunks = 1 << max(0, (docs.count() // per_chunk)).bit_length()
    spread = F.xxhash64(F.col(key), F.lit("chunk"))
    return docs.withColumn("chunk", F.pmod(spread, F.lit(chunks))), chunks


def pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of an array: all first bytes, all second bytes and so
    on, as high bytes of neighbours are alike."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """``pack`` for sorted keys: their distances."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def distinct(keys: np.ndarray, counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and how often each occurs; with ``counted``, how
    often where that is true."""
    if counted is None:
        return np.unique(keys, return_counts=True)
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counted, len(found)).astype(np.int64)


def _ask(chunk: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """Rows of ``_ASKED``: the sorted keys cut at equal ranges of the hash."""
    bits = ranges.bit_length() - 1
    of = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    cuts = np.searchsorted(of, np.arange(ranges + 1, dtype=np.uint64))
    counts = counts.astype(np.uint32)
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table({"chunk": [chunk] * ranges, "range": list(range(ranges)),
                     "keys": [pack_sorted(keys[a:b]) for a, b in parts],
                     "counts": [pack(counts[a:b]) for a, b in parts]}, schema=_ASKED)


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of one range: its distinct keys, their counts over all chunks, and where
    each chunk's keys are among them."""
    keys = [unpack_sorted(x) for x in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(x, np.uint32) for x in table["counts"].to_pylist()])
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, counts, len(found)).astype(np.int64)
    return found, totals, np.split(at, np.cumsum([len(k) for k in keys])[:-1])


def _count(table: pa.Table) -> pa.Table:
    found, totals, places = _add_up(table)
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "counts": pa.array([pack(totals[at]) for at in places], pa.binary()),
                     "distinct": pa.array([int((totals[found % 2 == 0] > 0).sum())] * len(places), pa.int64())})


def _repeat(table: pa.Table) -> pa.Table:
    found, totals, places = _add_up(table)
    return pa.table({"chunk": table["chunk"], "range": table["range"],
                     "keys": pa.array([pack_sorted(found[at[totals[at] > 1]]) for at in places], pa.binary())})


Keys = Callable[..., tuple[np.ndarray, np.ndarray]]


def tally(chunked: DataFrame, ranges: int, keys_of: Keys) -> DataFrame:
    """Corpus-wide counts of the keys of each chunk: (chunk, range, counts, distinct).

    ``keys_of(table)`` returns a chunk's distinct sorted keys and their counts.
    ``distinct`` is the number of even keys with a count over 0 in the range, so
    that keys of two kinds can share one tally.
    """
    return _asked(chunked, ranges, keys_of).groupBy("range").applyInArrow(_count, _COUNTS)


def repeated(chunked: DataFrame, ranges: int, keys_of: Keys, earlier: DataFrame | None = None) -> DataFrame:
    """The keys of each chunk that the corpus has twice or more: (chunk, range, keys).

    ``keys_of`` is as for ``tally``; with ``earlier``, the result of a call
    before, it is called with the chunk's repeated keys of that as well.
    """
    return _asked(chunked, ranges, keys_of, earlier).groupBy("range").applyInArrow(_repeat, _REPEATED)


def _asked(chunked: DataFrame, ranges: int, keys_of: Keys, earlier: DataFrame | None = None) -> DataFrame:
    def alone(table: pa.Table) -> pa.Table:
        return _ask(table["chunk"][0].as_py(), *keys_of(table), ranges)

    def again(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _ASKED.empty_table()
        return _ask(table["chunk"][0].as_py(), *keys_of(table, repeated_of(answers)), ranges)

    schema = "chunk long, range long, keys binary, counts binary"
    if earlier is None:
        return chunked.groupBy("chunk").applyInArrow(alone, schema)
    return chunked.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(again, schema)


def _in_order(answers: pa.Table, column: str) -> list[bytes]:
    return [x for _, x in sorted(zip(answers["range"].to_pylist(), answers[column].to_pylist(), strict=True))]


def answer_of(answers: pa.Table) -> np.ndarray:
    """Counts of a chunk's distinct keys, in the keys' order."""
    return np.concatenate([unpack(x, np.int64) for x in _in_order(answers, "counts")])


def repeated_of(answers: pa.Table) -> np.ndarray:
    """A chunk's repeated keys, sorted."""
    return np.concatenate([unpack_sorted(x) for x in _in_order(answers, "keys")])


def is_among(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each key is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys
