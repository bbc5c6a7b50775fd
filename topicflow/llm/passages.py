"""Passages that repeat across or within documents, found by recompression.

A text's words are symbols. One round names every run of equal symbols, the
next ones name pairs: a hash bit splits all symbols into left and right ones,
and each left symbol merges with a right one that follows it. Names are hashes
of what they replace, so the same on every machine, and equal passages get
equal symbols in their interior. For each symbol the words that its making
depended on are kept; where a window holds all of them, every copy of the
window holds the symbol too.

A window can therefore only repeat if each such symbol in it occurs at least
twice in the corpus. One exchange finds the repeated symbols, a second one
compares the windows that have no other symbols by a 64-bit hash. A window without
any such symbol goes straight to the comparison, so nothing is missed. In large
corpora some different windows have the same hash, so a third exchange compares
the windows that seem to repeat by another 64-bit hash.
"""
from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.columns import table
from topicflow.llm.tally import distinct, in_chunks, is_among, repeated, repeated_of
from topicflow.llm.words import follow, hash_all, mix

WINDOW = 35
_PAIR_ROUNDS = 5
_OTHER = np.uint64(0x2545F4914F6CDD1D)  # tells the second hash of a window from the first
_FAR = 2**40  # beyond any window: the symbol depended on where its text ends


def recompress(words: np.ndarray, first: np.ndarray, rounds: int = _PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the texts after a round of runs and ``rounds`` of pairs, each
    with the first and the last word that decided it."""
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    same = of[1:] == of[:-1]
    starts = np.flatnonzero(np.concatenate(([True], ~same | (words[1:] != words[:-1]))) if len(words) else [])
    lengths = np.diff(np.append(starts, len(words)))
    symbols = np.where(lengths > 1, follow(words[starts], lengths.astype(np.uint64)), words[starts])
    of = of[starts]
    same = of[1:] == of[:-1]
    # a run is as long as it is because of the words on both sides
    low = np.where(np.concatenate(([False], same)), starts - 1, -_FAR) if len(starts) else starts
    high = np.where(np.concatenate((same, [False])), starts + lengths, _FAR) if len(starts) else starts
    for n in range(rounds):
        if len(symbols) < 2:
            break
        left = (mix(symbols ^ np.uint64(n + 1)) & np.uint64(1)).astype(bool)
        joins = np.append(left[:-1] & ~left[1:] & same, False)
        joined = np.concatenate(([False], joins[:-1]))
        next_high = np.where(np.append(same, False), np.append(high[1:], _FAR), _FAR)
        last_low = np.where(np.concatenate(([False], same)), np.concatenate(([-_FAR], low[:-1])), -_FAR)
        high = np.where(left, np.maximum(high, next_high), high)
        low = np.where(left | joined, low, np.minimum(low, last_low))
        symbols = np.where(joins, follow(symbols, np.append(symbols[1:], np.uint64(0))), symbols)
        stay = ~joined
        symbols, low, high, of = symbols[stay], low[stay], high[stay], of[stay]
        same = of[1:] == of[:-1]
    return symbols, low, high


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    result, at, block, size = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if width & size:
            result = follow(result, block[at:at + n])
            at += size
        if at == width:
            return result
        block = follow(block[:-size], block[size:])
        size *= 2


def _covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """How many of the ranges [begin, end) cover each of n places."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n]


def _deciding(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols that some window decides alone, and the window starts
    [begin, end) that do."""
    symbols, low, high = recompress(words, first)
    fits = high - low < width
    return symbols[fits], np.maximum(high[fits] - width + 1, 0), low[fits] + 1


def _passages(width: int):
    """The steps over a chunk of texts: its symbols, its windows that may repeat,
    those that seem to, its texts without the words that repeated windows cover."""
    def symbols_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return distinct(_deciding(*hash_all(table["text"]), width)[0])

    def windows_of(table: pa.Table, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, first = hash_all(table["text"])
        symbols, begin, end = _deciding(words, first, width)
        single = ~is_among(symbols, shared)
        hashes = window_hashes(words, width)
        may = (_covered(begin[single], end[single], len(words)) == 0)[:len(hashes)]
        return distinct(hashes[may & _inside(first, width, len(hashes))])

    def seeming_of(table: pa.Table, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, first = hash_all(table["text"])
        hashes = window_hashes(words, width)
        return distinct(window_hashes(mix(words ^ _OTHER), width)[is_among(hashes, shared) & _inside(first, width, len(hashes))])

    def kept_of(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _KEPT_ARROW.empty_table()
        words, first = hash_all(table["text"])
        hashes = window_hashes(mix(words ^ _OTHER), width)
        twice = np.flatnonzero(is_among(hashes, repeated_of(answers)) & _inside(first, width, len(hashes)))
        stays = _covered(twice, twice + width, len(words)) == 0
        removed = np.diff(np.concatenate(([0], np.cumsum(~stays)))[first])
        texts = []
        for text, n, begin, end in zip(table["text"], removed, first[:-1], first[1:], strict=True):
            parts = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
            texts.append(b" ".join(compress(parts, stays[begin:end].tolist()) if n else parts))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(first), "n_removed": removed,
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())}, schema=_KEPT_ARROW)

    return symbols_of, windows_of, seeming_of, kept_of


_KEPT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _inside(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n window starts have their whole window in one text."""
    end = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + width <= end


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every text without the words of passages that occur more than once.

    A word goes if it lies in a window of ``window`` consecutive words whose
    sequence also starts anywhere else, in the same text or another one, as
    judged on the input; all copies go. Returns doc_id, n_words, n_removed and
    kept_text, the remaining words joined by one space. A null text has no
    words; repeated rows are copies of each other; other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chunked, chunks = in_chunks(rows, "doc_id")
    symbols_of, windows_of, seeming_of, kept_of = _passages(window)
    shared = repeated(chunked, chunks, symbols_of)
    seeming = repeated(chunked, chunks, windows_of, shared)
    windows = repeated(chunked, chunks, seeming_of, seeming)
    return (chunked.groupBy("chunk").cogroup(windows.groupBy("chunk"))
            .applyInArrow(kept_of, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them lie in repeated passages, and
    the SHA-256 of the rest."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
