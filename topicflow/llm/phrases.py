"""Phrases whose words occur together more often than their frequencies suggest.

Phrases are counted exactly in few passes over the corpus (Toivonen's method). A
sample of the texts proposes phrases that may be frequent. One pass over all
texts counts these and their negative border: the phrases that are not proposed
but whose two shorter parts (without the last or the first word) are. If a
border phrase turns out frequent, longer phrases may have been missed, and a
further pass counts only what it makes possible, until no pass finds more.

Proposed phrases are kept as bits of a bitmap of fixed size, which is all that
is broadcast. Phrases that share a bit cause some needless counting and never
change a count.
"""
from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.columns import table
from topicflow.llm.words import follow, hash_words, mix
from topicflow.session import stage

LONGEST = 4
AT_LEAST = 30
FIRST = 2000
FILTER_BITS = 2**27
SAMPLED = 16
_AT_LEAST_IN_SAMPLE = 2
_BLOCK = 1_000_000
_BREAKS = ".,;:!?\r\x0b\x0c"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _position(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes % np.uint64(bits)).astype(np.int64)


def _proposed(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the bit of each phrase."""
    at = _position(hashes, len(bitmap) * 8)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _seed(lang: str) -> np.uint64:
    return np.frombuffer(sha256(lang.encode()).digest()[:8], np.uint64)[0]


def _blocks(texts: list[str]) -> Iterator[str]:
    """All texts, a line break between them, cut at line breaks into blocks of
    about a million characters; one space between words."""
    joined = "\n".join(texts)
    while "  " in joined:
        joined = joined.replace("  ", " ")
    start = 0
    while start < len(joined):
        end = joined.find("\n", start + _BLOCK)
        end = len(joined) if end < 0 else end
        yield joined[start:end]
        start = end + 1


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[starts[i]:ends[i]]``."""
    offsets = np.cumsum(np.append(0, ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                  pa.py_buffer(data[at])]).cast(pa.string())


def _count_block(block: str, lang: str, longest: int, now: np.ndarray,
                 before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the block's phrases that the proposals ``now`` call for and those ``before`` didn't.

    Without ``before``, all single words count too, and a row with an empty
    phrase has the number of words.
    """
    for words in hash_words(pa.array([block])):
        total = len(words.hashes)
        if not total:
            continue
        piece = np.cumsum(words.data == 10)[words.starts]
        hashes = mix(words.hashes + _seed(lang))
        wanted, counted = np.ones(total, bool), np.full(total, before is not None)
        if before is None:
            yield pa.record_batch([pa.array([lang]), pa.array([""]), pa.array([total])], schema=_COUNTS)
        for size in range(1, longest + 1):
            at = np.flatnonzero(wanted & ~counted)
            if len(at):
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                at = at[first]
                phrases = _slices(words.data, words.starts[at], words.ends[at + size - 1])
                yield pa.record_batch([pa.repeat(pa.scalar(lang), len(at)), phrases, pa.array(n)], schema=_COUNTS)
            if total <= size or size == longest:
                break
            together = piece[:-size] == piece[size:]
            known = _proposed(now, hashes)
            wanted = known[:-1] & known[1:] & together
            if before is not None:
                known = _proposed(before, hashes)
                counted = known[:-1] & known[1:]
            else:
                counted = np.zeros(len(wanted), bool)
            hashes = follow(hashes[:-1], words.hashes[size:])


def _count(docs: DataFrame, at_least: int, longest: int, now: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Phrases that occur ``at_least`` times in ``docs`` (lang, text), as (lang, phrase, n); see ``_count_block``.

    Rows with an empty phrase have the number of words.
    """
    packed = [None if bitmap is None else zstandard.compress(bitmap.tobytes(), 1) for bitmap in (now, before)]
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [None if x is None else np.frombuffer(zstandard.decompress(x), np.uint8) for x in shared.value]
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                for block in _blocks(texts):
                    yield from _count_block(block, lang, longest, *bitmaps)

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = stage(counts.where((F.col("n") >= at_least) | (F.col("phrase") == "")), "phrases")
    shared.destroy()
    return found


def _propose(found: DataFrame, longest: int, bits: int) -> np.ndarray:
    """The bitmap of the phrases in ``found`` that can be part of longer ones."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = {lang: _seed(lang) for lang in pc.unique(batch["lang"]).to_pylist()}
            at = 0
            for words in hash_words(batch["phrase"]):
                size = np.diff(words.first)
                langs = batch["lang"].slice(at, len(size)).to_pylist()
                at += len(size)
                hashes = mix(words.hashes[words.first[:-1]] + np.array([seeds[x] for x in langs], np.uint64))
                for k in range(1, longest - 1):
                    more = np.flatnonzero(size > k)
                    hashes[more] = follow(hashes[more], words.hashes[words.first[more] + k])
                yield pa.record_batch([pa.array(np.unique(_position(hashes, bits)))], ["position"])

    # Spark's bitmap functions count positions from 1
    parts = found.where((F.col("phrase") != "") & (_size("phrase") < longest))
    bitmaps = (parts.select("lang", "phrase").mapInArrow(place, "position long")
               .groupBy(F.expr("bitmap_bucket_number(position + 1)").alias("bucket"))
               .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(position + 1))").alias("bitmap")))
    result = np.zeros(bits // 8, np.uint8)
    for row in bitmaps.collect():  # at most ``bits`` bits
        start = (row["bucket"] - 1) * len(row["bitmap"])
        result[start:start + len(row["bitmap"])] |= np.frombuffer(row["bitmap"], np.uint8)
    return result


def _size(phrase: str) -> Column:
    """Number of words of a phrase."""
    return F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "), F.lit(""))) + 1


def _frequent(docs: DataFrame, at_least: int, longest: int, proposed: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Phrases with ``at_least`` occurrences in ``docs``, and all proposals in the end.

    Every phrase is counted in exactly one pass: the first whose proposals
    include both its shorter parts.
    """
    before, found = None, []
    while True:
        found.append(_count(docs, at_least, longest, proposed, before))
        more = proposed | _propose(found[-1], longest, len(proposed) * 8)
        if (more == proposed).all():
            break
        before, proposed = proposed, more
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result, proposed


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", at_least: int = AT_LEAST, longest: int = LONGEST,
                 first: int = FIRST, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``first`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and lie between spaces, tabs and the signs
    ``.,;:!?``; no phrase reaches over a sign or a line's end. Phrases have 2 to
    ``longest`` words and ``a >= at_least`` occurrences, overlapping ones
    included. Cut in two, ``l`` and ``r`` count the parts, and the score is
    2,000,000 a / (l + r), rounded down, of the cut where it is lowest (of
    equals, the first). Phrases that mostly (80 %) occur within a longer one are
    left out. ``n`` is the language's number of words. Ties in score go by ``a``,
    then by phrase.

    A null text counts as empty, a null language as ``und``. Repeated rows count
    each time. Other columns are ignored. An empty table gives an empty table.
    """
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), _CAPITALS + _BREAKS + "\t",
                        _CAPITALS.lower() + "\n" * len(_BREAKS) + " ")
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), plain.alias("text"))
    sample = rows.where(F.pmod(F.xxhash64(F.col("text")), F.lit(SAMPLED)) == 0)
    nothing = np.zeros(filter_bits // 8, np.uint8)
    _, proposed = _frequent(sample, _AT_LEAST_IN_SAMPLE, longest, nothing)
    counts, _ = _frequent(rows, at_least, longest, proposed)
    return _best(counts, longest, first)


def _best(counts: DataFrame, longest: int, first: int) -> DataFrame:
    """Scores, filters and ranks the phrases of ``counts`` (lang, phrase, n)."""
    candidates = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), _size("phrase").alias("size"))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = candidates.select("*", cut).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("head"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("best"))
              .groupBy("lang", "phrase", "a").agg(F.min("best").alias("best")))

    # every shorter phrase inside a candidate, with the candidate's count
    within = candidates.where("size > 2").select(
        "lang", "a", F.split("phrase", " ").alias("words"), "size",
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    within = within.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    covered = (within.groupBy("lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase"))
               .agg(F.max("a").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * 80)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", "n")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r",
                                              "n", "best.score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language in the documents whose words belong together most."""
    return collocations(table(spark, folder, "documents"))
