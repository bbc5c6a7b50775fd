"""Near-duplicate texts by Order MinHash and banded alignment.

A text is its sequence of five-word shingles; equal ones are told apart by how
often they occurred before. Each of several hash functions picks the text's
smallest few shingles, and these, in the order they have in the text, make one
sketch. Texts with little edited share sketches; texts that have the same
shingles in another order don't. Of texts with few shingles, one more can
change every sketch; these also share what is left of them without the few
shingles that a near duplicate may lack.

Texts that share a sketch are aligned with one among them that shares about as
many sketches with others as any. Texts of a sketch that are still apart after that are
compared with each other by small bitmaps of their shingles, which bound the
similarity from above, and aligned where the bound allows a link.
Two texts are near duplicates if the longest common subsequence of their
shingles is at least 0.8 of all their shingles (common ones counted once).
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.columns import free_name, table
from topicflow.llm.components import components
from topicflow.llm.passages import window_hashes
from topicflow.llm.words import follow, hash_all, mix
from topicflow.session import stage

SHINGLE, SIMILARITY = 5, 0.8
SKETCHES, PICKED = 20, 5
FEW = 10  # shingles of a text whose remainders are sketches too
_BITMAP = 2048
_MEETING = 512  # texts of a sketch that are compared at a time, from either side
_BATCH = 200_000  # hashes of shingles made at a time
_TEXTS = 500  # that a task hashes at a time
_SEEDS = np.random.default_rng(8).integers(0, 2**63, SKETCHES, dtype=np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles; a shorter text is one shingle."""
    return window_hashes(words, min(SHINGLE, max(1, len(words))))


def sketches(sequence: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of a sequence of shingles."""
    order = np.argsort(sequence, kind="stable")
    same = np.concatenate(([False], sequence[order][1:] == sequence[order][:-1]))
    place = np.arange(len(sequence))
    occurrence = np.empty(len(sequence), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    told_apart = follow(sequence, occurrence)
    picked = min(PICKED, len(sequence))
    at_once = max(1, _BATCH // len(sequence))  # one by one for very long texts
    smallest = np.concatenate([np.argpartition(mix(told_apart ^ _SEEDS[i:i + at_once, None]), picked - 1, axis=1)[:, :picked]
                               for i in range(0, SKETCHES, at_once)])
    smallest.sort(axis=1)
    result = _SEEDS
    for at in smallest.T:
        result = follow(result, sequence[at])
    return result


@cache
def _left(size: int) -> list[np.ndarray]:
    """Places that are left of ``size`` without 0, 1 ... as many as a near
    duplicate may lack: one row for each choice."""
    may_lack = int(size * (1 - SIMILARITY) + 1e-9)
    return [np.array(list(combinations(range(size), size - gone))) for gone in range(may_lack + 1)]


def remainders(sequence: np.ndarray) -> np.ndarray:
    """Hashes of what can be left of a sequence of few shingles in a near
    duplicate. Two near duplicates with at most ``FEW`` always share one: their
    common subsequence."""
    if len(sequence) > FEW:
        return sequence[:0]
    found = []
    for places in _left(len(sequence)):
        result = np.zeros(len(places), np.uint64)
        for at in places.T:
            result = follow(result, sequence[at])
        found.append(result)
    return np.unique(np.concatenate(found))


def bitmap(sequence: np.ndarray) -> bytes:
    """Bits of the shingles' hashes."""
    bits = np.zeros(_BITMAP, bool)
    bits[(sequence % np.uint64(_BITMAP)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_link(sizes: np.ndarray, bits: np.ndarray, i: int) -> np.ndarray:
    """Which sequences can be near duplicates of number ``i``. Each bit that
    only one of two bitmaps has is a shingle that only one sequence has."""
    own = sizes[i] - np.bitwise_count(bits[i] & ~bits).sum(1, dtype=np.int64)
    other = sizes - np.bitwise_count(bits & ~bits[i]).sum(1, dtype=np.int64)
    common = np.minimum(own, other)
    return common >= SIMILARITY * (sizes[i] + sizes - common)


def _compare(rows: pa.Table) -> pa.Table:
    """Pairs of one meeting that are apart and may link."""
    ids, roots, sizes, blocks = (rows[c].to_numpy() for c in ("id", "root", "size", "block"))
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    pairs = []
    for i in range(len(ids)):
        other = may_link(sizes, bits, i) & (roots != roots[i]) & (ids > ids[i])
        if rows["meets_other"][0].as_py():
            other &= blocks != blocks[i]
        pairs += [(ids[i], b) for b in ids[other]]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _trim(a: np.ndarray, b: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Length of the common beginning and end of two sequences, and the rest."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, n = a[head:], b[head:], n - head
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(differ[0]) if len(differ) else n
    return head + tail, a[:len(a) - tail], b[:len(b) - tail]


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common subsequence of two shingle sequences over all of their shingles.

    0 if that is below ``least``: matches lie in the band that an alignment
    with so few differences cannot leave.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return float(not total)
    band = int(total * (1 - least) / (1 + least)) + 1
    common, a, b = _trim(a, b)
    if len(a) and len(b):
        at: dict[int, int] = {}
        for j, x in enumerate(b.tolist()):
            at[x] = at.get(x, 0) | 1 << j
        full, open_, reach = (1 << len(b)) - 1, (1 << len(b)) - 1, (1 << 2 * band + 1) - 1
        for i, x in enumerate(a.tolist()):  # one step for a whole row of the alignment table
            found = at.get(x, 0) & (reach << i - band if i > band else reach >> band - i)
            if found:
                match = open_ & found
                open_ = (open_ + match | open_ - match) & full
        common += len(b) - open_.bit_count()
    share = common / (total - common)
    return share if share >= least else 0.0


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of few texts, so that their hashes stay small."""
    for batch in batches:
        for i in range(0, len(batch), _TEXTS):
            yield batch.slice(i, _TEXTS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        words, first = hash_all(batch["text"])
        parts = [shingles(words[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)]
        content = [int(np.bitwise_xor.reduce(mix(p + np.arange(len(p), dtype=np.uint64)))) if len(p) else 0 for p in parts]
        keys = [np.concatenate((sketches(p), remainders(p))).view(np.int64).tolist() if len(p) else [] for p in parts]
        yield pa.record_batch({
            "id": batch["id"], "content": pa.array(np.array(content, np.uint64).view(np.int64)),
            "size": pa.array([len(p) for p in parts], pa.int64()), "bits": pa.array([bitmap(p) for p in parts], pa.binary()), "sketches": pa.array(keys, pa.list_(pa.int64()))})


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are near duplicates."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sides = []
            for name in ("text_a", "text_b"):
                words, first = hash_all(batch[name])
                sides.append([shingles(words[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)])
            near = pa.array([similarity(a, b) > 0 for a, b in zip(*sides, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return stage(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(align, "a long, b long"), "near")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of sketches whose texts are not all connected yet, with the
    root of each one's component."""
    rooted = stage(members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "rooted")
    mixed = rooted.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rooted.join(stage(mixed.select("sketch"), "mixed"), "sketch")


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, group_id and kept for every row.

    ``group_id`` is the smallest doc_id that a chain of near duplicates leads
    to; that document is kept. Texts without a word, null ones too, are near
    duplicates of nothing. Keys must be unique and not null. Other columns are
    ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stage(rows.mapInArrow(_sketch, "id long, content long, size long, bits binary, sketches array<long>"), "sketches")
    # texts with the same words are one text from here on, named by the smallest id
    copies = stage(sketched.where("size > 0").groupBy("content", "size")
                   .agg(F.min("id").alias("id"), F.first("sketches").alias("sketches"), F.first("bits").alias("bits"), F.count("*").alias("n")), "texts")
    same = (sketched.where("size > 0").join(copies.where("n > 1").select("content", "size", F.col("id").alias("text_id")), ["content", "size"])
            .select("id", "text_id"))
    buckets = copies.select("id", "size", F.explode("sketches").alias("sketch"))
    shared = stage(buckets.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    weight = F.sum("n").over(Window.partitionBy("id"))
    members = stage(buckets.join(shared, "sketch").withColumn("weight", weight), "members")
    texts = stage(rows.join(members.select("id").hint("merge"), "id", "left_semi"), "near-texts")

    # of texts with about equal weights the smallest id leads, so that the sketches of a group agree on it
    rank = F.struct(F.floor(F.log2("weight")), -F.col("id"))
    leaders = stage(members.groupBy("sketch").agg(F.max_by("id", rank).alias("leader")), "leaders")
    pairs = members.join(leaders, "sketch").where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    links = _verify(pairs.distinct(), texts)
    roots = components(links)
    apart = _apart(members, roots.toDF("id", "root"))
    # what is left of a sketch meets in blocks, two at a time
    blocks = F.floor(F.col("n") / _MEETING) + 1
    block = F.pmod(F.xxhash64("id"), blocks)
    meeting = (apart.join(copies.select("id", "bits"), "id").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .withColumn("meets_other", F.col("block") != F.col("other"))
               .groupBy("sketch", F.least("block", "other"), F.greatest("block", "other")))
    rest = meeting.applyInArrow(_compare, "a long, b long").distinct()
    more = _verify(rest, texts)

    groups = components(roots.toDF("a", "b").unionByName(more)).toDF("text_id", "root")
    text_id = F.coalesce("text_id", "id")
    group = F.coalesce("root", "text_id")
    return (rows.select("id").join(same, "id", "left").select("id", text_id.alias("text_id")).join(groups, "text_id", "left")
            .select(F.col("id").alias("doc_id"), group.alias("group_id"), (F.col("id") == group).alias("kept")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = free_name(docs, "gone")
    dropped = near_groups(docs, key, text).where(~F.col("kept")).select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col(key) == F.col(gone), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_groups(table(spark, folder, "documents"))
