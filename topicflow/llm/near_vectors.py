"""Near duplicates among embeddings, by collision-counting projections.

Vectors are projected on many random lines. On each line, a pair collides if
one lies in a window around the other. Near vectors collide on almost every
line, others on about half of them, so pairs with enough collisions are
candidates, and their cosine in double precision decides. Window and count are
calibrated from the threshold: a pair just at it passes with a probability of
about 0.99, nearer ones more surely.

The vectors are sorted along a first line and cut into blocks of equal size;
only blocks within that line's window are compared, two at a time. Neighbouring
blocks travel together and meet other such groups, so that a vector is sent once
to each group and not to each block. What leaves a comparison is one row for each
linked vector, however many links it has.
"""
from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.columns import table
from topicflow.llm.components import components
from topicflow.session import stage

LINES = 24
BLOCK = 2048
MOST_TOGETHER = 16  # blocks in a group: bounds the memory of a meeting
_WINDOW = 2.0  # standard deviations of a threshold pair's distance on a line
_FIRST_WINDOW = 3.0
_MISSED = 0.005  # of threshold pairs, by the count
_REACH = 4.5  # projections beyond this are rare and share a place
_FOUND = "vec_id long, root long, n_links long"
_FOUND_ARROW = pa.schema([("vec_id", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])


def lines_for(size: int) -> np.ndarray:
    """Directions of the first line and the ``LINES`` others."""
    return np.random.default_rng(64).standard_normal((size, LINES + 1))


def least_collisions(window: float = _WINDOW) -> int:
    """Collisions that all but ``_MISSED`` of the pairs at the threshold have."""
    p = 2 * NormalDist().cdf(window) - 1
    missed, n = 0.0, 0
    while missed <= _MISSED:
        missed += math.comb(LINES, n) * p**n * (1 - p) ** (LINES - n)
        n += 1
    return n - 1


def meetings(last: list[int]) -> tuple[int, list[list[tuple[int, int]]]]:
    """Blocks in a group, and for each block the meetings of two groups that it goes to.

    ``last``: the last block in reach of each block. Up to ``8 * MOST_TOGETHER``
    blocks, there are at most eight groups; groups then stay at that size.
    """
    together = min(MOST_TOGETHER, -(-len(last) // 8))
    ends = [max(last[i:i + together]) // together for i in range(0, len(last), together)]
    of_group = [[(low, high) for low in range(len(ends)) for high in range(low, ends[low] + 1) if group in (low, high)]
                for group in range(len(ends))]
    return together, [of_group[i // together] for i in range(len(last))]


def _units(values: np.ndarray) -> np.ndarray:
    units = values / np.abs(values).max(axis=1)[:, None]
    return units / np.linalg.norm(units, axis=1)[:, None]


def _collisions(a: np.ndarray, b: np.ndarray, near: int) -> np.ndarray:
    """On how many lines each vector of ``a`` lies at most ``near`` places from each of ``b``.

    Both hold a row of places for each vector. A line has only 256 places, so
    what lies near each of them is found once and then looked up.
    """
    places = np.arange(256, dtype=np.int16)[:, None]
    found = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, b.T.astype(np.int16, order="C"), strict=True):
        found += (np.abs(places - y) <= near).astype(np.uint8)[x]
    return found


def _meet(ids_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, b: np.ndarray, same: bool, cosine: float) -> pa.Table:
    """Links between two blocks of unit vectors (or within one)."""
    lines = lines_for(a.shape[1])[:, 1:]
    spread = math.sqrt(2 - 2 * cosine)
    places = 255 / (2 * _REACH)
    near = math.ceil(_WINDOW * spread * places) + 1
    at_a, at_b = (np.clip((x @ lines + _REACH) * places, 0, 255).astype(np.uint8) for x in (a, b))
    i, j = np.divmod(np.flatnonzero(_collisions(at_a, at_b, near) >= least_collisions()), len(b))
    if same:
        i, j = i[i < j], j[i < j]
    parts = [np.einsum("ij,ij->i", a[i[k:k + 100_000]], b[j[k:k + 100_000]]) for k in range(0, len(i), 100_000)]
    linked = np.concatenate([*parts, np.zeros(0)]) >= cosine
    i, j = i[linked], j[linked]
    ids = ids_a if same else np.concatenate((ids_a, ids_b))
    j = j if same else j + len(ids_a)
    links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, i, before[j])
        np.minimum.at(roots, j, before[i])
    some = links > 0
    return pa.table({"vec_id": ids[some], "root": roots[some], "n_links": links[some]}, schema=_FOUND_ARROW)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    Two vectors are linked if their cosine is at least ``cosine``. The
    component is the smallest id reachable by links; that vector is kept.
    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing; shorter vectors count as ending in zeros. Keys must be unique and
    not null. Other columns are ignored.
    """
    every = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows, size = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    first = lines_for(size)[:, 0]
    # single precision, where the column has it, holds the same numbers in half the space
    kind = np.float32 if vectors.select(vector).schema[0].dataType.elementType == T.FloatType() else np.float64

    def project(batches):
        for batch in batches:
            rows = np.zeros((len(batch), size))
            for i, x in enumerate(batch["vector"]):
                rows[i, :len(x)] = x.values.to_numpy()
            ids = batch["vec_id"].to_numpy()
            # equal vectors spread a little, so that no block takes all of them
            place = _units(rows) @ first + (ids * 0.6180339887 % 1) * 1e-6
            yield pa.record_batch({"vec_id": ids, "place": place, "row": pa.array([x.tobytes() for x in rows.astype(kind)], pa.binary())})

    placed = usable.mapInArrow(project, "vec_id long, place double, row binary")
    blocks = -(-rows // BLOCK)
    cuts = sorted(placed.approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.1 / blocks)) if blocks > 1 else []
    reach = _FIRST_WINDOW * math.sqrt(2 - 2 * cosine) + 1e-6
    last = [int(np.searchsorted(cuts, cuts[i] + reach, "right")) if i < len(cuts) else i for i in range(blocks)]
    together, meets = meetings(last)

    def deal(batches):
        for batch in batches:
            block = np.searchsorted(cuts, batch["place"].to_numpy(), "right")
            yield pa.record_batch([batch["vec_id"], pa.array(block, pa.int64()), batch["row"]], ["vec_id", "block", "row"])

    def pack(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        low, high = zip(*meets[block], strict=True)
        ids, values = rows["vec_id"].to_numpy().tobytes(), b"".join(rows["row"].to_pylist())
        return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64()),
                         "block": pa.array([block] * len(low), pa.int64()), "ids": pa.array([ids] * len(low), pa.binary()),
                         "rows": pa.array([values] * len(low), pa.binary())})

    def meet(rows: pa.Table) -> pa.Table:
        groups = rows["low"][0].as_py(), rows["high"][0].as_py()
        sides = {block: (np.frombuffer(ids.as_buffer(), np.int64),
                         _units(np.frombuffer(values.as_buffer(), kind).reshape(-1, size).astype(np.float64)))
                 for block, ids, values in zip(rows["block"].to_pylist(), rows["ids"], rows["rows"], strict=True)}
        return pa.concat_tables([_FOUND_ARROW.empty_table(), *(
            _meet(*sides[i], *sides[j], i == j, cosine) for i in sides for j in sides
            if i <= j <= last[i] and (i // together, j // together) == groups)])

    found = stage(placed.mapInArrow(deal, "vec_id long, block long, row binary")
                  .groupBy("block").applyInArrow(pack, "low long, high long, block long, ids binary, rows binary")
                  .groupBy("low", "high").applyInArrow(meet, _FOUND), "vector-links")
    roots = components(found.select("vec_id", "root")).toDF("vec_id", "root")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    component = F.coalesce("root", "vec_id")
    return (every.select("vec_id").join(links, "vec_id", "left").join(roots, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9 or more."""
    return near_vectors(table(spark, folder, "embeddings"))
