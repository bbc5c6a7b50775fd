"""Mixing the sources of a corpus to target weights.

Temperature mixing raises each source's share of the tokens to an exponent and
normalises: 1 keeps the shares, 0 makes all sources equal. The exponent is
found by bisection: as near to 1 as the target entropy of the weights allows,
and nearer where a source would otherwise repeat too often. Weights become
documents by block permutations: each pass over a source takes its documents in
a random order, and the last pass ends when the source's part of the token
budget is used up.

Everything here is DataFrame operations. Sums are kept for a fixed number of
slices of each source, so that only the slice in which a budget ends is sorted.
"""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.columns import free_name, table
from topicflow.session import stage

EVENNESS, MOST_PASSES = 0.95, 4.0
_SLICES = 65536
_POINTS, _ROUNDS = 32, 6  # each round does five steps of the bisection


def token_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, evenness: float = EVENNESS, most_passes: float = MOST_PASSES) -> float:
    """The exponent for ``sources`` (a column ``tokens`` with numbers over 0).

    ``evenness`` is the target entropy over the largest possible one. Taking as
    many tokens as there are must not need over ``most_passes`` of any source.
    """
    total, n = sources.agg(F.sum("tokens"), F.count("*")).first()
    if n < 2:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        points = [low + (high - low) * i / _POINTS for i in range(1, _POINTS)]
        share, power = F.col("tokens") / total, F.pow(F.col("tokens") / total, F.col("exponent"))
        sums = (sources.withColumn("exponent", F.explode(F.array(*map(F.lit, points)))).groupBy("exponent")
                .agg(F.sum(power).alias("norm"), F.sum(power * F.log(power)).alias("logs"), F.max(power / share).alias("most")))
        entropy = F.log("norm") - F.col("logs") / F.col("norm")
        # more even than asked for, or repeating too much: the exponent must grow
        grow = sums.where((entropy > evenness * math.log(n)) | (F.col("most") / F.col("norm") > most_passes))
        last = grow.agg(F.max("exponent")).first()[0]
        low = low if last is None else last
        high = min([p for p in points if p > low], default=high)
    return high


def with_passes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", out: str = "mix",
                evenness: float = EVENNESS, most_passes: float = MOST_PASSES, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """``docs`` with a struct column ``out``: n_tokens, exponent, weight, copies.

    ``copies`` says how often the mix has the document. ``budget`` is the size
    of the mix in tokens, by default that of ``docs``; no source exceeds its
    part of it. Rows without a source form a source of their own; sources
    without a token get the weight 0 and no copies. The order of a pass depends
    on the key and ``seed`` only. A column named ``out`` is replaced.
    """
    names = {n: free_name(docs, n) for n in ("n_tokens", "slice", "plan_source", "plan", "before")}
    n_tokens, slice_, plan = F.col(names["n_tokens"]), F.col(names["slice"]), names["plan"]
    order = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.drop(out).withColumn(names["n_tokens"], token_count(text)).withColumn(names["slice"], F.pmod(order, F.lit(_SLICES)))

    slices = stage(rows.groupBy(F.col(source).alias("source"), slice_.alias("slice")).agg(F.sum(n_tokens).alias("tokens")), "slices")
    sources = stage(slices.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "sources")
    exponent = find_exponent(sources, evenness, most_passes)
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    power = F.pow(F.col("tokens") / total, F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    part = F.floor(F.col("weight") * (total if budget is None else budget) + 1e-6)
    sources = (sources.withColumn("weight", power / norm).withColumn("passes", F.floor(part / F.col("tokens")))
               .withColumn("rest", part - F.col("passes") * F.col("tokens")))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("slice")) - F.col("tokens")
    ends = (slices.withColumn("before", before)
            .join(sources.withColumnRenamed("source", "of").drop("tokens"), F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and rest < before + tokens"))
    plans = stage(ends.select(F.col("source").alias(names["plan_source"]), F.struct(
        "weight", "passes", F.col("slice").alias("last"), (F.col("rest") - F.col("before")).alias("room")).alias(plan)), "plans")

    planned = rows.join(plans, F.col(source).eqNullSafe(F.col(names["plan_source"])), "left")
    at_end = F.coalesce(slice_ == F.col(f"{plan}.last"), F.lit(False))
    used = F.sum(n_tokens).over(Window.partitionBy(source, slice_).orderBy(order, key).rowsBetween(Window.unboundedPreceding, 0))

    def result(more: Column) -> list[Column]:
        copies = F.coalesce(F.col(f"{plan}.passes") + more.cast("long"), F.lit(0)).cast("long")
        return [*(F.col(c) for c in docs.columns if c.lower() != out.lower()), F.struct(
            n_tokens.alias("n_tokens"), F.lit(exponent).alias("exponent"),
            F.coalesce(F.col(f"{plan}.weight"), F.lit(0.0)).alias("weight"), copies.alias("copies")).alias(out)]

    return (planned.where(~at_end).select(*result(slice_ < F.col(f"{plan}.last")))
            .unionByName(planned.where(at_end).withColumn(names["before"], used)
                         .select(*result(F.col(names["before"]) <= F.col(f"{plan}.room")))))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as its source's weight asks for."""
    out, copy = free_name(docs, "mix"), free_name(docs, "copy")
    mixed = with_passes(docs, key, text, source, out).where(F.col(f"{out}.copies") > 0)
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"{out}.copies")))).drop(out, copy)


def places(copies: Column, key: str = "doc_id", seed: int = 0) -> Column:
    """Where a document stands in each pass that has it: one number a pass, by
    which the pass is sorted. Every pass has an order of its own."""
    passes = F.sequence(F.lit(1).cast("long"), F.greatest(copies, F.lit(1)))
    return F.when(copies > 0, F.transform(passes, lambda n: F.xxhash64(F.lit(seed), n, F.col(key)))).otherwise(F.array().cast("array<long>"))


def permuted(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", out: str = "place",
             seed: int = 0, **targets: float) -> DataFrame:
    """The mixed corpus in training order: pass after pass, each in a random order.

    Returns the columns of ``docs`` and a struct ``out`` (pass, number), by which
    the rows are sorted over all partitions. ``targets`` are those of ``with_passes``.
    """
    name = free_name(docs, "mix")
    docs = docs.drop(out)
    mixed = with_passes(docs, key, text, source, name, seed=seed, **targets)
    index, number = free_name(docs, "index"), free_name(docs, "number")
    rows = mixed.select(*docs.columns, F.posexplode(places(F.col(f"{name}.copies"), key, seed)).alias(index, number))
    place = F.struct((F.col(index) + 1).alias("pass"), F.col(number).alias("number")).alias(out)
    return rows.select(*docs.columns, place).orderBy(out)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How often a nearly even mix of the sources has each document, its place in
    each pass, and its source's weight."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return with_passes(docs, evenness=0.99).select("doc_id", "source", "mix.*", places(F.col("mix.copies")).alias("places"))
