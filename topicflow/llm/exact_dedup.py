"""Exact duplicates of whole texts, found in two passes over a Bloom filter.

The first pass hashes every text to one position in each of two bitmaps and
sets the bits that two or more rows hit. A text that occurs twice has both its
bits set, so the second pass shuffles only rows with both bits set and decides
those exactly by SHA-256; every other row goes straight through. The bitmaps
have a fixed size (``filter_bits`` bits each, together 32 MB by default), which
bounds the broadcast. A fuller filter lets more rows into the
shuffle and never changes the result: raise ``filter_bits`` to about ten times
the number of rows where that pays.

Everything here is DataFrame operations.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.columns import free_name, table
from topicflow.session import stage

FILTER_BITS = 2**27
_HASHES = 2


def _position(digest: Column, n: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(n)), F.lit(bits))


def _repeated_bits(digests: DataFrame, n: int, bits: int) -> DataFrame:
    """Bitmap number ``n``: the positions that two rows or more hit, as
    (bucket, bitmap) rows of 4 KB each."""
    hit = digests.select(_position(F.col("digest"), n, bits).alias("position"))
    twice = hit.groupBy("position").count().where("count > 1")
    return (twice.groupBy(F.expr("bitmap_bucket_number(position)").alias(f"bucket{n}"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(position))").alias(f"bitmap{n}")))


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether ``bitmap`` (null: no bit set) has the bit of ``position``."""
    bit = F.call_function("bitmap_bit_position", position)
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))) != 0, F.lit(False))


def with_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", out: str = "copies",
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with a struct column ``out``: keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text counts as empty. The row with
    the largest key of each group of equal texts stays (``kept``); rows that
    repeat that key as well all count as staying, and a group whose keys are
    all null stays whole. Other columns pass through whatever their names; a
    column named ``out`` is replaced. An empty table gives an empty table.
    """
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    digests = docs.select(digest.alias("digest"))
    name = free_name(docs, "digest")
    rows = docs.drop(out).withColumn(name, digest)
    passed = rows
    maybe = F.lit(True)
    extra = []
    for n in range(_HASHES):
        bits = _repeated_bits(digests, n, filter_bits)
        bucket, bitmap = free_name(docs, f"bucket{n}"), free_name(docs, f"bitmap{n}")
        bits = bits.toDF(bucket, bitmap)
        position = _position(F.col(name), n, filter_bits)
        passed = passed.withColumn(bucket, F.call_function("bitmap_bucket_number", position))
        passed = passed.join(F.broadcast(bits), bucket, "left")
        maybe = maybe & _bit_is_set(F.col(bitmap), position)
        extra += [bucket, bitmap]
    flag = free_name(docs, "maybe_repeated")
    flagged = passed.withColumn(flag, maybe).select(*rows.columns, flag)

    # exact decision for the flagged rows; only repeated texts enter the table
    groups = (flagged.where(F.col(flag)).groupBy(F.col(name).alias("group_digest"))
              .agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    groups = stage(groups.select("group_digest", F.struct("keep_id", "group_size").alias("found")), "copies")
    found = free_name(docs, "found")
    groups = groups.toDF(free_name(docs, "group_digest"), found)
    again = (flagged.where(F.col(flag))
             .join(groups, F.col(name) == F.col(groups.columns[0]), "left"))
    keep_id = F.when(F.col(found).isNull(), F.col(key)).otherwise(F.col(f"{found}.keep_id"))
    size = F.coalesce(F.col(f"{found}.group_size"), F.lit(1).cast("long"))
    columns = [F.col(c) for c in docs.columns if c.lower() != out.lower()]

    def result(keep: Column, n: Column) -> Column:
        return F.struct(keep.alias("keep_id"), n.alias("group_size"), F.col(key).eqNullSafe(keep).alias("kept"),
                        F.col(name).alias("text_sha256")).alias(out)

    return (again.select(*columns, result(keep_id, size))
            .unionByName(flagged.where(~F.col(flag)).select(*columns, result(F.col(key), F.lit(1).cast("long")))))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest
    key, and any one of them where rows repeat that key."""
    out = free_name(docs, "copies")
    rows = with_copies(docs, text, key, out).where(F.col(f"{out}.kept"))
    single = rows.where(F.col(f"{out}.group_size") == 1)
    group = free_name(docs, "group")
    first = (rows.where(F.col(f"{out}.group_size") > 1)
             .withColumn(group, F.col(f"{out}.text_sha256")).dropDuplicates([group]).drop(group))
    return single.unionByName(first).drop(out)


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of
    documents with that text, and the text's SHA-256."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_copies(docs).select("doc_id", "copies.*")
