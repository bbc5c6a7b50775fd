"""The word-count job over the text topic, and its building blocks.

Lines are lower-cased and split with the JDK regex-split rules (runs of
characters other than ASCII letters, digits and underscore; trailing empty
tokens dropped, a leading one kept), then counted per token.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import int64_bytes, utf8_bytes, utf8_text
from ..functions.text import lowercase, tokenize
from ..operators.ordered import running_total
from .folder import TEXT_TABLE, TopicFolder


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _lines(spark, root, with_key=False) -> DataFrame:
    raw = _folder(spark, root).records(TEXT_TABLE, ["key", "value"] if with_key else ["value"])
    cols = ["partition", "offset", utf8_text("value").alias("value")]
    if with_key:
        cols.append(utf8_text("key").alias("key"))
    return raw.select(*cols)


def lowercase_lines(spark: SparkSession, root) -> DataFrame:
    return _lines(spark, root).select("partition", "offset", lowercase("value").alias("value"))


def tokenize_lines(spark: SparkSession, root) -> DataFrame:
    return _lines(spark, root).select("partition", "offset",
                                      tokenize(lowercase("value")).alias("tokens"))


def flat_map_values(spark: SparkSession, root) -> DataFrame:
    """One record per token under the line's key, with its position."""
    lines = _lines(spark, root, with_key=True).where(F.col("value").isNotNull())
    return lines.select("partition", "offset", "key",
                        F.posexplode(tokenize(lowercase("value"))).alias("position", "token")) \
        .select("partition", "offset", F.col("position").cast("int"), "key", "token")


def word_count(spark: SparkSession, root) -> DataFrame:
    """Occurrences per lower-cased token (the empty token included)."""
    lines = _lines(spark, root).where(F.col("value").isNotNull())
    words = lines.select(F.explode(tokenize(lowercase("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_changelog(spark: SparkSession, root) -> DataFrame:
    """Running count of each word after every occurrence, in log order."""
    lines = _lines(spark, root).where(F.col("value").isNotNull())
    tokens = lines.select("partition", "offset",
                          F.posexplode(tokenize(lowercase("value"))).alias("position", "word"))
    run = running_total(tokens, ["word"], ["offset", "partition", "position"], F.lit(1), "n")
    return run.select("partition", "offset", F.col("position").cast("int"), "word", "n",
                      int64_bytes("n").alias("value"))


def word_count_outputs(spark: SparkSession, root) -> dict:
    """Final counts and the count changelog topic (word key, 8-byte count)."""
    f = _folder(spark, root)
    log = word_count_changelog(spark, f)
    return {"counts": word_count(spark, f),
            "count_topic": log.select("partition", "offset", "position",
                                      utf8_bytes("word").alias("key"), "value")}
