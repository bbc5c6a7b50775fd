"""Jobs over the keyed update topic (string keys, string values, null = delete).

The favourite-count job turns the topic into a latest-value table and counts
how many keys currently hold each value, retracting moves and deletes;
around it are the table, its changelog, and the non-retracting frequency.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import int64_bytes, utf8_bytes, utf8_text
from ..operators.ordered import previous_values, running_total
from ..operators.tables import LOG_ORDER, current_group_counts, latest_per_key
from .folder import UPDATE_TABLE, TopicFolder
from .movies import signed_count_changelog


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _text_updates(spark, root) -> DataFrame:
    raw = _folder(spark, root).records(UPDATE_TABLE, ["key", "value"])
    return raw.select("partition", "offset", utf8_text("key").alias("key"),
                      utf8_text("value").alias("value"))


def _keyed(spark, root, distinct: bool = True) -> DataFrame:
    """Keyed updates as text. Latest-value jobs pass ``distinct=False``:
    repeated archive rows cannot change a latest value, so they skip the
    de-duplication shuffle."""
    if distinct:
        return _text_updates(spark, root).where(F.col("key").isNotNull())
    raw = _folder(spark, root).topic(UPDATE_TABLE)
    return (raw.select("partition", "offset", utf8_text("key").alias("key"),
                       utf8_text("value").alias("value"))
               .where(F.col("key").isNotNull()))


def primitive_decode(spark: SparkSession, root) -> DataFrame:
    """String keys and values decoded from UTF-8, one row per record."""
    return _text_updates(spark, root)


def to_table(spark: SparkSession, root) -> DataFrame:
    """Latest value per key; keys whose latest record deletes are absent."""
    latest = latest_per_key(_keyed(spark, root, distinct=False), ["key"], ["value"], LOG_ORDER)
    return latest.where(~F.col("deleted")).select("key", "value")


def value_frequency(spark: SparkSession, root) -> DataFrame:
    """Records per whole lower-cased value, every record counting."""
    raw = _folder(spark, root).records(UPDATE_TABLE, ["value"])
    u = raw.select(utf8_text("value").alias("value")).where(F.col("value").isNotNull())
    return u.groupBy(F.lower("value").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def favorite_count(spark: SparkSession, root) -> DataFrame:
    """Keys currently holding each value; emptied values stay at 0."""
    return current_group_counts(_keyed(spark, root, distinct=False), "key", "value", LOG_ORDER)


def favorite_count_outputs(spark: SparkSession, root) -> dict:
    """The count table plus the two topics the job writes: the table
    changelog (string key and value, deletes kept) and the count changelog
    (value key, 8-byte big-endian count)."""
    f = _folder(spark, root)
    table_log = favorite_table_changelog(spark, f)
    count_log = favorite_count_changelog(spark, f)
    return {"counts": favorite_count(spark, f),
            "table_topic": table_log.select("partition", "offset", utf8_bytes("key").alias("key"),
                                            utf8_bytes("value").alias("value")),
            "count_topic": count_log.select("partition", "offset", "step",
                                            utf8_bytes("value").alias("key"),
                                            F.col("count_bytes").alias("value"))}


def favorite_table_changelog(spark: SparkSession, root) -> DataFrame:
    """One row per keyed record with the value it replaced."""
    keyed = _keyed(spark, root)
    prev = previous_values(keyed, ["key"], LOG_ORDER, ["value"], "_prev")
    return prev.select("partition", "offset", "key", "value",
                       F.col("_prev.value").alias("old_value"))


def favorite_history(spark: SparkSession, root) -> DataFrame:
    """Which value every key held from when until when, one row per period.

    A period begins with a record that gives the key another value than it had,
    and ends with the next one that changes or deletes it; ``n`` counts its
    records. Periods are numbered by a running count of changes and put together
    by an aggregate, so the records of one key are spread over tasks.
    """
    raw = _folder(spark, root).records(UPDATE_TABLE, ["key", "value", "timestamp"])
    keyed = raw.where(F.col("key").isNotNull()).select(
        "partition", "offset", "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    prev = previous_values(keyed, ["key"], LOG_ORDER, ["value"], "_prev")
    changed = F.col("_prev").isNull() | ~F.col("_prev.value").eqNullSafe(F.col("value"))
    rows = running_total(prev.select("*", changed.alias("changed")), ["key"], LOG_ORDER, F.col("changed").cast("int"), "period")
    # each change also tells the period before when it ended
    record = F.struct("offset", "partition", "timestamp", "value")
    own = F.struct("period", record.alias("first"), F.lit(1).alias("n"), F.lit(None).cast("timestamp").alias("until"))
    ended = F.struct((F.col("period") - 1).alias("period"), F.when(F.lit(False), record).alias("first"), F.lit(0).alias("n"),
                     F.col("timestamp").alias("until"))
    parts = rows.select("key", F.explode(F.when(F.col("changed"), F.array(own, ended)).otherwise(F.array(own))).alias("part"))
    periods = parts.groupBy("key", "part.period").agg(
        F.min("part.first").alias("first"), F.max("part.until").alias("until"), F.sum("part.n").alias("n"))
    return periods.where(F.col("first.value").isNotNull()).select(
        "first.partition", "first.offset", "key", "first.value", F.col("first.timestamp").alias("since"), "until", "n")


def favorite_count_changelog(spark: SparkSession, root) -> DataFrame:
    """Every rise and fall of the per-value key counts."""
    keyed = _keyed(spark, root)
    log = signed_count_changelog(keyed, "key", "value")
    return log.withColumn("count_bytes", int64_bytes("n"))


def stream_and_table_outputs(spark: SparkSession, root) -> dict:
    """One read feeding a byte-exact copy and the table changelog."""
    raw = _folder(spark, root).records(UPDATE_TABLE, ["key", "value", "timestamp"])
    copy = raw.select("key", "value", "partition", "offset", "timestamp")
    log = (raw.where(F.col("key").isNotNull())
              .select("partition", "offset", utf8_text("key").alias("key"),
                      utf8_text("value").alias("value")))
    return {"copy": copy, "changelog": log,
            "changelog_topic": log.select("partition", "offset", utf8_bytes("key").alias("key"),
                                          utf8_bytes("value").alias("value"))}


def stream_and_table(spark: SparkSession, root) -> DataFrame:
    return stream_and_table_outputs(spark, root)["changelog"]
