"""Topic-level jobs: raw scans and copies, positions, and input health."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frames import BAD_STATUSES, frame_schema_id
from ..operators.ordered import dense_positions, offset_bucket, previous_values, running_max
from ..sources.topics import TOPIC_RECORD_ID, distinct_records
from .folder import (MOVIE_TABLE, PROTO_MOVIE_TABLE, TEXT_TABLE, TOPIC_TABLES, UPDATE_TABLE,
                     USER_TABLE, TopicFolder)


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _all_topics(f: TopicFolder) -> DataFrame:
    out = None
    for t in TOPIC_TABLES:
        df = f.topic(t)
        out = df if out is None else out.unionByName(df)
    return out


def topic_scan(spark: SparkSession, root) -> DataFrame:
    """All topics as keyed records, one row per (topic, partition, offset)."""
    raw = _all_topics(_folder(spark, root)).select(
        "topic", "partition", "offset", "key", "value", "timestamp")
    return distinct_records(raw, TOPIC_RECORD_ID)


def end_offsets(spark: SparkSession, root) -> DataFrame:
    """Per topic partition: records held, first and last offset, and the
    position a consumer resumes from after reading everything."""
    raw = _all_topics(_folder(spark, root)).select("topic", "partition", "offset")
    return (raw.groupBy("topic", "partition")
               .agg(F.count_distinct("offset").alias("n"),
                    F.min("offset").alias("first_offset"),
                    F.max("offset").alias("last_offset"))
               .withColumn("next_offset", F.col("last_offset") + 1))


def _copy(spark, root, table) -> DataFrame:
    raw = _folder(spark, root).records(table, ["key", "value", "timestamp"])
    return raw.select("partition", "offset", "key", "value", "timestamp")


def stream_copy(spark: SparkSession, root) -> DataFrame:
    """Every record of the update topic, bytes unchanged."""
    return _copy(spark, root, UPDATE_TABLE)


def passthrough(spark: SparkSession, root) -> DataFrame:
    """Every record of the text topic, bytes unchanged."""
    return _copy(spark, root, TEXT_TABLE)


def topic_sink(spark: SparkSession, root) -> DataFrame:
    """The update topic appended to a new topic with the same partitions:
    fresh gap-free offsets per partition in source-offset order."""
    src = _copy(spark, root, UPDATE_TABLE).withColumnRenamed("offset", "source_offset")
    out = dense_positions(src, ["partition"], ["source_offset"], "offset",
                          bucket=offset_bucket("source_offset"))
    return out.select("partition", "offset", "source_offset", "key", "value", "timestamp")


def _framed(f: TopicFolder, raw_cols=("topic", "key", "value", "timestamp")) -> DataFrame:
    """The framed topics classified, one row per record."""
    cols = ["partition", "offset", *raw_cols, "schema_id", "status"]
    parts = [f.users(columns=raw_cols).select(*cols), f.movies(columns=raw_cols).select(*cols),
             f.proto_movies(columns=raw_cols).select(*cols)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def frame_validation_report(spark: SparkSession, root) -> DataFrame:
    """Records per topic and validity class."""
    f = _folder(spark, root)
    d = _framed(f, ("topic", "value")).select("topic", "partition", "offset", "status")
    return d.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("n"))


def dead_letter_records(spark: SparkSession, root) -> DataFrame:
    """Every framed record that does not decode, with bytes and reason."""
    f = _folder(spark, root)
    bad = _framed(f).where(F.col("status").isin(*BAD_STATUSES))
    return bad.select("topic", "partition", "offset", "key", "value", "timestamp",
                      F.col("status").alias("reason"))


def health_rows(f: TopicFolder, topic_of) -> DataFrame:
    """Every topic's rows with the hour of their timestamp and whether their
    value is undecodable: (topic, partition, offset, hour, undecodable).

    ``topic_of`` gives the raw rows of a table, repeats included: only these few
    columns go on to where repeats are removed.
    """
    columns = ("topic", "partition", "offset", "value", "timestamp")
    decoders = {USER_TABLE: f.users, MOVIE_TABLE: f.movies, PROTO_MOVIE_TABLE: f.proto_movies}
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour")
    parts = []
    for table in TOPIC_TABLES:
        raw = topic_of(table).select(*columns)
        if table in decoders:
            raw, bad = decoders[table](raw), F.col("status").isin(*BAD_STATUSES)
        else:
            bad = F.coalesce(~F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))
        parts.append(raw.select("topic", "partition", "offset", hour, bad.alias("undecodable")))
    return reduce(DataFrame.unionByName, parts)


def count_health(records: DataFrame) -> DataFrame:
    """Records and undecodable records per topic and hour."""
    return records.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if("undecodable").alias("undecodable"))


def topic_health_over_time(spark: SparkSession, root) -> DataFrame:
    """Records and undecodable records per topic and hour of producer time, late
    records included."""
    f = _folder(spark, root)
    return count_health(distinct_records(health_rows(f, f.topic), TOPIC_RECORD_ID))


def schema_usage(spark: SparkSession, root) -> DataFrame:
    """Records per topic and writer schema id, with the registry subject."""
    f = _folder(spark, root)
    raw = None
    for t in (USER_TABLE, MOVIE_TABLE, PROTO_MOVIE_TABLE):
        df = f.topic(t).select("topic", "partition", "offset", "value")
        raw = df if raw is None else raw.unionByName(df)
    framed = raw.where((F.octet_length("value") >= 5) &
                       (F.substring("value", 1, 1) == F.unhex(F.lit("00"))))
    ids = distinct_records(framed.select("topic", "partition", "offset",
                                         frame_schema_id(F.col("value")).alias("schema_id")),
                           TOPIC_RECORD_ID)
    counts = ids.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("n"))
    reg = f.registry.to_dataframe(spark).select("schema_id", "subject", "version")
    return counts.join(reg, "schema_id", "left").select(
        "topic", "schema_id", "subject", "version", "n")


def _records_of_all_topics(f: TopicFolder, columns) -> DataFrame:
    out = None
    for t in TOPIC_TABLES:
        df = f.records(t, ["topic", *columns])
        out = df if out is None else out.unionByName(df)
    return out


def late_record_report(spark: SparkSession, root) -> DataFrame:
    """Per topic partition: records, how many carry a producer timestamp
    earlier than some record at a lower offset (late, out-of-order
    producers), and the largest such lateness in milliseconds.

    The running maximum of earlier timestamps is computed per offset range
    and carried across ranges, so a partition never sits in one task.
    """
    f = _folder(spark, root)
    recs = _records_of_all_topics(f, ["timestamp"]).withColumn("_ts", F.unix_micros("timestamp"))
    prior = running_max(recs, ["topic", "partition"], ["offset"], F.col("_ts"), "_prior")
    lateness = F.when(F.col("_ts") < F.col("_prior"), F.col("_prior") - F.col("_ts"))
    return (prior.groupBy("topic", "partition")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(lateness).alias("late"),
                      F.coalesce(F.max(lateness), F.lit(0)).alias("_max_us"))
                 .select("topic", "partition", "n", "late",
                         F.floor(F.col("_max_us") / 1000).cast("bigint").alias("max_lateness_ms")))


def repeated_updates(spark: SparkSession, root) -> DataFrame:
    """Per topic: keyed records, and those repeating the key and value
    bytes of the key's previous record in the same partition -- producer
    retries or no-op updates, which inflate counts downstream. A repeated
    delete counts too (both values null)."""
    f = _folder(spark, root)
    recs = _records_of_all_topics(f, ["key", "value"]).where(F.col("key").isNotNull())
    prev = previous_values(recs, ["topic", "partition", "key"], ["offset"], ["value"], "_prev")
    repeat = F.col("_prev").isNotNull() & F.col("_prev.value").eqNullSafe(F.col("value"))
    return (prev.groupBy("topic")
                .agg(F.count(F.lit(1)).alias("keyed"),
                     F.count(F.when(repeat, True)).alias("repeats")))


__all__ = ["topic_scan", "end_offsets", "stream_copy", "passthrough", "topic_sink",
           "frame_validation_report", "dead_letter_records", "schema_usage", "topic_health_over_time",
           "late_record_report", "repeated_updates"]


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# the same results independently of the plans above; used as tests.

_ALL_TOPICS_SQL = """
    SELECT topic, "partition", "offset", key, value, "timestamp" FROM user_topic
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM update_topic
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM movie_topic
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM proto_movie_topic
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM text_topic
"""

TOPIC_RECORDS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM ({_ALL_TOPICS_SQL}) AS t
"""

TOPIC_END_OFFSETS_SQL = f"""
SELECT topic, "partition", count(DISTINCT "offset") AS n,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset
FROM ({_ALL_TOPICS_SQL}) AS t
GROUP BY topic, "partition"
"""

UPDATE_TOPIC_COPY_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM update_topic
"""

TEXT_TOPIC_COPY_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM text_topic
"""

UPDATE_TOPIC_REOFFSET_SQL = """
SELECT "partition",
       row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS "offset",
       "offset" AS source_offset, key, value, "timestamp"
FROM (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM update_topic) AS t
"""

SCHEMA_ID_COUNTS_SQL = """
WITH framed AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM (
        SELECT topic, "partition", "offset", value FROM user_topic
        UNION ALL SELECT topic, "partition", "offset", value FROM movie_topic
        UNION ALL SELECT topic, "partition", "offset", value FROM proto_movie_topic) AS t
    WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'),
ids AS (
    SELECT topic, ('0x' || substr(hex(value), 3, 8))::UBIGINT::BIGINT AS u FROM framed)
SELECT ids.topic,
       (u - CASE WHEN u >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER AS schema_id,
       r.subject, r.version, count(*) AS n
FROM ids LEFT JOIN schema_registry AS r
  ON r.schema_id = (u - CASE WHEN u >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER
GROUP BY ALL
"""
