"""Console producer workflows as Spark jobs: JSON lines typed by hand into a
console producer become framed records on their target topic.

Each line is validated strictly against the declared schema of its target
topic (nothing is inferred); valid lines are encoded and appended without
keys, invalid ones are set aside with a reason.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import utf8_bytes
from ..functions.json import field_ok, field_value, parse_object
from ..functions.records import with_avro_frame, with_proto_frame
from ..schemas import (MOVIE_FIELDS, MOVIE_SUBJECT, MOVIES_TOPIC, PROTO_MOVIE_SUBJECT,
                       PROTO_MOVIES_TOPIC, USER_FIELDS, USER_SUBJECT, USERS_TOPIC)
from .folder import CONSOLE_TABLE, TopicFolder

LINE_ID = ["file_name", "line_number"]
# declared value schema per target topic: (subject, fields)
TARGETS = {USERS_TOPIC: (USER_SUBJECT, USER_FIELDS), MOVIES_TOPIC: (MOVIE_SUBJECT, MOVIE_FIELDS)}


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _lines(f: TopicFolder) -> DataFrame:
    """Console lines; (file_name, line_number) identifies a line and the
    input holds each line once, so no de-duplication shuffle is needed."""
    return f.table(CONSOLE_TABLE).select("file_name", "line_number", "target_topic", "line")


def with_fields(lines: DataFrame, fields, prefix: str, valid_col: str) -> DataFrame:
    """Parse each line once (``_json``) and add ``valid_col`` plus one
    ``prefix + name`` column per declared field (null unless valid)."""
    df = lines if "_json" in lines.columns else lines.withColumn("_json", parse_object(F.col("line")))
    v = F.col("_json")
    ok = v.isNotNull()
    for name, typ in fields:
        ok = ok & field_ok(v, name, typ)
    df = df.withColumn(valid_col, F.coalesce(ok, F.lit(False)))
    for name, typ in fields:
        df = df.withColumn(prefix + name, F.when(F.col(valid_col), field_value(v, name, typ)))
    return df


def ingest_lines(lines: DataFrame, registry) -> DataFrame:
    """Validate and encode console lines for their target topic: adds
    ``valid``, ``value`` (framed Avro, or null) and ``reason``."""
    df = lines.withColumn("_json", parse_object(F.col("line")))
    valid = F.lit(False)
    value = F.lit(None).cast("binary")
    drops = ["_json"]
    for i, (topic, (subject, fields)) in enumerate(TARGETS.items()):
        is_t = F.col("target_topic") == topic
        df = with_fields(df, fields, f"_f{i}_", f"_ok{i}")
        df = with_avro_frame(df, f"_v{i}", registry.id_of(subject, fields),
                             [(f"_f{i}_{n}", t) for n, t in fields], when=is_t & F.col(f"_ok{i}"))
        valid = F.when(is_t, F.col(f"_ok{i}")).otherwise(valid)
        value = F.coalesce(F.col(f"_v{i}"), value)
        drops += [f"_ok{i}", f"_v{i}"] + [f"_f{i}_{n}" for n, _ in fields]
    reason = (F.when(~F.col("target_topic").isin(*TARGETS), F.lit("unknown_topic"))
               .when(~F.col("valid"), F.lit("schema_mismatch")))
    return (df.withColumn("valid", F.coalesce(valid, F.lit(False)))
              .withColumn("value", value)
              .withColumn("reason", reason)
              .drop(*drops))


def json_ingest(spark: SparkSession, root) -> DataFrame:
    f = _folder(spark, root)
    out = ingest_lines(_lines(f), f.registry)
    return out.select("file_name", "line_number", "target_topic", "valid", "value")


def json_ingest_outputs(spark: SparkSession, root) -> dict:
    """Per target topic the appended records (no key), and the rejects."""
    f = _folder(spark, root)
    out = ingest_lines(_lines(f), f.registry)
    res = {"lines": out.select("file_name", "line_number", "target_topic", "valid", "value"),
           "rejects": out.where(~F.col("valid")).select(*LINE_ID, "target_topic", "line", "reason")}
    for topic in TARGETS:
        res[f"topic:{topic}"] = (out.where(F.col("valid") & (F.col("target_topic") == topic))
                                    .select(F.lit(None).cast("binary").alias("key"), "value",
                                            *LINE_ID))
    return res


def keyed_publish_outputs(spark: SparkSession, root) -> dict:
    """User lines, the records appended to the user topic keyed by name, and
    the lines that cannot be serialized."""
    f = _folder(spark, root)
    lines = _lines(f).where(F.col("target_topic") == USERS_TOPIC)
    df = with_fields(lines, USER_FIELDS, "_f_", "published")
    df = with_avro_frame(df, "value", f.registry.id_of(USER_SUBJECT, USER_FIELDS),
                         [(f"_f_{n}", t) for n, t in USER_FIELDS], when=F.col("published"))
    df = df.withColumn("key", F.when(F.col("published"), utf8_bytes("_f_name")))
    return {"published": df.select(*LINE_ID, "published", "key", "value"),
            f"topic:{USERS_TOPIC}": df.where("published").select("key", "value", *LINE_ID),
            "rejects": df.where(~F.col("published")).select(
                *LINE_ID, "line", F.lit("schema_mismatch").alias("reason"))}


def keyed_publish(spark: SparkSession, root) -> DataFrame:
    return keyed_publish_outputs(spark, root)["published"]


def json_movies_to_proto_outputs(spark: SparkSession, root) -> dict:
    """Movie lines, the records appended to the Protobuf movie topic (no
    key), and the rejects."""
    f = _folder(spark, root)
    lines = _lines(f).where(F.col("target_topic") == MOVIES_TOPIC)
    df = with_fields(lines, MOVIE_FIELDS, "_f_", "valid")
    df = with_proto_frame(df, "value", f.registry.id_of(PROTO_MOVIE_SUBJECT, MOVIE_FIELDS),
                          [(1, "_f_movie_id", "long"), (2, "_f_title", "string"),
                           (3, "_f_release_year", "int")], when=F.col("valid"))
    return {"lines": df.select(*LINE_ID, "valid", "value"),
            f"topic:{PROTO_MOVIES_TOPIC}": df.where("valid").select(F.lit(None).cast("binary").alias("key"),
                                                                    "value", *LINE_ID),
            "rejects": df.where(~F.col("valid")).select(
                *LINE_ID, "line", F.lit("schema_mismatch").alias("reason"))}


def json_movies_to_proto(spark: SparkSession, root) -> DataFrame:
    return json_movies_to_proto_outputs(spark, root)["lines"]
