"""Jobs over the movie topics: Avro movies keyed by an 8-byte long, and
Protobuf movies.

The transcoding job re-encodes every Avro movie as a Protobuf frame under
the same key; the table jobs read the topic as a keyed movie table (latest
value per key, tombstones deleting) and count keys per release year with
retractions.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import be_int64
from ..functions.records import compact_json, render_line, with_proto_frame
from ..operators.frames import OK, TOMBSTONE, quarantine
from ..operators.ordered import previous_values, running_total
from ..operators.tables import LOG_ORDER, current_group_counts, latest_per_key
from ..schemas import MOVIE_FIELDS, PROTO_MOVIE_SUBJECT
from .folder import MOVIE_TABLE, PROTO_MOVIE_TABLE, TopicFolder, record_key_ok

MOVIE_COLS = ["movie_id", "title", "release_year"]


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _proto_fields():
    return [(1, F.col("movie_id"), "long"), (2, F.col("title"), "string"),
            (3, F.col("release_year"), "int")]


def long_key_decode(spark: SparkSession, root) -> DataFrame:
    """8-byte keys as signed 64-bit integers; other lengths flagged."""
    raw = _folder(spark, root).records(MOVIE_TABLE, ["key"])
    k = F.col("key")
    return raw.select("partition", "offset", be_int64(k).alias("movie_key"),
                      F.when(k.isNull(), F.lit("null"))
                       .when(F.octet_length(k) == 8, F.lit("ok"))
                       .otherwise(F.lit("bad_length")).alias("key_status"))


def movie_avro_decode(spark: SparkSession, root) -> DataFrame:
    """Every Avro movie record classified; Movie fields for decodable ones."""
    m = _folder(spark, root).movies()
    return m.select("partition", "offset", be_int64("key").alias("movie_key"),
                    "schema_id", "status", *MOVIE_COLS)


def movie_avro_decode_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    d = movie_avro_decode(spark, f)
    return {"decoded": d.where(F.col("status").isin(OK, TOMBSTONE)),
            "quarantine": quarantine(f.movies(columns=("topic", "key", "value", "timestamp")))}


def protobuf_decode(spark: SparkSession, root) -> DataFrame:
    """Every Protobuf movie record classified; fields for decodable ones."""
    m = _folder(spark, root).proto_movies()
    return m.select("partition", "offset", be_int64("key").alias("movie_key"),
                    "status", *MOVIE_COLS)


def protobuf_decode_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    d = protobuf_decode(spark, f)
    return {"decoded": d.where(F.col("status").isin(OK, TOMBSTONE)),
            "quarantine": quarantine(f.proto_movies(columns=("topic", "key", "value", "timestamp")))}


def protobuf_encode(spark: SparkSession, root) -> DataFrame:
    """Decoded Protobuf movies re-encoded canonically under the first
    Protobuf Movie schema: fields in number order, defaults left out."""
    f = _folder(spark, root)
    sid = f.registry.id_of(PROTO_MOVIE_SUBJECT, MOVIE_FIELDS)
    m = (f.proto_movies(columns=("value",)).where(F.col("status") == OK)
         .select("partition", "offset", *MOVIE_COLS))
    return with_proto_frame(m, "value", sid, _proto_fields()).select("partition", "offset", "value")


def proto_movie_export(spark: SparkSession, root) -> DataFrame:
    """Protobuf movies as proto3 JSON lines (camelCase names, int64 as a
    string, defaults left out)."""
    m = (_folder(spark, root).proto_movies(columns=("value",)).where(F.col("status") == OK)
         .select("partition", "offset", *MOVIE_COLS))
    line = F.to_json(F.struct(
        F.when(F.col("movie_id") != 0, F.col("movie_id").cast("string")).alias("movieId"),
        F.when(F.col("title") != "", F.col("title")).alias("title"),
        F.when(F.col("release_year") != 0, F.col("release_year")).alias("releaseYear")))
    return m.select("partition", "offset", line.alias("line"))


def _movies_with_valid_key(spark, root, statuses=(OK, TOMBSTONE)) -> DataFrame:
    """Movies or tombstones whose key is null or 8 bytes, de-duplicated."""
    m = _folder(spark, root).movies()
    m = m.where(record_key_ok() & F.col("status").isin(*statuses))
    return m.select("partition", "offset", "key", "status", *MOVIE_COLS)


def movie_transcode(spark: SparkSession, root) -> DataFrame:
    """Each Avro movie (or tombstone) as a Protobuf-framed record, key kept."""
    f = _folder(spark, root)
    sid = f.registry.id_of(PROTO_MOVIE_SUBJECT, MOVIE_FIELDS)
    m = _movies_with_valid_key(spark, f)
    out = with_proto_frame(m, "value", sid, _proto_fields(), when=F.col("status") == OK)
    return out.select("partition", "offset", "key", "value")


def movie_transcode_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    m = f.movies(columns=("topic", "key", "value", "timestamp"))
    bad_key = m.where(~record_key_ok() & F.col("status").isin(OK, TOMBSTONE)).select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.lit("bad_key").alias("reason"))
    return {"proto_topic": movie_transcode(spark, f),
            "quarantine": quarantine(m).unionByName(bad_key)}


def record_fields(spark: SparkSession, root) -> DataFrame:
    """The fields of each decoded movie, and a movie struct built from them."""
    m = (_folder(spark, root).movies(columns=("value",)).where(F.col("status") == OK)
         .select("partition", "offset", *MOVIE_COLS))
    return m.select("partition", "offset", *MOVIE_COLS,
                    F.struct(*MOVIE_COLS).alias("movie"))


def map_schema(spark: SparkSession, root) -> DataFrame:
    """Avro movie fields copied into the Protobuf Movie shape, key kept."""
    m = _movies_with_valid_key(spark, root)
    movie = F.when(F.col("status") == OK, F.struct(
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("title").cast("string").alias("title"),
        F.col("release_year").cast("int").alias("release_year")))
    return m.select("partition", "offset", be_int64("key").alias("movie_key"), movie.alias("movie"))


def render_record(spark: SparkSession, root) -> DataFrame:
    """``key: json`` per movie or tombstone (key as a decimal long)."""
    m = _movies_with_valid_key(spark, root)
    value = F.when(F.col("status") == OK, compact_json(*MOVIE_COLS))
    return m.select("partition", "offset",
                    render_line(be_int64("key").cast("string"), value).alias("line"))


# the movie table ---------------------------------------------------------

def _keyed_movies(spark, root, distinct: bool = True) -> DataFrame:
    """Records of the movie table: 8-byte key, Movie or tombstone (the
    table jobs skip de-duplication: copies cannot change a latest value)."""
    f = _folder(spark, root)
    raw = None if distinct else f.topic(MOVIE_TABLE).select("partition", "offset", "key", "value")
    m = f.movies(raw)
    m = m.where((F.octet_length("key") == 8) & F.col("status").isin(OK, TOMBSTONE))
    return m.select("partition", "offset", be_int64("key").alias("movie_key"), "status",
                    "value", *MOVIE_COLS)


def table_scan(spark: SparkSession, root) -> DataFrame:
    """The topic read directly as a table: latest value bytes per 8-byte
    key, decodable or not; keys whose latest record is a tombstone absent."""
    raw = _folder(spark, root).topic(MOVIE_TABLE).where(F.octet_length("key") == 8)
    raw = raw.select("partition", "offset", be_int64("key").alias("movie_key"), "value")
    latest = latest_per_key(raw, ["movie_key"], ["value"], LOG_ORDER)
    return latest.where(~F.col("deleted")).select("movie_key", "value")


def table_count_by(spark: SparkSession, root) -> DataFrame:
    """Keys whose current movie has each release year; emptied years at 0."""
    keyed = _keyed_movies(spark, root, distinct=False)
    return current_group_counts(keyed, "movie_key", "release_year", LOG_ORDER,
                                is_delete=F.col("status") == TOMBSTONE)


def retraction_changelog(spark: SparkSession, root) -> DataFrame:
    """Every rise and fall of the per-year key counts: per table update a
    step 0 retracting the key's old year (if it held a movie), then a
    step 1 adding the new year (if the update is a movie)."""
    keyed = _keyed_movies(spark, root).select("partition", "offset", "movie_key", "release_year")
    return signed_count_changelog(keyed, "movie_key", "release_year")


def movie_feed_comparison(spark: SparkSession, root) -> DataFrame:
    """Current movies of the Avro and the Protobuf topic side by side by key:
    ``only_avro``, ``only_proto``, ``same`` or ``different``.

    One aggregation over both topics; copies of a record can't change a latest
    value, so nothing else is shuffled.
    """
    f = _folder(spark, root)
    raw = {table: f.topic(table).select("partition", "offset", "key", "value") for table in (MOVIE_TABLE, PROTO_MOVIE_TABLE)}
    both = (f.movies(raw[MOVIE_TABLE]).withColumn("avro", F.lit(True))
            .unionByName(f.proto_movies(raw[PROTO_MOVIE_TABLE]).withColumn("avro", F.lit(False)))
            .where((F.octet_length("key") == 8) & F.col("status").isin(OK, TOMBSTONE)))
    # in a struct, as the latest record may be a delete
    movie = F.struct(F.when(F.col("status") == OK, F.struct(*MOVIE_COLS)).alias("movie"))
    latest = both.groupBy(be_int64("key").alias("movie_key")).agg(*(
        F.max_by(movie, F.when(F.col("avro") == avro, F.struct(*LOG_ORDER))).alias(name)
        for name, avro in (("avro", True), ("proto", False))))
    avro, proto = F.col("avro.movie"), F.col("proto.movie")
    status = (F.when(proto.isNull(), "only_avro").when(avro.isNull(), "only_proto")
              .when(avro == proto, "same").otherwise("different"))
    return latest.where(avro.isNotNull() | proto.isNotNull()).select(
        "movie_key", status.alias("status"), avro.alias("avro_movie"), proto.alias("proto_movie"))


def full_movie_catalog_outputs(spark: SparkSession, root) -> dict:
    """All movies of both topics by the id in their value, keyed or not, and the
    records that don't decode.

    The latest record of an id by time decides; a tombstone deletes the id that
    its key names. One aggregation over both topics.
    """
    f = _folder(spark, root)
    columns = ("topic", "key", "value", "timestamp")
    raw = {table: f.topic(table).select("partition", "offset", *columns) for table in (MOVIE_TABLE, PROTO_MOVIE_TABLE)}
    both = f.movies(raw[MOVIE_TABLE]).unionByName(f.proto_movies(raw[PROTO_MOVIE_TABLE]))
    deleted = F.when((F.col("status") == TOMBSTONE) & (F.octet_length("key") == 8), be_int64("key"))
    changes = both.select(F.coalesce("movie_id", deleted).alias("movie_id"), "status", "title", "release_year", "topic",
                          F.struct("timestamp", "offset", "partition", "topic").alias("place")).where("movie_id is not null")
    latest = changes.groupBy("movie_id").agg(F.max_by(F.struct("status", "title", "release_year", "topic"), "place").alias("last"))
    bad = f.movies(columns=columns).unionByName(f.proto_movies(columns=columns))
    return {"catalog": latest.where(F.col("last.status") == OK).select("movie_id", "last.title", "last.release_year", "last.topic"),
            "quarantine": quarantine(bad)}


def full_movie_catalog(spark: SparkSession, root) -> DataFrame:
    return full_movie_catalog_outputs(spark, root)["catalog"]


def signed_count_changelog(keyed: DataFrame, key_col: str, group_col: str) -> DataFrame:
    """Count changelog of a regrouped table from its update records
    (``partition, offset, key, group``; null group = delete)."""
    prev = previous_values(keyed, [key_col], LOG_ORDER, [group_col], "_prev")
    old = prev.where(F.col(f"_prev.{group_col}").isNotNull()).select(
        "partition", "offset", F.lit(0).alias("step"),
        F.col(f"_prev.{group_col}").alias(group_col), F.lit(-1).alias("delta"))
    new = prev.where(F.col(group_col).isNotNull()).select(
        "partition", "offset", F.lit(1).alias("step"), F.col(group_col), F.lit(1).alias("delta"))
    deltas = old.unionByName(new)
    return running_total(deltas, [group_col], ["offset", "partition", "step"], F.col("delta"), "n") \
        .select("partition", "offset", "step", group_col, "n")


# Reference SQL (DuckDB dialect, tables registered as views by name); used
# as tests of the plans above.

_SIGNED_KEY_SQL = """(('0x' || hex(key))::UBIGINT::HUGEINT
    - CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
           THEN 18446744073709551616 ELSE 0 END)::BIGINT"""

MOVIE_KEY_DECODE_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN octet_length(key) = 8 THEN {_SIGNED_KEY_SQL} END AS movie_key,
       CASE WHEN key IS NULL THEN 'null' WHEN octet_length(key) = 8 THEN 'ok'
            ELSE 'bad_length' END AS key_status
FROM (SELECT DISTINCT "partition", "offset", key FROM movie_topic) AS t
"""

MOVIE_LATEST_VALUE_SQL = f"""
SELECT movie_key, value FROM (
    SELECT {_SIGNED_KEY_SQL} AS movie_key, value,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS r
    FROM movie_topic WHERE octet_length(key) = 8) AS t
WHERE r = 1 AND value IS NOT NULL
"""
