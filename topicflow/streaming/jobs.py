"""The jobs as restartable streaming queries over topic archives (or Kafka).

Each function ``(spark, root)`` runs its query with an ``availableNow``
trigger until the input available now is consumed -- resuming from its
checkpoint if it ran before -- and returns the stored result. Where the
archive's repeated rows would count twice, a bitmap of the positions read keeps
them out; the per-key table jobs need no such step, because their state keeps
each key's latest log position.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.binary import be_int64, int32_bytes, int64_bytes, utf8_bytes, utf8_text
from ..functions.ints import wrap_int32
from ..functions.records import with_avro_frame, with_proto_frame
from ..functions.text import lowercase, null_safe_not_equal, tokenize
from ..operators.frames import OK, TOMBSTONE, quarantine
from ..operators.tables import LOG_ORDER, latest_per_key
from ..plans.console import TARGETS, ingest_lines
from ..plans.folder import (CONSOLE_TABLE, MOVIE_TABLE, TEXT_TABLE, TOPIC_TABLES, UPDATE_TABLE, USER_TABLE,
                            TopicFolder, record_key_ok)
from ..plans.topics import count_health, health_rows
from ..plans.users import EXCLUDED_COLOR
from ..schemas import COLOR_FIELDS, COLOR_SUBJECT, MOVIE_FIELDS, PROTO_MOVIE_SUBJECT
from ..session import file_version
from ..sources.topics import read_topic_stream, watch
from .runner import (JobFolder, compact_updates, latest_rows, latest_updates, read_appended, read_batches,
                     run_append, run_current_counts, run_fanout, run_updates)
from .state import first_seen

# what quarantine keeps of a record besides its position
WHOLE = ("topic", "key", "value", "timestamp")


class StreamSource:
    """Streaming reads of the topics of a folder of archives.

    ``archive_repeats``: archives may repeat a record, so jobs that count or
    copy records keep a bitmap of the positions seen. Sources without repeats
    (Kafka) set it to False and skip the step. ``compact`` makes a job compact
    its stored updates after it has run. ``topics`` gives the streams of some
    tables from elsewhere, such as a Kafka topic; jobs are told apart by the
    folder, so other topics need another ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 archive_repeats: bool = True, compact: bool = False,
                 topics: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = TopicFolder(spark, root)
        self.max_files = max_files_per_trigger
        self.archive_repeats = archive_repeats
        self.compact = compact
        self.topics = topics or {}

    def records(self, table: str, *columns: str) -> DataFrame:
        """One row per (partition, offset) across micro-batches, with the raw ``columns``."""
        rows = self.topic(table).select("partition", "offset", *columns)
        return first_seen(rows) if self.archive_repeats else rows

    def stored(self, path: str, keys: list[str], ddl: str, order=("batch_id",)) -> DataFrame:
        """The latest update of each key that a job has stored."""
        if self.compact:
            compact_updates(self.spark, path, keys, _schema(ddl), order)
        return latest_updates(self.spark, path, keys, _schema(ddl), order)

    def topic(self, table: str) -> DataFrame:
        if table in self.topics:
            return self.topics[table]
        return read_topic_stream(self.spark, self.folder.path(table),
                                 max_files_per_trigger=self.max_files)

    def job(self, name: str, *tables: str, setting: str = "") -> JobFolder:
        """The job's folder, of its own for each ``setting``. A single-file archive that was exported again is
        another input, which the job reads from its start."""
        return JobFolder(self.spark, name, [p + file_version(self.spark, p) + setting for p in map(self.folder.path, tables)])


def _src(spark, root, max_files_per_trigger=None) -> StreamSource:
    return root if isinstance(root, StreamSource) else StreamSource(spark, root, max_files_per_trigger)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# stateful aggregates -------------------------------------------------------

def user_sums_stream(spark: SparkSession, root) -> DataFrame:
    """Per-name 32-bit totals kept in state; changed totals per micro-batch
    go to the sum topic, undecodable records to quarantine."""
    s = _src(spark, root)
    job = s.job("user_sums_stream", USER_TABLE)
    run_append(quarantine(s.folder.users(s.records(USER_TABLE, *WHOLE))), job, "quarantine")
    users = s.folder.users(s.records(USER_TABLE, "value")).where(F.col("status") == OK)
    sums = users.groupBy("name").agg(F.sum(F.col("favorite_number").cast("bigint")).alias("exact"))
    topic = sums.select("name", wrap_int32("exact").alias("total"),
                        utf8_bytes("name").alias("key"),
                        int32_bytes(wrap_int32("exact")).alias("value"))
    path = run_updates(topic, job, "sum_topic")
    out = s.stored(path, ["name"], "name string, total int, key binary, value binary")
    return out.select("name", "total")


def _count_stream(spark, root, name, table, group_col, rows_fn) -> DataFrame:
    """Counts per group in state; each micro-batch's changed counts are
    stored as count-topic records (UTF-8 group key, 8-byte count)."""
    s = _src(spark, root)
    job = s.job(name, table)
    rows = rows_fn(s)
    counts = rows.groupBy(F.col(group_col).alias("grp")).agg(F.count(F.lit(1)).alias("n"))
    topic = counts.select("grp", "n", utf8_bytes("grp").alias("key"),
                          int64_bytes("n").alias("value"))
    path = run_updates(topic, job, "count_topic")
    out = s.stored(path, ["grp"], "grp string, n bigint, key binary, value binary")
    return out.select(F.col("grp").alias(group_col), "n")


def word_count_stream(spark: SparkSession, root) -> DataFrame:
    """Word counts in a named, restartable count store."""
    def rows(s: StreamSource):
        lines = s.records(TEXT_TABLE, "value").select(utf8_text("value").alias("value"))
        return lines.select(F.explode(tokenize(lowercase("value"))).alias("word"))
    out = _count_stream(spark, root, "word_count_stream", TEXT_TABLE, "word", rows)
    return out


def value_frequency_stream(spark: SparkSession, root) -> DataFrame:
    def rows(s: StreamSource):
        u = s.records(UPDATE_TABLE, "value").select(utf8_text("value").alias("value")).where("value is not null")
        return u.select(F.lower("value").alias("value"))
    return _count_stream(spark, root, "value_frequency_stream", UPDATE_TABLE, "value", rows)


def count_by_stream(spark: SparkSession, root) -> DataFrame:
    def rows(s: StreamSource):
        return s.folder.users(s.records(USER_TABLE, "value")).where(F.col("status") == OK)
    return _count_stream(spark, root, "count_by_stream", USER_TABLE, "favorite_color", rows)


# per-key tables ------------------------------------------------------------

def _table_stream(spark, root, name, table, rows_fn, value_cols, value_ddl, is_delete) -> DataFrame:
    """Latest value per key in state, per-key updates (deletes included)
    emitted per micro-batch; returns the last update per key, with a
    ``deleted`` flag."""
    s = _src(spark, root)
    job = s.job(name, table)
    rows = rows_fn(s)
    latest = latest_per_key(rows, ["key"], value_cols, LOG_ORDER, "deleted", is_delete)
    path = run_updates(latest, job, "changelog")
    return s.stored(path, ["key"], f"key string, deleted boolean, {value_ddl}")


def _updates_rows(s: StreamSource) -> DataFrame:
    return (s.topic(UPDATE_TABLE)
             .select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
             .where(F.col("key").isNotNull()))


def to_table_stream(spark: SparkSession, root) -> DataFrame:
    """Latest value per key; the stored snapshot leaves deleted keys out."""
    out = _table_stream(spark, root, "to_table_stream", UPDATE_TABLE, _updates_rows,
                        ["value"], "value string", None)
    return out.where(~F.col("deleted")).select("key", "value")


def stream_and_table_stream(spark: SparkSession, root) -> DataFrame:
    """A byte-exact copy (its own query and position) plus the latest-value
    changelog; returns the table's final state, deleted keys as null."""
    s = _src(spark, root)
    copy_job = s.job("stream_and_table_stream", UPDATE_TABLE)
    copy = s.records(UPDATE_TABLE, "key", "value", "timestamp").select("key", "value", "partition", "offset", "timestamp")
    run_append(copy, copy_job, "copy")
    out = _table_stream(spark, s, "stream_and_table_stream", UPDATE_TABLE, _updates_rows,
                        ["value"], "value string", None)
    return out.select("key", F.when(~F.col("deleted"), F.col("value")).alias("value"))


def _keyed_users(s: StreamSource) -> DataFrame:
    u = s.folder.users(s.topic(USER_TABLE))
    return (u.where(F.col("key_text").isNotNull() & F.col("status").isin(OK, TOMBSTONE))
             .select("partition", "offset", F.col("key_text").alias("key"), "status",
                     "name", "favorite_number", "favorite_color"))


def materialize(spark: SparkSession, root) -> DataFrame:
    """The user table kept under its own name: per-batch updates are stored
    idempotently and the snapshot is rebuilt from them after any restart."""
    out = _table_stream(spark, root, "user_table_store", USER_TABLE, _keyed_users,
                        ["name", "favorite_number", "favorite_color"],
                        "name string, favorite_number int, favorite_color string",
                        F.col("status") == TOMBSTONE)
    return out.where(~F.col("deleted")).select("key", "name", "favorite_number", "favorite_color")


def favorite_count_stream(spark: SparkSession, root) -> DataFrame:
    """Keys per current value with retractions, zeros kept."""
    s = _src(spark, root)
    job = s.job("favorite_count_stream", UPDATE_TABLE)
    path = run_current_counts(_updates_rows(s), job, "current_counts")
    return s.stored(path, ["value"], "value string, n bigint")


def user_color_count_stream(spark: SparkSession, root) -> DataFrame:
    """Keys whose current User has each colour, retracting updates and deletes."""
    s = _src(spark, root)
    job = s.job("user_color_count_stream", USER_TABLE)
    rows = _keyed_users(s).select("key", "offset", "partition",
                                  F.col("favorite_color").alias("value"))
    path = run_current_counts(rows, job, "current_counts")
    out = s.stored(path, ["value"], "value string, n bigint")
    return out.select(F.col("value").alias("favorite_color"), "n")


# append-only jobs ----------------------------------------------------------

def user_colors_stream(spark: SparkSession, root, without: str = EXCLUDED_COLOR) -> DataFrame:
    """Users of other colours than ``without`` as framed Color records, appended once each."""
    s = _src(spark, root)
    job = s.job("user_colors_stream", USER_TABLE, setting=f" without {without}")
    color_id = s.folder.registry.id_of(COLOR_SUBJECT, COLOR_FIELDS)
    u = (s.folder.users(s.records(USER_TABLE, "key", "value")).where(F.col("status").isin(OK, TOMBSTONE))
          .where(null_safe_not_equal("favorite_color", without))
          .select("partition", "offset", F.col("key_text").alias("key"), "status",
                  "favorite_number", "favorite_color"))
    u = with_avro_frame(u, "value", color_id, [("favorite_number", "int"), ("favorite_color", "string")],
                        when=F.col("status") == OK)
    out = u.select("partition", "offset", "key", F.col("favorite_number").alias("color_id"),
                   F.col("favorite_color").alias("color_name"), "value")
    path = run_append(out, job, "color_topic")
    return read_appended(spark, path, _schema(
        "partition int, offset bigint, key string, color_id int, color_name string, value binary"))


def movie_transcode_stream(spark: SparkSession, root) -> DataFrame:
    """Avro movies re-encoded as Protobuf frames, appended once each."""
    s = _src(spark, root)
    job = s.job("movie_transcode_stream", MOVIE_TABLE)
    sid = s.folder.registry.id_of(PROTO_MOVIE_SUBJECT, MOVIE_FIELDS)
    run_append(quarantine(s.folder.movies(s.records(MOVIE_TABLE, *WHOLE))), job, "quarantine")
    m = (s.folder.movies(s.records(MOVIE_TABLE, "key", "value"))
          .where(record_key_ok() & F.col("status").isin(OK, TOMBSTONE))
          .select("partition", "offset", "key", "status", "movie_id", "title", "release_year"))
    m = with_proto_frame(m, "value", sid, [(1, F.col("movie_id"), "long"), (2, F.col("title"), "string"),
                                           (3, F.col("release_year"), "int")], when=F.col("status") == OK)
    out = m.select("partition", "offset", "key", "value")
    path = run_append(out, job, "proto_topic")
    return read_appended(spark, path, _schema("partition int, offset bigint, key binary, value binary"))


CONSOLE_DDL = "file_name string, line_number bigint, target_topic string, line string"


def json_ingest_stream(spark: SparkSession, root) -> DataFrame:
    """Console JSON files loaded as they arrive; rejects quarantined."""
    s = _src(spark, root)
    job = s.job("json_ingest_stream", CONSOLE_TABLE)
    path = s.folder.path(CONSOLE_TABLE)
    reader = spark.readStream.schema(_schema(CONSOLE_DDL)).format("parquet")
    if s.max_files:
        reader = reader.option("maxFilesPerTrigger", int(s.max_files))
    lines = watch(reader, spark, path)
    out = ingest_lines(lines, s.folder.registry)
    cols = ["file_name", "line_number", "target_topic", "valid", "value"]
    outputs = {
        "lines": lambda b: b.select(*cols),
        "rejects": lambda b: b.where(~F.col("valid")).select(
            "file_name", "line_number", "target_topic", "line", "reason"),
    }
    for topic in TARGETS:
        outputs[f"topic={topic}"] = (lambda t: lambda b: b.where(
            F.col("valid") & (F.col("target_topic") == t)).select(
            F.lit(None).cast("binary").alias("key"), "value", "file_name", "line_number"))(topic)
    paths = run_fanout(out, job, "ingest", outputs)
    return read_batches(spark, paths["lines"], _schema(
        "file_name string, line_number bigint, target_topic string, valid boolean, value binary"))


def topic_health_stream(spark: SparkSession, root) -> DataFrame:
    """Records and undecodable records per topic and hour of producer time, as
    they are written. Late records change the hours that they belong to."""
    s = _src(spark, root)
    job = s.job("topic_health_stream", *TOPIC_TABLES)
    rows = health_rows(s.folder, s.topic)
    path = run_updates(count_health(first_seen(rows, ("topic", "partition")) if s.archive_repeats else rows), job, "hours")
    return s.stored(path, ["topic", "hour"], "topic string, hour timestamp, n bigint, undecodable bigint")


# a keyed table from stored changes ------------------------------------------

def movie_catalog_upsert(spark: SparkSession, root) -> DataFrame:
    """The current movies, from changes that are stored batch by batch.

    Each micro-batch adds its latest change per key, with its log position, and
    rewrites nothing. The table is the change of each key with the highest
    position, whatever batch brought it; tombstones delete. A retried batch
    replaces its own rows. Undecodable records and other keys are quarantined.
    """
    s = _src(spark, root)
    job = s.job("movie_catalog_upsert", MOVIE_TABLE)
    whole = s.folder.movies(s.records(MOVIE_TABLE, *WHOLE))
    is_change = F.col("status").isin(OK, TOMBSTONE)
    has_key = F.coalesce(F.octet_length("key") == 8, F.lit(False))
    run_append(whole.where(~is_change | ~has_key).select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.when(is_change, F.lit("bad_key")).otherwise(F.col("status")).alias("reason")), job, "quarantine")
    changes = s.folder.movies(s.topic(MOVIE_TABLE)).where(is_change & has_key).select(
        be_int64("key").alias("movie_key"), "offset", "partition", (F.col("status") == TOMBSTONE).alias("deleted"),
        "movie_id", "title", "release_year")
    path = run_updates(changes, job, "changes", output_mode="append",
                       reduce=lambda batch: latest_rows(batch, ["movie_key"], LOG_ORDER))
    latest = s.stored(path, ["movie_key"], "movie_key bigint, offset bigint, partition int, deleted boolean, "
                      "movie_id bigint, title string, release_year int", LOG_ORDER)
    return latest.where(~F.col("deleted")).select("movie_key", "movie_id", "title", "release_year")
