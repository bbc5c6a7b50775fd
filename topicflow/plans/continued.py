"""Jobs that go on where an earlier one stopped: topics that grow by appended
records, and sums that are resumed from stored positions."""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ints import wrap_int32
from ..functions.json import field_ok, field_value, parse_object
from ..functions.records import with_avro_frame
from ..operators.frames import BAD_STATUSES, OK
from ..schemas import MOVIE_FIELDS, MOVIE_SUBJECT, MOVIES_TOPIC, USER_FIELDS, USER_SUBJECT, USERS_TOPIC
from ..session import file_version, list_names, new_folder, path_exists, stage
from ..sources.log import TopicLog
from ..sources.topics import distinct_records
from ..streaming.runner import JobFolder
from .console import ingest_lines
from .folder import CONSOLE_TABLE, MOVIE_TABLE, USER_TABLE, TopicFolder


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _store(f: TopicFolder, job: str, *tables: str) -> str:
    """The folder in which a job keeps what it appends for these inputs."""
    return JobFolder(f.spark, job, [f.path(t) + file_version(f.spark, f.path(t)) for t in tables]).path


# appending to a topic --------------------------------------------------------

def append_console_users(f: TopicFolder, lines: DataFrame, store: str) -> tuple[TopicLog, TopicLog]:
    """Append the valid user lines to the user topic, each file as one batch,
    and the others to a topic of rejected lines with a reason.

    Returns both topics. A file that is sent again adds nothing to either.
    """
    # written once: a filter on a column that is still to be computed would compute it twice
    checked = stage(ingest_lines(lines.where(F.col("target_topic") == USERS_TOPIC), f.registry), "console-users")
    topic = TopicLog(f.spark, f"{store}/{USERS_TOPIC}", USERS_TOPIC, f.topic(USER_TABLE))
    rejects = TopicLog(f.spark, f"{store}/rejected-lines", "rejected-lines")
    order = ["file_name", "line_number"]
    topic.append(checked.where("valid").select(F.lit(None).cast("binary").alias("key"), "value", *order), ["file_name"], order)
    rejects.append(checked.where("not valid").select(F.col("reason").cast("binary").alias("key"),
                                                     F.col("line").cast("binary").alias("value"), *order), ["file_name"], order)
    return topic, rejects


def console_to_user_sums(spark: SparkSession, root) -> DataFrame:
    """Typed users appended to the user topic, then the sum job over the whole
    topic: per name, the old and new records and the 32-bit total."""
    f = _folder(spark, root)
    lines = f.table(CONSOLE_TABLE).select("file_name", "line_number", "target_topic", "line")
    topic, _ = append_console_users(f, lines, _store(f, "console-users", USER_TABLE, CONSOLE_TABLE))
    records = topic.read("file_name").select("partition", "offset", "value", F.col("file_name").isNotNull().alias("new"))
    users = f.users(distinct_records(records)).where(F.col("status") == OK)
    return (users.groupBy("name")
                 .agg(F.count_if(~F.col("new")).alias("old_n"), F.count_if("new").alias("new_n"),
                      F.sum(F.col("favorite_number").cast("bigint")).alias("exact"))
                 .select("name", "old_n", "new_n", wrap_int32("exact").alias("total")))


# repairing undecodable records -----------------------------------------------

def repaired_records(decoded: DataFrame, fields, schema_id: int) -> DataFrame:
    """Undecodable records with ``repaired``: the framed value, where the bytes
    are one JSON object with all ``fields``; null otherwise."""
    bad = decoded.where(F.col("status").isin(*BAD_STATUSES)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.col("status").alias("reason"))
    text = F.col("value").cast("string")
    bad = bad.withColumn("_json", parse_object(F.when(F.is_valid_utf8(text), text)))
    valid = F.col("_json").isNotNull()
    for name, kind in fields:
        valid = valid & field_ok(F.col("_json"), name, kind)
    bad = bad.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    for name, kind in fields:
        bad = bad.withColumn(f"_{name}", F.when(F.col("_valid"), field_value(F.col("_json"), name, kind)))
    bad = with_avro_frame(bad, "repaired", schema_id, [(f"_{name}", kind) for name, kind in fields], when=F.col("_valid"))
    return bad.drop("_json", "_valid", *(f"_{name}" for name, _ in fields))


def replay_dead_letters(f: TopicFolder, store: str) -> dict:
    """Publish repaired user and movie records to their topics again.

    Returns ``repaired`` (at their old positions), ``quarantine`` (records that
    cannot be repaired, with a reason) and the two topics by name. A record is
    published once, however often the job runs.
    """
    columns = ("topic", "key", "value", "timestamp")
    result, parts = {}, []
    for name, table, decode, subject, fields in ((USERS_TOPIC, USER_TABLE, f.users, USER_SUBJECT, USER_FIELDS),
                                                 (MOVIES_TOPIC, MOVIE_TABLE, f.movies, MOVIE_SUBJECT, MOVIE_FIELDS)):
        # written once, as the few undecodable records are used three times
        records = stage(repaired_records(decode(columns=columns), fields, f.registry.id_of(subject, fields)), "repaired")
        parts.append(records)
        result[name] = topic = TopicLog(f.spark, f"{store}/{name}", name, f.topic(table))
        source = F.concat_ws("-", "partition", "offset").alias("replayed")
        topic.append(records.where("repaired is not null").select("key", F.col("repaired").alias("value"), "partition",
                                                                  "timestamp", "offset", source), ["replayed"], ["offset"])
    records = parts[0].unionByName(parts[1])
    result["repaired"] = records.where("repaired is not null").select(
        "topic", "partition", "offset", "key", F.col("repaired").alias("value"), "timestamp")
    result["quarantine"] = records.where("repaired is null").drop("repaired")
    return result


def dead_letter_replay(spark: SparkSession, root) -> DataFrame:
    """Records sent as plain JSON instead of frames, repaired and published again."""
    f = _folder(spark, root)
    return replay_dead_letters(f, _store(f, "dead-letter-replay", USER_TABLE, MOVIE_TABLE))["repaired"]


# resuming from stored positions -----------------------------------------------

class StoredSums:
    """Totals per user name after each run, with the positions where it ended.

    A run first stores where it will end, then reads only the records between
    the last run's end and its own, adds them to the last totals and stores
    these. It counts once its totals are complete; a run that failed is started
    again from where the last complete one ended.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def runs(self) -> list[str]:
        """Folders of the complete runs, first one first."""
        complete = [n for n in list_names(self.spark, self.path) if path_exists(self.spark, f"{self.path}/{n}/totals/_SUCCESS")]
        return [f"{self.path}/{n}" for n in sorted(complete, key=lambda n: int(n.split("-")[1]))]

    def resume(self, f: TopicFolder, until: DataFrame | None = None) -> DataFrame:
        """Run over the records up to ``until`` (partition, position; by default
        all there are now).

        Returns per name the exact ``total`` so far and ``n``, this run's records.
        """
        done, read = self.runs(), self.spark.read.parquet
        folder = f"{self.path}/run-{len(done) + 1}-{uuid.uuid4().hex}"
        ends = until if until is not None else positions_at(f.topic(USER_TABLE))
        if done:  # a partition never goes back
            ends = ends.unionByName(read(f"{done[-1]}/positions")).groupBy("partition").agg(F.max("position").alias("position"))
        ends.write.parquet(f"{folder}/positions")

        records = f.topic(USER_TABLE).select("partition", "offset", "value")
        if done:
            start = read(f"{done[-1]}/positions").withColumnRenamed("position", "_start")
            lowest = start.agg(F.min("_start")).first()[0] or 0
            # the lowest position reaches the scan, which skips files and row groups below it
            records = (records.where(F.col("offset") >= lowest).join(F.broadcast(start), "partition", "left")
                       .where(F.col("offset") >= F.coalesce("_start", F.lit(0))).drop("_start"))
        records = (records.join(F.broadcast(read(f"{folder}/positions")), "partition")
                   .where(F.col("offset") < F.col("position")).drop("position"))
        users = f.users(distinct_records(records)).where(F.col("status") == OK)
        rows = users.select("name", F.col("favorite_number").cast("bigint").alias("total"), F.lit(1).cast("bigint").alias("n"))
        if done:
            rows = rows.unionByName(read(f"{done[-1]}/totals").withColumn("n", F.lit(0).cast("bigint")))
        rows.groupBy("name").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
        return read(f"{folder}/totals")


def positions_at(records: DataFrame, time: str | None = None) -> DataFrame:
    """Per partition, the first offset with a timestamp of ``time`` or later, or
    the end of the partition: (partition, position)."""
    late = F.when(F.col("timestamp") >= F.lit(time).cast("timestamp"), F.col("offset"))
    return records.groupBy("partition").agg(F.coalesce(F.min(late), F.max("offset") + 1).alias("position"))


def resume_user_sums(spark: SparkSession, root, stop: str = "2026-03-17 00:00:00 UTC") -> DataFrame:
    """The sum job stopped at a time and started again from what it stored: per
    name the total after the first run, the second run's records and its total."""
    f = _folder(spark, root)
    sums = StoredSums(spark, new_folder(spark, "user-sums"))
    first = sums.resume(f, positions_at(f.topic(USER_TABLE), stop))
    second = sums.resume(f)
    return (second.join(first.select("name", F.col("total").alias("first")), "name", "left")
                  .select("name", wrap_int32("first").alias("first_total"), F.col("n").alias("second_n"),
                          wrap_int32("total").alias("total")))
