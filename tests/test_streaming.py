"""Streaming jobs fed in several micro-batches, restarted between them,
with records arriving out of log order: the final state must equal the
batch model over all records."""
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from expected import STREAM_EQUIVALENT, Model
from normalize import diff
from topicflow.plans import text, users
from topicflow.plans.folder import TopicFolder
from topicflow.sources.log import TopicLog
from topicflow.sources.topics import read_topic, read_topic_stream
from topicflow.streaming import jobs, runner
from topicflow.streaming.jobs import StreamSource
from topicflow.streaming.state import first_seen

TABLE_OF = {
    "user_sums_stream": "user_topic", "user_colors_stream": "user_topic",
    "count_by_stream": "user_topic", "user_color_count_stream": "user_topic",
    "materialize": "user_topic", "movie_transcode_stream": "movie_topic",
    "movie_catalog_upsert": "movie_topic", "word_count_stream": "text_topic",
    "favorite_count_stream": "update_topic", "to_table_stream": "update_topic",
    "value_frequency_stream": "update_topic", "stream_and_table_stream": "update_topic",
}


def _split(src: str, dst_dir: str, parts: int, seed: int):
    """Shuffle the archive's rows (so later files hold older offsets, and
    repeated rows can land in different files) and cut them into parts."""
    rows = pq.read_table(src)
    idx = list(range(rows.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [sorted(idx[i::parts]) for i in range(parts)]
    return [rows.take(c) for c in chunks]


@pytest.mark.parametrize("name", sorted(TABLE_OF))
def test_stream_restarts_match_batch(spark, scratch_dir, name):
    src = data_dir("odd")
    table = TABLE_OF[name]
    root = os.path.join(scratch_dir, "archive")
    topic_dir = os.path.join(root, f"{table}.parquet")
    os.makedirs(topic_dir)
    shutil.copy(os.path.join(src, "schema_registry.parquet"), root)
    pieces = _split(os.path.join(src, f"{table}.parquet"), topic_dir, 3, seed=len(name))
    result = None
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(topic_dir, f"part-{i}.parquet"))
        # each call is a fresh start that resumes from the job's checkpoint
        result = getattr(jobs, name)(spark, StreamSource(spark, root, max_files_per_trigger=1))
    got = result.collect()
    model = Model(src)
    key = STREAM_EQUIVALENT.get(name, name)
    want = getattr(model, key)()
    extra, missing = diff(got, want)
    assert not extra and not missing, f"extra={extra} missing={missing}"


def test_old_files_and_exported_again_archives_count(spark, scratch_dir):
    rows = pq.read_table(os.path.join(data_dir("odd"), "update_topic.parquet"))
    root = os.path.join(scratch_dir, "folder")
    os.makedirs(os.path.join(root, "update_topic.parquet"))
    for i, part in enumerate((rows[:300], rows[300:])):
        path = os.path.join(root, "update_topic.parquet", f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1e9 - 1e8 * i, 1e9 - 1e8 * i))
        got = jobs.to_table_stream(spark, root).collect()
    want = Model(data_dir("odd")).to_table()
    assert not any(diff(got, want))

    single = os.path.join(scratch_dir, "single")
    os.makedirs(single)
    for part in (rows[:300], rows):
        pq.write_table(part, os.path.join(single, "update_topic.parquet"))
        got = jobs.to_table_stream(spark, single).collect()
    assert not any(diff(got, want))


def test_stream_rerun_without_new_input_changes_nothing(spark, scratch_dir):
    src = data_dir("sf0.001")
    first = jobs.favorite_count_stream(spark, src).collect()
    again = jobs.favorite_count_stream(spark, src).collect()
    assert sorted(first) == sorted(again)


def test_changes_count_by_their_position_and_once(spark, scratch_dir):
    cols = "movie_key bigint, offset bigint, partition int, title string"
    first = spark.createDataFrame([(1, 0, 0, "a"), (2, 1, 0, "b"), (3, 2, 0, "c")], cols)
    second = spark.createDataFrame([(1, 5, 0, None), (2, 6, 0, "b2"), (3, 1, 1, "older")], cols)
    path = os.path.join(scratch_dir, "changes")
    want = [(1, 5, 0, None), (2, 6, 0, "b2"), (3, 2, 0, "c")]
    for batch_id, batch in ((0, first), (1, second), (1, second)):  # the second batch is retried
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    read = (spark, path, ["movie_key"], first.schema, ("offset", "partition"))
    assert sorted(map(tuple, runner.latest_updates(*read).collect())) == want
    runner.compact_updates(*read)
    spark.createDataFrame([(3, 0, 5, "oldest"), (4, 9, 0, "d")], cols).write.parquet(f"{path}/batch_id=2")
    assert sorted(map(tuple, runner.latest_updates(*read).collect())) == [*want, (4, 9, 0, "d")]


@pytest.fixture
def in_pieces(spark, scratch_dir):
    """Runs a job on a table of the odd tables, cut into pieces that arrive one by one."""
    def run(job, table, parts=3, **options):
        src = data_dir("odd")
        root = os.path.join(scratch_dir, "pieces")
        os.makedirs(os.path.join(root, f"{table}.parquet"))
        shutil.copy(os.path.join(src, "schema_registry.parquet"), root)
        for i, piece in enumerate(_split(os.path.join(src, f"{table}.parquet"), "", parts, seed=3)):
            pq.write_table(piece, os.path.join(root, f"{table}.parquet", f"part-{i}.parquet"))
            source = StreamSource(spark, root, max_files_per_trigger=1, **options)
            rows = job(spark, source).collect()
        return source, rows
    return run


@pytest.mark.parametrize("name", ["user_sums_stream", "movie_transcode_stream", "movie_catalog_upsert"])
def test_quarantine_holds_each_record_once(spark, in_pieces, name):
    source, _ = in_pieces(getattr(jobs, name), TABLE_OF[name])
    held = spark.read.parquet(source.job(name, TABLE_OF[name]).sink("quarantine"))
    assert held.count() == held.select("partition", "offset").distinct().count() > 0


def test_state_of_seen_positions_grows_with_ranges(spark, scratch_dir):
    rows = spark.range(40_000).selectExpr("cast(id % 2 as int) as partition", "id div 2 as offset", "cast(id as string) as value")
    path = os.path.join(scratch_dir, "records")
    rows.union(rows.where("offset % 3 = 0")).repartition(4).write.parquet(path)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(path)
    query = (first_seen(stream).writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch_dir, "c"))
             .trigger(availableNow=True).start(os.path.join(scratch_dir, "out")))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4  # 20,000 offsets in each of two partitions
    got = spark.read.parquet(os.path.join(scratch_dir, "out"))
    assert got.count() == 40_000 and got.exceptAll(rows).isEmpty()


def test_console_lines_arrive_once_with_positions(spark, scratch_dir):
    src, root = data_dir("odd"), os.path.join(scratch_dir, "console")
    os.makedirs(os.path.join(root, "console_lines.parquet"))
    shutil.copy(os.path.join(src, "schema_registry.parquet"), root)
    lines = pq.read_table(os.path.join(src, "console_lines.parquet"))
    half = lines.num_rows // 2
    for i, piece in enumerate((lines[:half], lines[half:])):
        pq.write_table(piece, os.path.join(root, "console_lines.parquet", f"part-{i}.parquet"))
        source = StreamSource(spark, root)
        got = jobs.json_ingest_stream(spark, source).collect()
    assert not any(diff(got, Model(src).json_ingest()))
    for topic in ("avro-users", "avro-movies"):
        path = source.job("json_ingest_stream", "console_lines").sink(f"ingest/topic={topic}")
        records = TopicLog(spark, path, topic).read()
        assert records.count() == sum(r["valid"] and r["target_topic"] == topic for r in got)
        assert records.select("partition", "offset").distinct().count() == records.count()


def test_compacted_updates_read_the_same(in_pieces):
    source, got = in_pieces(jobs.to_table_stream, "update_topic", parts=4, compact=True)
    assert not any(diff(got, Model(data_dir("odd")).to_table()))
    sink = source.job("to_table_stream", "update_topic").sink("changelog")
    assert any(n.startswith("_snapshot_upto=") for n in os.listdir(sink))


def test_late_records_change_their_hours(spark, scratch_dir):
    src, root = data_dir("odd"), os.path.join(scratch_dir, "health")
    tables = ["user_topic", "update_topic", "movie_topic", "proto_movie_topic", "text_topic"]
    pieces = {table: _split(os.path.join(src, f"{table}.parquet"), "", 2, seed=7) for table in tables}
    for i in range(2):
        for table in tables:
            os.makedirs(os.path.join(root, f"{table}.parquet"), exist_ok=True)
            pq.write_table(pieces[table][i], os.path.join(root, f"{table}.parquet", f"part-{i}.parquet"))
        shutil.copyfile(os.path.join(src, "schema_registry.parquet"), os.path.join(root, "schema_registry.parquet"))
        got = jobs.topic_health_stream(spark, root).collect()
    assert not any(diff(got, Model(src).topic_health_over_time()))


def test_jobs_read_topics_from_elsewhere(spark, scratch_dir):
    path = os.path.join(scratch_dir, "another-topic")
    read_topic(spark, os.path.join(data_dir("odd"), "text_topic.parquet")).write.parquet(path)
    want = Model(data_dir("odd")).word_count()
    batch = TopicFolder(spark, scratch_dir, topics={"text_topic": read_topic(spark, path)})
    assert not any(diff(text.word_count(spark, batch).collect(), want))
    stream = StreamSource(spark, scratch_dir, topics={"text_topic": read_topic_stream(spark, path)})
    assert not any(diff(jobs.word_count_stream(spark, stream).collect(), want))


def test_the_excluded_colour_is_a_parameter(spark):
    root = data_dir("sf0.001")
    everyone = {r["color_name"] for r in users.user_colors(spark, root, without="no such colour").collect()}
    assert "blue" in everyone
    for job in (users.user_colors, jobs.user_colors_stream):
        for color in ("blue", "red"):
            assert {r["color_name"] for r in job(spark, root, without=color).collect()} == everyone - {color}


def test_each_batch_stores_the_counts_that_changed(spark, scratch_dir):
    ddl = "key string, value string, offset bigint, partition int"
    job = runner.JobFolder(spark, "counts", [scratch_dir])
    batches = [[("a", "red", 1, 0), ("b", "blue", 2, 0), ("c", "blue", 3, 0), ("d", "green", 4, 0)],
               [("a", "pink", 5, 0), ("a", "blue", 6, 0), ("c", "old", 2, 0), ("d", "green", 4, 0), ("b", None, 7, 0)]]
    stored = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/updates")
        path = runner.run_current_counts(spark.readStream.schema(ddl).parquet(f"{scratch_dir}/updates"), job, "counts")
        stored.append({r["value"]: r["n"] for r in spark.read.parquet(f"{path}/batch_id={i}").collect()})
    assert stored == [{"red": 1, "blue": 2, "green": 1}, {"red": 0, "pink": 0, "old": 0, "blue": 2, "green": 1}]
