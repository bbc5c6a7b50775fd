"""Writing job outputs: whole jobs to folders, idempotent topic appends,
text dumps and resume positions."""
import json
import os

import pytest
from conftest import data_dir
from topicflow.plans import topics, users
from topicflow.plans.run import JOBS, run_job
from topicflow.sources.sinks import append_to_topic, starting_offsets


def test_run_job_writes_every_output_and_reruns_cleanly(spark, scratch_dir):
    root = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "out")
    first = run_job(spark, "user_sums", root, out)
    assert set(first) == {"sums", "sum_topic", "quarantine"}
    counts = {k: spark.read.parquet(p).count() for k, p in first.items()}
    run_job(spark, "user_sums", root, out)
    again = {k: spark.read.parquet(p).count() for k, p in first.items()}
    assert counts == again and counts["sums"] > 0 and counts["quarantine"] > 0
    topic = spark.read.parquet(first["sum_topic"])
    assert topic.columns == ["partition", "offset", "key", "value"]
    assert all(len(r["value"]) == 4 for r in topic.limit(50).collect())


def test_text_export_is_one_line_per_record(spark, scratch_dir):
    root = data_dir("sf0.001")
    paths = run_job(spark, "topic_export", root, os.path.join(scratch_dir, "export"))
    lines = spark.read.text(paths["lines"]).collect()
    want = topics_export_rows(spark, root)
    assert sorted(r[0] for r in lines) == sorted(want)
    assert all("\t" in line for line in want)


def topics_export_rows(spark, root):
    return [r["line"] for r in users.topic_export(spark, root).collect()]


def test_topic_append_retry_adds_no_copy(spark, scratch_dir):
    df = spark.createDataFrame([(b"k", b"v")], "key binary, value binary")
    path = os.path.join(scratch_dir, "topic")
    append_to_topic(df, path, "b1")
    append_to_topic(df, path, "b1")
    append_to_topic(df, path, "b2")
    assert spark.read.parquet(path).count() == 2


PUBLISHED = {"json_ingest": ["avro-users", "avro-movies"], "keyed_publish": ["avro-users"],
             "json_movies_to_proto": ["proto-movies"], "passthrough": ["text-lines-copy"]}


@pytest.mark.parametrize("job", PUBLISHED)
def test_publishing_appends_each_batch_once(spark, scratch_dir, job):
    root = data_dir("odd")
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError):
        run_job(spark, job, root, out)
    paths = run_job(spark, job, root, out, "monday")
    topics_written = {name: path for name, path in paths.items() if name.startswith("topic:")}
    assert list(topics_written) == [f"topic:{name}" for name in PUBLISHED[job]]
    once = {name: spark.read.parquet(path).count() for name, path in topics_written.items()}
    run_job(spark, job, root, out, "monday")
    run_job(spark, job, root, out, "tuesday")
    for name, path in topics_written.items():
        topic = spark.read.parquet(path)
        assert once[name] > 0 and topic.count() == 2 * once[name]
        assert job == "passthrough" or topic.where("value is null").isEmpty()


@pytest.mark.parametrize("job", [job for job in JOBS if job not in PUBLISHED])
def test_every_job_writes_its_outputs(spark, scratch_dir, job):
    root = data_dir("odd")
    paths = run_job(spark, job, root, os.path.join(scratch_dir, "out"))
    for name, df in JOBS[job](spark, root).items():
        written = spark.read.text(paths[name]) if df.columns == ["line"] else spark.read.parquet(paths[name])
        assert written.count() == df.count()


def test_starting_offsets_resume_after_last_record(spark):
    positions = topics.end_offsets(spark, data_dir("sf0.001"))
    doc = json.loads(starting_offsets(positions))
    rows = positions.collect()
    assert sum(len(v) for v in doc.values()) == len(rows)
    for r in rows:
        assert doc[r["topic"]][str(r["partition"])] == r["last_offset"] + 1


def test_record_tap_counts_records_without_collecting(spark):
    from pyspark.sql import Observation
    obs = Observation("tap")
    out = users.record_tap_outputs(spark, data_dir("sf0.001"), observation=obs)
    n = out["records"].count()
    assert obs.get["records"] == n
    assert out["audit"].count() <= n


def test_kafka_rows_take_the_archive_layout(spark):
    import datetime
    from topicflow.sources.topics import RAW_TOPIC_SCHEMA, _from_kafka
    # a row shaped like Spark's Kafka source output, made up for the test
    kafka_like = spark.createDataFrame(
        [(b"k", None, "favorite-updates", 0, 7, datetime.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    out = _from_kafka(kafka_like)
    assert [f.name for f in out.schema.fields] == [f.name for f in RAW_TOPIC_SCHEMA.fields]
    row = out.first()
    assert row["value"] is None and row["timestamp_type"] == 0 and row["offset"] == 7
