"""Topics that grow and runs that go on: what is sent or read twice counts once."""
import os

from conftest import data_dir
from expected import Model, wrap
from topicflow.plans.continued import StoredSums, append_console_users, positions_at, replay_dead_letters
from topicflow.plans.folder import CONSOLE_TABLE, USER_TABLE, TopicFolder
from topicflow.plans.users import upgraded_users
from topicflow.sources.log import TopicLog
from topicflow.sources.registry import SchemaRegistry


def test_appended_records_get_positions_and_count_once(spark, scratch_dir):
    earlier = spark.createDataFrame([(b"a", b"1", "t", 0, 7, None, 0), (b"b", None, "t", 1, 3, None, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")
    log = TopicLog(spark, os.path.join(scratch_dir, "t"), "t", earlier, partitions=2)
    rows = spark.range(100).selectExpr("cast(null as binary) key", "encode(id, 'utf-8') value", "'one' batch", "id")
    log.append(rows, ["batch"], ["id"])
    log.append(rows, ["batch"], ["id"])
    assert log.read().count() == 102
    log.append(rows.selectExpr("key", "value", "'two' batch", "id"), ["batch"], ["id"])
    records = log.read("batch").collect()
    assert len(records) == 202 == len({(r["partition"], r["offset"]) for r in records})
    new = [r for r in records if r["batch"]]
    assert all(r["timestamp"] is not None and r["topic"] == "t" for r in new)
    for partition, start in ((0, 8), (1, 4)):
        of = sorted((r for r in new if r["partition"] == partition), key=lambda r: r["offset"])
        assert [r["offset"] for r in of] == list(range(start, start + len(of)))
        assert [(r["batch"], int(r["value"])) for r in of] == sorted((r["batch"], int(r["value"])) for r in of)


def test_an_append_that_failed_is_not_read(spark, scratch_dir):
    log = TopicLog(spark, os.path.join(scratch_dir, "t"), "t")
    rows = spark.createDataFrame([(b"k", b"v", "x")], "key binary, value binary, batch string")
    log.append(rows, ["batch"])
    os.remove(os.path.join(scratch_dir, "t", "append=0", "_SUCCESS"))
    assert log.read().isEmpty()
    log.append(rows, ["batch"])
    assert [(r["key"], r["offset"]) for r in log.read().collect()] == [(b"k", 0)]


def test_console_files_sent_twice_count_once(spark, scratch_dir):
    f = TopicFolder(spark, data_dir("odd"))
    lines = f.table(CONSOLE_TABLE)
    topic, rejects = append_console_users(f, lines, scratch_dir)
    counts = topic.read().count(), rejects.read().count()
    append_console_users(f, lines, scratch_dir)
    assert counts == (topic.read().count(), rejects.read().count())
    users = [r for r in Model(data_dir("odd")).console if r["target_topic"] == "avro-users"]
    assert topic.appended().count() + counts[1] == len(users) and counts[1] > 0
    assert {bytes(r["key"]) for r in rejects.read().collect()} == {b"schema_mismatch"}


def test_a_second_replay_adds_nothing(spark, scratch_dir):
    f = TopicFolder(spark, data_dir("odd"))
    first = replay_dead_letters(f, scratch_dir)
    repaired, left = first["repaired"].count(), first["quarantine"].count()
    again = replay_dead_letters(f, scratch_dir)
    published = [again[name].appended() for name in ("avro-users", "avro-movies")]
    assert sum(topic.count() for topic in published) == repaired > 0 and left > 0
    assert f.users(published[0]).where("status != 'ok'").isEmpty()


def test_runs_resume_after_any_stop(spark, scratch_dir):
    f = TopicFolder(spark, data_dir("odd"))
    sums = StoredSums(spark, os.path.join(scratch_dir, "sums"))
    for time in ("2026-03-05", "2026-03-25", "2026-03-10", None):
        totals = sums.resume(f, positions_at(f.topic(USER_TABLE), time) if time else None)
    assert sorted((r["name"], wrap(r["total"])) for r in totals.collect()) == sorted(Model(data_dir("odd")).user_sums())
    # nothing new: no record is read again
    assert sums.resume(f).where("n > 0").isEmpty() and len(sums.runs()) == 5


def test_users_are_upgraded_to_the_newest_schema(spark):
    f = TopicFolder(spark, data_dir("odd"))
    java = '{"type":"string","avro.java.string":"String"}'
    rows = [e.__dict__ | {"schema": e.schema.replace('"type":"string"', f'"type":{java}')} for e in f.registry.entries.values()]
    # a schema of another subject that lacks the colour, made up for the test
    rows.append({"schema_id": 42, "subject": "drafts-value", "version": 9, "schema_type": "AVRO",
                 "schema": f'{{"type":"record","name":"User","fields":[{{"name":"name","type":{java}}}]}}'})
    out = upgraded_users(f, SchemaRegistry.from_rows(rows))
    upgraded = {(r["partition"], r["offset"]): r["value"] for r in out["topic"].collect()}
    users = Model(data_dir("odd")).users()
    assert len(upgraded) == sum(u["status"] in ("ok", "tombstone") for u in users)
    assert out["quarantine"].count() == len(users) - len(upgraded)
    for u in users:
        if u["status"] == "ok":
            was, now = u["value"], upgraded[u["partition"], u["offset"]]
            assert now == (was if u["schema_id"] == 5 else b"\0\0\0\0\5" + was[5:] + b"\0")
