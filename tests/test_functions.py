"""Column functions and operators on small rows built here, including
edge cases: golden bytes of each format, tokenizer rules, 32-bit wrap,
and a table with moves, deletes, re-inserts and same-value updates."""
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brute import proto_decode
from normalize import bag
from topicflow.functions import binary, ints, text
from topicflow.functions.records import with_avro_frame, with_proto_frame
from topicflow.functions.wire import decode_avro_bodies, decode_proto_bodies
from topicflow.operators.frames import decode_avro, decode_proto
from topicflow.operators.ordered import offset_bucket, previous_values, running_max, running_total
from topicflow.operators.tables import current_group_counts, latest_per_key
from topicflow.plans.movies import signed_count_changelog
from topicflow.schemas import PROTO_MOVIE_FIELDS, USER_FIELDS
from topicflow.sources.registry import SchemaRegistry

USER_V1 = ('{"type":"record","name":"User","fields":[{"name":"name","type":"string"},'
           '{"name":"favorite_number","type":"int"},{"name":"favorite_color","type":"string"}]}')
USER_V2 = USER_V1[:-2] + ',{"name":"nickname","type":"string","default":""}]}'
MOVIE = ('{"type":"record","name":"Movie","fields":[{"name":"movie_id","type":"long"},'
         '{"name":"title","type":"string"},{"name":"release_year","type":"int"}]}')
PROTO = 'syntax = "proto3";\nmessage Movie {\n  int64 movie_id = 1;\n  string title = 2;\n  int32 release_year = 3;\n}\n'
REGISTRY = SchemaRegistry.from_rows([
    {"schema_id": 1, "subject": "avro-users-value", "version": 1, "schema_type": "AVRO", "schema": USER_V1},
    {"schema_id": 3, "subject": "avro-movies-value", "version": 1, "schema_type": "AVRO", "schema": MOVIE},
    {"schema_id": 4, "subject": "proto-movies-value", "version": 1, "schema_type": "PROTOBUF", "schema": PROTO},
    {"schema_id": 5, "subject": "avro-users-value", "version": 2, "schema_type": "AVRO", "schema": USER_V2},
])


# golden bytes of the public wire formats
GOLDEN_AVRO_MOVIES = [((20, "Die Hard", 1988), "28104469652048617264881f"),
                      ((0, "", 0), "000000"),
                      ((1, "é", -1), "0204c3a901")]
GOLDEN_PROTO_MOVIES = [((20, "Die Hard", 1988), "08141208446965204861726418c40f"),
                       ((0, "", 0), ""),
                       ((1, "é", -1), "08011202c3a918ffffffffffffffffff01")]


def test_avro_user_and_color_bodies(spark):
    df = spark.createDataFrame([("Alice", 7, "red")], "name string, n int, c string")
    out = with_avro_frame(df, "user", 1, [("name", "string"), ("n", "int"), ("c", "string")])
    out = with_avro_frame(out, "color", 2, [("n", "int"), ("c", "string")])
    row = out.select(F.hex("user"), F.hex("color")).first()
    assert row[0].lower() == "0000000001" + "0a416c6963650e06726564"
    assert row[1].lower() == "0000000002" + "0e06726564"


@pytest.mark.parametrize("movie,body", GOLDEN_AVRO_MOVIES)
def test_avro_movie_golden(spark, movie, body):
    df = spark.createDataFrame([movie], "movie_id bigint, title string, release_year int")
    out = with_avro_frame(df, "v", 3, [("movie_id", "long"), ("title", "string"), ("release_year", "int")])
    assert out.select(F.hex("v")).first()[0].lower() == "0000000003" + body


@pytest.mark.parametrize("movie,body", GOLDEN_PROTO_MOVIES)
def test_proto_movie_golden(spark, movie, body):
    df = spark.createDataFrame([movie], "movie_id bigint, title string, release_year int")
    out = with_proto_frame(df, "v", 1, [(1, "movie_id", "long"), (2, "title", "string"),
                                         (3, "release_year", "int")])
    assert out.select(F.hex("v")).first()[0].lower() == "000000000100" + body


def test_primitive_golden(spark):
    df = spark.createDataFrame([(9, -2)], "a int, b bigint")
    row = df.select(F.hex(binary.int32_bytes("a")), F.hex(binary.int32_bytes(F.lit(-2))),
                    F.hex(binary.int64_bytes("b"))).first()
    assert [x.lower() for x in row] == ["00000009", "fffffffe", "fffffffffffffffe"]


def test_varint_extremes(spark):
    vals = [0, 1, 127, 128, 300, -1, -(1 << 63), (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = [bytes(r[0]) for r in df.select(binary.varint("v")).collect()]
    from brute import varint
    assert got == [varint(v) for v in vals]


def test_long_and_int_keys(spark):
    df = spark.createDataFrame([(bytes.fromhex("fffffffffffffffe"),), (bytes.fromhex("00000001"),),
                                (None,), (bytes.fromhex("8000000000000000"),)], "k binary")
    got = [r[0] for r in df.select(binary.be_int64("k")).collect()]
    assert got == [-2, None, None, -(1 << 63)]
    got = [r[0] for r in df.select(binary.be_int32("k")).collect()]
    assert got == [None, 1, None, None]


def test_decode_round_trip_and_bad_frames(spark):
    body = bytes.fromhex("0a416c6963650e06726564")
    # frames made up for the test; all but the first two deliberately broken
    rows = [
        (0, bytes.fromhex("0000000001") + body),                 # ok, v1
        (1, bytes.fromhex("0000000005") + body + b"\x02x"),      # ok, v2 with nickname
        (2, None),                                               # tombstone
        (3, b"\x00\x00\x00"),                                    # short
        (4, bytes.fromhex("0100000001") + body),                 # bad magic
        (5, bytes.fromhex("0000000063") + body),                 # unknown id 99
        (6, bytes.fromhex("0000000003") + body),                 # Movie id on the user topic
        (7, bytes.fromhex("0000000001") + body[:-2]),            # truncated
        (8, bytes.fromhex("0000000001") + body + b"\x00"),       # trailing byte
        (9, bytes.fromhex("0000000001") + b"\x01"),              # negative length
        (10, b'{"name":"x"}'),                                   # unframed JSON
    ]
    df = spark.createDataFrame(rows, "offset int, value binary")
    out = decode_avro(df, REGISTRY, "avro-users-value", USER_FIELDS).orderBy("offset")
    got = [(r["status"], r["name"], r["favorite_number"]) for r in out.collect()]
    assert got == [("ok", "Alice", 7), ("ok", "Alice", 7), ("tombstone", None, None),
                   ("short", None, None), ("bad_magic", None, None), ("unknown_schema", None, None),
                   ("wrong_schema", None, None), ("bad_body", None, None), ("bad_body", None, None),
                   ("bad_body", None, None), ("bad_magic", None, None)]


def test_proto_decode_orders_repeats_and_unknown_fields(spark):
    # frames made up for the test, the last three deliberately broken
    rows = [
        (0, bytes.fromhex("000000000400") + bytes.fromhex("18c40f08141208446965204861726418c40f")),
        (1, bytes.fromhex("000000000400") + bytes.fromhex("1202ab12120161")),  # field 2 twice
        (2, bytes.fromhex("000000000400")),                                    # all defaults
        (3, bytes.fromhex("000000000400") + bytes.fromhex("2203616263081e")),  # unknown field 4
        (4, bytes.fromhex("000000000401") + bytes.fromhex("081e")),            # index byte 1
        (5, bytes.fromhex("000000000400") + bytes.fromhex("1205ab")),          # truncated string
        (6, bytes.fromhex("00000000040008")),                                  # truncated varint
    ]
    df = spark.createDataFrame(rows, "offset int, value binary")
    out = decode_proto(df, REGISTRY, "proto-movies-value", PROTO_MOVIE_FIELDS).orderBy("offset")
    got = [(r["status"], r["movie_id"], r["title"], r["release_year"]) for r in out.collect()]
    assert got == [("ok", 20, "Die Hard", 1988), ("ok", 0, "a", 0), ("ok", 0, "", 0),
                   ("ok", 30, "", 0), ("wrong_schema", None, None, None),
                   ("bad_body", None, None, None), ("bad_body", None, None, None)]


def test_arrow_decoders_against_per_record_python():
    import random
    rnd = random.Random(7)
    values = []
    # random, mostly malformed proto3 bodies, made up for the test
    for _ in range(3000):
        n = rnd.randint(0, 14)
        values.append(bytes([0, 0, 0, 0, 4, 0]) + bytes(rnd.choice([0, 8, 18, 24, 34, 1, 200, 255, 3, 5])
                                                          if rnd.random() < 0.4 else rnd.randint(0, 255)
                                                          for _ in range(n)))
    out = decode_proto_bodies(pa.array(values, pa.binary()), PROTO_MOVIE_FIELDS).to_pylist()
    for v, o in zip(values, out):
        try:
            want = proto_decode(v[6:])
            want_title = want["title"].encode()
        except Exception:
            want = None
        if want is None:
            # invalid UTF-8 titles pass the wire check; the JVM rejects them
            if o["ok"]:
                with pytest.raises(UnicodeDecodeError):
                    o["title"].decode("utf-8")
            continue
        assert o["ok"], v
        assert (o["movie_id"], o["title"], o["release_year"]) == (
            want["movie_id"], want_title, want["release_year"])


def test_avro_arrow_decoder_handles_nulls_and_slices():
    body = bytes.fromhex("0000000001") + bytes.fromhex("0a416c6963650e06726564")
    arr = pa.array([None, body, b"", body], pa.binary()).slice(1)
    ids = pa.array([1, None, 1], pa.int32())
    out = decode_avro_bodies(arr, ids, {1: USER_FIELDS}, USER_FIELDS).to_pylist()
    assert [o["ok"] for o in out] == [True, False, True]
    assert out[2]["name"] == b"Alice"


TOKEN_CASES = [("Hello, World!", ["hello", "world"]), (" hi there", ["", "hi", "there"]),
               ("", [""]), ("!!!", []), ("café naïve", ["caf", "na", "ve"]),
               ("don't stop_me 42", ["don", "t", "stop_me", "42"]), (None, None),
               ("a--", ["a"]), ("--a", ["", "a"])]


def test_tokenize_follows_jdk_split(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(text.tokenize(text.lowercase("s"))).collect()]
    assert got == [t for _, t in TOKEN_CASES]


def test_null_safe_not_equal(spark):
    df = spark.createDataFrame([("blue",), ("Blue",), (None,), (" blue",), ("blue ",)], "c string")
    assert [r[0] for r in df.select(text.null_safe_not_equal("c", "blue")).collect()] == \
        [False, True, True, True, True]


def test_wrap_int32(spark):
    vals = [2147483647 + 1, -2147483648 - 1, 4294967296 * 3 + 5, -7, 0]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = [r[0] for r in df.select(ints.wrap_int32("v")).collect()]
    assert got == [((v + 2 ** 31) % 2 ** 32) - 2 ** 31 for v in vals]


# a keyed table: insert, move, delete, null key, same value, re-insert
UPDATES = [(0, "a", "red"), (1, "b", "red"), (2, "c", "blue"), (3, "a", "green"),
           (4, "c", None), (5, None, "red"), (6, "b", "red"), (7, "c", "green")]


def _updates(spark):
    return spark.createDataFrame([(0, o, k, v) for o, k, v in UPDATES],
                                 "partition int, offset bigint, key string, value string")


def test_table_and_retracting_counts(spark):
    keyed = _updates(spark).where(F.col("key").isNotNull())
    latest = latest_per_key(keyed, ["key"], ["value"])
    table = latest.where(~F.col("deleted")).select("key", "value")
    assert bag(table.collect()) == bag([("a", "green"), ("b", "red"), ("c", "green")])
    counts = current_group_counts(keyed, "key", "value")
    assert bag(counts.collect()) == bag([("red", 1), ("green", 2), ("blue", 0)])


def test_count_changelog_rises_and_falls(spark):
    keyed = _updates(spark).where(F.col("key").isNotNull())
    log = signed_count_changelog(keyed, "key", "value").orderBy("offset", "step")
    got = [(r["offset"], r["step"], r["value"], r["n"]) for r in log.collect()]
    assert got == [(0, 1, "red", 1), (1, 1, "red", 2), (2, 1, "blue", 1), (3, 0, "red", 1),
                   (3, 1, "green", 1), (4, 0, "blue", 0), (6, 0, "red", 0), (6, 1, "red", 1),
                   (7, 1, "green", 2)]


@pytest.mark.parametrize("span", [1, 2, 1 << 16])
def test_ordered_operators_do_not_depend_on_bucket_span(spark, span):
    keyed = _updates(spark).where(F.col("key").isNotNull())
    bucket = offset_bucket("offset", span)
    prev = previous_values(keyed, ["key"], ["offset", "partition"], ["value"], "p", bucket=bucket)
    got = sorted((r["offset"], r["p"]["value"] if r["p"] else None) for r in prev.collect())
    assert got == [(0, None), (1, None), (2, None), (3, "red"), (4, "blue"), (6, "red"), (7, None)]
    run = running_total(keyed, ["value"], ["offset", "partition"], F.lit(1), "n", bucket=bucket)
    got = sorted((r["offset"], r["n"]) for r in run.where(F.col("value").isNotNull()).collect())
    assert got == [(0, 1), (1, 2), (2, 1), (3, 1), (6, 3), (7, 2)]
    # running maximum of earlier offsets' lengths of value, per partition
    seq = _updates(spark).withColumn("len", F.length("value"))
    mx = running_max(seq, ["partition"], ["offset"], F.col("len"), "m", bucket=bucket)
    got = sorted((r["offset"], r["m"]) for r in mx.collect())
    assert got == [(0, None), (1, 3), (2, 3), (3, 4), (4, 5), (5, 5), (6, 5), (7, 5)]


def test_user_sum_wraps_like_java_int(spark):
    rows = [(0, "max", 2147483647), (1, "max", 1)]
    df = spark.createDataFrame(rows, "offset bigint, name string, n int").withColumn("partition", F.lit(0))
    run = running_total(df, ["name"], ["offset", "partition"], F.col("n"), "exact")
    got = [r[0] for r in run.orderBy("offset").select(ints.wrap_int32("exact")).collect()]
    assert got == [2147483647, -2147483648]


def test_strict_decode_fails_on_first_bad_record(spark):
    from topicflow.operators.frames import fail_on_bad
    body = bytes.fromhex("0000000001") + bytes.fromhex("0a416c6963650e06726564")
    good = spark.createDataFrame([(0, 0, body)], "partition int, offset bigint, value binary")
    ok = fail_on_bad(decode_avro(good, REGISTRY, "avro-users-value", USER_FIELDS))
    assert [r["status"] for r in ok.collect()] == ["ok"]
    bad = spark.createDataFrame([(0, 0, body), (0, 1, body[:-1])],
                                "partition int, offset bigint, value binary")
    strict = fail_on_bad(decode_avro(bad, REGISTRY, "avro-users-value", USER_FIELDS))
    with pytest.raises(Exception, match="undecodable record at partition 0 offset 1"):
        strict.collect()


# console lines as typed by hand, made up for the test
JSON_LINES = [
    ('{"name":"a","favorite_number":1,"favorite_color":"red"}', True),
    ('  {"favorite_color":"red", "name":"a", "favorite_number":-1, "x":[1]}  ', True),
    ('{"name":"\\u00e9","favorite_number":2147483647,"favorite_color":""}', True),
    ('{"name":"a","favorite_number":2147483648,"favorite_color":"red"}', False),
    ('{"name":"a","favorite_number":1.0,"favorite_color":"red"}', False),
    ('{"name":"a","favorite_number":1e2,"favorite_color":"red"}', False),
    ('{"name":"a","favorite_number":"1","favorite_color":"red"}', False),
    ('{"name":null,"favorite_number":1,"favorite_color":"red"}', False),
    ('{"name":"a","favorite_number":1}', False),
    ('{"name":"a","favorite_number":1,"favorite_color":"red",}', False),
    ('#{"name":"a","favorite_number":1,"favorite_color":"red"}', False),
    ('{"name":"a","favorite_number":1,"favorite_color":"red"', False),
    ('{"name":"a","favorite_number":1,"favorite_color":"red"} x', False),
    ('{"name":"a","favorite_number":1,"favorite_color":"red"}]x[{"b":2}', False),
    ('{"name":"a","favorite_number":1,"favorite_color":"red"}{"b":2}', False),
    ('[{"name":"a","favorite_number":1,"favorite_color":"red"}]', False),
    ('', False),
]


def test_strict_json_lines(spark):
    from topicflow.plans.console import with_fields
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(JSON_LINES)], "i int, line string")
    out = with_fields(df, USER_FIELDS, "_f_", "ok").orderBy("i").collect()
    assert [r["ok"] for r in out] == [ok for _, ok in JSON_LINES]
    assert out[2]["_f_name"] == "é" and out[1]["_f_favorite_number"] == -1


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import data_dir
    from topicflow.plans import updates, users
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n, span in (("1", "1"), ("13", "3")):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("topicflow.offsetRangeSize", span)
            results.append((bag(users.user_sum_changelog(spark, root).collect()),
                            bag(updates.favorite_count_changelog(spark, root).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("topicflow.offsetRangeSize")
    assert results[0] == results[1]


def test_schemas_of_java_producers_and_incompatible_versions():
    import json

    from topicflow.sources.registry import SchemaRegistry
    text = {"type": "string", "avro.java.string": "String"}
    schemas = [[("name", text), ("favorite_number", "int")], [("name", text), ("tags", {"type": "array", "items": "string"})]]
    registry = SchemaRegistry.from_rows([
        {"schema_id": i, "subject": "s", "version": i, "schema_type": "AVRO",
         "schema": json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields]})}
        for i, fields in enumerate(schemas)])
    assert registry.avro_writers([0, 1]) == {0: [("name", "string"), ("favorite_number", "int")]}


def test_one_long_protobuf_record_among_short_ones():
    import pyarrow as pa

    from topicflow.functions.wire import decode_proto_bodies
    head = bytes(6)
    values = [head + b"\x08\x05"] * 50 + [head + b"\x20\x01" * 3000 + b"\x08\x07", head + b"\x08", head]
    got = decode_proto_bodies(pa.array(values, pa.binary()), {1: ("movie_id", "long"), 2: ("title", "string")}).to_pylist()
    assert [r["movie_id"] for r in got if r["ok"]] == [5] * 50 + [7, 0]
    assert not got[51]["ok"]
