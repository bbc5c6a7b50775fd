"""The plans compared with their reference SQL run in DuckDB."""
import os

import duckdb
import pytest

from conftest import data_dir
from normalize import diff
from topicflow.plans import movies, topics

TABLES = ["user_topic", "update_topic", "movie_topic", "proto_movie_topic", "text_topic",
          "schema_registry"]

CASES = {
    "topic_scan": (topics.topic_scan, topics.TOPIC_RECORDS_SQL),
    "end_offsets": (topics.end_offsets, topics.TOPIC_END_OFFSETS_SQL),
    "stream_copy": (topics.stream_copy, topics.UPDATE_TOPIC_COPY_SQL),
    "passthrough": (topics.passthrough, topics.TEXT_TOPIC_COPY_SQL),
    "topic_sink": (topics.topic_sink, topics.UPDATE_TOPIC_REOFFSET_SQL),
    "schema_usage": (topics.schema_usage, topics.SCHEMA_ID_COUNTS_SQL),
    "long_key_decode": (movies.long_key_decode, movies.MOVIE_KEY_DECODE_SQL),
    "table_scan": (movies.table_scan, movies.MOVIE_LATEST_VALUE_SQL),
}


def run_duckdb(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, name, dataset):
    fn, sql = CASES[name]
    root = data_dir(dataset)
    got = fn(spark, root).collect()
    want = run_duckdb(root, sql)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"extra={extra} missing={missing}"
