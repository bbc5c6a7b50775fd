"""Every job checked against a brute-force per-record model, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""
import pytest

from conftest import data_dir
from expected import STREAM_EQUIVALENT, Model
from normalize import diff
from topicflow.plans import console, continued, movies, people, text, topics, updates, users
from topicflow.streaming import jobs as stream_jobs

QUERIES = {
    "user_sums": users.user_sums, "user_sum_changelog": users.user_sum_changelog,
    "user_colors": users.user_colors, "avro_decode": users.avro_decode,
    "avro_encode": users.avro_encode, "primitive_encode": users.primitive_encode,
    "topic_export": users.topic_export, "record_tap": users.record_tap,
    "filter_records": users.filter_records, "null_safe_not_equal": users.null_safe_not_equal_flags,
    "map_values": users.map_values, "rekey": users.rekey, "reduce_by_key": users.reduce_by_key,
    "count_by": users.count_by, "wrap_int32": users.wrap_int32_totals,
    "aggregate_changelog": users.aggregate_changelog, "table_changelog": users.table_changelog,
    "user_table": users.user_table, "user_color_count": users.user_color_count,
    "fan_out": users.fan_out,
    "long_key_decode": movies.long_key_decode, "movie_avro_decode": movies.movie_avro_decode,
    "protobuf_decode": movies.protobuf_decode, "protobuf_encode": movies.protobuf_encode,
    "proto_movie_export": movies.proto_movie_export, "movie_transcode": movies.movie_transcode,
    "record_fields": movies.record_fields, "map_schema": movies.map_schema,
    "render_record": movies.render_record, "table_scan": movies.table_scan,
    "table_count_by": movies.table_count_by, "retraction_changelog": movies.retraction_changelog,
    "primitive_decode": updates.primitive_decode, "to_table": updates.to_table,
    "value_frequency": updates.value_frequency, "favorite_count": updates.favorite_count,
    "favorite_table_changelog": updates.favorite_table_changelog,
    "favorite_count_changelog": updates.favorite_count_changelog,
    "stream_and_table": updates.stream_and_table,
    "word_count": text.word_count, "word_count_changelog": text.word_count_changelog,
    "flat_map_values": text.flat_map_values, "lowercase": text.lowercase_lines,
    "tokenize": text.tokenize_lines,
    "topic_scan": topics.topic_scan, "topic_sink": topics.topic_sink,
    "stream_copy": topics.stream_copy, "passthrough": topics.passthrough,
    "end_offsets": topics.end_offsets, "frame_validation_report": topics.frame_validation_report,
    "dead_letter_records": topics.dead_letter_records, "schema_usage": topics.schema_usage,
    "late_record_report": topics.late_record_report, "repeated_updates": topics.repeated_updates,
    "json_ingest": console.json_ingest, "keyed_publish": console.keyed_publish,
    "json_movies_to_proto": console.json_movies_to_proto,
    "console_to_user_sums": continued.console_to_user_sums, "resume_user_sums": continued.resume_user_sums,
    "dead_letter_replay": continued.dead_letter_replay, "topic_health_over_time": topics.topic_health_over_time,
    "favorite_history": updates.favorite_history, "movie_feed_comparison": movies.movie_feed_comparison,
    "full_movie_catalog": movies.full_movie_catalog,
    
    "user_profiles": people.user_profiles, "user_sums_by_partition": people.user_sums_by_partition,
    "restated_daily_sums": people.restated_daily_sums,
    "movie_catalog_upsert": stream_jobs.movie_catalog_upsert,
    "stream_and_table_stream": stream_jobs.stream_and_table_stream,
}
QUERIES.update({name: getattr(stream_jobs, name) for name in STREAM_EQUIVALENT})

_models = {}


def model(name):
    if name not in _models:
        _models[name] = Model(data_dir(name))
    return _models[name]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_model(spark, name, dataset):
    got = QUERIES[name](spark, data_dir(dataset)).collect()
    want = getattr(model(dataset), STREAM_EQUIVALENT.get(name, name))()
    extra, missing = diff(got, want)
    assert not extra and not missing, f"extra={extra} missing={missing}"
