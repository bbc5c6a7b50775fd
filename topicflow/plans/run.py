"""Run a job over a folder of topic archives and write all its outputs.

    python -m topicflow.plans.run JOB ARCHIVE_DIR OUTPUT_DIR [BATCH]

Every output is written under ``OUTPUT_DIR/<output>`` with overwrite
semantics, so running a job again replaces its earlier outputs. Jobs that
publish append to ``OUTPUT_DIR/topic=<name>`` instead, under the name BATCH:
a retry with the same name adds nothing, another name adds its records.
"""
from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from ..schemas import TEXT_COPY_TOPIC
from ..sources.sinks import write_outputs
from . import console, movies, text, topics, updates, upkeep, users


def _single(fn, name):
    return lambda spark, root: {name: fn(spark, root)}


def _topic_sink(spark, root):
    return {"topic": topics.topic_sink(spark, root)}


def _end_offsets(spark, root):
    return {"positions": topics.end_offsets(spark, root)}


def _exports(fn):
    return lambda spark, root: {"lines": fn(spark, root).select("line")}


JOBS = {
    "user_sums": users.user_sums_outputs,
    "user_colors": users.user_colors_outputs,
    "fan_out": users.fan_out_outputs,
    "avro_decode": users.avro_decode_outputs,
    "record_tap": lambda s, r: {k: (v.select("line") if k == "audit" else v)
                                for k, v in users.record_tap_outputs(s, r).items()},
    "topic_export": _exports(users.topic_export),
    "proto_movie_export": _exports(movies.proto_movie_export),
    "movie_transcode": movies.movie_transcode_outputs,
    "movie_avro_decode": movies.movie_avro_decode_outputs,
    "protobuf_decode": movies.protobuf_decode_outputs,
    "word_count": text.word_count_outputs,
    "favorite_count": updates.favorite_count_outputs,
    "stream_and_table": updates.stream_and_table_outputs,
    "json_ingest": console.json_ingest_outputs,
    "keyed_publish": console.keyed_publish_outputs,
    "json_movies_to_proto": console.json_movies_to_proto_outputs,
    "passthrough": _single(topics.passthrough, f"topic:{TEXT_COPY_TOPIC}"),
    "topic_sink": _topic_sink,
    "end_offsets": _end_offsets,
    "full_movie_catalog": movies.full_movie_catalog_outputs,
    "compact_topics": upkeep.compact_topics_outputs,
    "erase_deleted_users": upkeep.erase_deleted_users_outputs,
    "dead_letter_records": _single(topics.dead_letter_records, "quarantine"),
}


def run_job(spark: SparkSession, job: str, root: str, out_dir: str, batch_id: str | None = None) -> dict:
    """Compute and write every output of ``job``; returns output paths.
    ``batch_id`` names the run's records in the topics it appends to."""
    return write_outputs(JOBS[job](spark, root), out_dir, batch_id)


def main(argv=None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) not in (3, 4) or argv[0] not in JOBS:
        raise SystemExit(f"usage: python -m topicflow.plans.run {{{'|'.join(sorted(JOBS))}}} "
                         "ARCHIVE_DIR OUTPUT_DIR [BATCH]")
    spark = SparkSession.builder.appName(f"topicflow-{argv[0]}").getOrCreate()
    for name, path in run_job(spark, *argv).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()


__all__ = ["JOBS", "run_job"]
