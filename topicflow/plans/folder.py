"""A folder of topic archives: ``<table>.parquet`` per topic plus the
schema registry table, as exported from a log cluster."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import utf8_text
from ..operators.frames import decode_avro, decode_proto
from ..schemas import (MOVIE_FIELDS, MOVIE_SUBJECT, PROTO_MOVIE_FIELDS, PROTO_MOVIE_SUBJECT,
                       USER_FIELDS, USER_SUBJECT)
from ..sources.registry import SchemaRegistry
from ..sources.topics import distinct_records, read_topic

USER_TABLE = "user_topic"
UPDATE_TABLE = "update_topic"
MOVIE_TABLE = "movie_topic"
PROTO_MOVIE_TABLE = "proto_movie_topic"
TEXT_TABLE = "text_topic"
CONSOLE_TABLE = "console_lines"
REGISTRY_TABLE = "schema_registry"
TOPIC_TABLES = (USER_TABLE, UPDATE_TABLE, MOVIE_TABLE, PROTO_MOVIE_TABLE, TEXT_TABLE)


class TopicFolder:
    """Topic archives in one folder.

    ``archive_repeats``: the archives may hold exact repeats of a record
    (a segment exported twice), so :meth:`records` collapses them by
    ``(partition, offset)`` before anything is decoded -- one shuffle, on
    the raw columns a plan actually uses, which also spreads decoding over
    all tasks. Set it to False for inputs without repeats (a Kafka topic).

    ``topics`` gives the records of some tables from elsewhere, such as another
    topic or a Kafka read, in the columns of an archive.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 archive_repeats: bool = True, topics: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.archive_repeats = archive_repeats
        self.topics = topics or {}
        self._registry = None

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.{self.fmt}")

    def topic(self, table: str) -> DataFrame:
        if table in self.topics:
            return self.topics[table]
        return read_topic(self.spark, self.path(table), fmt=self.fmt)

    def records(self, table: str, columns=None) -> DataFrame:
        """The topic's records, one row per (partition, offset), with the
        id columns plus ``columns`` (default: all raw columns)."""
        raw = self.topic(table)
        if columns is not None:
            raw = raw.select(*dict.fromkeys(["partition", "offset", *columns]))
        return distinct_records(raw) if self.archive_repeats else raw

    def table(self, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(table))

    @property
    def registry(self) -> SchemaRegistry:
        if self._registry is None:
            self._registry = SchemaRegistry.read(self.spark, self.path(REGISTRY_TABLE), self.fmt)
        return self._registry

    # decoded views -------------------------------------------------------
    def users(self, raw: DataFrame | None = None, columns=("key", "value"),
              on_error: str = "quarantine") -> DataFrame:
        """User records with ``schema_id``, ``status``, the User fields (null
        unless status is ok) and ``key_text`` when the key is read; one row
        per record. ``columns`` are the raw columns to carry; ``on_error``
        is "quarantine" (keep bad records with a status) or "fail"."""
        raw = raw if raw is not None else self.records(USER_TABLE, columns)
        decoded = decode_avro(raw, self.registry, USER_SUBJECT, USER_FIELDS, on_error=on_error)
        # text keys are derived after decoding: every column present at the
        # decode step makes a round trip through the Arrow batches
        if "key" in decoded.columns:
            decoded = decoded.withColumn("key_text", utf8_text("key"))
        return decoded

    def movies(self, raw: DataFrame | None = None, columns=("key", "value")) -> DataFrame:
        raw = raw if raw is not None else self.records(MOVIE_TABLE, columns)
        return decode_avro(raw, self.registry, MOVIE_SUBJECT, MOVIE_FIELDS)

    def proto_movies(self, raw: DataFrame | None = None, columns=("key", "value")) -> DataFrame:
        raw = raw if raw is not None else self.records(PROTO_MOVIE_TABLE, columns)
        return decode_proto(raw, self.registry, PROTO_MOVIE_SUBJECT, PROTO_MOVIE_FIELDS)


def record_key_ok(key_col: str = "key") -> F.Column:
    """An 8-byte key (big-endian long) or a null key."""
    k = F.col(key_col)
    return k.isNull() | (F.octet_length(k) == 8)
