"""Reading keyed topics as DataFrames.

A topic record has the columns of Spark's Kafka source: ``key`` and
``value`` bytes (either may be null; a null value is a tombstone),
``topic``, ``partition``, ``offset`` and the producer ``timestamp``.

Topics are read either from archives (Parquet files with those columns, the
default) or live from Kafka with ``fmt="kafka"``. The schema is always
declared, never inferred.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ..session import file_version

RAW_TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

RECORD_ID = ("partition", "offset")
TOPIC_RECORD_ID = ("topic", "partition", "offset")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("key", "value", "topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"))


def read_topic(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Batch read of a whole topic from its earliest position.

    ``path`` is an archive file or folder; with ``fmt="kafka"`` pass the
    Kafka options (``kafka.bootstrap.servers``, ``subscribe``...) instead.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return _from_kafka(spark.read.format("kafka").options(**options).load())
    return spark.read.schema(RAW_TOPIC_SCHEMA).options(**options).format(fmt).load(path)


def watch(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    """Stream of all files in a folder, or of one file; old files count too."""
    if file_version(spark, path):
        folder, _, name = path.rpartition("/")
        reader, path = reader.option("pathGlobFilter", name), folder
    return reader.option("maxFileAge", "36500d").load(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet",
                      options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic from its earliest position.

    Files added to an archive folder are picked up as new data, whatever
    their age. An archive that is a single file is read once; jobs start
    afresh when that file is exported again (see ``StreamSource.job``).
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return _from_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(RAW_TOPIC_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return watch(reader.options(**options), spark, path)


def distinct_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """One row per record: exact repeats of a position (an archive exported
    twice) collapse to one, while producer retries at other offsets stay.

    Archive rows that share a position are whole copies, so the distinct
    rows of any projection that keeps the id columns are the records. That
    plans as a hash aggregate on all projected columns (no sort, and
    map-side combining of co-located copies) with one shuffle, evenly spread
    because positions are unique. Project to the columns a job needs first.
    Kafka input has no such repeats, so jobs reading Kafka may skip it.
    """
    missing = [c for c in id_cols if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} are not projected")
    return df.distinct()
