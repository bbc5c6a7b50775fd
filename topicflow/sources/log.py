"""Topics that jobs append to and read back as records.

A topic log is a folder of appends, each a folder of its own with the columns
of a topic archive. It can continue a topic archive, which stays as it is. An
append counts once it is complete; what a failed one left behind is never read.
One job at a time appends to a log.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordered import dense_positions, offset_bucket
from ..session import list_names, path_exists
from .topics import RAW_TOPIC_SCHEMA

_POSITION = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


class TopicLog:
    """The topic ``name``: the records of ``earlier``, if given, and all appended ones.

    ``partitions`` is the number of partitions for records that name none.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, earlier: DataFrame | None = None, partitions: int = 6):
        self.spark, self.path, self.name = spark, path.rstrip("/"), name
        self.earlier, self.partitions = earlier, partitions

    def _appends(self) -> list[str]:
        return [n for n in list_names(self.spark, self.path) if n.startswith("append=")]

    def appended(self, *columns: str) -> DataFrame | None:
        """The appended records with the text ``columns`` that came with them; None before the first."""
        complete = [f"{self.path}/{n}" for n in self._appends() if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        if not complete:
            return None
        schema = T.StructType([*RAW_TOPIC_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in columns)])
        return self.spark.read.schema(schema).parquet(*complete)

    def read(self, *columns: str) -> DataFrame:
        """All records; ``columns`` are null for earlier ones."""
        appended = self.appended(*columns)
        if self.earlier is None:
            return appended if appended is not None else self.spark.createDataFrame([], RAW_TOPIC_SCHEMA)
        earlier = self.earlier.select(*_POSITION, *(F.lit(None).cast("string").alias(c) for c in columns))
        return earlier if appended is None else earlier.unionByName(appended)

    def append(self, rows: DataFrame, once: list[str], order_by: list[str] = ()) -> None:
        """Append ``rows`` (key, value, optional partition and timestamp).

        Rows whose text columns ``once`` equal those of a record appended
        earlier are left out, so a batch or a record that is sent again counts
        once; these columns must not be null and are stored with the records.
        Equal rows of one append all count. Records get the offsets after the
        last one of their partition, in the order of ``order_by``, and the time
        of the append unless they have one. Records without a partition go by
        their key, those without a key as well by their place.
        """
        before = self.appended(*once)
        if before is not None:
            rows = rows.join(before.select(*once).distinct(), once, "left_anti")
        rows = (rows.sort(*order_by) if order_by else rows).withColumn("_at", F.monotonically_increasing_id())
        if "partition" not in rows.columns:
            spread = F.when(F.col("key").isNull(), F.col("_at")).otherwise(F.xxhash64("key"))
            rows = rows.withColumn("partition", F.pmod(spread, F.lit(self.partitions)).cast("int"))
        time = F.col("timestamp") if "timestamp" in rows.columns else F.current_timestamp()
        rows = rows.select("key", "value", "partition", time.alias("timestamp"), *once, "_at")
        numbered = dense_positions(rows, ["partition"], ["_at"], "offset", bucket=offset_bucket("_at"))
        # one row for each partition of the topic
        ends = self.read().groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        placed = numbered.join(F.broadcast(ends), "partition", "left").select(
            "key", "value", F.lit(self.name).alias("topic"), "partition",
            (F.coalesce("_end", F.lit(0)) + F.col("offset")).alias("offset"), "timestamp",
            F.lit(0).alias("timestamp_type"), *once)
        number = max([int(n.split("=")[1]) for n in self._appends()], default=-1) + 1
        placed.write.parquet(f"{self.path}/append={number}")
