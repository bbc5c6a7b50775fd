"""Running streaming jobs to completion and reading their stored results.

Each job gets a folder of its own under the session's checkpoint folder
(``spark.checkpoint.dir``, a shared file system on a cluster), named after
the job and its inputs. A branch of a job has its own checkpoint there, so
a stop and restart resumes each branch from its own source position.

Two kinds of sinks:

* append outputs go to Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* update outputs (changed aggregates per micro-batch) are written with
  ``foreachBatch`` into ``batch_id=<n>`` folders, overwriting on retry, so
  a re-run batch is harmless; the stored snapshot is the last update per key
  across batches.
"""
from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, list_names, path_exists
from ..sources.sinks import append_to_topic


STATE_VERSION = 2


class JobFolder:
    """Checkpoints and sinks of one streaming job over given inputs."""

    def __init__(self, spark: SparkSession, name: str, inputs, root: str | None = None):
        names = [str(i) if "://" in str(i) else os.path.abspath(str(i)) for i in inputs]
        # raised when a release changes what stateful plans keep, so that
        # jobs start afresh then, and resume after any other upgrade
        names.append(f"state {STATE_VERSION}")
        tag = hashlib.sha1("\n".join(names).encode()).hexdigest()[:12]
        self.spark = spark
        self.path = os.path.join(root or checkpoint_root(spark), f"{name}-{tag}")

    def checkpoint(self, branch: str) -> str:
        return os.path.join(self.path, "checkpoints", branch)

    def sink(self, branch: str) -> str:
        return os.path.join(self.path, "sinks", branch)


def run_append(df: DataFrame, job: JobFolder, branch: str, trigger=None,
               fmt: str = "parquet", options: dict | None = None) -> str:
    """Run an append-only streaming DataFrame into a sink until the
    available input is consumed; returns the sink path.

    The default is Spark's Parquet file sink (exactly once through its
    metadata log). ``fmt="kafka"`` produces ``key``/``value`` (and
    ``partition``) records to the topic named in ``options`` instead, at
    least once, as Kafka producers are.
    """
    path = job.sink(branch)
    w = df.writeStream.outputMode("append").option("checkpointLocation", job.checkpoint(branch))
    if fmt == "kafka":
        cols = [c for c in ("key", "value", "partition", "headers") if c in df.columns]
        w = df.select(*cols).writeStream.outputMode("append").format("kafka") \
              .options(**(options or {})).option("checkpointLocation", job.checkpoint(branch))
    else:
        w = w.format(fmt).options(**(options or {})).option("path", path)
    q = w.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return path


def run_updates(df: DataFrame, job: JobFolder, branch: str, output_mode: str = "update",
                trigger=None, reduce=None) -> str:
    """Run a streaming DataFrame, storing each micro-batch's emitted rows,
    or what ``reduce`` makes of them, under ``batch_id=<n>`` (overwritten on
    retry)."""
    path = job.sink(branch)

    def write(batch: DataFrame, batch_id: int):
        target = os.path.join(path, f"batch_id={batch_id}")
        (reduce(batch) if reduce else batch).write.mode("overwrite").parquet(target)

    q = (df.writeStream.outputMode(output_mode).foreachBatch(write)
           .option("checkpointLocation", job.checkpoint(branch)))
    q = q.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return path


def run_current_counts(updates: DataFrame, job: JobFolder, branch: str) -> str:
    """Count the keys that hold each value now, from a stream of ``key``,
    ``value`` (null: deleted), ``offset`` and ``partition``.

    Each micro-batch stores its last position of every key and value. With those
    stored before, they give each key's value before and after the batch. The
    counts of all values that the batch held or that a key left are stored under
    ``batch_id=<n>``, zeros included. A retried batch reads only what earlier ones
    stored, and overwrites its own. Each batch reads the stored positions, so few
    large batches cost less than many small ones.
    """
    path, seen = job.sink(branch), job.sink(f"{branch}_keys")
    order = F.struct("offset", "partition")

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        last = batch.groupBy("key", "value").agg(F.max(order).alias("at")).select("key", "value", "at.*")
        last.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        batches = [int(n.split("=")[1]) for n in list_names(spark, seen) if n.startswith("batch_id=")]
        rows = (spark.read.schema("key string, value string, offset bigint, partition int, batch_id bigint").option("basePath", seen)
                .parquet(*[f"{seen}/batch_id={b}" for b in batches if b <= batch_id]))
        is_new = F.col("batch_id") == batch_id
        keys = rows.groupBy("key").agg(F.max_by("value", order).alias("now"), F.max_by("value", F.when(~is_new, order)).alias("before"),
                                       F.bool_or(is_new).alias("changed"))
        held = keys.select("before", F.col("now").alias("value"), F.lit(1).alias("n"), "changed")
        left = held.where("changed").select(F.col("before").alias("value"), F.lit(0).alias("n"), "changed")
        brief = rows.where(is_new).select("value", F.lit(0).alias("n"), F.lit(True).alias("changed")).distinct()
        counts = (held.drop("before").unionByName(left).unionByName(brief).where("value is not null")
                  .groupBy("value").agg(F.sum("n").alias("n"), F.bool_or("changed").alias("changed")))
        counts.where("changed").select("value", "n").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    q = (updates.writeStream.foreachBatch(write).option("checkpointLocation", job.checkpoint(branch))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return path


def run_fanout(df: DataFrame, job: JobFolder, branch: str, outputs: dict, trigger=None) -> dict:
    """Run one streaming query whose micro-batches feed several outputs.

    ``outputs`` maps an output name to a function of the batch DataFrame.
    The batch is read once (persisted while its outputs are written) and
    each output is stored under ``<output>/batch_id=<n>``, overwritten on a
    retry, so every record reaches every output exactly once. Outputs named
    ``topic=<name>`` are appended to that topic, where a retry adds nothing.
    """
    paths = {name: job.sink(f"{branch}/{name}") for name in outputs}

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            for name, fn in outputs.items():
                if name.startswith("topic="):
                    append_to_topic(fn(batch), paths[name], str(batch_id))
                else:
                    fn(batch).write.mode("overwrite").parquet(f"{paths[name]}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    q = (df.writeStream.outputMode("append").foreachBatch(write)
           .option("checkpointLocation", job.checkpoint(branch)))
    q = q.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return paths


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows stored by ``run_fanout`` for one output."""
    if not any(n.startswith("batch_id=") for n in list_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The committed rows of a file sink (empty when nothing was written)."""
    if not path_exists(spark, path.rstrip("/") + "/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_rows(df: DataFrame, keys: list[str], order: tuple[str, ...]) -> DataFrame:
    """The whole row of each key that is last in ``order``."""
    rest = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*rest), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*")


def _stored_updates(spark: SparkSession, path: str, schema) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot with the micro-batches after it, and the
    number of the last one."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    names = list_names(spark, path)
    snapshots = [int(n.split("=")[1]) for n in names if n.startswith("_snapshot_upto=")
                 and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    base = max(snapshots, default=-1)
    newer = sorted(b for b in (int(n.split("=")[1]) for n in names if n.startswith("batch_id=")) if b > base)
    frames = []
    if base >= 0:
        frames.append(spark.read.schema(with_batch).parquet(f"{path}/_snapshot_upto={base}"))
    if newer:
        frames.append(spark.read.schema(with_batch).option("basePath", path)
                      .parquet(*[f"{path}/batch_id={b}" for b in newer]).select(*with_batch.names))
    return (frames[0].unionByName(frames[-1]) if len(frames) == 2 else frames[0] if frames else None,
            max([base, *newer]))


def latest_updates(spark: SparkSession, path: str, key_cols, schema, order=("batch_id",)) -> DataFrame:
    """The stored row of each key that is last in ``order``, by default the one
    of the last micro-batch. Reading writes nothing."""
    stored, _ = _stored_updates(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return latest_rows(stored, list(key_cols), order).select(*schema.names)


def compact_updates(spark: SparkSession, path: str, key_cols, schema, order=("batch_id",)) -> None:
    """Store the latest rows as a snapshot, from which later reads start.

    For jobs with many micro-batches, to be called between their runs. Stored
    batches stay; without new ones nothing is written.
    """
    stored, last = _stored_updates(spark, path, schema)
    target = f"{path}/_snapshot_upto={last}"
    if stored is not None and not path_exists(spark, f"{target}/_SUCCESS"):
        latest_rows(stored, list(key_cols), order).write.mode("overwrite").parquet(target)
