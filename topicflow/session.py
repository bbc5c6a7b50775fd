"""Session-level locations: the shared checkpoint folder, and staging of
intermediate tables in it.

Streaming checkpoints, job sinks and staged intermediates all live under
the session's ``spark.checkpoint.dir`` (a shared file system on a cluster).
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a local session uses a folder in its warehouse and
    records it, so that state outlives the process; on a cluster the setting is
    required, as all executors must share the folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_topicflow"
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem, so it works for any
    shared file system the checkpoint folder lives on."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_version(spark: SparkSession, path: str) -> str:
    """Length and modification time of a single file; empty for a folder or
    a path that does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    status = fs.getFileStatus(p)
    return f"@{status.getLen()}-{status.getModificationTime()}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint folder and
    return a DataFrame reading it back.

    Used where a plan consumes the same expensive input twice (decoding,
    de-duplication): the input is computed once, its lineage is cut, and a
    lost executor costs a re-read of the written files, not a recompute.
    The files are deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused folder under the checkpoint folder, deleted when the application ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/staged/{label}-{uuid.uuid4().hex}"
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
    fs.deleteOnExit(p)
    return f"{path}/data"
