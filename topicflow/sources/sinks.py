"""Writing job outputs: topics, text exports, quarantine and audit tables.

Batch outputs are written with overwrite semantics into a folder named for
the output, so re-running a job replaces its own files instead of adding
copies. Records appended to a topic get positions there (see ``TopicLog``),
and a batch that is sent again adds nothing.
A Kafka topic can be the target with ``fmt="kafka"`` (at-least-once, as
Kafka producers are).
"""
from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .log import TopicLog


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def append_to_topic(df: DataFrame, path: str, batch_id: str, fmt: str = "parquet",
                    options: dict | None = None) -> str:
    """Append records (``key``, ``value``, optional ``partition`` and
    ``timestamp``) to the topic log at ``path`` as the batch ``batch_id``;
    a batch that is there already adds nothing. With ``fmt="kafka"`` the
    records are produced to the topic in ``options``."""
    if fmt == "kafka":
        cols = [c for c in ("key", "value", "partition", "headers") if c in df.columns]
        df.select(*cols).write.format("kafka").options(**(options or {})).save()
        return options.get("topic", "") if options else ""
    name = path.rstrip("/").rpartition("/")[2].removeprefix("topic=")
    order = [c for c in ("offset", "file_name", "line_number") if c in df.columns]
    TopicLog(df.sparkSession, path, name).append(df.withColumn("batch", F.lit(batch_id)), ["batch"], order)
    return path


def write_text(df: DataFrame, path: str, column: str = "line") -> str:
    """Write one text line per row (a console-consumer style dump)."""
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
    return path


TOPIC_OUTPUT = "topic:"


def write_outputs(outputs: dict, root: str, batch_id: str | None = None) -> dict:
    """Write every named output of a job under ``root``: text dumps (a
    single ``line`` column) as text files, everything else as Parquet.

    Outputs named ``topic:<name>`` are appended to that topic as the batch
    ``batch_id``, which they require; all others replace earlier ones."""
    if batch_id is None and any(name.startswith(TOPIC_OUTPUT) for name in outputs):
        raise ValueError("this job appends to a topic and needs a batch id, the same one when it is retried")
    paths = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name.replace(':', '=')}"
        if name.startswith(TOPIC_OUTPUT):
            append_to_topic(df, path, batch_id)
            paths[name] = path
        elif df.columns == ["line"]:
            paths[name] = write_text(df, path)
        else:
            paths[name] = write_table(df, path)
    return paths


def starting_offsets(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from stored positions (topic,
    partition, next_offset): where a restarted job resumes. Positions are
    one row per topic partition, as the document must list them all."""
    rows = positions.select("topic", "partition", "next_offset").collect()
    doc: dict = {}
    for r in rows:
        doc.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(doc, sort_keys=True)
