"""Stream-to-table operators: latest value per key, and counts that retract.

A table keeps, per key, the value of the key's latest record in log order
``(offset, partition)``; a null value (tombstone) deletes the key.
Timestamps play no part.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ("offset", "partition")


def latest_per_key(df: DataFrame, key_cols, value_cols, order_cols=LOG_ORDER,
                   deleted_col: str = "deleted", is_delete=None) -> DataFrame:
    """One row per key with the value columns of its latest record and
    ``deleted`` = whether that record is a delete.

    A plain aggregate (``max_by`` over the log order), so Spark combines
    map-side before the shuffle and a hot key costs one row per task.
    Repeated archive rows need no removal: copies carry the same values.
    ``is_delete`` defaults to "all value columns are null".
    """
    key_cols = list(key_cols)
    value_cols = list(value_cols)
    if is_delete is None:
        is_delete = F.lit(True)
        for c in value_cols:
            is_delete = is_delete & F.col(c).isNull()
    latest = F.max_by(F.struct(is_delete.alias(deleted_col), *[F.col(c) for c in value_cols]),
                      F.struct(*[F.col(c) for c in order_cols])).alias("_latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")


def current_group_counts(updates: DataFrame, key_col: str, group_col: str,
                         order_cols=LOG_ORDER, is_delete=None, out_col: str = "n") -> DataFrame:
    """Per group: how many keys' latest update holds it, with every group
    that any non-delete update held kept (0 once emptied).

    One pass over the updates: each update becomes two rows -- "current
    value of this key" and "this group was seen" -- aggregated together
    (latest per key, distinct groups), then summed per group. Both
    aggregates combine map-side, so hot keys and hot groups are
    pre-reduced, and repeated archive rows need no removal: a copy cannot
    change a latest value or a set of groups.
    """
    if is_delete is None:
        is_delete = F.col(group_col).isNull()
    order = F.struct(*[F.col(c) for c in order_cols])
    deleted = F.coalesce(is_delete, F.lit(False))
    g = F.when(~deleted, F.col(group_col))
    rows = updates.select(F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col(key_col).alias("k"), F.lit(None).cast(
            updates.schema[group_col].dataType).alias("seen"), g.alias("g"), deleted.alias("del"),
            order.alias("ord")),
        F.struct(F.lit(1).alias("kind"), F.lit(None).cast(updates.schema[key_col].dataType).alias("k"),
                 g.alias("seen"), g.alias("g"), deleted.alias("del"), order.alias("ord")),
    )).alias("r")).select("r.*")
    rows = rows.where((F.col("kind") == 0) | F.col("seen").isNotNull())
    per = rows.groupBy("kind", "k", "seen").agg(
        F.max_by(F.struct("del", "g"), F.col("ord")).alias("latest"))
    weighted = per.select(
        F.when(F.col("kind") == 0, F.col("latest.g")).otherwise(F.col("seen")).alias(group_col),
        F.when((F.col("kind") == 0) & ~F.col("latest.del"), F.lit(1)).otherwise(F.lit(0))
         .cast("bigint").alias("_w"))
    return (weighted.where(F.col(group_col).isNotNull())
                    .groupBy(group_col).agg(F.sum("_w").alias(out_col)))
