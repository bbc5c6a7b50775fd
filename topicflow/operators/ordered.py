"""Order-sensitive per-key operators that survive hot keys.

Changelogs need, for every record, an aggregate over the earlier records of
its key in log order (a running total, or the previous value). The direct
form -- a window partitioned by the key -- puts every record of a key into
one task, and a single key may carry a third of a topic.

Both operators here split each key's records into offset ranges
("buckets", ``offset div bucket_span``, which is monotone in the
``(offset, partition)`` log order):

1. a per (key, bucket) subtotal -- a normal aggregate with map-side
   combining, so hot keys are pre-reduced before the shuffle;
2. a carry per (key, bucket) from the subtotals of the earlier buckets -- a
   window over one row per non-empty bucket, small for every key;
3. a window within each (key, bucket), joined with its carry on
   (key, bucket), which is also the window's partitioning, so the join
   adds no extra exchange on the big side.

The largest task then holds one offset range of one key instead of the key.
Grouping columns must be non-null (rows with null keys are dropped by the
callers, as the jobs' semantics require). Inputs must hold one row per
record (see ``distinct_records``).

Steps 1 and 3 both read the input, so by default the input is first staged
(written once under the session's checkpoint folder, see
``session.stage``): decoding and de-duplication upstream then run once, and
the lineage of a long job is cut.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

DEFAULT_BUCKET_SPAN = 1 << 16
# Session setting overriding the offset-range size, e.g. to keep the largest
# (key, range) group of a very wide topic within one task's memory.
BUCKET_SPAN_CONF = "topicflow.offsetRangeSize"


def _session_span() -> int:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    value = spark.conf.get(BUCKET_SPAN_CONF, None) if spark is not None else None
    return int(value) if value else DEFAULT_BUCKET_SPAN


def offset_bucket(offset_col: str = "offset", span: int | None = None) -> Column:
    """Offset range of a record: integer division, exact for any 64-bit
    offset and monotone in the offset. The size defaults to the session's
    ``topicflow.offsetRangeSize`` (65536 offsets when unset)."""
    span = _session_span() if span is None else span
    if int(span) < 1:
        raise ValueError("offset range size must be positive")
    return F.expr(f"`{offset_col}` div {int(span)}").cast("bigint")


def running_total(df: DataFrame, group_cols, order_cols, value: Column, out_col: str,
                  bucket: Column | None = None, staged: bool = True) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows of the same group
    up to and including this row in ``order_cols`` order (a bigint).

    ``bucket`` must be non-decreasing along ``order_cols`` within a group;
    by default it is an offset range.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    bucket = bucket if bucket is not None else offset_bucket()
    d = df.withColumn("_bk", bucket).withColumn("_v", value.cast("bigint"))
    if staged:
        d = stage(d, "running-total")
    sub = d.groupBy(*group_cols, "_bk").agg(F.sum("_v").alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = sub.select(*group_cols, "_bk",
                       F.coalesce(F.sum("_s").over(before), F.lit(0)).cast("bigint").alias("_carry"))
    upto = Window.partitionBy(*group_cols, "_bk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local", F.sum("_v").over(upto))
    return (local.join(carry, [*group_cols, "_bk"])
                 .withColumn(out_col, F.col("_carry") + F.col("_local"))
                 .drop("_bk", "_v", "_local", "_carry"))


def previous_values(df: DataFrame, key_cols, order_cols, value_cols, out_col: str = "previous",
                    bucket: Column | None = None, staged: bool = True) -> DataFrame:
    """Add ``out_col``: a struct of ``value_cols`` from the previous row of
    the same key in ``order_cols`` order, or null when there is none.

    A previous row whose values are null (a delete) gives a struct of nulls,
    so "no previous record" and "previous record was a delete" stay apart.
    """
    key_cols = list(key_cols)
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    bucket = bucket if bucket is not None else offset_bucket()
    d = df.withColumn("_bk", bucket).withColumn("_vals", F.struct(*value_cols))
    if staged:
        d = stage(d, "previous-values")
    in_bucket = Window.partitionBy(*key_cols, "_bk").orderBy(*order_cols)
    local = (d.withColumn("_first", F.row_number().over(in_bucket) == 1)
              .withColumn("_lag", F.lag("_vals").over(in_bucket)))
    last = d.groupBy(*key_cols, "_bk").agg(
        F.max_by("_vals", F.struct(*order_cols)).alias("_last"))
    by_bucket = Window.partitionBy(*key_cols).orderBy("_bk")
    carry = last.select(*key_cols, "_bk", F.lag("_last").over(by_bucket).alias("_carry"))
    return (local.join(carry, [*key_cols, "_bk"])
                 .withColumn(out_col, F.when(F.col("_first"), F.col("_carry"))
                             .otherwise(F.col("_lag")))
                 .drop("_bk", "_vals", "_first", "_lag", "_carry"))


def dense_positions(df: DataFrame, group_cols, order_cols, out_col: str,
                    bucket: Column | None = None, staged: bool = True) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... per group in ``order_cols`` order,
    without gaps (a running count minus one), hot groups split as above."""
    return (running_total(df, group_cols, order_cols, F.lit(1), out_col, bucket, staged)
            .withColumn(out_col, F.col(out_col) - 1))


def running_max(df: DataFrame, group_cols, order_cols, value: Column, out_col: str,
                bucket: Column | None = None, staged: bool = True,
                include_current: bool = False) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over the earlier rows of the
    same group in ``order_cols`` order (this row too when
    ``include_current``); null when there are none. Split into offset
    ranges like :func:`running_total`."""
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    bucket = bucket if bucket is not None else offset_bucket()
    d = df.withColumn("_bk", bucket).withColumn("_v", value)
    if staged:
        d = stage(d, "running-max")
    sub = d.groupBy(*group_cols, "_bk").agg(F.max("_v").alias("_m"))
    before = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = sub.select(*group_cols, "_bk", F.max("_m").over(before).alias("_carry"))
    end = Window.currentRow if include_current else -1
    upto = Window.partitionBy(*group_cols, "_bk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, end)
    local = d.withColumn("_local", F.max("_v").over(upto))
    return (local.join(carry, [*group_cols, "_bk"])
                 .withColumn(out_col, F.greatest(F.col("_carry"), F.col("_local")))
                 .drop("_bk", "_v", "_local", "_carry"))
