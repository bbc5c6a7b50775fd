"""Reports on the users of the user topic: who they are, how their records are
spread over partitions, and what each day's totals were before and after late
records."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ints import wrap_int32
from ..operators.frames import OK
from .folder import USER_TABLE, TopicFolder


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def user_profiles(spark: SparkSession, root) -> DataFrame:
    """One row per person: names that differ in case or outer spaces only are one.

    Users are first counted by exact name and colour, so that a person with very
    many records arrives at the next steps as a few rows.
    """
    users = _folder(spark, root).users(columns=("value", "timestamp")).where(F.col("status") == OK)
    latest = F.struct("timestamp", "offset", "partition", "favorite_color")
    counted = users.groupBy("name", "favorite_color").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max(latest).alias("latest"))

    # a row for the colour and one for the spelling, so that one path counts both
    def row(kind: str, n: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("item"), n.alias("n"), "first", "last", "latest")

    rows = counted.select(F.lower(F.trim("name")).alias("person"), F.explode(F.array(
        row("favorite_color", F.col("n")), row("name", F.lit(0).cast("long")))).alias("row")).select("person", "row.*")
    items = rows.groupBy("person", "kind", "item").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("latest").alias("latest"))
    most = F.when(F.col("kind") == "favorite_color", F.struct(-F.col("n"), "item"))  # the first colour on a tie
    return items.groupBy("person").agg(
        F.count_if(F.col("kind") == "name").alias("spellings"), F.sum("n").alias("n"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.min_by("item", most).alias("usual_color"), F.max("latest").getField("favorite_color").alias("latest_color"))


def user_sums_by_partition(spark: SparkSession, root) -> DataFrame:
    """Records of each name in each partition, as a share of the partition's and
    of the name's records: whether keying by name would spread load."""
    users = _folder(spark, root).users(columns=("value",)).where(F.col("status") == OK)
    counts = users.groupBy("partition", "name").agg(F.count("*").alias("n"))
    partitions = counts.groupBy("partition").agg(F.sum("n").alias("of_partition"))  # one row for each partition
    of_name = F.sum("n").over(Window.partitionBy("name"))  # over a row for each partition at most
    return (counts.withColumn("name_share", F.col("n") / of_name).join(F.broadcast(partitions), "partition")
            .select("partition", "name", "n", (F.col("n") / F.col("of_partition")).alias("partition_share"), "name_share"))


def day_of(timestamp: str) -> Column:
    """The UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def day_ends(records: DataFrame) -> DataFrame:
    """Where each day closes in each partition: the first offset with a record of
    a later day, null while there is none."""
    firsts = records.groupBy("partition", day_of("timestamp").alias("day")).agg(F.min("offset").alias("first"))
    later = Window.partitionBy("partition").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return firsts.select("partition", "day", F.min("first").over(later).alias("closed_at"))


def restated_daily_sums(spark: SparkSession, root) -> DataFrame:
    """Per day and name the 32-bit total when the day closed, the number of
    records that came later, and the total with them."""
    f = _folder(spark, root)
    ends = day_ends(f.topic(USER_TABLE).select("partition", "offset", "timestamp"))
    users = (f.users(columns=("value", "timestamp")).where(F.col("status") == OK)
             .select("partition", "offset", day_of("timestamp").alias("day"), "name", F.col("favorite_number").cast("long").alias("number")))
    late = F.coalesce(F.col("offset") > F.col("closed_at"), F.lit(False))
    return (users.join(ends, ["partition", "day"])
            .groupBy("day", "name").agg(F.sum(F.when(~late, F.col("number"))).alias("closed"), F.count_if(late).alias("late_n"),
                                        F.sum("number").alias("exact"))
            .select("day", "name", wrap_int32("closed").alias("closed_total"), "late_n", wrap_int32("exact").alias("total")))
