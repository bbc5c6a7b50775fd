"""Jobs over the framed Avro user topic.

The sum job groups every decodable User by the ``name`` inside the value
(not the record key) and keeps a 32-bit total; the colour job drops users
whose colour is exactly 'blue' and re-shapes the rest into Color records
under the original key. Around them: decoding with quarantine, encoders,
the user table read by record key, and per-record changelogs.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import int32_bytes, utf8_bytes
from ..functions.ints import wrap_int32
from ..functions.records import compact_json, render_line, with_avro_frame
from ..functions.text import null_safe_not_equal
from ..operators.frames import OK, TOMBSTONE, decode_avro, quarantine
from ..operators.ordered import running_total
from ..operators.tables import LOG_ORDER, current_group_counts, latest_per_key
from ..schemas import COLOR_FIELDS, COLOR_SUBJECT, USER_FIELDS, USER_SUBJECT
from ..sources.registry import SchemaRegistry
from .folder import USER_TABLE, TopicFolder

USER_COLS = ["name", "favorite_number", "favorite_color"]
EXCLUDED_COLOR = "blue"


def _folder(spark, root) -> TopicFolder:
    return root if isinstance(root, TopicFolder) else TopicFolder(spark, root)


def _users(spark, root, *, statuses=(OK,), with_key=True) -> DataFrame:
    """User records with the given statuses (``key_text`` only when asked:
    the record key is then carried through the de-duplication shuffle)."""
    f = _folder(spark, root)
    u = f.users(columns=("key", "value") if with_key else ("value",))
    u = u.where(F.col("status").isin(*statuses))
    return u.select("partition", "offset", *(["key_text"] if with_key else []), "status", *USER_COLS)


# decoding ----------------------------------------------------------------

def avro_decode(spark: SparkSession, root) -> DataFrame:
    """Every user record classified; User fields for the decodable ones."""
    u = _folder(spark, root).users()
    return u.select("partition", "offset", F.col("key_text").alias("key"),
                    "schema_id", "status", *USER_COLS)


def avro_decode_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    decoded = avro_decode(spark, f)
    return {"decoded": decoded.where(F.col("status").isin(OK, TOMBSTONE)),
            "quarantine": quarantine(f.users(columns=("topic", "key", "value", "timestamp")))}


def avro_decode_strict(spark: SparkSession, root) -> DataFrame:
    """Decode the user topic, failing the job on the first undecodable record."""
    u = _folder(spark, root).users(on_error="fail")
    return u.select("partition", "offset", F.col("key_text").alias("key"),
                    "schema_id", "status", *USER_COLS)


# encoders ----------------------------------------------------------------

def primitive_encode(spark: SparkSession, root) -> DataFrame:
    """Users as string-key / int-value topic bytes: (name, favorite_number)."""
    u = _users(spark, root, with_key=False)
    return u.select("partition", "offset", utf8_bytes("name").alias("key"),
                    int32_bytes("favorite_number").alias("value"))


def avro_encode(spark: SparkSession, root) -> DataFrame:
    """Users re-framed under the subject's first User schema (v1 layout)."""
    f = _folder(spark, root)
    sid = f.registry.id_of(USER_SUBJECT, USER_FIELDS)
    u = _users(spark, f, with_key=False)
    out = with_avro_frame(u, "value", sid, [
        ("name", "string"), ("favorite_number", "int"), ("favorite_color", "string")])
    return out.select("partition", "offset", "value")


def upgraded_users(f: TopicFolder, registry: SchemaRegistry, schema_id: int | None = None) -> dict:
    """The user topic under one schema, by default the subject's latest version.

    ``topic`` has every User re-framed, fields that older versions lack at their
    defaults, and tombstones; ``quarantine`` the records that can't be read
    under that schema, with a reason. Positions, keys and times stay.
    """
    schema_id = registry.latest_id(USER_SUBJECT) if schema_id is None else schema_id
    fields = registry.avro_writers([schema_id])[schema_id]
    raw = f.records(USER_TABLE, ["topic", "key", "value", "timestamp"])
    decoded = decode_avro(raw, registry, USER_SUBJECT, fields, defaults=registry.avro_defaults(schema_id))
    kept = with_avro_frame(decoded.where(F.col("status").isin(OK, TOMBSTONE)), "framed", schema_id, fields,
                           when=F.col("status") == OK)
    return {"topic": kept.select("partition", "offset", "key", F.col("framed").alias("value"), "timestamp"),
            "quarantine": quarantine(decoded)}


def topic_export(spark: SparkSession, root) -> DataFrame:
    """Console-consumer style dump: ``key<TAB>json`` per User or tombstone."""
    u = _users(spark, root, statuses=(OK, TOMBSTONE))
    value = F.when(F.col("status") == OK, compact_json(*USER_COLS))
    return u.select("partition", "offset", render_line(F.col("key_text"), value, "\t").alias("line"))


def record_tap_outputs(spark: SparkSession, root, observation=None) -> dict:
    """The records flowing on unchanged, and an audit line per User or
    tombstone (``key: json``) for an audit sink.

    Pass a ``pyspark.sql.Observation`` to count the records passing the
    tap: the count arrives with the action that consumes them, nothing is
    collected for it.
    """
    f = _folder(spark, root)
    raw = f.records("user_topic", ["key", "value", "topic", "timestamp"])
    if observation is not None:
        raw = raw.observe(observation, F.count(F.lit(1)).alias("records"))
    decoded = f.users(raw)
    tapped = decoded.where(F.col("status").isin(OK, TOMBSTONE))
    value = F.when(F.col("status") == OK, compact_json(*USER_COLS))
    audit = tapped.select("partition", "offset", render_line(F.col("key_text"), value).alias("line"))
    return {"records": raw, "audit": audit}


def record_tap(spark: SparkSession, root) -> DataFrame:
    return record_tap_outputs(spark, root)["audit"]


# stateless transforms ----------------------------------------------------

def filter_records(spark: SparkSession, root, without: str = EXCLUDED_COLOR) -> DataFrame:
    """Users whose colour is not exactly ``without``, plus tombstones."""
    u = _users(spark, root, statuses=(OK, TOMBSTONE))
    return (u.where(null_safe_not_equal("favorite_color", without))
             .select("partition", "offset", F.col("key_text").alias("key"), *USER_COLS))


def null_safe_not_equal_flags(spark: SparkSession, root) -> DataFrame:
    u = _users(spark, root, statuses=(OK, TOMBSTONE))
    return u.select("partition", "offset", "favorite_color",
                    null_safe_not_equal("favorite_color", EXCLUDED_COLOR).alias("not_blue"))


def map_values(spark: SparkSession, root) -> DataFrame:
    """Each User value replaced by a Color(id=number, name=colour); key kept."""
    u = _users(spark, root, statuses=(OK, TOMBSTONE))
    return u.select("partition", "offset", F.col("key_text").alias("key"),
                    F.col("favorite_number").alias("color_id"),
                    F.col("favorite_color").alias("color_name"))


def rekey(spark: SparkSession, root) -> DataFrame:
    """Each User re-keyed by its name with the number as value."""
    u = _users(spark, root, with_key=False)
    return u.select("partition", "offset", F.col("name").alias("new_key"),
                    F.col("favorite_number").alias("new_value"))


def user_colors(spark: SparkSession, root, without: str = EXCLUDED_COLOR) -> DataFrame:
    """The colour branch: users of other colours than ``without`` as framed Avro Color records."""
    return colors_from(filter_records(spark, root, without),
                       _folder(spark, root).registry.id_of(COLOR_SUBJECT, COLOR_FIELDS))


def colors_from(kept: DataFrame, color_id: int) -> DataFrame:
    """Color records (and forwarded tombstones) from kept user rows
    ``partition, offset, key, name, favorite_number, favorite_color``."""
    out = with_avro_frame(kept, "value", color_id,
                          [("favorite_number", "int"), ("favorite_color", "string")],
                          when=F.col("name").isNotNull())
    return out.select("partition", "offset", "key",
                      F.col("favorite_number").alias("color_id"),
                      F.col("favorite_color").alias("color_name"), "value")


def user_colors_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    colors = user_colors(spark, f)
    topic = colors.select("partition", "offset", utf8_bytes("key").alias("key"), "value")
    return {"colors": colors, "color_topic": topic,
            "quarantine": quarantine(f.users(columns=("topic", "key", "value", "timestamp")))}


# aggregates --------------------------------------------------------------

def user_sums(spark: SparkSession, root) -> DataFrame:
    """Final table of the sum job: per name, the 32-bit wrapped total."""
    u = _users(spark, root, with_key=False).select("partition", "offset", "name", "favorite_number")
    return (u.groupBy("name").agg(F.sum(F.col("favorite_number").cast("bigint")).alias("exact"))
             .select("name", wrap_int32("exact").alias("total")))


def wrap_int32_totals(spark: SparkSession, root) -> DataFrame:
    """Per name, the exact bigint total and its 32-bit wrapped value."""
    u = _users(spark, root, with_key=False).select("partition", "offset", "name", "favorite_number")
    return (u.groupBy("name").agg(F.sum(F.col("favorite_number").cast("bigint")).alias("exact_total"))
             .select("name", "exact_total", wrap_int32("exact_total").alias("total")))


def reduce_by_key(spark: SparkSession, root) -> DataFrame:
    """Per record key (not the name), the 32-bit wrapped sum of numbers."""
    u = _users(spark, root).where(F.col("key_text").isNotNull())
    return (u.groupBy(F.col("key_text").alias("key"))
             .agg(F.sum(F.col("favorite_number").cast("bigint")).alias("exact"))
             .select("key", wrap_int32("exact").alias("total")))


def count_by(spark: SparkSession, root) -> DataFrame:
    """User records per favourite colour over all history."""
    u = _users(spark, root, with_key=False).select("partition", "offset", "favorite_color")
    return u.groupBy("favorite_color").agg(F.count(F.lit(1)).alias("n"))


def user_sum_changelog(spark: SparkSession, root) -> DataFrame:
    """The sum topic as emitted: after every User, the name's running total."""
    return sum_changelog_from(_users(spark, root, with_key=False))


def sum_changelog_from(users: DataFrame) -> DataFrame:
    """Running 32-bit totals per name from decoded User rows."""
    u = users.select("partition", "offset", "name", "favorite_number")
    run = running_total(u, ["name"], LOG_ORDER, F.col("favorite_number"), "exact")
    return run.select("partition", "offset", "name", wrap_int32("exact").alias("total"),
                      int32_bytes(wrap_int32("exact")).alias("value"))


def user_sums_outputs(spark: SparkSession, root) -> dict:
    f = _folder(spark, root)
    log = user_sum_changelog(spark, f)
    return {"sums": user_sums(spark, f),
            "sum_topic": log.select("partition", "offset", utf8_bytes("name").alias("key"), "value"),
            "quarantine": quarantine(f.users(columns=("topic", "key", "value", "timestamp")))}


def aggregate_changelog(spark: SparkSession, root) -> DataFrame:
    """Running count per colour after each User record, in log order."""
    u = _users(spark, root, with_key=False).select("partition", "offset", "favorite_color")
    return (running_total(u, ["favorite_color"], LOG_ORDER, F.lit(1), "n")
            .select("partition", "offset", "favorite_color", "n"))


# the user table (keyed by record key) ------------------------------------

def _keyed_users(spark, root, distinct: bool = True) -> DataFrame:
    """Records taking part in the user table: non-null key, User or tombstone.

    Latest-value results cannot be changed by repeated archive rows, so the
    table jobs pass ``distinct=False`` and skip the de-duplication shuffle.
    """
    f = _folder(spark, root)
    raw = None if distinct else f.topic(USER_TABLE).select("partition", "offset", "key", "value")
    u = f.users(raw).where(F.col("key_text").isNotNull() & F.col("status").isin(OK, TOMBSTONE))
    return u.select("partition", "offset", F.col("key_text").alias("key"), "status", *USER_COLS)


def table_changelog(spark: SparkSession, root) -> DataFrame:
    """Upserts and deletes of the user table, one per keyed User or tombstone."""
    u = _keyed_users(spark, root)
    return u.select("partition", "offset", "key", *USER_COLS)


def user_table(spark: SparkSession, root) -> DataFrame:
    """Latest User per record key; keys whose latest record deletes are absent."""
    latest = latest_per_key(_keyed_users(spark, root, distinct=False), ["key"], USER_COLS,
                            LOG_ORDER, is_delete=F.col("status") == TOMBSTONE)
    return latest.where(~F.col("deleted")).select("key", *USER_COLS)


def user_color_count(spark: SparkSession, root) -> DataFrame:
    """Keys whose current User has each colour; emptied colours stay at 0."""
    keyed = _keyed_users(spark, root, distinct=False)
    return current_group_counts(keyed, "key", "favorite_color", LOG_ORDER,
                                is_delete=F.col("status") == TOMBSTONE)


def fan_out_outputs(spark: SparkSession, root) -> dict:
    """One read of the user topic feeding both branches: the running sums
    and the colour records.

    The topic is read, de-duplicated and decoded once into a staged table
    of Users and tombstones; both branches read that table.
    """
    from ..session import stage
    f = _folder(spark, root)
    shared = stage(_users(spark, f, statuses=(OK, TOMBSTONE)), "user-fan-out")
    sums = sum_changelog_from(shared.where(F.col("status") == OK))
    kept = (shared.where(null_safe_not_equal("favorite_color", EXCLUDED_COLOR))
                  .select("partition", "offset", F.col("key_text").alias("key"), *USER_COLS))
    colors = colors_from(kept, f.registry.id_of(COLOR_SUBJECT, COLOR_FIELDS))
    return {"sums": sums, "colors": colors}


def fan_out(spark: SparkSession, root) -> DataFrame:
    """Both branches of the user job side by side, tagged by branch: the
    sum branch's final totals and the colour branch's Color records."""
    out = fan_out_outputs(spark, root)
    sums = out["sums"].select(F.lit("sum").alias("branch"), "partition", "offset",
                              F.col("name").alias("key"), F.col("total").alias("number"),
                              F.lit(None).cast("string").alias("color"), "value")
    colors = out["colors"].select(F.lit("color").alias("branch"), "partition", "offset", "key",
                                  F.col("color_id").alias("number"),
                                  F.col("color_name").alias("color"), "value")
    return sums.unionByName(colors)
