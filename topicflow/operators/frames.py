"""Decoding framed records and classifying the ones that do not decode.

A framed value is: magic byte 0, a 4-byte big-endian schema id, then the
body (for Protobuf, a message-index byte 0 comes first). Every record gets
a ``status``; the first that applies wins:

    tombstone       the value is null (a delete, not an error)
    short           too few bytes for the header
    bad_magic       byte 0 is not 0
    unknown_schema  the id is not in the registry
    wrong_schema    a registered id, but not one of this topic's subject
                    (Protobuf: or the index byte is not 0)
    bad_body        the body does not decode completely under the writer schema
    ok              decoded

Header checks are JVM expressions; only the body goes through the
Arrow-vectorised decoder.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import be_int32, utf8_text
from ..functions.wire import decode_avro_bodies, decode_proto_bodies, with_decoded_bodies
from ..schemas import PROTO_MOVIE_FIELDS
from ..sources.registry import SchemaRegistry

OK = "ok"
TOMBSTONE = "tombstone"
BAD_STATUSES = ("short", "bad_magic", "unknown_schema", "wrong_schema", "bad_body")


def frame_schema_id(value: Column) -> Column:
    """Bytes 1-4 as a signed big-endian int, when the value has 5+ bytes."""
    return F.when(F.octet_length(value) >= 5, be_int32(F.substring(value, 2, 4)))


def header_status(value: Column, schema_id: Column, registered, own, index_byte: bool) -> Column:
    """Status from the header alone (null when the body still needs decoding)."""
    min_len = 6 if index_byte else 5
    st = (F.when(value.isNull(), F.lit(TOMBSTONE))
          .when(F.octet_length(value) < min_len, F.lit("short"))
          .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit("bad_magic"))
          .when(~schema_id.isin(list(registered)), F.lit("unknown_schema")))
    wrong = ~schema_id.isin(list(own))
    if index_byte:
        wrong = wrong | (F.substring(value, 6, 1) != F.unhex(F.lit("00")))
    return st.when(wrong, F.lit("wrong_schema"))


def decode_avro(df: DataFrame, registry: SchemaRegistry, subject: str, reader_fields,
                value: str = "value", own_ids=None, on_error: str = "quarantine", defaults: dict | None = None) -> DataFrame:
    """Add ``schema_id``, ``status`` and the reader fields (null unless ok).

    Writer schemas are the registry's schemas of ``subject`` (or
    ``own_ids``); their fields are matched to ``reader_fields`` by name, so
    a newer writer version with extra fields decodes to the same columns.
    A reader field that a writer version lacks takes its value in ``defaults``;
    without one, records of that version are ``wrong_schema``.
    ``on_error="quarantine"`` keeps undecodable records with their status
    (see :func:`quarantine`); ``"fail"`` fails the job on the first one.
    """
    own = list(own_ids) if own_ids is not None else registry.ids_for(subject)
    defaults = defaults or {}
    needed = {n for n, _ in reader_fields if n not in defaults}
    writers = {int(k): [tuple(f) for f in fs] for k, fs in registry.avro_writers(own).items()
               if needed <= {n for n, _ in fs}}
    own = list(writers)
    reader = [tuple(f) for f in reader_fields]

    def decode(values, ids):
        return decode_avro_bodies(values, ids, writers, reader)

    v = F.col(value)
    out = with_decoded_bodies(df.withColumn("schema_id", frame_schema_id(v)), value, "schema_id",
                              decode, reader)
    status = header_status(v, F.col("schema_id"), registry.ids, own, False)
    out = out.withColumn("status", F.coalesce(status, F.when(F.col("_body.ok"), F.lit(OK))
                                              .otherwise(F.lit("bad_body"))))
    ok = F.col("status") == OK
    for name, typ in reader_fields:
        f = F.col(f"_body.{name}")
        f = utf8_text(f) if typ == "string" else f
        lacking = [i for i, fields in writers.items() if name not in {n for n, _ in fields}]
        if lacking:
            f = F.when(F.col("schema_id").isin(lacking), F.lit(defaults[name])).otherwise(f)
        out = out.withColumn(name, F.when(ok, f))
    return _on_error(out.drop("_body"), on_error)


def _on_error(decoded: DataFrame, on_error: str) -> DataFrame:
    if on_error == "quarantine":
        return decoded
    if on_error == "fail":
        return fail_on_bad(decoded)
    raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")


def decode_proto(df: DataFrame, registry: SchemaRegistry, subject: str,
                 fields=PROTO_MOVIE_FIELDS, value: str = "value", own_ids=None,
                 on_error: str = "quarantine") -> DataFrame:
    """Protobuf counterpart of :func:`decode_avro` (proto3 wire format).

    Strings must be valid UTF-8, as proto3 requires; otherwise bad_body.
    """
    own = list(own_ids) if own_ids is not None else registry.ids_for(subject)
    fields = {int(k): tuple(f) for k, f in sorted(fields.items())}

    def decode(values):
        return decode_proto_bodies(values, fields)

    v = F.col(value)
    out = with_decoded_bodies(df.withColumn("schema_id", frame_schema_id(v)), value, None,
                              decode, list(fields.values()))
    body_ok = F.col("_body.ok")
    for _, (name, typ) in fields.items():
        if typ == "string":
            body_ok = body_ok & F.is_valid_utf8(F.col(f"_body.{name}").cast("string"))
    status = header_status(v, F.col("schema_id"), registry.ids, own, True)
    out = out.withColumn("status", F.coalesce(status, F.when(body_ok, F.lit(OK))
                                              .otherwise(F.lit("bad_body"))))
    ok = F.col("status") == OK
    for _, (name, typ) in fields.items():
        f = F.col(f"_body.{name}")
        out = out.withColumn(name, F.when(ok, f.cast("string") if typ == "string" else f))
    return _on_error(out.drop("_body"), on_error)


def quarantine(decoded: DataFrame, columns=("topic", "partition", "offset", "key", "value",
                                           "timestamp")) -> DataFrame:
    """Records that did not decode, with their bytes, position and reason."""
    cols = [c for c in columns if c in decoded.columns]
    return (decoded.where(F.col("status").isin(*BAD_STATUSES))
                   .select(*cols, F.col("status").alias("reason")))


def fail_on_bad(decoded: DataFrame) -> DataFrame:
    """Make the first undecodable record fail the query, as a stream that
    stops on a deserialization error does. Rows pass through unchanged."""
    bad = F.col("status").isin(*BAD_STATUSES)
    # a filter, unlike a projected column, is evaluated whatever the caller selects
    return decoded.where(
        F.when(bad, F.raise_error(F.concat(
            F.lit("undecodable record at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("status"))))
        .otherwise(F.lit(True)))
