"""Building, encoding and rendering records.

The encoders work on DataFrames: each field's integer (zig-zag value or
length) is computed once in its own projection, and the byte layout is then
built from those plain columns. Catalyst keeps a projection separate when
inlining it would repeat a non-trivial expression, so no field is encoded
more than once per row.
"""
from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .binary import BYTE_TABLE_SQL, frame_header, utf8_bytes, varint_sql, zigzag


_tmp_ids = itertools.count()


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_avro_frame(df: DataFrame, out_col: str, schema_id: int, fields,
                    when: Column | None = None) -> DataFrame:
    """Add ``out_col``: a framed Avro value (magic byte, schema id, body).

    ``fields`` is [(Column or name, type)] in schema order; ints and longs
    are zig-zag varints, strings a zig-zag length plus UTF-8 bytes. The
    value is null where ``when`` is false or any field is null.
    """
    tag = next(_tmp_ids)
    table = f"_t{tag}"
    df = df.withColumn(table, F.expr(BYTE_TABLE_SQL))
    temps, parts = [table], [frame_header(schema_id)]
    for i, (col, typ) in enumerate(fields):
        z = f"_z{tag}_{i}"
        if typ == "string":
            b = f"_b{tag}_{i}"
            df = df.withColumn(b, utf8_bytes(_c(col)))
            df = df.withColumn(z, zigzag(F.octet_length(b)))
            parts += [F.expr(varint_sql(z, table)), F.col(b)]
            temps += [b, z]
        elif typ in ("int", "long"):
            df = df.withColumn(z, zigzag(_c(col)))
            parts.append(F.expr(varint_sql(z, table)))
            temps.append(z)
        else:
            raise ValueError(f"unsupported Avro type {typ!r}")
    value = F.concat(*parts)
    if when is not None:
        value = F.when(when, value)
    return df.withColumn(out_col, value).drop(*temps)


def with_proto_frame(df: DataFrame, out_col: str, schema_id: int, fields,
                     when: Column | None = None) -> DataFrame:
    """Add ``out_col``: a framed proto3 value (magic byte, schema id,
    index byte 0, canonical body).

    ``fields`` is [(number, Column or name, type)] in field order. Zero
    numbers and empty strings are left out; integers are varints, with
    negatives as 64-bit two's complement (ten bytes); strings are
    length-prefixed UTF-8.
    """
    tag = next(_tmp_ids)
    table = f"_t{tag}"
    df = df.withColumn(table, F.expr(BYTE_TABLE_SQL))
    temps, parts = [table], [frame_header(schema_id, index_byte=True)]
    for i, (num, col, typ) in enumerate(fields):
        v = f"_p{tag}_{i}"
        if typ == "string":
            b = f"_b{tag}_{i}"
            df = df.withColumn(b, utf8_bytes(_c(col)))
            df = df.withColumn(v, F.octet_length(b).cast("bigint"))
            key = F.unhex(F.lit(format((num << 3) | 2, "02x")))
            parts.append(F.when(F.col(v) > 0, F.concat(key, F.expr(varint_sql(v, table)), F.col(b)))
                         .otherwise(F.lit(b"")))
            temps += [b, v]
        else:
            df = df.withColumn(v, _c(col).cast("bigint"))
            key = F.unhex(F.lit(format(num << 3, "02x")))
            parts.append(F.when(F.col(v) != 0, F.concat(key, F.expr(varint_sql(v, table))))
                         .otherwise(F.lit(b"")))
            temps.append(v)
    value = F.concat(*parts)
    if when is not None:
        value = F.when(when, value)
    return df.withColumn(out_col, value).drop(*temps)


def compact_json(*cols) -> Column:
    """Compact JSON object of the given columns in order (non-ASCII kept as is)."""
    return F.to_json(F.struct(*[_c(c) for c in cols]))


def render_line(key_text: Column, value_json: Column, sep: str = ": ") -> Column:
    """``key + sep + value`` with 'null' for a missing key or value."""
    return F.concat(F.coalesce(key_text, F.lit("null")), F.lit(sep),
                    F.coalesce(value_json, F.lit("null")))
