"""Byte-level codecs as Spark Column expressions.

Topic keys and values are raw bytes. These helpers turn them into text and
integers and back, entirely with built-in functions so that they stay in the
JVM and inside whole-stage code generation.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col) -> Column:
    """Decode UTF-8 bytes to text; each ill-formed subsequence becomes U+FFFD.

    Null stays null and empty bytes give ''. Valid UTF-8 round-trips exactly.
    """
    return F.make_valid_utf8(_c(col).cast("string"))


def utf8_bytes(col) -> Column:
    """Text as its UTF-8 bytes (null stays null); Spark strings are UTF-8
    internally, so this is a plain cast."""
    return _c(col).cast("binary")


def be_unsigned(col) -> Column:
    """Big-endian unsigned value of up to 7 bytes as a bigint."""
    return F.conv(F.hex(_c(col)), 16, 10).cast("bigint")


def be_int32(col) -> Column:
    """4 bytes, big-endian two's complement, as an int (null if not 4 bytes)."""
    b = _c(col)
    u = be_unsigned(b)
    return F.when(F.octet_length(b) == 4,
                  F.when(u >= _TWO_31, u - _TWO_32).otherwise(u).cast("int"))


def be_int64(col) -> Column:
    """8 bytes, big-endian two's complement, as a bigint (null if not 8 bytes)."""
    b = _c(col)
    # conv with a negative target base reads the hex digits as a signed 64-bit value
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def int32_bytes(col) -> Column:
    """An int as 4 big-endian two's complement bytes."""
    v = _c(col).cast("bigint")
    return F.unhex(F.lpad(F.hex(F.pmod(v, F.lit(_TWO_32))), 8, "0"))


def int64_bytes(col) -> Column:
    """A bigint as 8 big-endian two's complement bytes."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def frame_header(schema_id: int, index_byte: bool = False) -> Column:
    """The wire-format header: magic byte 0, 4-byte schema id, and for
    Protobuf a message-index byte 0 (first message of the file)."""
    h = "00" + format(schema_id & 0xFFFFFFFF, "08x") + ("00" if index_byte else "")
    return F.unhex(F.lit(h))


# The 256 one-byte binaries X'00' .. X'FF' as a SQL array literal.
BYTE_TABLE_SQL = "array(" + ", ".join(f"X'{i:02X}'" for i in range(256)) + ")"


def _byte_table() -> Column:
    """The byte table as a constant array (folded to one literal)."""
    return F.expr(BYTE_TABLE_SQL)


def varint_sql(name: str, table: str) -> str:
    """SQL of :func:`varint` for the bigint column ``name``, picking bytes
    from the array column ``table`` (see ``BYTE_TABLE_SQL``). Built as one
    SQL string, so constructing it costs one call into the JVM."""
    u = f"CAST(`{name}` AS BIGINT)"
    slots = []
    for k in range(10):
        rest = f"shiftrightunsigned({u}, {7 * k})"
        more = "false" if k == 9 else f"(shiftrightunsigned({u}, {7 * (k + 1)}) != 0)"
        byte = f"(({rest} & 127) | (CASE WHEN {more} THEN 128 ELSE 0 END))"
        pick = f"element_at(`{table}`, CAST({byte} + 1 AS INT))"
        slots.append(pick if k == 0 else f"(CASE WHEN {rest} != 0 THEN {pick} ELSE X'' END)")
    return "concat(" + ", ".join(slots) + ")"


def varint(col) -> Column:
    """Base-128 varint of a bigint read as unsigned 64-bit (little-endian groups).

    Ten fixed byte slots, each picked from a constant byte table, so the whole
    thing is one code-generated expression without string round trips.
    Pass a plain column: the input is referenced once per slot.
    """
    u = _c(col).cast("bigint")
    table = _byte_table()
    parts = []
    for k in range(10):
        rest = F.shiftrightunsigned(u, 7 * k)
        # the tenth byte is always the last (a shift by 70 would wrap to 6)
        more = F.lit(False) if k == 9 else F.shiftrightunsigned(u, 7 * (k + 1)) != 0
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        keep = F.lit(True) if k == 0 else rest != 0
        parts.append(F.when(keep, F.element_at(table, (byte + 1).cast("int")))
                     .otherwise(F.lit(b"")))
    return F.concat(*parts)


def zigzag(col) -> Column:
    """Zig-zag map of a signed bigint to the unsigned varint domain."""
    v = _c(col).cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def zigzag_varint(col) -> Column:
    """Avro's encoding of int and long: zig-zag, then varint."""
    return varint(zigzag(col))


def length_prefixed(bytes_col, prefix=zigzag_varint) -> Column:
    """Bytes preceded by their length (Avro: zig-zag varint; Protobuf: varint)."""
    b = _c(bytes_col)
    return F.concat(prefix(F.octet_length(b)), b)
