"""Strict JSON field extraction for console input, on Spark's VARIANT type.

A console line is valid when, trimmed of outer whitespace, it is exactly one
JSON object (no trailing commas, comments, duplicate names or trailing
content) holding every declared field with the declared JSON type:
strings for string fields, and integer literals in range for int (32-bit)
and long (64-bit) fields -- no nulls, fractions, exponents or quoted numbers.
Extra members are ignored and member order is free.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace: Unicode spaces, line and paragraph separators, and the
# ASCII control separators that text tools also treat as blank.
_OUTER_SPACE = r"^[\s\x1c-\x1f\x85\p{Z}]+|[\s\x1c-\x1f\x85\p{Z}]+$"
_INT_RANGE = {"int": (-(1 << 31), (1 << 31) - 1), "long": (-(1 << 63), (1 << 63) - 1)}


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _OUTER_SPACE, "")


def parse_object(line: Column) -> Column:
    """The line as a VARIANT object, or null when it is not exactly one
    strict JSON object."""
    t = trimmed(line)
    v = F.try_parse_json(t)
    # The parser stops after the first complete value, so trailing text is
    # caught by parsing "[line,0]": exactly one value before the 0 gives a
    # two-element array; anything after the object breaks or changes it.
    whole = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))
    one_value = F.array_size(F.try_variant_get(whole, "$", "array<variant>")) == 2
    is_object = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    return F.when(t.startswith("{") & t.endswith("}") & one_value & is_object, v)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field_ok(v: Column, name: str, typ: str) -> Column:
    """Whether the object holds ``name`` with the JSON type of ``typ``."""
    member = F.try_variant_get(v, _path(name), "variant")
    kind = F.schema_of_variant(member)
    if typ == "string":
        return F.coalesce(kind == "STRING", F.lit(False))
    lo, hi = _INT_RANGE[typ]
    val = F.try_variant_get(v, _path(name), "bigint")
    return F.coalesce((kind == "BIGINT") & val.between(lo, hi), F.lit(False))


def field_value(v: Column, name: str, typ: str) -> Column:
    spark_type = {"string": "string", "int": "int", "long": "bigint"}[typ]
    return F.try_variant_get(v, _path(name), spark_type)
