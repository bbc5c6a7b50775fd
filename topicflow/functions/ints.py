"""Integer arithmetic with Java int semantics."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def wrap_int32(col) -> Column:
    """Reduce an exact (bigint) total to a signed 32-bit int modulo 2^32.

    Java's ``Integer::sum`` wraps on every step; wrapping the exact sum once
    gives the same value, so aggregates sum in bigint and wrap at the end.
    """
    v = F.col(col) if isinstance(col, str) else col
    return (F.pmod(v.cast("bigint") + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")
