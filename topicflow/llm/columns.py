"""Small DataFrame helpers shared by the corpus operators."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def fold_of(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's decimal text modulo ``folds``.

    A null key counts as empty text.
    """
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def schema_with(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` and more columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])


def parts_of(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive whole texts, about so many characters at a time; null is empty."""
    part, size = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    yield part


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Lists of ids, each given as the bytes of 32-bit integers."""
    offsets = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
    flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets), flat)
