"""State of streaming jobs: the positions already read.

Archives may repeat a record. The positions seen are kept as one bitmap for
each partition and range of offsets, so this state grows by a bit for each
offset instead of a row for each record.
"""
from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd

try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

OFFSETS_PER_BITMAP = 1 << 14


def unseen(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function over the records of one range of offsets: passes on the
    first record of each offset and marks it in the range's bitmap."""
    seen = np.zeros(OFFSETS_PER_BITMAP, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
    for pdf in pdfs:
        at = pdf["offset"].to_numpy() % OFFSETS_PER_BITMAP
        first = np.unique(at, return_index=True)[1]
        new = first[seen[at[first]] == 0]
        seen[at[new]] = 1
        yield pdf.iloc[new].drop(columns="span")
    state.update((np.packbits(seen).tobytes(),))


def first_seen(records, log=("partition",)):
    """A stream's records without those whose position came before, in any
    micro-batch: an offset in the ``log`` that these columns name. No number in
    ``records`` may be null."""
    from pyspark.sql import functions as F
    from pyspark.sql.streaming.state import GroupStateTimeout

    # as numbers, times of any year pass through pandas unchanged
    times = [name for name, kind in records.dtypes if kind == "timestamp"]
    records = records.withColumns({c: F.unix_micros(c) for c in times})
    spans = records.withColumn("span", F.floor(F.col("offset") / OFFSETS_PER_BITMAP))
    new = spans.groupBy(*log, "span").applyInPandasWithState(
        unseen, records.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return new.withColumns({c: F.timestamp_micros(c) for c in times})
