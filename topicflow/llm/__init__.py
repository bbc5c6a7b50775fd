"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to a folder of
tables. Shared helpers: ``columns`` (names, hash folds), ``words`` (hashing
the words of Arrow text columns) and ``tally`` (counting keys over a corpus
and handing the counts back to the documents that asked).
"""
from __future__ import annotations

import sys

from pyspark import cloudpickle

# executors get this code with each job and need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
