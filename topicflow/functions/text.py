"""Text rules of the word-count and colour jobs, as Column expressions."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator class of the word-count tokenizer: a run of anything except ASCII
# letters, digits and underscore (the JDK's ASCII-only \W).
NON_WORD = "[^A-Za-z0-9_]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lowercase(col) -> Column:
    """Unicode default lower-casing, no locale; null stays null."""
    return F.lower(_c(col))


def tokenize(col) -> Column:
    """Split on runs of non-word characters with the JDK's String.split rules.

    Trailing empty tokens are dropped and a leading one is kept; '' gives
    [''] and a string of separators only gives []. Null gives null.
    """
    s = _c(col)
    parts = F.split(s, NON_WORD, -1)
    kept = F.filter(parts, lambda t, i: (t != F.lit("")) | (i == 0))
    has_word = F.regexp_like(s, F.lit("[A-Za-z0-9_]"))
    return (F.when(s.isNull(), F.lit(None))
            .when(s == F.lit(""), F.array(F.lit("")))
            .when(~has_word, F.array().cast("array<string>"))
            .otherwise(kept))


def null_safe_not_equal(col, literal) -> Column:
    """True unless the value equals ``literal`` exactly; a null value is
    different (true), and the result is never null."""
    return ~_c(col).eqNullSafe(F.lit(literal))
