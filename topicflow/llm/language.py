"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent one- to three-letter sequences of a language
(or of one text) by falling frequency. A text gets the language whose profile
is nearest by out-of-place distance: how far, summed over the text's n-grams,
each one's rank lies from its rank in the language.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.columns import fold_of, free_name, schema_with, table

PROFILE = 300
UNKNOWN = "und"
_GAP = 32
_COUNTED_AT_ONCE = 300_000  # characters
_COMPARED_AT_ONCE = 100  # texts
_LAST_LETTER = 0x323B0
_BITS = 21  # of a letter within an n-gram


def _letters() -> np.ndarray:
    """Each letter's own number, and a gap for all other characters; the last entry stands for those beyond."""
    return np.array([i if chr(i).isalpha() else _GAP for i in range(_LAST_LETTER)] + [_GAP])


def _without_last_letter(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left of ascending n-grams without their last letter, each once, with the sum of its counts."""
    shorter = grams >> _BITS
    first = np.flatnonzero(np.concatenate(([True], shorter[1:] != shorter[:-1])))
    return shorter[first], np.add.reduceat(counts, first)


def grams_of(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All one- to three-letter sequences within words of a text, as ascending
    numbers, and how often each occurs; a gap on either side of a word counts
    as a letter of longer ones.

    Every letter begins a sequence of three, so that only these are counted in
    the text; counts of shorter ones are sums of theirs.
    """
    codes = letters.take(np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32), mode="clip")
    threes, of_threes = np.unique((codes[:-2] << _BITS | codes[1:-1]) << _BITS | codes[2:], return_counts=True)
    twos, of_twos = _without_last_letter(threes, of_threes)
    ones, of_ones = _without_last_letter(twos, of_twos)
    within = np.concatenate((ones != _GAP, twos != (_GAP << _BITS | _GAP), (threes >> _BITS) % (1 << _BITS) != _GAP))
    return np.concatenate((ones, twos, threes))[within], np.concatenate((of_ones, of_twos, of_threes))[within]


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent of ascending n-grams, most frequent first; of
    equally frequent ones, the smaller number first."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def distance(profiles: list[np.ndarray], ranks: tuple[np.ndarray, np.ndarray], size: int = PROFILE) -> np.ndarray:
    """Out-of-place distance of each text's profile from a language, 0 to 1.

    ``ranks``: the language's n-grams in ascending order, and their ranks.
    """
    grams, places = ranks
    lengths = np.array([len(x) for x in profiles])
    begins = np.cumsum(lengths) - lengths
    all_grams = np.concatenate(profiles)
    own_places = np.arange(len(all_grams)) - np.repeat(begins, lengths)
    at = np.minimum(np.searchsorted(grams, all_grams), len(grams) - 1)
    off = np.where(grams[at] == all_grams, np.abs(places[at] - own_places), size)
    return np.add.reduceat(off, begins) / (size * lengths)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language, counted over all of its texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        texts: dict[str, list[str]] = {}

        def add(name: str) -> None:
            found, n = grams_of(" ".join(texts.pop(name)), letters)
            old, m = sums.get(name, (found[:0], n[:0]))
            both, at = np.unique(np.concatenate((old, found)), return_inverse=True)
            sums[name] = both, np.bincount(at, np.concatenate((m, n)), len(both)).astype(np.int64)

        waiting: dict[str, int] = {}
        for batch in batches:
            for words, name in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                text = words.as_py() or ""
                texts.setdefault(name, []).append(text)
                waiting[name] = waiting.get(name, 0) + len(text)
                if waiting[name] >= _COUNTED_AT_ONCE:
                    add(name)
                    waiting[name] = 0
        for name in list(texts):
            add(name)
        for name, (found, n) in sums.items():
            yield pa.record_batch({"lang": pa.array([name] * len(found), pa.string()), "gram": found, "n": n})

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).toPandas()
    return {str(name): rows.sort_values("place")["gram"].to_numpy(np.int64)
            for name, rows in top.groupby("lang") if (rows["gram"] != _GAP).any()}


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                  pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the columns ``pred`` and ``score`` (1 less the distance).

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if there are no profiles. Equally near languages: the first by name.
    Columns of these names are replaced; all others pass through.
    """
    languages = []
    for name in sorted(profiles):
        order = np.argsort(profiles[name])
        languages.append((name, (profiles[name][order], order)))
    kept = docs.drop(pred, score)

    def judge(texts: pa.Array, letters: np.ndarray) -> list[tuple[str, float]]:
        profiles = [ranked(*grams_of(words.as_py() or "", letters)) for words in texts]
        found = [(UNKNOWN, 0.0)] * len(profiles)
        some = [i for i, profile in enumerate(profiles) if len(profile) and languages]
        if some:
            away = np.array([distance([profiles[i] for i in some], ranks) for _, ranks in languages])
            for i, nearest, least in zip(some, away.argmin(axis=0), away.min(axis=0), strict=True):
                found[i] = languages[nearest][0], 1 - least
        return found

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            texts = batch.column(at)
            found = [x for i in range(0, len(texts), _COMPARED_AT_ONCE) for x in judge(texts[i:i + _COMPARED_AT_ONCE], letters)]
            yield pa.record_batch([*batch.columns, pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())],
                                  [*batch.schema.names, pred, score])

    at = kept.columns.index(text)
    return kept.mapInArrow(identify, schema_with(kept, **{pred: T.StringType(), score: T.DoubleType()}))


def keep_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang", pred: str | None = None,
                         score: str | None = None) -> DataFrame:
    """``docs`` without the texts that have no letter, and with the nearest
    language in ``lang`` where that is null.

    Every text is compared, also where ``lang`` is set. With ``pred`` and
    ``score``, columns of these names hold the nearest language and the score
    of each text, which shows those that seem to be in another language than
    the one they came with. Where no row names a language, there is none to
    compare with, and ``lang`` stays null.
    """
    found_pred, found_score = pred or free_name(docs, "lang_pred"), score or free_name(docs, "lang_score")
    found = with_language(docs.where(F.col(text).rlike(r"\p{L}")), learn_profiles(docs, text, lang), text, found_pred, found_score)
    told = F.nullif(F.col(found_pred), F.lit(UNKNOWN)).cast(docs.select(lang).schema[0].dataType)
    unasked = [name for name, asked in ((found_pred, pred), (found_score, score)) if not asked]
    return found.withColumn(lang, F.coalesce(F.col(lang), told)).drop(*unasked)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold_of("doc_id", 4) == 2).alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")
