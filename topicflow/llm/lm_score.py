"""Language-model scores of texts by deleted interpolation.

The model mixes a word-pair estimate with a word estimate:

    p(w | h) = L(h) * c(h, w) / c(h) + (1 - L(h)) * (c(w) + 0.1) / (N + 0.1 * (V + 1))

The second part is itself the mixture of a maximum-likelihood word estimate
and a uniform one. The weight L depends on how frequent the context h is (a
bucket for each power of two). The weights are learned by
expectation-maximisation on held-out counts: every training token in turn is
taken out of the counts that predict it.

Counts cover all training texts. They stay distributed: chunks of documents
ask for the counts of their own words and pairs (see ``tally``). Each document
is kept once with the exact counts of its tokens, from which both the weights
and all scores follow. Only the learning groups tokens, by context bucket and by
the ratio of the two estimates in steps of 1.6 %.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.columns import fold_of, table
from topicflow.llm.tally import answer_of, distinct, in_chunks, pack, tally, unpack
from topicflow.llm.words import follow, hash_all
from topicflow.session import stage

_END = np.uint64(0x5851F42D4C957F2C)  # closes every text, and stands before its first word
_EVEN = np.uint64(2**64 - 2)
_BUCKETS, _LEVELS, _LOWEST = 16, 4096, -90.0
_STEP = 96 / _LEVELS
_AT_ONCE = 1_000_000  # tokens
_COUNTED = pa.schema([("doc_id", pa.int64()), ("trains", pa.bool_()), ("n_tokens", pa.int64()), ("vocabulary", pa.int64()),
                      ("words", pa.binary()), ("pairs", pa.binary())])


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token of a chunk: its key, its pair's key, its context's key,
    and its text's number; every text ends with one more token."""
    hashes, first = hash_all(table["text"], lower=True)
    words = np.insert(hashes & _EVEN, first[1:], _END & _EVEN)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    context = np.concatenate(([_END & _EVEN], words[:-1]))
    return words, follow(context, words) | np.uint64(1), context, of


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, _, of = _tokens(table)
    trains = table["trains"].to_numpy().astype(float)[of]
    return distinct(np.concatenate((words, pairs)), np.concatenate((trains, trains)))


def _counted(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document of a chunk with the training counts of its tokens, and of
    the pairs that they form with the token before."""
    if not len(table):
        return _COUNTED.empty_table()
    words, pairs, _, of = _tokens(table)
    keys = np.unique(np.concatenate((words, pairs)))
    counts = answer_of(answers)
    cuts = np.searchsorted(of, np.arange(1, len(table)))

    def counts_of(tokens: np.ndarray) -> pa.Array:
        return pa.array([pack(x) for x in np.split(counts[np.searchsorted(keys, tokens)], cuts)], pa.binary())

    return pa.table({"doc_id": table["doc_id"], "trains": table["trains"], "n_tokens": np.bincount(of, minlength=len(table)),
                     "vocabulary": [sum(answers["distinct"].to_pylist())] * len(table),
                     "words": counts_of(words), "pairs": counts_of(pairs)}, schema=_COUNTED)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)), _BUCKETS - 1).astype(np.int64)


def _contexts(words: np.ndarray) -> np.ndarray:
    """Counts of the tokens before: the opening mark counts as often as the
    closing one, which is a text's last token."""
    return np.roll(words, 1)


def probabilities(words: np.ndarray, pairs: np.ndarray, contexts: np.ndarray, weights: np.ndarray, size: float) -> np.ndarray:
    """The model's probability of tokens with these counts.

    ``size`` is the denominator of the word estimate. After a context that the
    training texts lack there is no pair estimate, and the word estimate has all
    the weight.
    """
    weight = np.where(contexts > 0, weights[_bucket(contexts)], 0.0)
    return weight * pairs / np.maximum(contexts, 1) + (1 - weight) * (words + 0.1) / size


def _held_out_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many tokens have each context bucket and estimate ratio when they are
    left out of the counts themselves."""
    totals, waiting, size = np.zeros(_BUCKETS * _LEVELS, np.int64), [], 0
    for batch in batches:
        for w, p in zip(batch["words"], batch["pairs"], strict=True):
            words = unpack(w.as_py(), np.int64)
            context, pairs = _contexts(words) - 1, unpack(p.as_py(), np.int64) - 1
            known = context > 0
            context, pairs, words = context[known], pairs[known], words[known] - 1
            with np.errstate(divide="ignore"):
                level = np.clip(np.rint((np.log2(pairs / context / (words + 0.1)) - _LOWEST) / _STEP), 1, _LEVELS - 1)
            waiting.append(_bucket(context) * _LEVELS + np.where(pairs > 0, level, 0).astype(np.int64))
            size += len(context)
            if size >= _AT_ONCE:
                totals += np.bincount(np.concatenate(waiting), minlength=len(totals))
                waiting, size = [], 0
    if waiting:
        totals += np.bincount(np.concatenate(waiting), minlength=len(totals))
    used = np.flatnonzero(totals)
    yield pa.record_batch({"code": used, "n": totals[used]})


def _ratios(size: float) -> np.ndarray:
    """Pair estimate over word estimate for every code; 0 where unseen."""
    level = np.arange(_BUCKETS * _LEVELS) % _LEVELS
    return np.where(level > 0, size * 2.0 ** (_LOWEST + level * _STEP), 0.0)


def learn_weights(counts: np.ndarray, ratios: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of the pair estimate in each context bucket, by
    expectation-maximisation on the codes of held-out tokens."""
    counts, ratios = counts.reshape(_BUCKETS, _LEVELS), ratios.reshape(_BUCKETS, _LEVELS)
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(rounds):
        mixed = weights[:, None] * ratios
        weights = (counts * mixed / (mixed + 1 - weights[:, None])).sum(1) / np.maximum(counts.sum(1), 1)
        weights = np.clip(weights, 1e-6, 1 - 1e-6)
    return weights


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Scores every text; the fold 0 of the keys is held out of the training.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the
    word estimate alone) and score, both log10 probabilities. Tokens are the
    words, with A-Z lower-cased, and one end. A null text counts as empty and
    has its end only; repeated rows are scored, and count, each by itself.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       (fold_of(key, folds) != 0).alias("trains"))
    chunked, chunks = in_chunks(rows, "doc_id")
    answers = tally(chunked, chunks, _grams)
    counted = stage(chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _counted, "doc_id long, trains boolean, n_tokens long, vocabulary long, words binary, pairs binary"), "lm-counts")

    total, vocabulary = counted.agg(F.sum(F.when(F.col("trains"), F.col("n_tokens"))), F.max("vocabulary")).first()
    total = total or 0
    size = total + 0.1 * ((vocabulary or 0) + 1)
    learned = (counted.where("trains").select("words", "pairs").mapInArrow(_held_out_codes, "code long, n long")
               .groupBy("code").agg(F.sum("n").alias("n")).toPandas())  # 65,536 rows at most
    counts = np.zeros(_BUCKETS * _LEVELS)
    counts[learned["code"].to_numpy(int)] = learned["n"]
    weights = learn_weights(counts, _ratios(size))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for w, p in zip(batch["words"], batch["pairs"], strict=True):
                words, pairs = unpack(w.as_py(), np.int64), unpack(p.as_py(), np.int64)
                found.append((np.count_nonzero(words), np.log10((words + 0.1) / size).sum(),
                              np.log10(probabilities(words, pairs, _contexts(words), weights, size)).sum()))
            known, base, score = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "held_out": pc.invert(batch["trains"]), "n_tokens": batch["n_tokens"],
                                   "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([total] * len(batch), pa.int64()),
                                   "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})

    return counted.select("doc_id", "trains", "n_tokens", "words", "pairs").mapInArrow(
        scores, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    return score_texts(table(spark, folder, "documents"))
