"""Exact encoding with word-end byte-pair tokenizers, and decoding.

A text is split into words, and each distinct word is encoded once for every
few MB of text. Merging runs over all these words side by side in numpy: at
each step every word merges its best pair.

Text without any place to split has no bound on its length. It is cut into
equal blocks that are encoded side by side, and neighbours are joined in a tree:
the tokens around each join are encoded again as one window, which grows until
its first and last token are those that both sides had. Two tokens that follow
each other in any encoding may do so in every encoding, so the joined tokens are
those of the whole text.
"""
from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topicflow.llm.columns import id_lists, parts_of, schema_with, table
from topicflow.llm.merges import Merges

WORD_END = "</w>"
_BLOCK = 256
_WINDOW = 4


def _word_pattern(last: int) -> re.Pattern:
    """Words of a lower-case text without characters above ``last``: letters,
    one digit, an English contraction, or other signs."""
    ranges: dict[str, list[str]] = {"L": [], "N": []}
    for kind, characters in groupby(map(chr, range(last + 1)), lambda c: unicodedata.category(c)[0]):
        if kind in ranges:
            run = list(characters)
            ranges[kind].append(f"{run[0]}-{run[-1]}")
    letters, digits = "".join(ranges["L"]), "".join(ranges["N"])
    # Python counts the four separators U+001C to U+001F as space, the tokenizer doesn't
    return re.compile(f"[{letters}]+|[{digits}]|'(?:s|t|re|ve|m|ll|d)|(?:[^\\s{letters}{digits}]|[\x1c-\x1f])+")


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where Latin-1 prints it, otherwise the next one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordTokens:
    """Encoder and decoder for one vocabulary.

    ``vocab``: token to id; ``merges``: pairs of tokens, best first; ``special``:
    strings that stand for one token wherever a text holds them.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.vocab, self.merges, self.special = vocab, merges, special
        self.tokens = {i: token for token, i in (vocab | special).items()}
        signs = _byte_signs()
        self.inner = np.array([vocab[c] for c in signs])
        self.last = np.array([vocab[c + WORD_END] for c in signs])
        left, right, made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]).reshape(-1, 3).T
        self.merges_of_ids = Merges(left, right, np.arange(len(merges)), made)
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        # sets of characters below U+10000 are much faster to search for
        self.word, self.any_word = _word_pattern(0xFFFF), _word_pattern(sys.maxunicode)
        self.above = re.compile("[\U00010000-\U0010FFFF]")
        self.marks = re.compile("|".join(map(re.escape, special)) or "(?!)")

    @classmethod
    def load(cls, file: str) -> WordTokens:
        """Reads a tokenizer file; only lower-casing byte-level ones with word
        ends, in which each token is made by one merge, are supported."""
        with open(file, encoding="utf-8") as source:
            content = json.load(source)
        model = content["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        steps = [step["type"] for step in content["normalizer"].get("normalizers", [])]
        made = {a + b: i for i, (a, b) in enumerate(merges)}
        in_order = all(made.get(part, -1) < i for i, pair in enumerate(merges) for part in pair)
        if (model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or content["decoder"]
                or steps != ["NFC", "Replace", "Lowercase"] or len(made) < len(merges) or not in_order):
            raise ValueError(f"{file}: only lower-casing byte-pair tokenizers with word ends are supported")
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def words(self, text: str) -> list[str]:
        """Words of a text; special strings stay whole."""
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += self._plain_words(text[at:mark.start()])
            found.append(mark.group())
            at = mark.end()
        return found + self._plain_words(text[at:])

    def _plain_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # a capital sigma has one small form here, whatever follows it
        text = text.replace("Σ", "σ").lower()
        return (self.any_word if self.above.search(text) else self.word).findall(text)

    def _merge_each(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        first = np.cumsum([0, *map(len, sequences)])
        ids, first = self.merges_of_ids.merge(np.concatenate(sequences), first)
        return np.split(ids, first[1:-1])

    def _unmerged(self, ids: np.ndarray) -> np.ndarray:
        """The single bytes that tokens were merged from."""
        found, left = [], ids.tolist()[::-1]
        while left:
            token = left.pop()
            if token in self.parts:
                left += self.parts[token][::-1]
            else:
                found.append(token)
        return np.array(found, np.int64)

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merges one long sequence: blocks side by side, joined in a tree."""
        parts = self._merge_each([ids[i:i + _BLOCK] for i in range(0, len(ids), _BLOCK)])
        while len(parts) > 1:
            rest = parts[len(parts) & ~1:]
            parts = self._join(parts[:-1:2], parts[1::2]) + rest
        return parts[0]

    def _join(self, lefts: list[np.ndarray], rights: list[np.ndarray]) -> list[np.ndarray]:
        """Tokens of each left text followed by its right text."""
        joined: list = [None] * len(lefts)
        size, unsettled = _WINDOW, list(range(len(lefts)))
        while unsettled:
            windows = self._merge_each([self._unmerged(np.append(lefts[i][-size:], rights[i][:size])) for i in unsettled])
            for i, window in zip(unsettled, windows, strict=True):
                left, right = lefts[i], rights[i]
                if ((size >= len(left) or window[0] == left[-size])
                        and (size >= len(right) or window[-1] == right[size - 1])):
                    joined[i] = np.concatenate((left[:-size], window, right[size:]))
            unsettled = [i for i in unsettled if joined[i] is None]
            size *= 2
        return joined

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words; those of word i are ``ids[first[i]:first[i + 1]]``."""
        spelled = [b"." if word in self.special else word.encode() for word in words]
        first = np.cumsum([0, *map(len, spelled)])
        data = np.frombuffer(b"".join(spelled), np.uint8)
        ids = self.inner[data]
        ids[first[1:] - 1] = self.last[data[first[1:] - 1]]
        for i in [i for i, word in enumerate(words) if word in self.special]:
            ids[first[i]] = self.special[words[i]]
        long = np.flatnonzero(np.diff(first) > _BLOCK)
        if len(long):
            sequences = np.split(ids, first[1:-1])
            for i in long:
                sequences[i] = self.merge_long(sequences[i])
            ids, first = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
        return self.merges_of_ids.merge(ids, first)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, special strings in it included, no others added."""
        return self.encode_words(self.words(text))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The tokens of ids, separated by spaces; unknown ids have none."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])

    def encode_all(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as 32-bit integers, and the text they decode to."""
        split = [self.words(text) for text in texts]
        distinct = list(set(chain.from_iterable(split)))
        ids, first = self.encode_words(distinct)
        data, tokens = ids.astype("<u4").tobytes(), [self.tokens[i] for i in ids.tolist()]
        bounds = list(pairwise(first.tolist()))
        packed = dict(zip(distinct, [data[4 * a:4 * b] for a, b in bounds], strict=True))
        plain = dict(zip(distinct, [" ".join(tokens[a:b]) for a, b in bounds], strict=True))
        for words in split:
            yield b"".join([packed[w] for w in words]), " ".join([plain[w] for w in words])


def _shared(spark: SparkSession, tokenizer_file: str) -> Callable[[], WordTokens]:
    """Gives tasks the encoder of a file that is read here."""
    tokens = WordTokens.load(tokenizer_file)
    # a Python worker keeps a broadcast value, and in it the encoder, from task to task
    shared = spark.sparkContext.broadcast({"vocab": tokens.vocab, "merges": tokens.merges, "special": tokens.special})

    def encoder() -> WordTokens:
        own = shared.value
        own["encoder"] = own.get("encoder") or WordTokens(own["vocab"], own["merges"], own["special"])
        return own["encoder"]

    return encoder


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                 decoded: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each whole text and the text they decode to.

    A null text counts as empty and has no ids. Columns named ``ids`` or
    ``decoded`` are replaced (neither may be the text's own); all others pass
    through. Rows that repeat stay. An empty table gives an empty table.
    """
    encoder = _shared(docs.sparkSession, tokenizer_file)
    kept = docs.drop(ids, decoded)
    at = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in parts_of(batch.column(at)):
                found = list(encoder().encode_all(part))
                rows = batch.slice(start, len(part))
                start += len(part)
                yield pa.record_batch([*rows.columns, id_lists([x for x, _ in found]),
                                       pa.array([x for _, x in found], pa.string())], [*rows.schema.names, ids, decoded])

    return kept.mapInArrow(encode, schema_with(kept, **{ids: T.ArrayType(T.IntegerType()), decoded: T.StringType()}))


def token_digests(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Number of tokens of every document, and the SHA-256 of its ids (as
    little-endian 32-bit integers) and of the text they decode to."""
    encoder = _shared(docs.sparkSession, tokenizer_file)
    rows = docs.select(key, text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(packed) // 4, sha256(packed).hexdigest(), sha256(plain.encode()).hexdigest())
                     for part in parts_of(batch.column(1)) for packed, plain in encoder().encode_all(part)]
            counts, ids, decoded = zip(*found, strict=True) if found else ([], [], [])
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                   pa.array(decoded, pa.string())], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(digest, schema_with(rows.select(key), n_tokens=T.LongType(), ids_sha256=T.StringType(),
                                               decoded_sha256=T.StringType()))


def document_word_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of every document under the tokenizer ``word_bpe_49k.json``
    in ``tokenizers`` (by default the folder named by TOKENIZER_DIR)."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(table(spark, folder, "documents"), file)
