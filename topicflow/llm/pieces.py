"""Exact encoding with merge-type SentencePiece models, and decoding.

Texts repeat their words, and no piece reaches over a word's start. So Arrow
finds the distinct words of some megabytes of text, each is encoded once, and
their ids are put in the places of the words. All short words merge side by side
in numpy, a pair of each at a time.

That is slow for long words. A sequence of pieces is the result of merging if
and only if every two neighbours, merged again by themselves, stay as they
are. So a long word takes the longest piece at each place (found by one Aho-Corasick
pass) that stays beside the one before, and where none fits the search goes
back one piece. Positions from which the search failed are set in a bit field
and never tried twice. Checks are remembered by pair, in a table of fixed size.
"""
from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topicflow.llm.columns import schema_with, table
from topicflow.llm.merges import Merges

SPACE = "▁"
_PAIR_BITS = 19
_BLOCK = 500
_WINDOW = 4
_SHORTEST = 1 << 11
# words of more letters are searched, not merged
_MERGED = 32
_SEARCHED_AT_ONCE = 1_000_000
# more text at once has fewer distinct words to encode, and takes more memory
_BYTES_AT_ONCE = 8_000_000


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a large string or binary array, and where each begins in them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = values.buffers()
    starts = np.frombuffer(starts, np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _values(kind: pa.DataType, data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The opposite of ``_flat``."""
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)),
                                                         pa.py_buffer(np.ascontiguousarray(data))])


class Pieces:
    """Encoder and decoder for the pieces of one model.

    ``scores``: piece to (id, score); ``byte_ids``: the ids of the 256 bytes.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.scores, self.byte_ids = scores, byte_ids
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in scores.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        every = range(max(spelled) + 1)
        self.spelled = pa.array([spelled.get(i, b"") for i in every], pa.large_binary())
        self.decimal = pa.array([b"%d," % i for i in every], pa.large_binary())
        self.names = list(scores)
        self.ids_of = np.array([scores[name][0] for name in self.names])
        self.lengths = np.array([len(name) for name in self.names])
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            self.automaton.add_word(name, i)
        self.automaton.make_automaton()
        self.merges, self.letters, self.first = self._tables()
        self.pair = np.full(1 << _PAIR_BITS, -1)
        self.pair_stays = np.zeros(1 << _PAIR_BITS, bool)
        self.letter = np.full(0x110000, -1)
        for i in np.flatnonzero(self.lengths == 1).tolist():
            self.letter[ord(self.names[i])] = i
        self.letter[ord(" ")] = self.letter[ord(SPACE)]
        self.has_words = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in scores)

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Reads a model; only merge-type ones with byte fallback and no text
        normalisation are supported."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or not {c for p in model.pieces if p.type == kinds.NORMAL for c in p.piece} <= {p.piece for p in model.pieces}):
            raise ValueError(f"{model_file}: only plain merge-type models with byte fallback are supported")
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        return cls({p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}, byte_ids)

    def _tables(self) -> tuple[Merges, np.ndarray, np.ndarray]:
        """The merges of pieces, and the letters of piece i as ``letters[first[i]:first[i + 1]]``."""
        number = {name: i for i, name in enumerate(self.names)}
        best_first = sorted(range(len(self.names)), key=lambda i: -self.scores[self.names[i]][1])
        pairs = [(number[name[:k]], number[name[k:]], rank) for rank, i in enumerate(best_first)
                 for name in [self.names[i]] for k in range(1, len(name)) if name[:k] in number and name[k:] in number]
        left, right, rank = np.array(pairs).reshape(-1, 3).T
        letters = np.array([number[c] for name in self.names for c in name])
        return Merges(left, right, rank, np.array(best_first), one_by_one=True), letters, np.cumsum([0, *self.lengths])

    def _stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging each left piece with its right one gives just these two.

        A piece of -1 is none on the left, and a letter that no piece has on the right.
        """
        left = np.where(right < 0, -1, left)
        code = (left + 1) << 32 | (right + 1)
        slot = (code * 0x9E3779B97F4A7C1 >> 20) & ((1 << _PAIR_BITS) - 1)
        new = np.flatnonzero((self.pair[slot] != code) & (right >= 0))
        result = np.where(right < 0, True, self.pair_stays[slot])
        if len(new):
            _, one, back = np.unique(code[new], return_index=True, return_inverse=True)
            a, b = left[new[one]], right[new[one]]
            size_a = np.where(a < 0, 0, self.lengths[a])
            size = size_a + self.lengths[b]
            begin = np.cumsum(np.append(0, size))
            place = np.arange(begin[-1]) - np.repeat(begin[:-1], size)
            in_a = place < np.repeat(size_a, size)
            at = np.where(in_a, np.repeat(self.first[a], size) + place, np.repeat(self.first[b] - size_a, size) + place)
            merged, begin = self.merges.merge(self.letters[at], begin)
            stays = (np.diff(begin) == np.where(a < 0, 1, 2)) & (merged[begin[1:] - 1] == b)
            result[new] = stays[back]
            self.pair[slot[new]], self.pair_stays[slot[new]] = code[new], stays[back]
            # where two new pairs share a slot, the last of each assignment won, for both arrays alike
        return result

    def _candidates(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that begin at each place of a text, longest first: those at
        place i are ``piece[first[i]:first[i + 1]]``, and -1 for a letter that is none."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        piece, size = found[:, 1], self.lengths[found[:, 1]]
        start = found[:, 0] - size + 1
        other = np.ones(len(text), bool)
        other[start[size == 1]] = False
        # one number for each: its place, then how short it is, then the piece (from 1)
        keys = np.append(start << 32 | (_SHORTEST - size) << 20 | (piece + 1), np.flatnonzero(other) << 32 | (_SHORTEST - 1) << 20)
        keys.sort()
        return (keys & (1 << 20) - 1) - 1, np.searchsorted(keys >> 32, np.arange(len(text) + 2))

    def _split_long(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """``_search`` for one long word: blocks side by side, then joined."""
        places, piece, ends = self._search([word[i:i + _BLOCK] for i in range(0, len(word), _BLOCK)])
        bounds = np.searchsorted(places, np.append(0, ends)).tolist()
        # each block before has a line break more
        return self._join(word, [(places[a:b] - i, piece[a:b]) for i, (a, b) in enumerate(pairwise(bounds))])

    def _join(self, word: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of a word from those of its blocks.

        The pieces around each join are searched again, more and more of them,
        until the outer two are as before: all neighbours then stay.
        """
        ends = [*range(_BLOCK, len(word), _BLOCK), len(word)]
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            joined: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            size = _WINDOW
            while len(joined) < len(pairs):
                left = [i for i in pairs if i not in joined]
                spans = [(parts[i][0][-size:][0], [*parts[i + 1][0][size:size + 1], ends[i + 1]][0]) for i in left]
                places, piece, stops = self._search([word[a:b] for a, b in spans])
                bounds = np.searchsorted(places, np.append(0, stops)).tolist()
                for i, (a, b), (start, _), stop in zip(left, pairwise(bounds), spans, stops, strict=True):
                    (at, one), (after, other) = parts[i], parts[i + 1]
                    found, new = places[a:b] - stop + spans[left.index(i)][1], piece[a:b]
                    if ((size >= len(at) or (new[0] == one[-size]))
                            and (size >= len(after) or (new[-1] == other[size - 1] and found[-1] == after[size - 1]))):
                        joined[i] = np.concatenate((at[:-size], found, after[size:])), np.concatenate((one[:-size], new, other[size:]))
                size *= 2
            rest = len(parts) % 2
            ends = [ends[i + 1] for i in pairs] + ends[len(ends) - rest:]
            parts = [joined[i] for i in pairs] + parts[len(parts) - rest:]
        return parts[0]

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places where pieces of words begin in the words' joined text, each
        piece's number, and the words' ends in that text.

        Line breaks join the words, so that each has an end of its own.
        """
        text = "\n".join(words) + "\n"
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        starts = np.append(0, ends[:-1] + 1)
        piece, first = self._candidates(text)
        size = np.where(piece < 0, 1, self.lengths[piece])
        failed = np.zeros(len(text) + 1, bool)
        chosen, back = np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, np.int64)
        at, end = starts[starts < ends], ends[starts < ends]
        begin, option, before = at, first[at], np.full(len(at), -1)
        while len(at):
            left = option < first[at + 1]
            now = np.minimum(option, len(piece) - 1)
            after = np.minimum(at + size[now], len(text))
            fits = left & (after <= end) & ~failed[after]
            fits[fits] = self._stay(before[fits], piece[now[fits]])
            # take the piece, or try a shorter one, or go back a piece
            chosen[at[fits]], back[after[fits]] = option[fits], at[fits]
            failed[at[~left]] = True
            last = back[at]
            earlier = np.where(last > begin, piece[chosen[back[last]]], -1)
            before = np.where(fits, piece[now], np.where(left, before, earlier))
            option = np.where(fits, first[after], np.where(left, option + 1, chosen[last] + 1))
            at = np.where(fits, after, np.where(left, at, last))
            open_ = at < end
            at, end, begin, option, before = at[open_], end[open_], begin[open_], option[open_], before[open_]
        starts_piece = np.zeros(len(text) + 1, bool)
        at, begin = ends[starts < ends], starts[starts < ends]
        while len(at):
            at = back[at]
            starts_piece[at] = True
            at, begin = at[at > begin], begin[at > begin]
        places = np.flatnonzero(starts_piece)
        return places, piece[chosen[places]], ends

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words; those of word i are ``ids[first[i]:first[i + 1]]``. None is empty."""
        letters = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        long = np.flatnonzero(letters > _MERGED)
        if not len(long):
            return self._merged(words, letters)
        short = np.flatnonzero(letters <= _MERGED)
        ids, first = self._merged(words.take(pa.array(short)), letters[short])
        parts, counts = [ids], [np.diff(first)]
        group = np.cumsum(letters[long]) // _SEARCHED_AT_ONCE
        for some in np.split(long, np.flatnonzero(np.diff(group)) + 1):
            ids, first = self._searched(pc.replace_substring(words.take(pa.array(some)), " ", SPACE).to_pylist())
            parts.append(ids)
            counts.append(np.diff(first))
        packed = _values(pa.large_binary(), np.concatenate(parts).view(np.uint8), np.cumsum(np.append(0, np.concatenate(counts))) * 8)
        data, starts = _flat(packed.take(pa.array(np.argsort(np.concatenate((short, long))))))
        return data.view(np.int64), starts // 8

    def _merged(self, words: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``encode_words`` for short words of so many letters."""
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        text = _flat(words)[0].tobytes().decode()
        piece, first = self.merges.merge(self.letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)], np.cumsum(np.append(0, letters)))
        size = np.where(piece < 0, 1, self.lengths[piece])
        ids, starts = self._ids(text, np.cumsum(size) - size, piece)
        return ids, starts[first]

    def _searched(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_words`` for long words, in which spaces are already ``SPACE``."""
        long = [i for i, word in enumerate(words) if len(word) > _BLOCK]
        short = ["" if len(word) > _BLOCK else word for word in words] if long else words
        places, piece, ends = self._search(short)
        ids, starts = self._ids("\n".join(short), places, piece)
        first = starts[np.searchsorted(places, np.append(0, ends))]
        if long:
            parts = np.split(ids, first[1:-1])
            for i in long:
                parts[i], _ = self._ids(words[i], *self._split_long(words[i]))
            ids, first = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, first

    def _ids(self, text: str, places: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that begin at places of a text, those of its bytes for
        a letter that is none, and where each piece's ids begin."""
        ids, counts = self.ids_of[piece], np.ones(len(piece), np.int64)
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):
            spelled = [text[i].encode() for i in places[unknown].tolist()]
            counts[unknown] = [len(x) for x in spelled]
            ids = np.repeat(ids, counts)
            ids[np.repeat(piece < 0, counts)] = np.array(self.byte_ids)[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.append(0, np.cumsum(counts))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, as the library's encode() without begin, end or sampling."""
        return self.encode_array(pa.array([text]))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """Text of ids, as the library's decode()."""
        return b"".join(self.spelled.take(pa.array(ids, pa.int32())).to_pylist()).decode(errors="replace").removeprefix(" ")

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Parts of texts that no piece connects; those of text i are ``words[first[i]:first[i + 1]]``.

        Each text that isn't empty has a space more at its start.
        """
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        added = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
        data, starts = _flat(pc.binary_join_element_wise(added, texts, pa.scalar("", pa.large_string())))
        begins = np.zeros(len(data) + 1, bool)
        if self.has_words:  # at spaces, and before and after a line break
            space, line = data == ord(" "), data == ord("\n")
            begins[:-1] = line | space
            begins[1:-1] &= ~(space[1:] & space[:-1])
            begins[1:] |= line
        begins[starts] = True
        begins[-1] = False
        places = np.flatnonzero(begins)
        return _values(pa.large_string(), data, np.append(places, len(data))), np.searchsorted(places, starts)

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """32-bit ids of all texts; those of text i are ``ids[first[i]:first[i + 1]]``. Null is empty."""
        words, first = self.words(texts)
        distinct = words.dictionary_encode()
        ids, starts = self.encode_words(distinct.dictionary)
        packed = _values(pa.large_binary(), ids.astype(np.int32).view(np.uint8), starts * 4)
        data, starts = _flat(packed.take(distinct.indices))
        return data.view(np.int32), starts[first] // 4

    def decode_array(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of what ``encode_array`` gave."""
        data, starts = _flat(self.spelled.take(pa.array(ids)))
        starts = starts[first]
        # each text that isn't empty begins with the space that was added to it
        added = starts[:-1][np.diff(starts) > 0]
        return _values(pa.large_string(), np.delete(data, added), starts - np.searchsorted(added, starts))

    def encode_all(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as 32-bit integers, and the text they decode to."""
        ids, first = self.encode_array(pa.array(texts, pa.large_string()))
        for (a, b), plain in zip(pairwise(first.tolist()), self.decode_array(ids, first).to_pylist(), strict=True):
            yield ids[a:b].tobytes(), plain


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, with about ``_BYTES_AT_ONCE`` of text at a time."""
    size = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // _BYTES_AT_ONCE
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]):
        yield batch.slice(a, b - a)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                 decoded: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each whole text and the text they decode to.

    A null text counts as empty and has no ids. Columns named ``ids`` or
    ``decoded`` are replaced (neither may be the text's own); all others pass through. The model is
    read where this is called and sent along with the tasks.
    """
    encoder = _shared(docs.sparkSession, model_file)
    kept = docs.drop(ids, decoded)
    at = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch, at):
                found, first = encoder().encode_array(rows.column(at))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found))
                yield pa.record_batch([*rows.columns, lists, encoder().decode_array(found, first).cast(pa.string())],
                                      [*rows.schema.names, ids, decoded])

    return kept.mapInArrow(encode, schema_with(kept, **{ids: T.ArrayType(T.IntegerType()), decoded: T.StringType()}))


def _shared(spark: SparkSession, model_file: str) -> Callable[[], Pieces]:
    """Gives tasks the encoder of a model that is read here."""
    model = Pieces.load(model_file)
    # a Python worker keeps a broadcast value, and in it the encoder, from task to task
    shared = spark.sparkContext.broadcast({"scores": model.scores, "byte_ids": model.byte_ids})

    def encoder() -> Pieces:
        own = shared.value
        own["encoder"] = own.get("encoder") or Pieces(own["scores"], own["byte_ids"])
        return own["encoder"]

    return encoder


def token_digests(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Number of tokens of every document, and the SHA-256 of its ids (decimal,
    joined by commas) and of the text they decode to."""
    encoder = _shared(docs.sparkSession, model_file)
    rows = docs.select(key, text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, 1):
                found, first = encoder().encode_array(part.column(1))
                decimal, starts = _flat(encoder().decimal.take(pa.array(found)))
                # without the last comma
                ids = [sha256(decimal[a:max(a, b - 1)]).hexdigest() for a, b in pairwise(starts[first].tolist())]
                plain, starts = _flat(encoder().decode_array(found, first))
                decoded = [sha256(plain[a:b]).hexdigest() for a, b in pairwise(starts.tolist())]
                yield pa.record_batch([part.column(0), pa.array(np.diff(first)), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                      [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(digest, schema_with(rows.select(key), n_tokens=T.LongType(), ids_sha256=T.StringType(),
                                               decoded_sha256=T.StringType()))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of every document under the model ``piece_bpe_32k.model``
    in ``tokenizers`` (by default the folder named by TOKENIZER_DIR)."""
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(table(spark, folder, "documents"), model_file)
