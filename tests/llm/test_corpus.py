"""Corpus operators against brute force on small made-up texts, odd rows included."""
import hashlib
import math
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from topicflow.llm import exact_dedup, language, lm_score, mixing, near_texts, near_vectors, passages, pieces, quality, url_lists
from topicflow.llm.components import components

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(1, 7))) for _ in range(300)]


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts, with columns that clash with results."""
    def make(texts, first=0, **columns):
        rows = [(first + i, text, "en", f"s{i % 2}", "mine", "mine") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, copies string")
    return make


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
LONG = prose(400)
TEXTS = [None, "", "  \n\t", "one", "one", "One", "a " * 90, "a " * 70, LONG, LONG, LONG.replace(LONG.split()[200], "zz", 1), prose(50) + " " + PASSAGE,
         PASSAGE + "\n" + prose(80), prose(20000), "日本 語 x é", *(prose(40) for _ in range(10))]


def rows_of(df, key="doc_id"):
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}


def test_exact_copies(documents):
    docs = documents(TEXTS)
    got = exact_dedup.with_copies(docs, filter_bits=2**15)
    assert set(got.columns) == set(docs.columns)
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(i)
    for i, row in rows_of(got).items():
        group = groups[TEXTS[i] or ""]
        assert row["copies"] == {"keep_id": max(group), "group_size": len(group), "kept": i == max(group),
                                 "text_sha256": hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()}
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(docs.union(docs)).collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_repeated_passages(documents):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = rows_of(passages.drop_repeated_passages(documents(TEXTS)))
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i] == {"doc_id": i, "n_words": len(w), "n_removed": len(gone),
                          "kept_text": " ".join(x for j, x in enumerate(w) if j not in gone)}
    assert passages.drop_repeated_passages(documents(TEXTS).limit(0)).count() == 0


def test_windows_that_seem_to_repeat_get_another_hash():
    """Two texts whose first hashes are all said to be shared still differ in the second."""
    *_, seeming_of, _ = passages._passages(35)
    found = []
    for text in (prose(40), prose(40)):
        table = pa.table({"text": [text]})
        first = np.sort(passages.window_hashes(passages.hash_all(table["text"])[0], 35))
        found.append(seeming_of(table, first)[0])
        assert len(found[-1]) == 6 and not set(found[-1]) & set(first)
        assert not len(seeming_of(table, first[:0])[0])
    assert not set(found[0]) & set(found[1])


def test_base_scores_and_held_out_gain(documents):
    texts = TEXTS + ["the same few words come again and again"] * 40
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 10 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    got = rows_of(lm_score.score_texts(documents(texts)))
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_known"] == sum(counts[w] > 0 for w in t)
        assert got[i]["train_tokens"] == total and got[i]["n_tokens"] == len(t)
    assert all(r["score"] > r["base_score"] for i, r in got.items() if i >= len(TEXTS) and r["held_out"])
    assert lm_score.score_texts(documents(texts).limit(0)).count() == 0


def test_scores_match_a_model_of_single_tokens(documents):
    texts = TEXTS + [" ".join(RNG.choice(WORDS[:12]) for _ in range(60)) for _ in range(60)] + ["never seen words stand here"]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    trains = [zlib.crc32(str(i).encode()) % 10 != 0 for i in range(len(texts))]
    words = Counter(w for t, own in zip(tokens, trains, strict=True) if own for w in t)
    pairs = Counter(p for t, own in zip(tokens, trains, strict=True) if own for p in zip([None, *t], t, strict=False))
    size = sum(words.values()) + 0.1 * (len(words) + 1)
    bucket = [min(15, max(n, 1).bit_length() - 1) for n in range(max(words.values()) + 1)]
    left_out = [(bucket[words[h] - 1], (n - 1) / (words[h] - 1), (words[w] - 0.9) / size, n) for (h, w), n in pairs.items() if words[h] > 1]
    weights = [0.5] * 16
    for _ in range(100):
        of_pairs, of_all = [0.0] * 16, [0] * 16
        for b, pair, word, n in left_out:
            of_pairs[b] += n * weights[b] * pair / (weights[b] * pair + (1 - weights[b]) * word)
            of_all[b] += n
        weights = [min(max(x / max(n, 1), 1e-6), 1 - 1e-6) for x, n in zip(of_pairs, of_all, strict=True)]
    got = rows_of(lm_score.score_texts(documents(texts)))
    for i, t in enumerate(tokens):
        score = 0.0
        for h, w in zip([None, *t], t, strict=False):
            weight = weights[bucket[words[h]]] if words[h] else 0.0
            score += math.log10((weight * pairs[h, w] / words[h] if words[h] else 0.0) + (1 - weight) * (words[w] + 0.1) / size)
        assert got[i]["score"] == pytest.approx(score, rel=1e-3)


def test_probabilities_of_all_words_sum_to_one():
    text = [*"abcabdaab", None]
    words, pairs = Counter(text), Counter(zip([None, *text], text, strict=False))
    vocabulary = [*words, "unseen"]
    size = len(text) + 0.1 * len(vocabulary)
    for context in vocabulary:
        counts = (np.array([x[w] for w in vocabulary]) for x in (words, Counter({w: pairs[context, w] for w in words})))
        found = lm_score.probabilities(*counts, np.full(len(vocabulary), words[context]), np.full(16, 0.7), size)
        assert found.sum() == pytest.approx(1)


def test_near_copies(documents):
    got = rows_of(near_texts.near_groups(documents(TEXTS)))
    groups = {i: r["group_id"] for i, r in got.items()}
    assert groups[9] == groups[10] == 8 and groups[4] == 3
    assert all(groups[i] == i for i in range(len(TEXTS)) if i not in (4, 7, 9, 10))
    left = near_texts.drop_near_copies(documents(TEXTS))
    assert left.columns == documents(TEXTS).columns and left.count() == len(set(groups.values()))


def test_near_copies_of_few_words(documents):
    texts = [prose(n) for n in range(8, 14) for _ in range(40)]
    longer = [f"{t} more" if i % 2 else f"more {t}" for i, t in enumerate(texts)]
    got = rows_of(near_texts.near_groups(documents(texts + longer)))
    assert [got[len(texts) + i]["group_id"] for i in range(len(texts))] == list(range(len(texts)))


def test_similarity_is_the_common_subsequence():
    for _ in range(200):
        a = np.array([RNG.randint(0, 9) for _ in range(RNG.randint(1, 40))], np.uint64)
        b = np.array([x for x in a.tolist() if RNG.random() > 0.1] + [3], np.uint64)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        share = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        assert near_texts.similarity(a, b) == pytest.approx(share if share >= 0.8 else 0)


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 32))
    vectors = np.vstack((base, base[:60] + 0.2 * rng.standard_normal((60, 32)), base[:5])).tolist()
    vectors += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32]
    got = rows_of(near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")), "vec_id")
    unit = np.array(vectors[:-5])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.tolist() + [0] * 5
    assert got[150]["component_id"] == 0 and not got[150]["kept"]


def test_collisions_are_counted_on_every_line():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, 256, (n, near_vectors.LINES)).astype(np.uint8) for n in (70, 90))
    a[0], a[1], b[0], b[1] = 0, 255, 255, 27
    for near in (0, 27, 114):
        expected = (np.abs(a[:, None].astype(int) - b) <= near).sum(2)
        assert (near_vectors._collisions(a, b, near) == expected).all()


def test_near_vectors_with_repeated_ids_and_without_rows(spark):
    x, y = [1.0, 2.0, 3.0], [3.0, -2.0, 0.5]
    vectors = spark.createDataFrame([(4, x), (4, x), (7, x), (8, y), (9, None)], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in near_vectors.near_vectors(vectors).collect())
    assert got == [(4, 4, 4, True), (4, 4, 4, True), (7, 2, 4, False), (8, 0, 8, True), (9, 0, 9, True)]
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0


def test_every_two_blocks_in_reach_meet_once_and_few_copies_are_sent():
    for blocks, reach in ((1, 0), (26, 17), (300, 200), (300, 299)):
        last = [min(blocks - 1, i + reach) for i in range(blocks)]
        together, goes_to = near_vectors.meetings(last)
        for i in range(blocks):
            assert len(goes_to[i]) <= max(8, blocks / near_vectors.MOST_TOGETHER + 1)
            assert all((i // together, j // together) in set(goes_to[i]) & set(goes_to[j]) for j in range(i, last[i] + 1))


def test_near_vectors_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((200, 32)).astype(np.float32)
    vectors = np.vstack((base, base[:100] + np.float32(0.15) * rng.standard_normal((100, 32)).astype(np.float32)))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = rows_of(near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")), "vec_id")
    assert [got[i]["n_links"] for i in range(300)] == links.tolist()


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(20)] + [(31, 30), (30, 31), (5, 5)]
    got = components(spark.createDataFrame(chain, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(1, 21)} | {(31, 30)}


def test_pieces_match_the_library(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    parts = ["a", "the", " ", "   ", "\n", "▁", "é", "日本", "😀", "ing", "<s>", "<0x41>", "qu", "\x01", " " * 20]
    texts = TEXTS + ["".join(RNG.choice(parts) for _ in range(RNG.randint(0, 30))) for _ in range(300)]
    got = rows_of(pieces.encode_texts(documents(texts), model))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i]["ids"] == ids and got[i]["decoded"] == library.decode(ids)


def test_pieces_of_texts_without_new_words():
    encoder = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first = list(encoder.encode_all(["hello world", ""]))
    assert list(encoder.encode_all(["hello world"])) == first[:1]
    assert list(encoder.encode_all([])) == [] and list(encoder.encode_all([""])) == [(b"", "")] and encoder.encode("") == []


def test_pieces_of_many_words_take_few_steps():
    """Words are encoded together: ten times as many hardly take more calls."""
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng, calls = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(3), []
    for size in (2_000, 20_000):
        texts = [" ".join("".join(rng.choices("etaoinshé\n", k=rng.choice([3, 8, 31, 32, 33]))) for _ in range(size)), "", "one  two\n"]
        encoder, events = pieces.Pieces.load(model), []
        sys.setprofile(lambda frame, event, arg, events=events: events.append(event))
        try:
            got = list(encoder.encode_all(texts))
        finally:
            sys.setprofile(None)
        assert [np.frombuffer(ids, np.int32).tolist() for ids, _ in got] == library.encode(texts)
        assert [plain for _, plain in got] == texts
        calls.append(len(events))
    assert calls[1] < 2 * calls[0]


def test_letter_sequences_are_counted_with_the_gaps_around_words():
    letters = language._letters()
    texts = ["", " \n ", "12 !", "a", "Ab  ab-a b", "ΟΔΟΣ, ὈΔΟΣ İ ß", "日本語の文", "x\U0010ffffy", *TEXTS[-5:]]
    for text in [*texts, " ".join(texts)]:
        expected = Counter()
        for word in "".join(x if x.isalpha() else " " for x in text.lower()).split():
            padded = f" {word} "
            expected.update(word)
            expected.update(padded[i:i + 2] for i in range(len(word) + 1))
            expected.update(padded[i:i + 3] for i in range(len(word)))
        grams, counts = language.grams_of(text, letters)
        numbers = {sum(ord(x) << 21 * i for i, x in enumerate(reversed(gram))): n for gram, n in expected.items()}
        assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == numbers and grams.tolist() == sorted(numbers)
        assert language.ranked(grams, counts, 9).tolist() == sorted(numbers, key=lambda x: (-numbers[x], x))[:9]


def test_profiles_are_the_same_however_many_texts_are_counted_at_once(documents, monkeypatch):
    docs = documents([None, "", "12 !", *(prose(30) for _ in range(20)), "one", "one"])
    at_once = language.learn_profiles(docs)["en"].tolist()
    monkeypatch.setattr(language, "_COUNTED_AT_ONCE", 1)
    assert language.learn_profiles(docs)["en"].tolist() == at_once
    assert language.learn_profiles(docs.limit(0)) == language.learn_profiles(docs.where("doc_id < 3")) == {}


def test_texts_compared_at_once_get_their_own_language(documents, monkeypatch):
    profiles = {lang: np.array([ord(x) for x in letters]) for lang, letters in {"b": "abc", "a": "cba", "c": "xy", "d": "abc"}.items()}
    texts = [None, "a a a b b c", "", "c c c b b a", "12 !", "x x y", "z", "a a a b b c"]
    for at_once in (1, 3, 100):
        monkeypatch.setattr(language, "_COMPARED_AT_ONCE", at_once)
        got = rows_of(language.with_language(documents(texts), profiles))
        assert [got[i]["lang_pred"] for i in range(len(texts))] == ["und", "b", "und", "a", "und", "c", "a", "b"]
    away = language.distance([np.array([97, 98, 7]), np.array([99])], (np.array([97, 98, 99]), np.array([1, 0, 2])), 10)
    assert away.tolist() == [12 / 30, 2 / 10]


def test_language(documents, spark):
    texts = {"de": "der die und das nicht ", "en": "the and that with this "}
    rows = [(i, text * 5, lang) for i, (lang, text) in enumerate(list(texts.items()) * 4)] + [(8, None, "en"), (9, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = rows_of(language.with_language(docs, language.learn_profiles(docs)))
    assert [got[i]["lang_pred"] for i in range(10)] == ["de", "en"] * 4 + ["und"] * 2
    assert language.keep_known_languages(docs).count() == 8
    assert {r["lang_pred"] for r in rows_of(language.with_language(docs, {})).values()} == {"und"}


def test_missing_languages_are_filled_in(spark):
    rows = [(0, "der die und das nicht " * 5, "de"), (1, "the and that with this " * 5, "en"), (2, "das und die", None), (3, "this and that", None),
            (4, "the and that", "de"), (5, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.keep_known_languages(docs)
    assert got.columns == docs.columns
    assert {i: r["lang"] for i, r in rows_of(got).items()} == {0: "de", 1: "en", 2: "de", 3: "en", 4: "de"}


def test_texts_with_a_language_are_compared_too(spark):
    rows = [(0, "der die und das nicht " * 5, "de"), (1, "the and that with this " * 5, "en"), (2, "the and that", "de"), (3, "das und die", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = rows_of(language.keep_known_languages(docs, pred="nearest", score="nearness"))
    assert {i: (r["lang"], r["nearest"]) for i, r in got.items()} == {0: ("de", "de"), 1: ("en", "en"), 2: ("de", "en"), 3: ("de", "de")}
    assert all(0 < r["nearness"] <= 1 for r in got.values())


def test_language_without_a_known_one(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, "été", None), (2, "12 !", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert set(rows_of(language.keep_known_languages(docs))) == {0, 1}


def test_quality(documents, spark):
    good, bad = "A calm line of words.\nAnother one follows it.", "WIN!!! $$$ ###\nCLICK *** NOW!!!"
    docs = documents([good, bad] * 20 + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)] + [(31, None), (99, 1)], "doc_id long, quality int")
    got = rows_of(quality.with_quality(docs, quality.learn_quality(docs, labels)))
    assert all((got[i]["score"] > 0.5) == (i % 2 == 0) for i in range(40)) and 0 <= got[40]["score"] == got[41]["score"] <= 1


def test_quality_with_one_very_long_text(documents, spark):
    good, bad = "A calm line of words.\nAnother one follows it.", "WIN!!! $$$ ###\nCLICK *** NOW!!!"
    docs = documents(["\n".join([good] * 500), bad] + [good, bad] * 19)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)], "doc_id long, quality int")
    got = rows_of(quality.with_quality(docs, quality.learn_quality(docs, labels, sample=40, lines=400)))
    assert all((got[i]["score"] > 0.5) == (i % 2 == 0) for i in range(40))


def test_mixing_keeps_to_its_budget(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(1000)] + [(1000, None, None), (1001, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r.asDict(recursive=True) for r in mixing.with_passes(docs, evenness=0.9, most_passes=3.0).collect()]
    total = sum(r["mix"]["n_tokens"] for r in got)
    for name in ("big", "small"):
        own = [r["mix"] for r in got if r["source"] == name]
        assert 0 <= own[0]["weight"] * total - sum(r["copies"] * r["n_tokens"] for r in own) <= 11
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_weights_match_a_plain_bisection(spark):
    sizes = {"a": 700, "b": 200, "c": 90, "d": 10}
    docs = spark.createDataFrame([(i, "w", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))],
                                 "doc_id long, text string, source string")

    def weights(exponent):
        powers = {s: (n / 1000) ** exponent for s, n in sizes.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    for evenness, most_passes in ((0.9, 100.0), (0.99, 3.0)):
        low, high = 0.0, 1.0
        for _ in range(40):
            middle = (low + high) / 2
            w = weights(middle)
            even = -sum(x * math.log(x) for x in w.values()) > evenness * math.log(4)
            if even or max(w[s] * 1000 / n for s, n in sizes.items()) > most_passes:
                low = middle
            else:
                high = middle
        for row in mixing.with_passes(docs, evenness=evenness, most_passes=most_passes).select("source", "mix.*").distinct().collect():
            assert row["exponent"] == pytest.approx(high, abs=1e-6)
            assert row["weight"] == pytest.approx(weights(high)[row["source"]], abs=1e-6)


def test_passes_are_permutations(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small", "x") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pass string")
    copies = {r["doc_id"]: r["mix"]["copies"] for r in mixing.with_passes(docs, evenness=0.99).collect()}
    got = mixing.permuted(docs, evenness=0.99).collect()
    passes = [[r["doc_id"] for r in got if r["place"]["pass"] == n] for n in range(1, max(copies.values()) + 1)]
    assert [r["doc_id"] for r in got] == [i for ids in passes for i in ids]  # sorted by pass
    for n, ids in enumerate(passes, 1):
        assert sorted(ids) == sorted(i for i, c in copies.items() if c >= n) and ids != sorted(ids)
    assert [i for i in passes[0] if i in passes[1]] != passes[1]
    assert mixing.permuted(docs.limit(0)).count() == 0


def test_url_lists(spark):
    day = "timestamp'2025-01-{:02d}'".format
    changes = spark.sql("select * from values " + ", ".join(f"('spam', '{e}', {f}, {day(d)})" for e, f, d in [
        ("Bad.example", "true", 3), ("bad.example", "false", 6), ("ok.example/ads/", "true", 2)]) + " as t(list, entry, listed, at)")
    captures = [("https://www.BAD.example/x", 2, 0), ("https://www.bad.example/x", 3, 1), ("http://u@bad.example:80", 5, 1), ("http://bad.example", 6, 0),
                ("http://notbad.example", 4, 0), ("http://ok.example/ads/1?x=/", 4, 1), ("http://ok.example/ads", 4, 0), ("no url", 4, 0)]
    rows = spark.sql("select * from values " + ", ".join(f"({i}, '{u}', {day(d)})" for i, (u, d, _) in enumerate(captures))
                     + ", (8, null, null) as t(id, url, fetched_at)")
    got = rows_of(url_lists.with_list_hits(rows, changes, "id"), "id")
    assert [got[i]["hits"]["n_entries"] for i in range(9)] == [n for _, _, n in captures] + [0]


def test_url_lists_tell_folders_apart_by_case(spark):
    changes = spark.sql("select 'spam' as list, 'Example.com/Ads/' as entry, true as listed, timestamp'2025-01-01' as at")
    rows = spark.sql("select id, url, timestamp'2025-01-02' as fetched_at from values (0, 'http://EXAMPLE.com/Ads/1'), (1, 'http://example.com/ads/1') as t(id, url)")
    got = rows_of(url_lists.with_list_hits(rows, changes, "id"), "id")
    assert [got[i]["hits"]["n_entries"] for i in range(2)] == [1, 0]
