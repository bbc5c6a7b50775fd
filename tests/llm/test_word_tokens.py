import os
import random

import numpy as np
import pytest

from topicflow.llm.word_tokens import WordTokens, encode_texts, token_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokens():
    return WordTokens.load(FILE)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(FILE)
    found.no_truncation()
    found.no_padding()
    return found


def same(tokens, library, texts):
    for text, (packed, decoded) in zip(texts, tokens.encode_all(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == expected == tokens.encode(text)
        assert decoded == library.decode(expected, skip_special_tokens=False) == tokens.decode(expected)


def test_equals_the_library_on_odd_texts(tokens, library):
    same(tokens, library, ["", "  ", "<|endoftext|>", "a<|startoftext|>b <|endoftext|>", "ΑΣ ΟΔΟΣ", "İstanbul", "éa", "\x1c\x1d a",
                           "\x85᠎​ x", "ǅ ² ½ Ⅷ", "it's I'LL 'tis 'd", "漢字かな", "a_b__c", "\x00\x01"])


def test_equals_the_library_on_random_texts(tokens, library):
    random.seed(5)
    signs = "abcdeinthgroé漢 \n'S<|>12ΣÁ́"
    same(tokens, library, ["".join(random.choices(signs, k=random.randint(0, 80))) for _ in range(2000)])


def test_long_unsplit_texts_are_joined_exactly(tokens, library):
    random.seed(6)
    same(tokens, library, ["a" * 5000, "abc" * 3000, "ab" * 1000 + "x", "<|endoftext|>" + "the" * 400,
                           *("".join(random.choices("abinthe", k=random.randint(250, 3000))) for _ in range(50))])


def test_a_megabyte_without_spaces_takes_seconds(tokens, library):
    random.seed(7)
    same(tokens, library, ["".join(random.choices("etaoinshrdlu", k=1_000_000))])


def test_other_columns_pass_and_null_is_empty(spark):
    docs = spark.createDataFrame([(1, "The cat", "x"), (1, "The cat", "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, ids string")
    rows = sorted(map(tuple, encode_texts(docs, FILE).collect()), key=str)
    assert rows == [(1, "The cat", [518, 2368], "the</w> cat</w>")] * 2 + [(2, None, [], ""), (3, "", [], "")]
    assert encode_texts(docs.limit(0), FILE).collect() == []
    digests = token_digests(docs.withColumnRenamed("ids", "n_tokens"), FILE).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in digests) == [(1, 2), (1, 2), (2, 0), (3, 0)]
