import random
import re
from collections import Counter, defaultdict

import pytest

from topicflow.llm.phrases import collocations


def by_brute_force(rows, at_least, first):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    result = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= at_least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:first])]
    return sorted(result)


@pytest.mark.parametrize("seed", [1])
def test_equals_brute_force(spark, seed):
    random.seed(seed)
    words = [*"abcdefgh", "É", "THE", "the", " ", "x-y"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r", " \x0b "]
    rows = [("".join(random.choice(words) + random.choice(gaps) for _ in range(random.randint(0, 120))),
             random.choice(["en", "de", "de", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), (" ,. ", "fr"), *[rows[0]] * 40]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, n long")
    for at_least, first in ((30, 20), (5, 2000)):
        # a small bitmap, in which many phrases share a bit, changes nothing
        found = collocations(docs, at_least=at_least, first=first, filter_bits=2**15)
        assert sorted(map(tuple, found.collect())) == by_brute_force(rows, at_least, first)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
