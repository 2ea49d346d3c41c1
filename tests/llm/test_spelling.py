"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from marquee.llm.spelling import spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(texts, least, often, ratio):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least and n >= often}
    forms, rows = {}, []
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_letter_apart(v, w))
        forms[w] = (near[0][1], -near[0][0]) if near and -near[0][0] >= ratio * n else (None, None), len(near)
    for w, n in counts.items():
        root = w
        while forms[root][0][0]:
            root = forms[root][0][0]
        rows.append((w, forms[w][0][0], root, n, forms[w][1], forms[w][0][1]))
    return sorted(rows, key=str)


def test_variants_equal_all_pairs(spark):
    # Made up for the test: words of few letters, so that many are close, with counts from one to thousands.
    rng = random.Random(6)
    words = ["".join(rng.choices("abÉé", k=rng.randint(2, 6))) for _ in range(300)] + ["aaaa", "aaaaa", "aaaaaa"]
    texts = [" ".join(rng.choices(words, k=200)) + "-" + " ".join([rng.choice(words[:40])] * rng.choice([1, 5, 300])) for _ in range(60)]
    texts += [None, "", "  ", "x" * 100_000, "x" * 100_000, "y" + "x" * 99_999, "y" + "x" * 99_999]
    docs = spark.createDataFrame([(t, "n", "w") for t in texts], "text string, n string, word string")
    found = spelling_variants(docs, least_length=3, least_count=2, ratio=2).collect()
    assert sorted(map(tuple, found), key=str) == all_pairs(texts, 3, 2, 2)
    assert any(r.form and r.root != r.form for r in found)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
