"""Ranked search against a full score of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.lexical_search import search_documents
from marquee.llm.texts import item_blocks


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, top):
    counted = [(i, Counter(words_of(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    rows = []
    for key in {k for k, _ in items}:
        asked, scores = {w for k, t in items if k == key for w in words_of(t)}, []
        for i, c in counted:
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m))
                        for w in asked)
            scores.append((-score, i))
        rows += [(key, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top]) if s]
    return sorted(rows)


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_results_equal_full_scores(spark, monkeypatch, block):
    # Made up for the test: many equal documents, null and empty texts, items without words, of one id, and with words nobody uses.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "漢字", "Zebra"]
    draw = lambda size: " ".join(vocabulary[min(int(rng.expovariate(0.02)), 302)] for _ in range(size))
    docs = [(i, draw(rng.randint(1, 80))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(60)] + [(3000, None), (3001, ""), (3002, "!?"), (3003, "W1 " * 100_000)]
    items = [(i, draw(rng.randint(1, 20))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "nobody"), (5, "zebra"), (5, "zebra")]
    monkeypatch.setattr("marquee.llm.lexical_search.item_blocks", lambda *a: item_blocks(*a, block))
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                             spark.createDataFrame(items, "item_id long, text string"), top=10).collect()
    assert sorted(map(tuple, found)) == every_score(docs, items, 10)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs, items).dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
