"""Shared passages against a search of every window in every document."""

import random
import re

from marquee.llm.decontamination import shared_passages, without_passages
from marquee.llm.suffix_automaton import SuffixAutomaton
from marquee.llm.texts import item_blocks

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_window(text, items, window):
    """Words hit and items found, by comparing all windows with all places."""
    words, hit, found = words_of(text), set(), set()
    for key, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for run in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == run:
                    hit.update(range(at, at + size))
                    found.add(key)
    return len(words), len(hit), sorted(str(k) for k in found if k is not None)


def test_windows_equal_brute_force_on_random_streams():
    rng = random.Random(2)
    for _ in range(300):
        draw = lambda size: "".join(rng.choices("abc", k=size))
        items = [(i, draw(rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        window, stream = rng.randint(1, 5), draw(40)
        hit, owners = set(), set()
        for match in SuffixAutomaton(items, window).matches(stream):
            hit.update(range(match.begin, match.end))
            owners |= match.owners
        spaced = [(i, " ".join(t)) for i, t in items]
        n, n_hit, found = every_window(" ".join(stream), spaced, window)
        assert (len(hit), sorted(map(str, owners))) == (n_hit, found)


def test_passages_of_odd_rows_equal_brute_force(spark, monkeypatch):
    # Made up for the test: short, empty, null and repeated items, an item without an id, and documents that hold them.
    rng = random.Random(4)
    draw = lambda size: " ".join(rng.choices(["Red", "blue", "é", "x1", "漢字"], k=size))
    items = [(i, draw(rng.randint(3, 12))) for i in range(12)] + [(3, "RED red red"), (3, None), (None, "blue-blue blue"), (20, ""),
                                                                  (21, "...")] * 2
    docs = [(i, draw(rng.randint(0, 60)), 7) for i in range(40)] + [(50, None, 1), (50, "", 1), (51, "red, " * 200_000, 1), (51, items[0][1], 1),
                                                                    (None, items[1][1], 1)]
    frames = (spark.createDataFrame(docs, "doc_id long, text string, items int"),
              spark.createDataFrame(items, "item_id long, text string"))
    expected = sorted((str(i), *every_window(t, items, 5)) for i, t, _ in docs if len(t or "") < 9999)
    for size in (1_000_000, 60):
        # With small blocks the items take several passes, and results stay the same.
        monkeypatch.setattr("marquee.llm.decontamination.item_blocks", lambda *a: item_blocks(*a, size))
        rows = shared_passages(*frames, window=5).collect()
        assert sorted((str(r.doc_id), r.n_words, sum(r.ends) - sum(r.begins), r["items"]) for r in rows if r.n_words < 9999) == expected
        assert [(r.begins, r.ends) for r in rows if r.n_words > 9999] == [([0], [200_000])]
    assert shared_passages(frames[0], frames[1].limit(0)).where("size(items) > 0").count() == 0
    assert shared_passages(frames[0].limit(0), frames[1]).count() == 0


def test_passages_are_cut_out_and_copies_left_out(spark):
    # Made up for the test.
    item = "one two three four five six"
    docs = spark.createDataFrame([(1, "Clean text.", "a"), (2, "So: One, two THREE four. But then came many other words.", "b"), (3, item, "c"),
                                  (4, None, "d")], "doc_id long, text string, _passages string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = without_passages(docs, items, window=4)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, "Clean text.", "a"), (2, "So: . But then came many other words.", "b"), (4, None, "d")}


