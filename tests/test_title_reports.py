"""Title matching and replies on rows made up for the tests; titles of the odd tables against all pairs."""

import re
import unicodedata

from marquee.operators.matching import closest_titles, similar_texts
from marquee.operators.performance import title_performance
from marquee.operators.replies import chosen_titles


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    import random
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab é漢", k=rng.randint(1, 34))) for _ in range(60)] + ["x", "xy", "a" * 60, "a" * 61]
    for text in texts[:60]:
        for _ in range(3):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "b", "漢"]) + text[at + rng.randint(0, 1):]
            texts.append(text or "q")
    texts = sorted(set(texts))
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for least in (0.9, 0.75):
        found = {(r.left, r.right): round(r.similarity, 9) for r in similar_texts(frame, frame, least).collect()}
        scores = {(a, b): 1 - edits(a, b) / max(len(a), len(b)) for a in texts for b in texts}
        assert found == {pair: round(s, 9) for pair, s in scores.items() if s >= least}


def test_closest_titles(spark):
    names = ["Silent-Harbor!", "silent harbour", "  ", "Unknown", "Silent-Harbor!", None, "ÉTÉ 2"]
    titles = [(5, "silent harbor"), (3, "SILENT HARBOR."), (1, None), (2, "..."), (7, "été: 2"), (None, "Unknown")]
    found = closest_titles(spark.createDataFrame([(n,) for n in names], "show_title string"), spark.createDataFrame(titles, "id long, title string"))
    rows = {r.show_title: (r.id, r.title, r.similarity and round(r.similarity, 6)) for r in found.collect()}
    assert rows == {"Silent-Harbor!": (3, "SILENT HARBOR.", 1), "silent harbour": (3, "SILENT HARBOR.", 0.928571), "  ": (None,) * 3,
                    "Unknown": (None,) * 3, None: (None,) * 3, "ÉTÉ 2": (7, "été: 2", 1)}


def test_sources_do_not_multiply_each_other(spark):
    titles = spark.createDataFrame([(1, "Harbor", "movie"), (2, " HARBOR ", "series"), (3, None, "movie")], "id long, title string, showType string")
    world = spark.createDataFrame([(w, "harbor", 5, w) for w in (1, 2, 3)], "week int, show_title string, weekly_hours_viewed long, weekly_rank long")
    lands = spark.createDataFrame([("A", "Harbor"), ("B", "Harbor"), ("A", "harbor")], "country_name string, show_title string")
    videos = spark.createDataFrame([("Harbor | Trailer", 10, None, 1)] * 2, "title string, views long, likes long, comments_count long")
    found = {r.id: tuple(r)[3:] for r in title_performance(titles, world, lands, videos).collect()}
    assert found == {1: (3, 15, 1, 2, 2, 20, 0, 2), 2: (3, 15, 1, 2, 2, 20, 0, 2), 3: (0, 0, None, 0, 0, 0, 0, 0)}


def test_titles_are_read_from_replies(spark):
    # Made-up replies: list marks, CRLF, a lead-in, refusals, invented titles, the other kind, repeats, the asked title, and two replies.
    titles = spark.createDataFrame([(1, "Seed", "movie"), (2, "Red Sea", "movie"), (3, "Blue", "movie"), (4, "Blue", "series"), (5, "1. FC", "movie"),
                                    (6, "red sea", "movie")], "id long, title string, showType string")
    seeds = spark.createDataFrame([(10, "movie", 1), (11, "series", 4)], "request_id long, kind string, seed_id long")
    replies = [(1, 10, "more", "Based on that:\r\n\r\n**RED SEA**\r\nA dive.\r\n\r\n**Invented**\r\nNo.\r\n**Seed**\r\n**Blue**\r\n**Red Sea**\r\nAgain."),
               (2, 10, "more", "Sorry, I can't help with that."), (3, 10, "less", "1. FC\n2. Blue\nSad."), (4, 10, "none", None), (5, 10, "none", ""),
               (6, 11, "x", "Blue\nRed Sea"), (7, 10, "twice", "Blue"), (8, 10, "twice", "Red Sea\nBlue"), (9, 99, "lost", "Blue")]
    found = chosen_titles(spark.createDataFrame(replies, "reply_id long, request_id long, feedback string, reply string"), titles, seeds)
    assert sorted(map(tuple, found.collect())) == [
        (10, "less", 1, 5, "1. FC", None), (10, "less", 2, 3, "Blue", "Sad."), (10, "more", 1, 2, "Red Sea", "A dive."),
        (10, "more", 2, 3, "Blue", None), (10, "twice", 1, 2, "Red Sea", None), (10, "twice", 2, 3, "Blue", None)]
