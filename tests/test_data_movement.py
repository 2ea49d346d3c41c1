"""How much data some operators send between tasks."""

import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import audience, shelves
from marquee.operators.performance import with_trailer_overviews


@pytest.fixture
def unmerged(spark):
    """Joins by shuffle into eight partitions that stay apart."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_titles_with_an_overview_are_spread_over_tasks(spark, unmerged):
    titles = spark.range(800).select("id", F.lit("A title").alias("title"), F.when(F.col("id") > 0, "A text").alias("overview"))
    videos = spark.createDataFrame([("v", "a title", "From the trailer", 3)], "video_id string, extracted_title string, description string, views long")
    filled = with_trailer_overviews(titles, videos)
    assert [(r.id, r.overview) for r in filled.where("video_id = 'v'").collect()] == [(0, "From the trailer")]
    sizes = filled.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 200


def test_comment_words_are_summed_up_before_they_move(spark, monkeypatch):
    """Comments made up for the test; no shuffle may have a row per comment and word."""
    plans, kept = [], audience.stored

    def planned(df, label):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return kept(df, label)

    monkeypatch.setattr(audience, "stored", planned)
    videos = spark.createDataFrame([("v", "Show")], "video_id string, extracted_title string")
    comments = spark.createDataFrame([("v", "1", "plot plot twist"), ("v", "2", "the plot"), ("v", "2", "the plot")],
                                     "video_id string, comment_id string, text string")
    found = {r.word: r.comments for r in audience.audience_keywords(videos, comments).collect()}
    assert found == {"plot": 2, "twist": 1}
    # One pair of aggregates removes identical comments, the other sums up words.
    assert len(re.findall(r"Aggregate\(", plans[0])) == 4


def test_shelf_steps_move_whole_vectors(spark):
    vectors = spark.createDataFrame([("movie", 1, 1, ["a", "b"], [0.6, 0.8]), ("movie", 2, 1, ["a"], [1.0])],
                                    "kind string, vector long, titles long, terms array<string>, values array<double>")
    places = spark.createDataFrame([("movie", 1, 0), ("movie", 2, 1)], "kind string, vector long, shelf int")
    scored = shelves.likeness_to_shelves(vectors, places, 2)
    assert {r.vector: [round(p, 9) for p in r.products] for r in scored.collect()} == {1: [1.0, 0.6], 2: [0.6, 1.0]}
    assert "BroadcastHashJoin [kind" in scored._jdf.queryExecution().sparkPlan().toString()
