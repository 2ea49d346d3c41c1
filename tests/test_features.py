"""TF-IDF, scaler and split formulas on hand-made documents."""

import math

from pyspark.sql import functions as F

from marquee.operators import features as feat
from marquee.operators.neighbors import sparse_rows


def test_idf_example(spark):
    docs = spark.createDataFrame([("movie", 1, "harbor night"), ("movie", 2, "harbor")], "kind string, id long, text string")
    vocab = {r["term"]: r["idf"] for r in feat.fit_tfidf(docs).collect()}
    assert math.isclose(vocab["harbor"], 1.0)
    assert math.isclose(vocab["night"], 1.405465, rel_tol=1e-6)


def test_weights_are_unit_and_ignore_unknown_terms(spark):
    docs = spark.createDataFrame([("movie", 1, "Harbor harbor NIGHT the"), ("movie", 2, "café"),
                                  ("movie", 3, "")], "kind string, id long, text string")
    vocab = feat.fit_tfidf(docs)
    w = feat.apply_tfidf(docs, vocab)
    sums = {r["id"]: r["s"] for r in w.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()}
    assert set(sums) == {1, 2}
    assert all(math.isclose(v, 1.0) for v in sums.values())
    other = spark.createDataFrame([("movie", 9, "harbor unknownword")], "kind string, id long, text string")
    assert [r["term"] for r in feat.apply_tfidf(other, vocab).collect()] == ["harbor"]


def test_scaler_examples(spark):
    rows = spark.createDataFrame([(1, 1, 5), (2, 3, 5)], "id long, episodeCount int, seasonCount int")
    stats = feat.fit_scaler(rows, ["episodeCount", "seasonCount"])
    z = {r["id"]: (r["z_episodes"], r["z_seasons"]) for r in
         feat.apply_scaler(rows, stats, feat.SCALED).collect()}
    assert z == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


def test_split_is_stable_and_balanced(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "id")
    a = feat.split_train_test(ids, 0.3).repartition(7)
    b = feat.split_train_test(ids.repartition(3), 0.3)
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("split") == "test").count() / 20000
    assert abs(share - 0.3) < 0.02


def test_text_terms_spelled_like_counts_stay(spark):
    weights = spark.createDataFrame([(1, "__seasons", 0.6), (1, "sea", 0.8)], "id long, term string, weight double")
    counts = spark.createDataFrame([(1, 0.0, 1.5)], "id long, z_episodes double, z_seasons double")
    found = {(r.term, r.value) for r in feat.hybrid_vectors(weights, counts).collect()}
    assert found == {("text:__seasons", 0.6), ("sea", 0.8), ("__episodes", 0.0), ("__seasons", 1.5)}


def test_text_part_of_hybrid_vectors_is_the_text_vector(spark):
    weights = spark.createDataFrame([(1, "__episodes", 0.6), (1, "sea", 0.8)], "id long, term string, weight double")
    zscores = spark.createDataFrame([(1, 2.0, -1.0)], "id long, z_episodes double, z_seasons double")
    row = feat.text_part(sparse_rows(feat.hybrid_vectors(weights, zscores), value="value")).first()
    assert dict(zip(row["terms"], row["values"])) == {"__episodes": 0.6, "sea": 0.8}
