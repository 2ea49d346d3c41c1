"""What viewers talk about: the words that set the comments on one show apart from those on others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.stopwords import ENGLISH_STOP_WORDS
from marquee.functions.text import normalized_key, tokens
from marquee.operators.features import apply_tfidf, fit_tfidf
from marquee.sources.tables import stored


def audience_keywords(videos: DataFrame, comments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest words of every show's comments: (show, rank, word, weight, comments).

    A show is the standardised title of its trailers (video_id, extracted_title), and all comments on them
    are its document. Words are summed up per show before they are shuffled, so a trailer with a tenth of
    all comments costs no more than others. Identical comment rows count once.
    """
    shows = videos.select("video_id", normalized_key(F.col("extracted_title")).alias("id")).where("id is not null")
    said = comments.distinct().join(shows, "video_id").select(F.lit("show").alias("kind"), "id", F.array_sort(tokens(F.col("text"))).alias("words"))
    # In order, a word is new to its comment where it differs from the one before.
    before = F.concat(F.array(F.lit("")), "words")
    words = said.select("kind", "id", F.explode(F.zip_with("words", F.slice(before, 1, F.size("words")), lambda word, last: F.struct(
        word.alias("term"), (word != last).cast("long").alias("new")))).alias("w")).select("kind", "id", "w.*")
    counts = stored(words.where(~F.col("term").isin(list(ENGLISH_STOP_WORDS))).groupBy("kind", "id", "term").agg(
        F.count("*").alias("tf"), F.sum("new").alias("comments")), "comment-words")
    documents = comments.select("video_id").distinct().join(shows, "video_id").select(F.lit("show").alias("kind"), "id").distinct()
    weights = apply_tfidf(documents, fit_tfidf(documents, counts=counts), counts=counts.drop("comments"))
    heaviest = Window.partitionBy("id").orderBy(F.desc(F.round("weight", 9)), "term")
    top = weights.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= n)
    return top.join(counts.select("id", "term", "comments"), ["id", "term"]).select(
        F.col("id").alias("show"), "rank", F.col("term").alias("word"), "weight", "comments")
