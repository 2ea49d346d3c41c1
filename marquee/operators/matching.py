"""Match titles that are spelled differently: a similarity join under a limit of edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(title: Column) -> Column:
    """A title in lower case with single spaces for everything but letters, marks and digits; null if nothing is left."""
    plain = F.btrim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.when(plain != "", plain)


def similar_texts(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (left, right, similarity) of texts at least so similar: 1 - edits / length of the longer one.

    Both tables have distinct, non-empty texts in a column ``text``. Texts are never compared all with
    all. Each right text is cut into one more segment than the edits that its length allows, so a similar
    text keeps at least one of them unchanged, shifted by no more than the edits. The join is on length,
    segment number and segment.
    """
    def edits(length: Column) -> Column:
        """Most edits between a text of this length and any similar one."""
        longest = F.floor(length / F.lit(min_similarity) + 1e-9)
        return F.floor((1 - min_similarity) * longest + 1e-9).cast("int")

    def start(length: Column, number: Column) -> Column:
        """Place of a segment, from 0; the last one ends at ``length``."""
        return F.floor(number * length / (edits(length) + 1)).cast("int")

    def key(text: Column, at: Column, length: Column, number: Column) -> Column:
        size = start(length, number + 1) - start(length, number)
        return F.struct(length.alias("length"), number.alias("number"), F.substr(text, at + 1, size).alias("segment"))

    length = F.length("text")
    filed = right.select(F.col("text").alias("right"), F.explode(F.transform(
        F.sequence(F.lit(0), edits(length)), lambda i: key(F.col("text"), start(length, i), length, i))).alias("key"))
    shortest = F.greatest(F.ceil(length * min_similarity - 1e-9), F.lit(1)).cast("int")
    longest = F.floor(length / F.lit(min_similarity) + 1e-9).cast("int")
    looked_up = F.flatten(F.flatten(F.transform(F.sequence(shortest, longest), lambda size: F.transform(
        F.sequence(F.lit(0), edits(size)), lambda i: F.transform(
            F.sequence(F.greatest(start(size, i) - edits(size), F.lit(0)), start(size, i) + edits(size)),
            lambda at: key(F.col("text"), at, size, i))))))
    asked = left.select(F.col("text").alias("left"), F.explode(F.array_distinct(looked_up)).alias("key"))
    apart = F.levenshtein("left", "right") / F.greatest(F.length("left"), F.length("right"))
    return (asked.join(filed, "key").select("left", "right").distinct().withColumn("similarity", 1 - apart)
            .where(F.col("similarity") >= min_similarity))


def closest_titles(names: DataFrame, titles: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """For every distinct ``show_title`` the most similar catalog title: (show_title, id, title, similarity).

    Equally similar titles are told apart by the smallest id. Names without a title that is similar
    enough, or without letters and digits, get nulls.
    """
    names = names.select("show_title").distinct().withColumn("_text", comparable(F.col("show_title")))
    known = (titles.select("id", "title", comparable(F.col("title")).alias("text")).where("text is not null and id is not null")
             .groupBy("text").agg(F.min_by(F.struct("id", "title"), "id").alias("best")))
    pairs = similar_texts(names.where("_text is not null").select(F.col("_text").alias("text")).distinct(), known.select("text"), min_similarity)
    best = (pairs.join(known, pairs["right"] == known["text"]).groupBy("left").agg(
        F.min_by(F.struct("best.id", "best.title", "similarity"), F.struct(-F.col("similarity"), F.col("best.id"))).alias("found")))
    return names.join(best, F.col("_text") == F.col("left"), "left").select("show_title", "found.id", "found.title", "found.similarity")
