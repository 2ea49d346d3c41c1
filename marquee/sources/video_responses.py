"""Trailer API responses to typed video records (the trailer extract)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
INSTANT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def integer_or_null(text: Column) -> Column:
    """A 64-bit integer from text; null, empty, non-integer or out-of-range text gives null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def instant_or_null(text: Column) -> Column:
    """A UTC instant from text of the form YYYY-MM-DDTHH:MM:SSZ, else null."""
    return F.when(text.rlike(INSTANT_TEXT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def videos_from_responses(responses: DataFrame) -> DataFrame:
    """One typed record per response with a video id; copies from several crawls all stay."""
    return (responses.filter(F.col("id").isNotNull())
                     .select("job_id", "fetched_at", F.col("id").alias("video_id"),
                             F.col("snippet.title").alias("title"),
                             F.col("snippet.description").alias("description"),
                             F.col("snippet.categoryId").alias("category_id"),
                             instant_or_null(F.col("snippet.publishedAt")).alias("published_at"),
                             integer_or_null(F.col("statistics.viewCount")).alias("views"),
                             integer_or_null(F.col("statistics.likeCount")).alias("likes"),
                             integer_or_null(F.col("statistics.favoriteCount")).alias("favorites"),
                             integer_or_null(F.col("statistics.commentCount")).alias("comments_count"),
                             F.col("snippet.thumbnails.default.url").alias("thumbnail_url"),
                             F.col("contentDetails.duration").alias("duration")))
