"""Trailer operators: first copies, cleaned fields, category names, durations, top comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import duration_parts
from marquee.functions.text import clean_description, extracted_title
from marquee.operators.loads import new_keys

RECORD_COLUMNS = [f.name for f in schemas.VIDEO_RECORD.fields]
VIDEO_COLUMNS = [f.name for f in schemas.VIDEOS.fields]


def first_videos(records: DataFrame, stage: DataFrame | None = None) -> DataFrame:
    """Per video id not yet staged, the copy of the smallest crawl, then the earliest fetch."""
    cols = [c for c in RECORD_COLUMNS]
    return new_keys(records, stage, "video_id", ["job_id", "fetched_at"], cols)


def with_extracted_title(videos: DataFrame) -> DataFrame:
    return videos.withColumn("extracted_title", extracted_title(F.col("title")))


def with_clean_description(videos: DataFrame, brand: str = "Streamside") -> DataFrame:
    return videos.withColumn("description", clean_description(F.col("description"), brand))


def with_duration(videos: DataFrame) -> DataFrame:
    parts = duration_parts(F.col("duration"))
    return videos.select("*", *[c.alias(n) for n, c in parts.items()])


def with_category_name(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Category name by exact id; 'Unknown' when the id is null or not in the lookup.

    The lookup is reduced to one name per id (the smallest) so no video is repeated; its measured size decides the join.
    """
    names = categories.groupBy("category_id").agg(F.min("name").alias("category"))
    out = videos.join(names, on="category_id", how="left")
    return out.withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown")))


def top_comments(comments: DataFrame, n: int = 5) -> DataFrame:
    """Per video, the texts of its n comments with the smallest positions, in position order.

    Identical rows count once and null positions are ignored. ``dense_rank`` with a rank filter
    runs as a ``WindowGroupLimit``: every partition keeps its local top n per video before the
    shuffle, so a viral trailer with millions of comments costs no more than one with five.
    """
    valid = comments.filter(F.col("position").isNotNull())
    w = Window.partitionBy("video_id").orderBy("position", "comment_id", "text", "published_at")
    ranked = valid.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n).distinct()
    return (ranked.groupBy("video_id")
                  .agg(F.array_sort(F.collect_list(F.struct("_r", "text"))).alias("_c"))
                  .select("video_id", F.transform("_c", lambda c: c["text"]).alias("comments")))


def with_top_comments(videos: DataFrame, comments: DataFrame, n: int = 5) -> DataFrame:
    """Attach the top comments; empty when the video reports no (or an unknown number of) comments."""
    tops = top_comments(comments, n)
    out = videos.join(tops, on="video_id", how="left")
    empty = F.array().cast("array<string>")
    has = F.col("comments_count").isNotNull() & (F.col("comments_count") != 0)
    return out.withColumn("comments", F.when(has, F.coalesce(F.col("comments"), empty)).otherwise(empty))


def stage_rows(firsts: DataFrame, categories: DataFrame, comments: DataFrame,
               brand: str = "Streamside") -> DataFrame:
    """Typed stage rows of first video copies: cleaned fields, category, top comments, duration."""
    v = with_extracted_title(firsts)
    v = with_clean_description(v, brand)
    v = with_category_name(v, categories)
    v = with_top_comments(v, comments)
    v = with_duration(v)
    return v.select(*VIDEO_COLUMNS)
