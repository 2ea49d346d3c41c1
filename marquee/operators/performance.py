"""Charts and trailers of each catalog title, and what trailers can tell about a title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import extracted_title, normalized_key, strip_ws
from marquee.operators.catalog import complete_training_titles


def title_performance(titles: DataFrame, chart_global: DataFrame, chart_country: DataFrame, videos: DataFrame) -> DataFrame:
    """One row per catalog title with its chart results and the reach of its trailers.

    Titles match by text, whatever their case and padding. Each source is summed up per text before it
    is joined, so rows of one never multiply the figures of another.
    """
    worldwide = chart_global.groupBy(normalized_key(F.col("show_title")).alias("_key")).agg(
        F.count_distinct("week").alias("chart_weeks"), F.sum("weekly_hours_viewed").alias("hours_viewed"),
        F.min("weekly_rank").alias("best_rank"))
    countries = chart_country.groupBy(normalized_key(F.col("show_title")).alias("_key")).agg(
        F.count_distinct("country_name").alias("countries"))
    trailers = videos.groupBy(normalized_key(extracted_title(F.col("title"))).alias("_key")).agg(
        F.count("*").alias("trailers"), F.sum("views").alias("trailer_views"), F.sum("likes").alias("trailer_likes"),
        F.sum("comments_count").alias("trailer_comments"))
    own = titles.select("id", "title", "showType", normalized_key(F.col("title")).alias("_key"))
    joined = reduce(lambda rows, source: rows.join(source, "_key", "left"), [worldwide, countries, trailers], own)
    sums = ["chart_weeks", "hours_viewed", "countries", "trailers", "trailer_views", "trailer_likes", "trailer_comments"]
    return joined.fillna(0, sums).select("id", "title", "showType", *sums[:2], "best_rank", *sums[2:])


def with_trailer_overviews(titles: DataFrame, videos: DataFrame) -> DataFrame:
    """The catalog with missing overviews taken from the most watched trailer, named in ``video_id``.

    ``videos`` have cleaned descriptions. Titles that have an overview, and those without a described
    trailer, stay as they are, with a null ``video_id``.
    """
    best = (videos.where("description is not null and description != ''").groupBy(normalized_key(F.col("extracted_title")).alias("_key"))
            .agg(F.min_by(F.struct("video_id", "description"), F.struct(-F.coalesce("views", F.lit(0)), F.col("video_id"))).alias("top")))
    missing = F.col("overview").isNull() | (strip_ws(F.col("overview")) == "")
    # Titles that look for no trailer have no key; their ids spread them over all tasks.
    keyed = titles.withColumn("_key", F.when(missing, normalized_key(F.col("title")))).withColumn(
        "_spread", F.xxhash64(F.coalesce("_key", F.col("id").cast("string"))))
    joined = keyed.join(best.withColumn("_spread", F.xxhash64("_key")), ["_key", "_spread"], "left")
    return joined.select(*[F.coalesce("top.description", "overview").alias(c) if c == "overview" else F.col(c) for c in titles.columns],
                         F.col("top.video_id").alias("video_id"), missing.alias("was_missing"))


def filled_overviews(filled: DataFrame) -> DataFrame:
    """The titles that lacked an overview: (id, overview, video_id, trainable)."""
    fit = complete_training_titles(filled).select("id", F.lit(True).alias("fit"))
    return filled.where("was_missing").join(fit, "id", "left").select(
        "id", "overview", "video_id", F.coalesce("fit", F.lit(False)).alias("trainable"))
