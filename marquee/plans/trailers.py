"""Trailer reports: typed records, cleaned titles and descriptions, durations, categories, comments.

Reports on one row per video use the first copy of each non-null video id: the copy of the
smallest crawl, then the earliest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalized_key
from marquee.operators import videos as vid
from marquee.plans.dashboard import LOADED_GLOBAL_SQL, loaded_global
from marquee.plans.ingest import FIRST_VIDEOS_SQL, VIDEO_STAGE_SQL, first_video_records, stamped_alltime
from marquee.sources.tables import read_table
from marquee.sources.video_responses import videos_from_responses




def extract_video_records(spark: SparkSession, root: str) -> DataFrame:
    """Flatten trailer responses into typed records; hits without a video id are dropped."""
    return videos_from_responses(read_table(spark, root, "video_responses"))


EXTRACT_VIDEO_RECORDS_SQL = """
SELECT job_id, fetched_at, id AS video_id, snippet.title AS title, snippet.description AS description,
       snippet.categoryId AS category_id,
       CASE WHEN regexp_full_match(snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
       CASE WHEN regexp_full_match(statistics.viewCount, '[+-]?[0-9]+') THEN try_cast(statistics.viewCount AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(statistics.likeCount, '[+-]?[0-9]+') THEN try_cast(statistics.likeCount AS BIGINT) END AS likes,
       CASE WHEN regexp_full_match(statistics.favoriteCount, '[+-]?[0-9]+') THEN try_cast(statistics.favoriteCount AS BIGINT) END AS favorites,
       CASE WHEN regexp_full_match(statistics.commentCount, '[+-]?[0-9]+') THEN try_cast(statistics.commentCount AS BIGINT) END AS comments_count,
       snippet.thumbnails."default".url AS thumbnail_url, contentDetails.duration AS duration
FROM video_responses WHERE id IS NOT NULL
"""


def video_titles_clean(spark: SparkSession, root: str) -> DataFrame:
    """The show title inside each trailer title: the text before the first ' | '."""
    v = vid.with_extracted_title(first_video_records(spark, root))
    return v.select("video_id", "title", "extracted_title")


VIDEO_TITLES_CLEAN_SQL = f"""
WITH {FIRST_VIDEOS_SQL}
SELECT id AS video_id, snippet.title AS title,
       CASE WHEN strpos(snippet.title, ' | ') > 0 THEN substr(snippet.title, 1, strpos(snippet.title, ' | ') - 1)
            ELSE snippet.title END AS extracted_title
FROM firsts
"""


def video_descriptions_clean(spark: SparkSession, root: str, brand: str = "Streamside") -> DataFrame:
    """Trailer descriptions cut at the first promotional marker and stripped."""
    v = vid.with_clean_description(first_video_records(spark, root), brand)
    return v.select("video_id", "description")


VIDEO_DESCRIPTIONS_CLEAN_SQL = f"""
WITH {FIRST_VIDEOS_SQL}
SELECT id AS video_id,
       regexp_replace(regexp_replace(snippet.description,
         '(?s)(\\n\\nSUBSCRIBE|\\n\\nWatch on Streamside|\\n\\nAbout Streamside|\\r\\n\\r\\nAbout Streamside).*$', ''),
         '^\\s+|\\s+$', '', 'g') AS description
FROM firsts
"""


def video_durations(spark: SparkSession, root: str) -> DataFrame:
    """ISO-8601 trailer durations as hours, minutes, seconds, HH:MM:SS and total seconds."""
    v = vid.with_duration(first_video_records(spark, root))
    return v.select("video_id", "duration", "hours", "minutes", "seconds", "overall_time", "duration_seconds")


VIDEO_DURATIONS_SQL = f"""
WITH {FIRST_VIDEOS_SQL},
p AS (
  SELECT id AS video_id, contentDetails.duration AS duration,
         regexp_full_match(contentDetails.duration, 'P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?') AS ok,
         coalesce(try_cast(regexp_extract(contentDetails.duration, 'P(?:([0-9]+)D)?', 1) AS BIGINT), 0) AS d,
         coalesce(try_cast(regexp_extract(contentDetails.duration, 'T(?:([0-9]+)H)', 1) AS BIGINT), 0) AS h,
         coalesce(try_cast(regexp_extract(contentDetails.duration, 'T(?:[0-9]+H)?(?:([0-9]+)M)', 1) AS BIGINT), 0) AS m,
         coalesce(try_cast(regexp_extract(contentDetails.duration, 'T(?:[0-9]+H)?(?:[0-9]+M)?(?:([0-9]+)S)', 1) AS BIGINT), 0) AS s
  FROM firsts)
SELECT video_id, duration,
       CASE WHEN ok THEN d * 24 + h END AS hours, CASE WHEN ok THEN m END AS minutes, CASE WHEN ok THEN s END AS seconds,
       CASE WHEN ok THEN printf('%02d:%02d:%02d', d * 24 + h, m, s) END AS overall_time,
       CASE WHEN ok THEN (d * 24 + h) * 3600 + m * 60 + s END AS duration_seconds
FROM p
"""


def videos_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Each trailer's category name from the lookup, 'Unknown' when absent."""
    v = vid.with_category_name(first_video_records(spark, root), read_table(spark, root, "video_categories"))
    return v.select("video_id", "category_id", "category")


VIDEOS_WITH_CATEGORY_SQL = f"""
WITH {FIRST_VIDEOS_SQL},
names AS (SELECT category_id, min(name) AS name FROM video_categories GROUP BY 1)
SELECT f.id AS video_id, f.snippet.categoryId AS category_id, coalesce(n.name, 'Unknown') AS category
FROM firsts f LEFT JOIN names n ON n.category_id = f.snippet.categoryId
"""


def video_top_comments(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Up to five top comment texts per trailer, in comment order."""
    v = vid.with_top_comments(first_video_records(spark, root), read_table(spark, root, "video_comments"), n)
    return v.select("video_id", "comments_count", "comments")


def trailer_chart_link(spark: SparkSession, root: str) -> DataFrame:
    """Trailers linked to the global chart titles they promote, with the weeks each title charted.

    Both sides are keyed by their stripped, lower-cased title; the chart side is reduced to one
    row per show title before the join.
    """
    videos = vid.with_extracted_title(first_video_records(spark, root))
    spans = (loaded_global(spark, root).groupBy("show_title")
             .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                  F.count_distinct("week").alias("weeks")))
    left = videos.select("video_id", normalized_key(F.col("extracted_title")).alias("_k")).filter(F.col("_k").isNotNull())
    right = spans.withColumn("_k", normalized_key(F.col("show_title"))).filter(F.col("_k").isNotNull())
    return left.join(right, on="_k", how="inner").select("video_id", "show_title", "first_week", "last_week", "weeks")


TRAILER_CHART_LINK_SQL = f"""
WITH {FIRST_VIDEOS_SQL}, {LOADED_GLOBAL_SQL},
v AS (SELECT id AS video_id,
             lower(trim(CASE WHEN strpos(snippet.title, ' | ') > 0 THEN substr(snippet.title, 1, strpos(snippet.title, ' | ') - 1)
                        ELSE snippet.title END)) AS k FROM firsts),
c AS (SELECT show_title, lower(trim(show_title)) AS k, min(week) AS first_week, max(week) AS last_week,
             count(DISTINCT week) AS weeks FROM loaded_global GROUP BY show_title)
SELECT v.video_id, c.show_title, c.first_week, c.last_week, c.weeks FROM v JOIN c ON v.k = c.k WHERE v.k <> ''
"""


def snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """The Tuesday snapshot date of every all-time list fetch."""
    feed = read_table(spark, root, "chart_alltime").select("job_id", "fetched_at").distinct()
    return stamped_alltime(feed).select("job_id", "fetched_at", "extraction_date")


SNAPSHOT_DATES_SQL = """
SELECT DISTINCT job_id, fetched_at,
       CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - CAST(isodow(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) - 2 AS INTEGER) AS DATE) AS extraction_date
FROM chart_alltime
"""


VIDEO_TOP_COMMENTS_SQL = f"""
WITH {VIDEO_STAGE_SQL}
SELECT video_id, comments_count, comments FROM videos_stage
"""
