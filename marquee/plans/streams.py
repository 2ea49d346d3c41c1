"""Streaming load jobs run end to end: land batches in two waves with a stop and restart between.

The first wave lands the older half of the batches and the stream consumes them; the stream is
stopped, the newer half is landed, and the stream restarts from its checkpoint. The stage tables
then equal the batch loads over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import (FEEDS, LOADED_COUNTRY_SQL, LOADED_GLOBAL_SQL, LOAD_TITLES_SQL, VIDEO_STAGE_SQL,
                                   video_lookups)
from marquee.plans.title_reports import TITLE_HISTORY_SQL
from marquee.session import run_dir
from marquee.sources.catalog_pages import catalog_from_pages
from marquee.sources.landing import land_batches
from marquee.sources.stage import StageStore
from marquee.sources.tables import read_table
from marquee.streaming.history import read_history, stream_history
from marquee.streaming.loads import stream_load


def _split_job(feed: DataFrame) -> str | None:
    """The median batch id: batches up to it land in the first wave.

    One id per landed batch comes to the driver: daily batches keep that list short.
    """
    jobs = [r[0] for r in feed.select("job_id").distinct().orderBy("job_id").collect()]
    return jobs[(len(jobs) - 1) // 2] if jobs else None


def _two_waves(spark: SparkSession, root: str, datasets: list[str]) -> StageStore:
    work = run_dir(spark, "stream-load")
    landing, store = f"{work}/landing", StageStore(spark, f"{work}/warehouse")
    categories = comments = None
    if "videos" in datasets:
        categories, comments = video_lookups(spark, root)
    feeds = {}
    for d in datasets:
        feed = read_table(spark, root, FEEDS[d])
        feeds[d] = catalog_from_pages(feed) if d == "titles" else feed
    cut = {d: _split_job(f) for d, f in feeds.items()}
    for wave in (0, 1):
        for d, rows in feeds.items():
            if cut[d] is None:
                continue
            part = rows.filter(F.col("job_id") <= cut[d]) if wave == 0 else rows.filter(F.col("job_id") > cut[d])
            land_batches(part, landing, d)
            stream_load(spark, landing, d, store, f"{work}/checkpoints/{d}", categories, comments)
    return store


def stream_load_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog pages consumed as a stream into the titles stage, with a restart in between."""
    return _two_waves(spark, root, ["titles"]).read("titles")


def stream_load_videos(spark: SparkSession, root: str) -> DataFrame:
    """Trailer responses consumed as a stream into the videos stage, with a restart in between."""
    return _two_waves(spark, root, ["videos"]).read("videos").select(
        "video_id", "extracted_title", "category", "duration_seconds")


def stream_load_charts(spark: SparkSession, root: str) -> DataFrame:
    """Both weekly charts consumed as streams; stage rows per table and week."""
    store = _two_waves(spark, root, ["chart_global", "chart_country"])
    parts = [store.read(d).groupBy("week").agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(d).alias("stage"), "week", "rows") for d in ("chart_global", "chart_country")]
    return parts[0].unionByName(parts[1])


def stream_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Catalog crawls consumed as a stream into the history of titles, with a restart in between."""
    work, records = run_dir(spark, "stream-history"), catalog_from_pages(read_table(spark, root, "title_pages"))
    cut = _split_job(records)
    older = F.col("job_id") <= F.lit(cut)
    for wave in (older, ~older):
        land_batches(records.where(wave), f"{work}/landing", "titles")
        stream_history(spark, f"{work}/landing", f"{work}/history", f"{work}/checkpoint")
    return read_history(spark, f"{work}/history")


STREAM_TITLE_HISTORY_SQL = TITLE_HISTORY_SQL

STREAM_LOAD_TITLES_SQL = LOAD_TITLES_SQL

STREAM_LOAD_VIDEOS_SQL = f"""
WITH {VIDEO_STAGE_SQL}
SELECT video_id, extracted_title, category, duration_seconds FROM videos_stage
"""

STREAM_LOAD_CHARTS_SQL = f"""
WITH {LOADED_GLOBAL_SQL}, {LOADED_COUNTRY_SQL}
SELECT 'chart_global' AS stage, week, count(*) AS rows FROM loaded_global GROUP BY week
UNION ALL SELECT 'chart_country', week, count(*) FROM loaded_country GROUP BY week
"""
