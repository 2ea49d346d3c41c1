"""Hand-over jobs: landed JSON batches, the tab-separated chart feed and the CSV training snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.plans.ingest import CATALOG_SQL, catalog, land_feed_batches
from marquee.session import run_dir
from marquee.sources import feeds
from marquee.sources.tables import read_table

AS_OF = dt.datetime(2027, 1, 1, 6, 0, 0, tzinfo=dt.timezone.utc)

SNAPSHOT_COLUMNS = ["id", "showType", "title", "overview", "releaseYear", "genres", "directors", "cast", "rating",
                    "runtime", "seasonCount", "episodeCount"]


def land_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw feed as JSON lines per dataset and job, then count the rows of each folder."""
    return land_feed_batches(spark, root)


def chart_feed_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the global chart as a tab-separated feed and read it back by position."""
    feed = read_table(spark, root, "chart_global").drop("job_id")
    path = f"{run_dir(spark, 'chart-feed')}/chart_global"
    feeds.write_tsv(feed, path)
    return feeds.read_tsv(spark, path, schemas.CHART_GLOBAL_STAGE)


def training_snapshot(titles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The whole catalog stamped with the snapshot time, as training receives it."""
    return titles.select(*SNAPSHOT_COLUMNS, F.lit(as_of).cast("timestamp").alias("created_at"))


SNAPSHOT_SCHEMA = T.StructType([f for f in schemas.TITLES.fields if f.name in SNAPSHOT_COLUMNS])


def export_training_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Expose the dated snapshot as a view, export it as CSV with a header and read it back."""
    snap = training_snapshot(catalog(spark, root), as_of)
    snap.createOrReplaceTempView("training_snapshot")
    view = spark.table("training_snapshot")
    path = f"{run_dir(spark, 'training-snapshot')}/snapshot"
    feeds.write_csv_snapshot(view, path)
    by_name = {f.name: f for f in SNAPSHOT_SCHEMA.fields}
    schema = T.StructType([by_name[c] for c in SNAPSHOT_COLUMNS] +
                          [T.StructField("created_at", T.TimestampType(), True)])
    return feeds.read_csv_snapshot(spark, path, schema)


LAND_BATCHES_SQL = f"""
WITH {CATALOG_SQL}
SELECT 'titles' AS dataset, job_id, count(*) AS rows FROM records GROUP BY job_id
UNION ALL SELECT 'videos', job_id, count(*) FROM video_responses GROUP BY job_id
UNION ALL SELECT 'chart_global', job_id, count(*) FROM chart_global GROUP BY job_id
UNION ALL SELECT 'chart_country', job_id, count(*) FROM chart_country GROUP BY job_id
UNION ALL SELECT 'chart_alltime', job_id, count(*) FROM chart_alltime GROUP BY job_id
"""

CHART_FEED_ROUNDTRIP_SQL = """
SELECT week, category, weekly_rank, show_title, season_title, weekly_hours_viewed, run_time, weekly_views,
       cumulative_weeks_in_top_10, is_staggered_launch, episode_launch_details
FROM chart_global
"""

EXPORT_TRAINING_SNAPSHOT_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, showType, title, overview, releaseYear, genres, directors, "cast", rating, runtime, seasonCount,
       episodeCount, TIMESTAMP '2027-01-01 06:00:00' AS created_at
FROM catalog
"""
