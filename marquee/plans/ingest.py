"""Load jobs: landed feeds into the five typed stage tables, insert-only.

Each ``load_*`` job applies every landed batch of its feed, oldest first, to a stage table that
starts empty, and returns the stage table as written. Batches are applied as one set operation
(first copies per key, first batch per period), which equals applying them one at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import snapshot_date
from marquee.operators import catalog as cat
from marquee.operators import videos as vid
from marquee.operators.charts import loaded_chart
from marquee.operators.loads import first_batch_per_period, new_periods
from marquee.session import run_dir
from marquee.sources.catalog_pages import catalog_from_pages
from marquee.sources.landing import land_batches, read_landed
from marquee.sources.stage import STAGE_TABLES, StageStore
from marquee.sources.tables import read_table
from marquee.sources.video_responses import videos_from_responses

log = logging.getLogger(__name__)

DATASETS = ("titles", "videos", "chart_global", "chart_country", "chart_alltime")
FEEDS = {"titles": "title_pages", "videos": "video_responses", "chart_global": "chart_global",
         "chart_country": "chart_country", "chart_alltime": "chart_alltime"}
PERIOD = {"chart_global": "week", "chart_country": "week", "chart_alltime": "extraction_date"}


# ---------------------------------------------------------------- SQL statements of loaded tables
#: Catalog records and the loaded catalog, as SQL over the landed pages.
CATALOG_SQL = """
records AS (
  SELECT job_id, page_no, CAST(pos AS INTEGER) AS position, year, s FROM (
    SELECT job_id, page_no, year, unnest(shows) AS s, unnest(generate_series(0, len(shows) - 1)) AS pos
    FROM title_pages WHERE message IS NULL)
  WHERE s IS NOT NULL),
catalog AS (
  SELECT s.itemType AS itemType, s.showType AS showType, s.id AS id, s.imdbId AS imdbId, s.tmdbId AS tmdbId,
         s.title AS title, s.overview AS overview, s.releaseYear AS releaseYear, s.originalTitle AS originalTitle,
         s.genres AS genres, s.directors AS directors, s."cast" AS "cast", s.rating AS rating, s.runtime AS runtime,
         year, s.firstAirYear AS firstAirYear, s.lastAirYear AS lastAirYear, s.creators AS creators,
         s.seasonCount AS seasonCount, s.episodeCount AS episodeCount
  FROM (SELECT *, row_number() OVER (PARTITION BY s.id ORDER BY job_id, page_no, position) AS rn
        FROM records WHERE s.id IS NOT NULL)
  WHERE rn = 1),
features AS (
  SELECT *, coalesce(array_to_string(list_transform(genres, lambda g: g.name), ' '), '') || ' ' ||
            coalesce(array_to_string("cast", ' '), '') || ' ' ||
            coalesce(array_to_string(directors, ' '), '') || ' ' || overview AS text
  FROM catalog)"""

LOADED_GLOBAL_SQL = """
loaded_global AS (
  SELECT g.* FROM chart_global g
  JOIN (SELECT week, min(job_id) AS job_id FROM chart_global GROUP BY week) f USING (week, job_id)
)"""

LOADED_COUNTRY_SQL = """
loaded_country AS (
  SELECT c.* FROM chart_country c
  JOIN (SELECT week, min(job_id) AS job_id FROM chart_country GROUP BY week) f USING (week, job_id)
)"""

#: All-time lists stamped with their snapshot date, first batch per snapshot.
ALLTIME_SNAPSHOTS_SQL = """
stamped AS (
  SELECT *, CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - CAST(isodow(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) - 2 AS INTEGER) AS DATE) AS extraction_date
  FROM chart_alltime),
snap AS (
  SELECT s.* FROM stamped s
  JOIN (SELECT extraction_date, min(job_id) AS job_id FROM stamped GROUP BY extraction_date) f USING (extraction_date, job_id))"""


FIRST_VIDEOS_SQL = """
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY job_id, fetched_at) AS rn
    FROM video_responses WHERE id IS NOT NULL)
  WHERE rn = 1)"""

#: The videos stage as SQL: first copies with cleaned fields, category name, top comments, duration.
VIDEO_STAGE_SQL = FIRST_VIDEOS_SQL + """,
category_names AS (SELECT category_id, min(name) AS name FROM video_categories GROUP BY 1),
comment_rows AS (SELECT DISTINCT * FROM video_comments WHERE position IS NOT NULL),
comment_ranks AS (
  SELECT video_id, text,
         dense_rank() OVER (PARTITION BY video_id ORDER BY position, comment_id, text, published_at) AS rk
  FROM comment_rows),
top_comments AS (SELECT video_id, list(text ORDER BY rk) AS comments FROM comment_ranks WHERE rk <= 5 GROUP BY video_id),
video_parts AS (
  SELECT f.id AS video_id, f.snippet.title AS title,
         CASE WHEN strpos(f.snippet.title, ' | ') > 0
              THEN substr(f.snippet.title, 1, strpos(f.snippet.title, ' | ') - 1) ELSE f.snippet.title END AS extracted_title,
         regexp_replace(regexp_replace(f.snippet.description,
           '(?s)(\\n\\nSUBSCRIBE|\\n\\nWatch on Streamside|\\n\\nAbout Streamside|\\r\\n\\r\\nAbout Streamside).*$', ''),
           '^\\s+|\\s+$', '', 'g') AS description,
         coalesce(n.name, 'Unknown') AS category,
         CASE WHEN regexp_full_match(f.snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(f.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
         CASE WHEN regexp_full_match(f.statistics.viewCount, '[+-]?[0-9]+') THEN try_cast(f.statistics.viewCount AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(f.statistics.likeCount, '[+-]?[0-9]+') THEN try_cast(f.statistics.likeCount AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(f.statistics.favoriteCount, '[+-]?[0-9]+') THEN try_cast(f.statistics.favoriteCount AS BIGINT) END AS favorites,
         CASE WHEN regexp_full_match(f.statistics.commentCount, '[+-]?[0-9]+') THEN try_cast(f.statistics.commentCount AS BIGINT) END AS comments_count,
         t.comments AS top, f.snippet.thumbnails."default".url AS thumbnail_url,
         regexp_full_match(f.contentDetails.duration, 'P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?') AS ok,
         coalesce(try_cast(regexp_extract(f.contentDetails.duration, 'P(?:([0-9]+)D)?', 1) AS BIGINT), 0) * 24
           + coalesce(try_cast(regexp_extract(f.contentDetails.duration, 'T(?:([0-9]+)H)', 1) AS BIGINT), 0) AS h,
         coalesce(try_cast(regexp_extract(f.contentDetails.duration, 'T(?:[0-9]+H)?(?:([0-9]+)M)', 1) AS BIGINT), 0) AS m,
         coalesce(try_cast(regexp_extract(f.contentDetails.duration, 'T(?:[0-9]+H)?(?:[0-9]+M)?(?:([0-9]+)S)', 1) AS BIGINT), 0) AS s
  FROM firsts f
  LEFT JOIN category_names n ON n.category_id = f.snippet.categoryId
  LEFT JOIN top_comments t ON t.video_id = f.id),
videos_stage AS (
  SELECT video_id, title, extracted_title, description, category, published_at, views, likes, favorites, comments_count,
         CASE WHEN comments_count IS NULL OR comments_count = 0 THEN []::VARCHAR[]
              ELSE coalesce(top, []::VARCHAR[]) END AS comments,
         thumbnail_url,
         CASE WHEN ok THEN printf('%02d:%02d:%02d', h, m, s) END AS overall_time,
         CASE WHEN ok THEN h END AS hours, CASE WHEN ok THEN m END AS minutes, CASE WHEN ok THEN s END AS seconds,
         CASE WHEN ok THEN h * 3600 + m * 60 + s END AS duration_seconds
  FROM video_parts)"""

# ---------------------------------------------------------------- in-memory stage results
def stamped_alltime(feed: DataFrame) -> DataFrame:
    """All-time list rows with their snapshot date, taken from each fetch time (never the clock)."""
    return feed.withColumn("extraction_date", snapshot_date(F.col("fetched_at")))


def stage_chart_alltime(feed: DataFrame) -> DataFrame:
    """The all-time stage: per snapshot date, the rows of the smallest batch having it."""
    kept = first_batch_per_period(stamped_alltime(feed), ["extraction_date"])
    return kept.select(*[f.name for f in schemas.CHART_ALLTIME_STAGE.fields])


def stage_chart(feed: DataFrame, stage_schema) -> DataFrame:
    return loaded_chart(feed).select(*[f.name for f in stage_schema.fields])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The loaded catalog: per non-null id, the first copy over all crawls."""
    return cat.load_catalog(catalog_from_pages(read_table(spark, root, "title_pages")))


def video_lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "video_categories"), read_table(spark, root, "video_comments")


def first_video_records(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null video id, the record of the smallest crawl, then the earliest fetch."""
    return vid.first_videos(videos_from_responses(read_table(spark, root, "video_responses")))


# ---------------------------------------------------------------- applying batches to a store
@dataclass
class LoadReport:
    dataset: str
    raw_rows: int
    added_rows: int
    stage_rows: int


def batch_records(dataset: str, feed: DataFrame) -> DataFrame:
    """What a dataset's raw table holds for a feed: catalog records for titles, rows otherwise."""
    if dataset == "titles":
        return catalog_from_pages(feed)
    if dataset == "chart_alltime":
        return stamped_alltime(feed)
    return feed


def rows_to_add(dataset: str, raw: DataFrame, stage: DataFrame, categories: DataFrame | None = None,
                comments: DataFrame | None = None) -> DataFrame:
    """The load rule of each dataset: new ids for titles and videos, new periods for charts."""
    schema, _ = STAGE_TABLES[dataset]
    if dataset == "titles":
        return cat.load_catalog(raw, stage)
    if dataset == "videos":
        firsts = vid.first_videos(videos_from_responses(raw), stage)
        return vid.stage_rows(firsts, categories, comments)
    return new_periods(raw, stage, PERIOD[dataset], [f.name for f in schema.fields])


def load_into(store: StageStore, dataset: str, feed: DataFrame, categories: DataFrame | None = None,
              comments: DataFrame | None = None) -> LoadReport:
    """Replace the raw table with the batch, append what is new to the stage, report counts."""
    store.ensure(dataset)
    before = store.count(dataset)
    raw = store.replace_raw(dataset, batch_records(dataset, feed))
    raw_rows = raw.count()
    store.append(dataset, rows_to_add(dataset, raw, store.read(dataset), categories, comments))
    after = store.count(dataset)
    report = LoadReport(dataset, raw_rows, after - before, after)
    log.info("loaded %s: raw=%d added=%d stage=%d", dataset, raw_rows, report.added_rows, after)
    return report


def _load_job(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    store = StageStore(spark, run_dir(spark, f"load-{dataset}"))
    categories = comments = None
    if dataset == "videos":
        categories, comments = video_lookups(spark, root)
    load_into(store, dataset, read_table(spark, root, FEEDS[dataset]), categories, comments)
    return store.read(dataset)


def load_titles(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed catalog crawl into the titles stage table (new ids only)."""
    return _load_job(spark, root, "titles")


def load_videos(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed trailer crawl into the videos stage table (new video ids only)."""
    return _load_job(spark, root, "videos")


def load_chart_global(spark: SparkSession, root: str) -> DataFrame:
    """Load the weekly global top-10 feed, whole new weeks only."""
    return _load_job(spark, root, "chart_global")


def load_chart_country(spark: SparkSession, root: str) -> DataFrame:
    """Load the weekly per-country top-10 feed, whole new weeks only."""
    return _load_job(spark, root, "chart_country")


def load_chart_alltime(spark: SparkSession, root: str) -> DataFrame:
    """Stamp all-time lists with their snapshot date and load new snapshot dates only."""
    return _load_job(spark, root, "chart_alltime")


# ---------------------------------------------------------------- audits and flows
def _added_by_batch(dataset: str, raw: DataFrame) -> DataFrame:
    """Per job id, how many stage rows it contributes when batches apply in job order."""
    if dataset in ("titles", "videos"):
        valid = raw.filter(F.col("id").isNotNull())
        winners = valid.groupBy("id").agg(F.min("job_id").alias("job_id"))
    else:
        period = PERIOD[dataset]
        winners = first_batch_per_period(raw.filter(F.col(period).isNotNull()), [period]).select("job_id")
    return winners.groupBy("job_id").agg(F.count(F.lit(1)).alias("added_rows"))


def load_audit_of(dataset: str, feed: DataFrame) -> DataFrame:
    raw = batch_records(dataset, feed)
    # A crawl of nothing but error pages was read too, though it holds no rows.
    read = feed.select("job_id").distinct().join(raw.groupBy("job_id").agg(F.count(F.lit(1)).alias("raw_rows")),
                                                 on="job_id", how="left")
    added = _added_by_batch(dataset, raw)
    w = Window.partitionBy("dataset").orderBy("job_id").rowsBetween(Window.unboundedPreceding, 0)
    out = (read.join(added, on="job_id", how="left")
               .select(F.lit(dataset).alias("dataset"), "job_id", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                       F.coalesce("added_rows", F.lit(0)).cast("bigint").alias("added_rows")))
    return out.withColumn("stage_rows", F.sum("added_rows").over(w).cast("bigint"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and batch, in job order: rows read, rows appended and stage size afterwards."""
    parts = [load_audit_of(d, read_table(spark, root, FEEDS[d])) for d in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_feeds(spark: SparkSession, root: str, landing: str) -> dict[str, str]:
    """Extract every feed and land it as JSON lines, one folder per dataset and job."""
    paths = {}
    for dataset in DATASETS:
        feed = read_table(spark, root, FEEDS[dataset])
        rows = catalog_from_pages(feed) if dataset == "titles" else feed
        paths[dataset] = land_batches(rows, landing, dataset)
    return paths


LANDED_SCHEMA = {"titles": schemas.CATALOG_RECORD, "videos": schemas.VIDEO_RESPONSES,
                 "chart_global": schemas.CHART_GLOBAL, "chart_country": schemas.CHART_COUNTRY,
                 "chart_alltime": schemas.CHART_ALLTIME}


def land_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land each raw feed per dataset and job, then list the rows landed per folder."""
    from marquee.sources.landing import landed_counts
    landing = run_dir(spark, "landing")
    land_feeds(spark, root, landing)
    parts = [landed_counts(read_landed(spark, landing, d, LANDED_SCHEMA[d]), d) for d in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_elt(spark: SparkSession, root: str) -> DataFrame:
    """The daily flow: create empty stage tables, land each feed, load all five, audit each."""
    work = run_dir(spark, "daily-elt")
    landing = f"{work}/landing"
    land_feeds(spark, root, landing)
    store = StageStore(spark, f"{work}/warehouse")
    categories, comments = video_lookups(spark, root)
    rows = []
    for dataset in DATASETS:
        landed = read_landed(spark, landing, dataset, LANDED_SCHEMA[dataset])
        batches = read_table(spark, root, FEEDS[dataset]).select("job_id").distinct().count()
        store.ensure(dataset)
        raw = store.replace_raw(dataset, landed if dataset != "chart_alltime" else stamped_alltime(landed))
        raw_rows = raw.count()
        store.append(dataset, rows_to_add(dataset, raw, store.read(dataset), categories, comments))
        rows.append((dataset, batches, raw_rows, store.count(dataset)))
    return spark.createDataFrame(rows, "dataset string, batches bigint, raw_rows bigint, stage_rows bigint")


def load_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Daily load of only the newest batch of each dataset against a stage of all older ones."""
    store = StageStore(spark, run_dir(spark, "latest-batch"))
    categories, comments = video_lookups(spark, root)
    rows = []
    for dataset in DATASETS:
        feed = read_table(spark, root, FEEDS[dataset])
        latest = feed.agg(F.max("job_id")).first()[0]
        store.ensure(dataset)
        if latest is None:
            rows.append((dataset, None, 0, 0, store.count(dataset)))
            continue
        older = feed.filter(F.col("job_id") < latest)
        raw_old = batch_records(dataset, older)
        store.append(dataset, rows_to_add(dataset, raw_old, None, categories, comments))
        report = load_into(store, dataset, feed.filter(F.col("job_id") == latest), categories, comments)
        rows.append((dataset, latest, report.raw_rows, report.added_rows, report.stage_rows))
    return spark.createDataFrame(
        rows, "dataset string, job_id string, raw_rows bigint, added_rows bigint, stage_rows bigint")


# ---------------------------------------------------------------- SQL statements of the load results
LOAD_TITLES_SQL = f"""
WITH {CATALOG_SQL}
SELECT itemType, showType, id, imdbId, tmdbId, title, overview, releaseYear, originalTitle, genres, directors, "cast",
       rating, runtime, year, firstAirYear, lastAirYear, creators, seasonCount, episodeCount
FROM catalog
"""

LOAD_VIDEOS_SQL = f"""
WITH {VIDEO_STAGE_SQL}
SELECT * FROM videos_stage
"""

LOAD_CHART_GLOBAL_SQL = f"""
WITH {LOADED_GLOBAL_SQL}
SELECT week, category, weekly_rank, show_title, season_title, weekly_hours_viewed, run_time, weekly_views,
       cumulative_weeks_in_top_10, is_staggered_launch, episode_launch_details
FROM loaded_global
"""

LOAD_CHART_COUNTRY_SQL = f"""
WITH {LOADED_COUNTRY_SQL}
SELECT country_name, country_code, week, category, weekly_rank, show_title, season_title, cumulative_weeks_in_top_10
FROM loaded_country
"""

LOAD_CHART_ALLTIME_SQL = f"""
WITH {ALLTIME_SNAPSHOTS_SQL}
SELECT category, rank, show_title, season_title, hours_viewed_first_91_days, run_time, views_first_91_days,
       extraction_date
FROM snap
"""

#: Rows read, rows added and stage size per dataset and batch, batches applied in job order.
AUDIT_SQL = f"""{CATALOG_SQL}, {ALLTIME_SNAPSHOTS_SQL},
titles_added AS (SELECT job_id, count(*) AS n FROM (SELECT s.id, min(job_id) AS job_id FROM records
                 WHERE s.id IS NOT NULL GROUP BY s.id) GROUP BY job_id),
videos_added AS (SELECT job_id, count(*) AS n FROM (SELECT id, min(job_id) AS job_id FROM video_responses
                 WHERE id IS NOT NULL GROUP BY id) GROUP BY job_id),
global_added AS (SELECT job_id, count(*) AS n FROM chart_global
                 JOIN (SELECT week, min(job_id) AS job_id FROM chart_global GROUP BY week) USING (week, job_id)
                 GROUP BY job_id),
country_added AS (SELECT job_id, count(*) AS n FROM chart_country
                  JOIN (SELECT week, min(job_id) AS job_id FROM chart_country GROUP BY week) USING (week, job_id)
                  GROUP BY job_id),
alltime_added AS (SELECT job_id, count(*) AS n FROM snap GROUP BY job_id),
reads AS (
  SELECT 'titles' AS dataset, p.job_id, count(r.job_id) AS raw_rows FROM (SELECT DISTINCT job_id FROM title_pages) p
  LEFT JOIN records r USING (job_id) GROUP BY p.job_id
  UNION ALL SELECT 'videos', job_id, count(*) FROM video_responses GROUP BY job_id
  UNION ALL SELECT 'chart_global', job_id, count(*) FROM chart_global GROUP BY job_id
  UNION ALL SELECT 'chart_country', job_id, count(*) FROM chart_country GROUP BY job_id
  UNION ALL SELECT 'chart_alltime', job_id, count(*) FROM chart_alltime GROUP BY job_id),
added AS (
  SELECT 'titles' AS dataset, job_id, n FROM titles_added
  UNION ALL SELECT 'videos', job_id, n FROM videos_added
  UNION ALL SELECT 'chart_global', job_id, n FROM global_added
  UNION ALL SELECT 'chart_country', job_id, n FROM country_added
  UNION ALL SELECT 'chart_alltime', job_id, n FROM alltime_added),
joined AS (SELECT r.dataset, r.job_id, r.raw_rows, CAST(coalesce(a.n, 0) AS BIGINT) AS added_rows
           FROM reads r LEFT JOIN added a USING (dataset, job_id)),
audit AS (
  SELECT dataset, job_id, raw_rows, added_rows,
         CAST(sum(added_rows) OVER (PARTITION BY dataset ORDER BY job_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stage_rows
  FROM joined)"""

LOAD_AUDIT_SQL = f"""
WITH {AUDIT_SQL}
SELECT dataset, job_id, raw_rows, added_rows, stage_rows FROM audit
"""

LOAD_LATEST_BATCH_SQL = f"""
WITH {AUDIT_SQL},
latest AS (
  SELECT 'titles' AS dataset, max(job_id) AS job_id FROM title_pages
  UNION ALL SELECT 'videos', max(job_id) FROM video_responses
  UNION ALL SELECT 'chart_global', max(job_id) FROM chart_global
  UNION ALL SELECT 'chart_country', max(job_id) FROM chart_country
  UNION ALL SELECT 'chart_alltime', max(job_id) FROM chart_alltime),
totals AS (SELECT dataset, max(stage_rows) AS total FROM audit GROUP BY dataset)
SELECT l.dataset, l.job_id, CAST(coalesce(a.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(a.added_rows, 0) AS BIGINT) AS added_rows, CAST(coalesce(t.total, 0) AS BIGINT) AS stage_rows
FROM latest l LEFT JOIN audit a USING (dataset, job_id) LEFT JOIN totals t USING (dataset)
"""

#: One audit row per dataset of the daily flow over every landed batch.
DAILY_ELT_SQL = f"""
WITH {CATALOG_SQL}, {LOADED_GLOBAL_SQL}, {LOADED_COUNTRY_SQL}, {ALLTIME_SNAPSHOTS_SQL}
SELECT 'titles' AS dataset, (SELECT count(DISTINCT job_id) FROM title_pages) AS batches,
       (SELECT count(*) FROM records) AS raw_rows, (SELECT count(*) FROM catalog) AS stage_rows
UNION ALL SELECT 'videos', (SELECT count(DISTINCT job_id) FROM video_responses), (SELECT count(*) FROM video_responses),
       (SELECT count(DISTINCT id) FROM video_responses WHERE id IS NOT NULL)
UNION ALL SELECT 'chart_global', (SELECT count(DISTINCT job_id) FROM chart_global), (SELECT count(*) FROM chart_global),
       (SELECT count(*) FROM loaded_global)
UNION ALL SELECT 'chart_country', (SELECT count(DISTINCT job_id) FROM chart_country), (SELECT count(*) FROM chart_country),
       (SELECT count(*) FROM loaded_country)
UNION ALL SELECT 'chart_alltime', (SELECT count(DISTINCT job_id) FROM chart_alltime), (SELECT count(*) FROM chart_alltime),
       (SELECT count(*) FROM snap)
"""
