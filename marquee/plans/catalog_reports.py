"""Catalog reports: records, kinds, text features, search, request resolution and lookups.

Every report reads the landed catalog pages of a feed folder and works on the loaded catalog
(per non-null id, the first copy over all crawls). SQL beside a report states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import flatten_list_text
from marquee.operators import catalog as cat
from marquee.plans.dashboard import LOADED_GLOBAL_SQL, loaded_global
from marquee.plans.ingest import CATALOG_SQL, catalog
from marquee.session import run_dir
from marquee.sources import landing
from marquee.sources.catalog_pages import catalog_from_pages
from marquee.sources.tables import read_table
from marquee import schemas




def extract_catalog_records(spark: SparkSession, root: str) -> DataFrame:
    """Unnest landed catalog pages into one record per listed show and land them per job id."""
    records = catalog_from_pages(read_table(spark, root, "title_pages"))
    folder = run_dir(spark, "catalog-extract")
    landing.land_batches(records, folder, "titles")
    return landing.read_landed(spark, folder, "titles", schemas.CATALOG_RECORD)


EXTRACT_CATALOG_RECORDS_SQL = f"""
WITH {CATALOG_SQL}
SELECT job_id, page_no, position, s.itemType AS itemType, s.showType AS showType, s.id AS id, s.imdbId AS imdbId,
       s.tmdbId AS tmdbId, s.title AS title, s.overview AS overview, s.releaseYear AS releaseYear,
       s.originalTitle AS originalTitle, s.genres AS genres, s.directors AS directors, s."cast" AS "cast",
       s.rating AS rating, s.runtime AS runtime, year, s.firstAirYear AS firstAirYear, s.lastAirYear AS lastAirYear,
       s.creators AS creators, s.seasonCount AS seasonCount, s.episodeCount AS episodeCount
FROM records
"""


def titles_of_kind(spark: SparkSession, root: str, kind: str = "series") -> DataFrame:
    """Catalog titles of one kind with the columns training and display use."""
    return cat.titles_of_kind(catalog(spark, root), kind)


TITLES_OF_KIND_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, title, overview, genres, "cast", directors, seasonCount, episodeCount FROM catalog WHERE showType = 'series'
"""


def title_text_features(spark: SparkSession, root: str) -> DataFrame:
    """One text document per catalog title: genre names, cast, directors and overview."""
    return cat.with_text_features(catalog(spark, root)).select("id", "showType", "text")


TITLE_TEXT_FEATURES_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, showType, text FROM features
"""


def complete_training_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles fit for training: movies with title and text; series also with both counts."""
    return cat.complete_training_titles(catalog(spark, root))


COMPLETE_TRAINING_TITLES_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, showType, title, text, seasonCount, episodeCount FROM features
WHERE title IS NOT NULL AND text IS NOT NULL
  AND (showType = 'movie' OR (showType = 'series' AND seasonCount IS NOT NULL AND episodeCount IS NOT NULL))
"""


def search_titles_prefix(spark: SparkSession, root: str, prefix: str = "the s", kind: str = "movie") -> DataFrame:
    """Case-insensitive title prefix search over one kind of the catalog."""
    return cat.search_titles(catalog(spark, root), prefix, kind)


SEARCH_TITLES_PREFIX_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, title FROM catalog WHERE showType = 'movie' AND starts_with(lower(title), 'the s')
"""


def resolve_request_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each recommendation request's title to a catalog movie or series."""
    return cat.resolve_request_kinds(read_table(spark, root, "rec_requests"), catalog(spark, root))


RESOLVE_REQUEST_KINDS_SQL = f"""
WITH {CATALOG_SQL},
by_title AS (SELECT lower(title) AS t, min(id) AS matched_id, arg_min(showType, id) AS kind
             FROM catalog WHERE title IS NOT NULL GROUP BY 1)
SELECT r.request_id, b.matched_id, b.kind,
       CASE WHEN b.matched_id IS NULL THEN 'unknown_title' WHEN b.kind IN ('movie', 'series') THEN 'ok'
            ELSE 'invalid_kind' END AS status
FROM rec_requests r
LEFT JOIN by_title b ON b.t = CASE WHEN regexp_replace(r.title, '^\\s+|\\s+$', '', 'g') <> '' THEN lower(r.title) END
"""


def lookup_requested_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows for the titles users asked about; every row sharing a requested title."""
    return cat.lookup_titles(catalog(spark, root), read_table(spark, root, "rec_requests"))


LOOKUP_REQUESTED_TITLES_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, title, showType, releaseYear FROM catalog
WHERE title IN (SELECT title FROM rec_requests WHERE title IS NOT NULL)
"""


def catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct title texts of the loaded catalog, for title pickers."""
    return cat.distinct_titles(catalog(spark, root))


CATALOG_TITLES_SQL = f"""
WITH {CATALOG_SQL}
SELECT DISTINCT title FROM catalog WHERE title IS NOT NULL
"""


def chart_title_details(spark: SparkSession, root: str) -> DataFrame:
    """One catalog detail row per global chart title held under exactly the same title."""
    return cat.title_details(catalog(spark, root), loaded_global(spark, root))


CHART_TITLE_DETAILS_SQL = f"""
WITH {CATALOG_SQL}, {LOADED_GLOBAL_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM catalog WHERE title IS NOT NULL)
SELECT title, id, releaseYear, genres, rating, overview, runtime, itemType FROM ranked
WHERE rn = 1 AND title IN (SELECT show_title FROM loaded_global)
"""


def title_display_fields(spark: SparkSession, root: str) -> DataFrame:
    """Genre names, cast names and a 'Title (year)' label per catalog title."""
    return cat.display_fields(catalog(spark, root))


TITLE_DISPLAY_FIELDS_SQL = f"""
WITH {CATALOG_SQL}
SELECT id, coalesce(array_to_string(list_transform(genres, lambda g: g.name), ', '), '') AS genre_names,
       coalesce(array_to_string("cast", ', '), '') AS cast_names,
       CASE WHEN title IS NULL THEN NULL WHEN releaseYear IS NULL THEN title
            ELSE title || ' (' || CAST(releaseYear AS VARCHAR) || ')' END AS label
FROM catalog
"""


def flatten_request_lists(spark: SparkSession, root: str) -> DataFrame:
    """List-like request text fields as space-joined words, in both flattening variants."""
    r = read_table(spark, root, "rec_requests")
    return r.select("request_id",
                    flatten_list_text(F.col("genres")).alias("genres_words"),
                    flatten_list_text(F.col("genres"), values_only=True).alias("genres_values"),
                    flatten_list_text(F.col("cast")).alias("cast_words"),
                    flatten_list_text(F.col("directors")).alias("directors_words"))


def flatten_list_sql(column: str, values_only: bool = False) -> str:
    piece = "string_split(p, ':')[-1]" if values_only else "p"
    strip = f"regexp_replace(regexp_replace({piece}, '^\\s+|\\s+$', '', 'g'), '^[''\"]+|[''\"]+$', '', 'g')"
    inner = f"regexp_replace({column}, '^[\\[\\]]+|[\\[\\]]+$', '', 'g')"
    return f"coalesce(array_to_string(list_transform(string_split({inner}, ','), lambda p: {strip}), ' '), '')"


FLATTEN_REQUEST_LISTS_SQL = f"""
SELECT request_id, {flatten_list_sql('genres')} AS genres_words, {flatten_list_sql('genres', True)} AS genres_values,
       {flatten_list_sql('"cast"')} AS cast_words, {flatten_list_sql('directors')} AS directors_words
FROM rec_requests
"""
