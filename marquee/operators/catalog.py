"""Catalog operators: the loaded catalog, kinds, text features, search, request resolution, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import join_names, strip_ws, title_label
from marquee.operators.loads import new_keys

TITLE_COLUMNS = [f.name for f in schemas.TITLES.fields]
KINDS = ("movie", "series")
#: Content type of each catalog kind in the retrieval tables.
CONTENT_TYPE = {"movie": "movie", "series": "show"}


def load_catalog(records: DataFrame, stage: DataFrame | None = None) -> DataFrame:
    """Catalog rows to insert: the first copy of every non-null id not yet staged.

    The first copy is the one of the earliest crawl (job ids sort in time order), then the
    smallest page number and position within it.
    """
    return new_keys(records, stage, "id", ["job_id", "page_no", "position"], TITLE_COLUMNS)


def titles_of_kind(titles: DataFrame, kind: str) -> DataFrame:
    """Titles whose showType equals ``kind`` exactly, with the columns training and display use."""
    return (titles.filter(F.col("showType") == kind)
                  .select("id", "title", "overview", "genres", "cast", "directors", "seasonCount", "episodeCount"))


def text_feature(genres, cast, directors, overview) -> F.Column:
    """Genre names, cast, directors and overview joined by single spaces.

    Empty parts still leave their spaces; a null overview makes the whole text null.
    """
    return F.concat(join_names(genres, " ", "name"), F.lit(" "), join_names(cast, " "), F.lit(" "),
                    join_names(directors, " "), F.lit(" "), overview)


def with_text_features(titles: DataFrame) -> DataFrame:
    return titles.withColumn("text", text_feature(F.col("genres"), F.col("cast"), F.col("directors"),
                                                  F.col("overview")))


def serving_text(titles: DataFrame) -> DataFrame:
    """Text of a title as serving builds it: a missing overview reads as ''."""
    return titles.withColumn("text", text_feature(F.col("genres"), F.col("cast"), F.col("directors"),
                                                  F.coalesce(F.col("overview"), F.lit(""))))


def complete_training_titles(titles: DataFrame, *keep: str) -> DataFrame:
    """Movies with a title and a text; series that also have both season and episode counts. ``keep`` names further columns."""
    t = with_text_features(titles)
    movie = (F.col("showType") == "movie")
    series = (F.col("showType") == "series") & F.col("seasonCount").isNotNull() & F.col("episodeCount").isNotNull()
    return (t.filter(F.col("title").isNotNull() & F.col("text").isNotNull() & (movie | series))
             .select("id", "showType", "title", "text", "seasonCount", "episodeCount", *keep))


def search_titles(titles: DataFrame, prefix: str, kind: str) -> DataFrame:
    """Case-insensitive prefix search over titles of one kind (white space is significant)."""
    return (titles.filter((F.col("showType") == kind) & F.lower(F.col("title")).startswith(prefix.lower()))
                  .select("id", "title"))


def resolve_request_kinds(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Match each request title to the catalog, case-insensitively, giving the kind to serve.

    The catalog is reduced to one row per lower-cased title (smallest id and its kind) before
    the join, so a title shared by many catalog rows never multiplies requests. Null and blank
    titles never match. ``status`` is ok, unknown_title or invalid_kind.
    """
    by_title = (titles.filter(F.col("title").isNotNull())
                      .groupBy(F.lower("title").alias("_t"))
                      .agg(F.min("id").alias("matched_id"), F.min_by("showType", "id").alias("kind")))
    key = F.when(strip_ws(F.col("title")) != "", F.lower("title"))
    joined = requests.select("request_id", key.alias("_t")).join(by_title, on="_t", how="left")
    status = (F.when(F.col("matched_id").isNull(), "unknown_title")
               .when(F.col("kind").isin(*KINDS), "ok")
               .otherwise("invalid_kind"))
    return joined.select("request_id", "matched_id", "kind", status.alias("status"))


def lookup_titles(titles: DataFrame, wanted: DataFrame, column: str = "title") -> DataFrame:
    """Catalog rows whose title equals any wanted title exactly; each catalog row once."""
    wanted = wanted.select(F.col(column).alias("title")).filter(F.col("title").isNotNull())
    return titles.join(wanted, on="title", how="left_semi").select("id", "title", "showType", "releaseYear")


def title_details(titles: DataFrame, wanted_titles: DataFrame) -> DataFrame:
    """One catalog row per wanted title held under exactly that title: the one with the smallest id."""
    cols = ["id", "releaseYear", "genres", "rating", "overview", "runtime", "itemType"]
    per_title = (titles.filter(F.col("title").isNotNull())
                       .groupBy("title").agg(F.min_by(F.struct(*cols), F.col("id")).alias("d")))
    wanted = wanted_titles.select(F.col("show_title").alias("title")).filter(F.col("title").isNotNull())
    return per_title.join(wanted, on="title", how="left_semi").select("title", *[f"d.{c}" for c in cols])


def display_fields(titles: DataFrame) -> DataFrame:
    """Genre names and cast joined by ', ', and a 'Title (year)' label."""
    return titles.select("id", join_names(F.col("genres"), ", ", "name").alias("genre_names"),
                         join_names(F.col("cast"), ", ").alias("cast_names"),
                         title_label(F.col("title"), F.col("releaseYear")).alias("label"))


def distinct_titles(titles: DataFrame) -> DataFrame:
    return titles.select("title").filter(F.col("title").isNotNull()).distinct()
