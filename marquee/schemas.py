"""Explicit schemas of the landed feeds and of the typed stage tables.

Every reader in the engine applies one of these, so nothing depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


def struct(*fields) -> T.StructType:
    return T.StructType([_f(n, t) for n, t in fields])


GENRES = T.ArrayType(struct(("id", S), ("name", S)))
STRINGS = T.ArrayType(S)

# ---------------------------------------------------------------- catalog
SHOW = struct(
    ("itemType", S), ("showType", S), ("id", L), ("imdbId", S), ("tmdbId", S), ("title", S),
    ("overview", S), ("releaseYear", I), ("originalTitle", S), ("genres", GENRES),
    ("directors", STRINGS), ("cast", STRINGS), ("rating", L), ("runtime", D),
    ("firstAirYear", I), ("lastAirYear", I), ("creators", STRINGS), ("seasonCount", I),
    ("episodeCount", I),
)

TITLE_PAGES = struct(
    ("job_id", S), ("page_no", I), ("fetched_at", TS), ("year", I), ("message", S),
    ("next_cursor", S), ("shows", T.ArrayType(SHOW)),
)

#: One flat record per listed show, as the catalog extract lands it.
CATALOG_RECORD = struct(
    ("job_id", S), ("page_no", I), ("position", I), ("itemType", S), ("showType", S), ("id", L),
    ("imdbId", S), ("tmdbId", S), ("title", S), ("overview", S), ("releaseYear", I),
    ("originalTitle", S), ("genres", GENRES), ("directors", STRINGS), ("cast", STRINGS),
    ("rating", L), ("runtime", D), ("year", I), ("firstAirYear", I), ("lastAirYear", I),
    ("creators", STRINGS), ("seasonCount", I), ("episodeCount", I),
)

#: Stage table of titles: the record without its batch coordinates.
TITLES = T.StructType([f for f in CATALOG_RECORD.fields if f.name not in ("job_id", "page_no", "position")])

# ---------------------------------------------------------------- trailers
VIDEO_RESPONSES = struct(
    ("job_id", S), ("fetched_at", TS), ("id", S),
    ("statistics", struct(("viewCount", S), ("likeCount", S), ("favoriteCount", S), ("commentCount", S))),
    ("snippet", struct(("title", S), ("description", S), ("publishedAt", S), ("categoryId", S),
                       ("thumbnails", struct(("default", struct(("url", S))))))),
    ("contentDetails", struct(("duration", S))),
)

VIDEO_CATEGORIES = struct(("category_id", S), ("name", S))

VIDEO_COMMENTS = struct(("comment_id", S), ("video_id", S), ("position", I), ("text", S), ("published_at", TS))

VIDEO_RECORD = struct(
    ("job_id", S), ("fetched_at", TS), ("video_id", S), ("title", S), ("description", S),
    ("category_id", S), ("published_at", TS), ("views", L), ("likes", L), ("favorites", L),
    ("comments_count", L), ("thumbnail_url", S), ("duration", S),
)

VIDEOS = struct(
    ("video_id", S), ("title", S), ("extracted_title", S), ("description", S), ("category", S),
    ("published_at", TS), ("views", L), ("likes", L), ("favorites", L), ("comments_count", L),
    ("comments", STRINGS), ("thumbnail_url", S), ("overall_time", S), ("hours", L), ("minutes", L),
    ("seconds", L), ("duration_seconds", L),
)

# ---------------------------------------------------------------- charts
CHART_GLOBAL_STAGE = struct(
    ("week", DT), ("category", S), ("weekly_rank", L), ("show_title", S), ("season_title", S),
    ("weekly_hours_viewed", L), ("run_time", D), ("weekly_views", D),
    ("cumulative_weeks_in_top_10", L), ("is_staggered_launch", B), ("episode_launch_details", S),
)
CHART_GLOBAL = T.StructType(CHART_GLOBAL_STAGE.fields + [_f("job_id", S)])

CHART_COUNTRY_STAGE = struct(
    ("country_name", S), ("country_code", S), ("week", DT), ("category", S), ("weekly_rank", I),
    ("show_title", S), ("season_title", S), ("cumulative_weeks_in_top_10", I),
)
CHART_COUNTRY = T.StructType(CHART_COUNTRY_STAGE.fields + [_f("job_id", S)])

CHART_ALLTIME_FEED = struct(
    ("category", S), ("rank", I), ("show_title", S), ("season_title", S),
    ("hours_viewed_first_91_days", L), ("run_time", D), ("views_first_91_days", L),
)
CHART_ALLTIME = T.StructType(CHART_ALLTIME_FEED.fields + [_f("job_id", S), _f("fetched_at", TS)])
CHART_ALLTIME_STAGE = T.StructType(CHART_ALLTIME_FEED.fields + [_f("extraction_date", DT)])

# ---------------------------------------------------------------- recommendations and registry
REC_REQUESTS = struct(
    ("request_id", L), ("requested_at", TS), ("title", S), ("show_type", S), ("genres", S),
    ("cast", S), ("directors", S), ("overview", S), ("episode_count", S), ("season_count", S),
)
REC_FEEDBACK = struct(("request_id", L), ("title", S), ("feedback", S), ("given_at", TS))
MODEL_REPLIES = struct(("reply_id", L), ("request_id", L), ("feedback", S), ("reply", S), ("replied_at", TS))

MODEL_RUNS = struct(
    ("kind", S), ("job_id", S), ("name", S), ("root_path", S), ("model_path", S),
    ("vectorizer_path", S), ("scaler_path", S), ("created_at", TS),
)
RUN_METRICS = struct(("kind", S), ("job_id", S), ("metric_name", S), ("metric_value", D), ("created_at", TS))
RUN_PARAMETERS = struct(("kind", S), ("job_id", S), ("parameter_name", S), ("parameter_value", S), ("created_at", TS))

# ---------------------------------------------------------------- retrieval
EMBED_LEDGER = struct(("kind", S), ("id", S), ("parsed_timestamp", TS))
EMBEDDINGS = struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))
DOCUMENTS = struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

VECTOR_METADATA = struct(("title", S), ("chunk_index", I), ("content_id", L), ("chunk_text", S), ("content_type", S))
VECTOR_RECORD = struct(("id", S), ("values", T.ArrayType(T.FloatType())), ("metadata", VECTOR_METADATA))
STORED_RECORD = T.StructType([*VECTOR_RECORD.fields, T.StructField("version", T.IntegerType())])
STORED_CONTENT = T.StructType([T.StructField("content_id", T.LongType()), T.StructField("version", T.IntegerType())])

#: Input tables by name, as they are found in a folder of landed feeds.
INPUTS = {
    "title_pages": TITLE_PAGES,
    "video_responses": VIDEO_RESPONSES,
    "video_categories": VIDEO_CATEGORIES,
    "video_comments": VIDEO_COMMENTS,
    "chart_global": CHART_GLOBAL,
    "chart_country": CHART_COUNTRY,
    "chart_alltime": CHART_ALLTIME,
    "rec_requests": REC_REQUESTS,
    "rec_feedback": REC_FEEDBACK,
    "model_replies": MODEL_REPLIES,
    "model_runs": MODEL_RUNS,
    "run_metrics": RUN_METRICS,
    "embed_ledger": EMBED_LEDGER,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
}
