"""Recommendation reports: features, neighbour lists, quality metrics and batch serving.

Training titles are the complete titles of the loaded catalog. Movies use unit TF-IDF vectors;
series use hybrid vectors (TF-IDF plus two count z-scores). Neighbour lists hold k-1 = 9 other
titles per title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import flatten_list_text, normalized_key
from marquee.operators import catalog as cat
from marquee.operators import evaluation as ev
from marquee.operators import features as feat
from marquee.operators import recommend as rec
from marquee.operators import shelves
from marquee.plans.catalog_reports import flatten_list_sql
from marquee.plans.ingest import catalog
from marquee.sources.tables import read_table, stored

K = 10


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The loaded catalog, built from the raw pages once for all steps of a job."""
    return stored(catalog(spark, root), "catalog")


def complete_titles(spark: SparkSession, root: str) -> DataFrame:
    return cat.complete_training_titles(stored_catalog(spark, root))


def _docs(complete: DataFrame) -> DataFrame:
    return complete.filter(F.col("showType").isin(*cat.KINDS)).select(F.col("showType").alias("kind"), "id", "text")


def tfidf_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every term of each kind's training texts with its document frequency and smoothed idf."""
    return feat.fit_tfidf(_docs(complete_titles(spark, root)))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalised TF-IDF weight of every term of every training title."""
    docs = _docs(complete_titles(spark, root))
    counts = stored(feat.term_counts(docs), "term-counts")
    return feat.apply_tfidf(docs, feat.fit_tfidf(docs, counts=counts), counts=counts)


def themed_shelves(spark: SparkSession, root: str) -> DataFrame:
    """Ten shelves of titles with similar texts for each kind, to browse without searching."""
    return shelves.themed_shelves(tfidf_weights(spark, root))


def _series_rows(complete: DataFrame) -> DataFrame:
    return complete.filter(F.col("showType") == "series")


def series_count_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Episode and season counts of training series as z-scores of the training statistics."""
    rows = _series_rows(complete_titles(spark, root))
    return rec.zscores(rows, feat.fit_scaler(rows, list(feat.SCALED)))


def hybrid_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Series vectors: unit TF-IDF text weights plus the two count z-scores."""
    complete = complete_titles(spark, root)
    rows = _series_rows(complete)
    docs = rec.training_docs(complete, "series")
    counts = stored(feat.term_counts(docs), "term-counts")
    weights = feat.apply_tfidf(docs, feat.fit_tfidf(docs, counts=counts), counts=counts)
    return rec.model_vectors("series", weights, rows, feat.fit_scaler(rows, list(feat.SCALED)))


def train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded, partitioning-independent train/test split of the training titles."""
    complete = complete_titles(spark, root)
    return feat.split_train_test(complete, test_fraction, seed).select("id", "showType", "split")


def _lists(spark: SparkSession, root: str, kind: str, metric: str = "cosine") -> DataFrame:
    model = rec.fit_model(complete_titles(spark, root), kind)
    return rec.neighbor_lists(model, K, metric)


def movie_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine nearest neighbours among training movies: 9 other movies per movie."""
    return _lists(spark, root, "movie")


def series_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine nearest neighbours among training series on hybrid vectors."""
    return _lists(spark, root, "series")


def euclidean_movie_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest movies under Euclidean distance of the unit TF-IDF vectors."""
    return _lists(spark, root, "movie", "euclidean")


# ---------------------------------------------------------------- metrics
def metrics_of(model: rec.ContentModel, lists: DataFrame, titles: DataFrame) -> dict[str, DataFrame]:
    """The three quality metrics of one model's neighbour lists (one row each)."""
    return {
        "MAP@K": ev.map_at_k(lists, titles, model.index.select("id")).select(F.col("map_at_k").alias("v")),
        "Coverage": ev.coverage(lists, model.index.select("id")).select(F.col("coverage").alias("v")),
        "Intra-list Similarity": ev.intra_list_similarity(lists, model.index).select(
            F.col("intra_list_similarity").alias("v")),
    }


def _metric_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    titles = stored_catalog(spark, root)
    complete = cat.complete_training_titles(titles)
    parts = []
    for kind in cat.KINDS:
        model = rec.fit_model(complete, kind)
        lists = stored(rec.neighbor_lists(model, K), "neighbors")
        parts.append(metrics_of(model, lists, titles)[name].select(F.lit(rec.REGISTRY_KIND[kind]).alias("kind"), "v"))
    return reduce(DataFrame.unionByName, parts)


def map_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Mean average precision of the neighbour lists by shared genre, per kind."""
    return _metric_rows(spark, root, "MAP@K").select("kind", F.lit(K).alias("k"), F.col("v").alias("map_at_k"))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of indexed titles that appear in at least one neighbour list, per kind."""
    return _metric_rows(spark, root, "Coverage").select("kind", F.col("v").alias("coverage"))


def intra_list_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Average pairwise cosine similarity within neighbour lists, per kind."""
    return _metric_rows(spark, root, "Intra-list Similarity").select(
        "kind", F.col("v").alias("intra_list_similarity"))


# ---------------------------------------------------------------- serving
def request_queries(requests: DataFrame, titles: DataFrame, kind: str, text_only: bool = False) -> DataFrame:
    """Requests resolved to a catalog title of ``kind``, with the matched title's serving text.

    ``titles`` are catalog rows, or the titles that a saved model carries with their texts.
    Series without both counts are left out, unless the search is by text only.
    """
    resolved = cat.resolve_request_kinds(requests, titles).filter((F.col("status") == "ok") & (F.col("kind") == kind))
    texts = (titles if "text" in titles.columns else cat.serving_text(titles)).select(F.col("id").alias("matched_id"), "text", "episodeCount", "seasonCount")
    q = resolved.join(texts, on="matched_id", how="inner")
    if kind == "series" and not text_only:
        q = q.filter(F.col("episodeCount").isNotNull() & F.col("seasonCount").isNotNull())
    return q.select(F.col("request_id").alias("query_key"), F.col("matched_id").alias("exclude_id"),
                    "text", "episodeCount", "seasonCount")


def serve(spark: SparkSession, root: str, kind: str, model: rec.ContentModel | None = None) -> DataFrame:
    titles = stored_catalog(spark, root)
    if model is None:
        model = rec.fit_model(cat.complete_training_titles(titles), kind)
    queries = request_queries(read_table(spark, root, "rec_requests"), titles, kind)
    return rec.recommend_for_titles(model, queries, K).withColumnRenamed("query_key", "request_id")


def recommend_movies(spark: SparkSession, root: str) -> DataFrame:
    """Nine most similar training movies for every request resolved to a catalog movie."""
    return serve(spark, root, "movie")


def recommend_series(spark: SparkSession, root: str) -> DataFrame:
    """Nine most similar training series (hybrid features) for every request resolved to a series."""
    return serve(spark, root, "series")


#: A finite decimal number as requests write counts.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def field_queries(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Requests whose own fields hold text: (query_key, exclude_id, kind, text, episodeCount, seasonCount).

    The kind is that of the catalog title a request names, else the kind it states, else series. A
    known title is excluded from its own results. Counts that are no finite decimal number are null.
    """
    fields = ["genres", "cast", "directors", "overview"]
    with_text = F.lit(False)
    for name in fields:
        with_text = with_text | F.coalesce(F.col(name).rlike(r"[\p{L}\p{N}]"), F.lit(False))

    def number(name: str):
        value = F.when(F.col(name).rlike(DECIMAL), F.col(name).try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    stated = F.when(normalized_key(F.col("show_type")) == "movie", "movie").otherwise("series")
    known = cat.resolve_request_kinds(requests, titles).select(
        "request_id", "matched_id", F.when(F.col("status") == "ok", F.col("kind")).alias("known_kind"))
    return requests.where(with_text).join(known, on="request_id").select(
        F.col("request_id").alias("query_key"), F.col("matched_id").alias("exclude_id"),
        F.coalesce("known_kind", stated).alias("kind"),
        F.concat_ws(" ", *[flatten_list_text(F.col(c), values_only=True) for c in fields[:3]],
                    F.coalesce("overview", F.lit(""))).alias("text"),
        number("episode_count").alias("episodeCount"), number("season_count").alias("seasonCount"))


def recommend_from_fields(spark: SparkSession, root: str) -> DataFrame:
    """Nine titles for every request that describes what it wants, also where the catalog lacks its title.

    The search uses the genres, cast, directors and overview of the request itself. A series request
    without a usable count is taken to have the average one.
    """
    titles = stored_catalog(spark, root)
    complete = cat.complete_training_titles(titles)
    queries = stored(field_queries(read_table(spark, root, "rec_requests"), titles), "requests")
    parts = []
    for kind in cat.KINDS:
        model = rec.fit_model(complete, kind)
        own = queries.where(F.col("kind") == kind).fillna({c: mean for c, (mean, _) in model.scaler.items()})
        parts.append(rec.recommend(model, own, K).select(
            F.col("query_key").alias("request_id"), F.lit(kind).alias("kind"), "rank", "id", "title", "similarity", "distance"))
    return reduce(DataFrame.unionByName, parts)


def enrich_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour lists of both kinds decorated with catalog details, N/A where missing."""
    titles = stored_catalog(spark, root)
    complete = cat.complete_training_titles(titles)
    parts = []
    for kind in cat.KINDS:
        lists = rec.neighbor_lists(rec.fit_model(complete, kind), K)
        parts.append(rec.enrich(lists, titles, kind))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- SQL statements of the results
def _stop_list_sql() -> str:
    from marquee.functions.stopwords import ENGLISH_STOP_WORDS
    return ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)


def _features_sql() -> str:
    from marquee.plans.catalog_reports import CATALOG_SQL
    return f"""{CATALOG_SQL},
complete AS (
  SELECT * FROM features WHERE title IS NOT NULL AND text IS NOT NULL
    AND (showType = 'movie' OR (showType = 'series' AND seasonCount IS NOT NULL AND episodeCount IS NOT NULL))),
toks AS (
  SELECT showType AS kind, id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM complete),
tf AS (SELECT kind, id, term, count(*) AS tf FROM toks WHERE term NOT IN ({_stop_list_sql()}) GROUP BY ALL),
n AS (SELECT showType AS kind, count(*) AS n FROM complete GROUP BY 1),
vocab AS (SELECT kind, term, count(*) AS df, ln((1 + any_value(n.n)) / (1 + count(*))) + 1 AS idf
          FROM tf JOIN n USING (kind) GROUP BY kind, term),
weights AS (
  SELECT kind, id, term, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY kind, id)) AS weight
  FROM tf JOIN vocab USING (kind, term))"""


TFIDF_VOCABULARY_SQL = f"""
WITH {_features_sql()}
SELECT kind, term, df, idf FROM vocab
"""

TFIDF_WEIGHTS_SQL = f"""
WITH {_features_sql()}
SELECT kind, id, term, weight FROM weights
"""

SERIES_COUNT_ZSCORES_SQL = f"""
WITH {_features_sql()},
s AS (SELECT * FROM complete WHERE showType = 'series'),
st AS (SELECT avg(episodeCount) AS me, coalesce(nullif(stddev_pop(episodeCount), 0), 1) AS se,
              avg(seasonCount) AS ms, coalesce(nullif(stddev_pop(seasonCount), 0), 1) AS ss FROM s)
SELECT id, (episodeCount - me) / se AS z_episodes, (seasonCount - ms) / ss AS z_seasons FROM s, st
"""


#: Series count statistics and hybrid vectors, as SQL over the training features.
HYBRID_SQL = """
series_rows AS (SELECT * FROM complete WHERE showType = 'series'),
series_stats AS (SELECT avg(episodeCount) AS me, coalesce(nullif(stddev_pop(episodeCount), 0), 1) AS se,
                        avg(seasonCount) AS ms, coalesce(nullif(stddev_pop(seasonCount), 0), 1) AS ss FROM series_rows),
hv AS (
  SELECT id, CASE WHEN term IN ('__episodes', '__seasons') THEN 'text:' || term ELSE term END AS term, weight FROM weights WHERE kind = 'series'
  UNION ALL SELECT id, '__episodes', (episodeCount - me) / se FROM series_rows, series_stats
  UNION ALL SELECT id, '__seasons', (seasonCount - ms) / ss FROM series_rows, series_stats)"""


def _lists_cte(name: str, kind: str, score: str, order: str, hybrid: bool = False) -> str:
    """All-pairs neighbour lists of one kind as a CTE ``name(query_id, rank, id, similarity, distance)``."""
    source = "hv" if hybrid else f"weights WHERE kind = '{kind}'"
    return f"""{name}_v AS (SELECT id, term, weight FROM {source}),
{name}_norms AS (SELECT id, sum(weight * weight) AS sq FROM {name}_v GROUP BY id),
{name}_ids AS (SELECT c.id, coalesce(n.sq, 0) AS sq FROM complete c LEFT JOIN {name}_norms n USING (id)
               WHERE c.showType = '{kind}'),
{name}_dots AS (SELECT a.id AS q, b.id AS r, sum(a.weight * b.weight) AS dot FROM {name}_v a JOIN {name}_v b
                ON a.term = b.term WHERE a.id <> b.id GROUP BY 1, 2),
{name}_pairs AS (SELECT a.id AS q, b.id AS r, a.sq AS qsq, b.sq AS rsq, coalesce(d.dot, 0) AS dot
                 FROM {name}_ids a JOIN {name}_ids b ON a.id <> b.id LEFT JOIN {name}_dots d ON d.q = a.id AND d.r = b.id),
{name}_scored AS (SELECT q, r, {score} AS similarity FROM {name}_pairs),
{name} AS (
  SELECT query_id, rank, id, similarity, 1 - similarity AS distance FROM (
    SELECT q AS query_id, r AS id, similarity,
           CAST(row_number() OVER (PARTITION BY q ORDER BY {order}, r) AS INTEGER) AS rank FROM {name}_scored)
  WHERE rank <= 9)"""


_COSINE = "CASE WHEN qsq > 0 AND rsq > 0 THEN dot / sqrt(qsq * rsq) ELSE 0 END"
_BY_SIMILARITY = "round(similarity, 9) DESC"
MOVIE_LISTS_SQL = _lists_cte("movie_lists", "movie", _COSINE, _BY_SIMILARITY)
SERIES_LISTS_SQL = _lists_cte("series_lists", "series", _COSINE, _BY_SIMILARITY, hybrid=True)

MOVIE_NEIGHBORS_SQL = f"""
WITH {_features_sql()}, {MOVIE_LISTS_SQL}
SELECT * FROM movie_lists
"""
SERIES_NEIGHBORS_SQL = f"""
WITH {_features_sql()}, {HYBRID_SQL}, {SERIES_LISTS_SQL}
SELECT * FROM series_lists
"""
EUCLIDEAN_MOVIE_NEIGHBORS_SQL = f"""
WITH {_features_sql()}, {_lists_cte("lists", "movie", "1 - sqrt(greatest(qsq + rsq - 2 * dot, 0))",
                                    "round(1 - similarity, 9)")}
SELECT * FROM lists
"""

HYBRID_FEATURE_VECTORS_SQL = f"""
WITH {_features_sql()}, {HYBRID_SQL}
SELECT id, term, weight AS value FROM hv
"""

#: The three quality metrics of both kinds' neighbour lists.
METRICS_SQL = f"""{_features_sql()}, {HYBRID_SQL}, {MOVIE_LISTS_SQL}, {SERIES_LISTS_SQL},
all_lists AS (SELECT 'movies' AS kind, * FROM movie_lists UNION ALL SELECT 'shows', * FROM series_lists),
indexed AS (SELECT CASE showType WHEN 'movie' THEN 'movies' ELSE 'shows' END AS kind, id FROM complete
            WHERE showType IN ('movie', 'series')),
gids AS (SELECT id, coalesce(list_filter(list_transform(genres, lambda g: g.id), lambda x: x IS NOT NULL),
                             []::VARCHAR[]) AS g FROM catalog),
rel AS (SELECT l.kind, l.query_id, l.rank,
               CASE WHEN len(list_intersect(coalesce(q.g, []::VARCHAR[]), coalesce(r.g, []::VARCHAR[]))) > 0
                    THEN 1 ELSE 0 END AS rel
        FROM all_lists l LEFT JOIN gids q ON q.id = l.query_id LEFT JOIN gids r ON r.id = l.id),
hits AS (SELECT *, sum(rel) OVER (PARTITION BY kind, query_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS hits FROM rel),
ap AS (SELECT kind, query_id, CASE WHEN sum(rel) > 0 THEN sum(rel * hits / rank) / sum(rel) ELSE 0 END AS ap
       FROM hits GROUP BY 1, 2),
map_k AS (SELECT i.kind, coalesce(avg(coalesce(ap.ap, 0)), 0) AS v FROM indexed i
          LEFT JOIN ap ON ap.kind = i.kind AND ap.query_id = i.id GROUP BY i.kind),
cover AS (SELECT i.kind, (SELECT count(DISTINCT l.id) FROM all_lists l WHERE l.kind = i.kind) / count(*) AS v
          FROM indexed i GROUP BY i.kind),
vecs AS (SELECT 'movies' AS kind, id, term, weight FROM weights WHERE kind = 'movie'
         UNION ALL SELECT 'shows', id, term, weight FROM hv),
unit AS (SELECT kind, id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY kind, id)) AS u FROM vecs),
unit_nz AS (SELECT * FROM unit WHERE u IS NOT NULL AND isfinite(u)),
pairs AS (SELECT a.kind, a.query_id, a.id AS i, b.id AS j FROM all_lists a JOIN all_lists b
          ON a.kind = b.kind AND a.query_id = b.query_id AND a.rank < b.rank),
pair_dots AS (SELECT p.kind, p.query_id, p.i, p.j, sum(x.u * y.u) AS d FROM pairs p
              JOIN unit_nz x ON x.kind = p.kind AND x.id = p.i
              JOIN unit_nz y ON y.kind = p.kind AND y.id = p.j AND y.term = x.term GROUP BY 1, 2, 3, 4),
per_list AS (SELECT p.kind, p.query_id, avg(coalesce(d.d, 0)) AS ils FROM pairs p
             LEFT JOIN pair_dots d USING (kind, query_id, i, j) GROUP BY 1, 2),
ils AS (SELECT i.kind, coalesce((SELECT avg(ils) FROM per_list p WHERE p.kind = i.kind), 0) AS v
        FROM (SELECT DISTINCT kind FROM indexed) i)"""

MAP_AT_K_SQL = f"""
WITH {METRICS_SQL}
SELECT kind, 10 AS k, v AS map_at_k FROM map_k
"""
RECOMMENDATION_COVERAGE_SQL = f"""
WITH {METRICS_SQL}
SELECT kind, CAST(v AS DOUBLE) AS coverage FROM cover
"""
INTRA_LIST_SIMILARITY_SQL = f"""
WITH {METRICS_SQL}
SELECT kind, v AS intra_list_similarity FROM ils
"""


def _served_cte(kind: str) -> str:
    """Batch serving of one kind as SQL: CTE ``served_<kind>(request_id, rank, id, title, similarity, distance)``."""
    name = f"served_{kind}"
    text = ("coalesce(array_to_string(list_transform(c.genres, lambda g: g.name), ' '), '') || ' ' || "
            "coalesce(array_to_string(c.\"cast\", ' '), '') || ' ' || "
            "coalesce(array_to_string(c.directors, ' '), '') || ' ' || coalesce(c.overview, '')")
    counts_needed = "WHERE c.episodeCount IS NOT NULL AND c.seasonCount IS NOT NULL" if kind == "series" else ""
    return f"""{name}_req AS (
  SELECT r.request_id, b.matched_id FROM rec_requests r
  JOIN (SELECT lower(title) AS t, min(id) AS matched_id, arg_min(showType, id) AS kind FROM catalog
        WHERE title IS NOT NULL GROUP BY 1) b
    ON b.t = CASE WHEN regexp_replace(r.title, '^\\s+|\\s+$', '', 'g') <> '' THEN lower(r.title) END
  WHERE b.kind = '{kind}'),
{name}_asked AS (SELECT q.request_id, q.matched_id, {text} AS text, c.episodeCount, c.seasonCount
                 FROM {name}_req q JOIN catalog c ON c.id = q.matched_id),
{name}_q AS (SELECT * FROM {name}_asked c {counts_needed}),
{_search_cte(name, kind)}"""


def _search_cte(name: str, kind: str) -> str:
    """The nine nearest titles for the queries of CTE ``<name>_q(request_id, matched_id, text, episodeCount, seasonCount)``."""
    hybrid = kind == "series"
    query_vector = f"SELECT request_id, term, w FROM {name}_w"
    index_vector = f"SELECT id, term, weight FROM weights WHERE kind = '{kind}'"
    if hybrid:
        query_vector = f"""SELECT request_id, CASE WHEN term IN ('__episodes', '__seasons') THEN 'text:' || term ELSE term END AS term, w FROM {name}_w
  UNION ALL SELECT request_id, '__episodes', (episodeCount - me) / se FROM {name}_q, series_stats
  UNION ALL SELECT request_id, '__seasons', (seasonCount - ms) / ss FROM {name}_q, series_stats"""
        index_vector = "SELECT id, term, weight FROM hv"
    return f"""{name}_tok AS (SELECT request_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
               FROM {name}_q),
{name}_tf AS (SELECT request_id, term, count(*) AS tf FROM {name}_tok WHERE term NOT IN ({_stop_list_sql()})
              GROUP BY ALL),
{name}_w AS (SELECT t.request_id, t.term,
                    t.tf * v.idf / sqrt(sum(t.tf * v.idf * t.tf * v.idf) OVER (PARTITION BY t.request_id)) AS w
             FROM {name}_tf t JOIN vocab v ON v.kind = '{kind}' AND v.term = t.term),
{name}_qv AS ({query_vector}),
{name}_qn AS (SELECT request_id, sum(w * w) AS sq FROM {name}_qv GROUP BY 1),
{name}_iv AS ({index_vector}),
{name}_in AS (SELECT c.id, coalesce(n.sq, 0) AS sq FROM complete c
              LEFT JOIN (SELECT id, sum(weight * weight) AS sq FROM {name}_iv GROUP BY id) n USING (id)
              WHERE c.showType = '{kind}'),
{name}_dots AS (SELECT q.request_id, i.id, sum(q.w * i.weight) AS dot FROM {name}_qv q
                JOIN {name}_iv i ON i.term = q.term GROUP BY 1, 2),
{name}_pairs AS (
  SELECT q.request_id, i.id,
         CASE WHEN coalesce(qn.sq, 0) > 0 AND i.sq > 0 THEN coalesce(d.dot, 0) / sqrt(qn.sq * i.sq) ELSE 0 END
           AS similarity
  FROM {name}_q q JOIN {name}_in i ON i.id IS DISTINCT FROM q.matched_id
  LEFT JOIN {name}_qn qn ON qn.request_id = q.request_id
  LEFT JOIN {name}_dots d ON d.request_id = q.request_id AND d.id = i.id),
{name} AS (
  SELECT p.request_id, p.rank, p.id, c.title, p.similarity, 1 - p.similarity AS distance FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, id) AS INTEGER)
              AS rank FROM {name}_pairs) p
  JOIN catalog c ON c.id = p.id WHERE p.rank <= 9)"""


SERVED_MOVIE_SQL = _served_cte("movie")
SERVED_SERIES_SQL = _served_cte("series")

RECOMMEND_MOVIES_SQL = f"""
WITH {_features_sql()}, {SERVED_MOVIE_SQL}
SELECT * FROM served_movie
"""

RECOMMEND_SERIES_SQL = f"""
WITH {_features_sql()}, {HYBRID_SQL}, {SERVED_SERIES_SQL}
SELECT * FROM served_series
"""


def _fields_cte(kind: str) -> str:
    """Queries and results of one kind for requests that describe what they want."""
    fields = " || ' ' || ".join(flatten_list_sql(c, True) for c in ("r.genres", 'r."cast"', "r.directors"))
    with_text = " OR ".join(f"coalesce(regexp_matches({c}, '[\\p{{L}}\\p{{N}}]'), false)"
                            for c in ("r.genres", 'r."cast"', "r.directors", "r.overview"))

    def count(column: str, mean: str) -> str:
        number = f"CASE WHEN regexp_matches({column}, '[0-9]') THEN try_cast({column} AS DOUBLE) END"
        return f"coalesce(CASE WHEN isfinite({number}) THEN {number} END, (SELECT {mean} FROM series_stats))"

    return f"""fields_{kind}_q AS (
  SELECT r.request_id, b.matched_id, {fields} || ' ' || coalesce(r.overview, '') AS text,
         {count('r.episode_count', 'me')} AS episodeCount, {count('r.season_count', 'ms')} AS seasonCount
  FROM rec_requests r
  LEFT JOIN (SELECT lower(title) AS t, min(id) AS matched_id, arg_min(showType, id) AS kind FROM catalog
             WHERE title IS NOT NULL GROUP BY 1) b
    ON b.t = CASE WHEN trim(r.title) <> '' THEN lower(r.title) END
  WHERE ({with_text}) AND '{kind}' = CASE WHEN b.kind IN ('movie', 'series') THEN b.kind
                                          WHEN lower(trim(r.show_type)) = 'movie' THEN 'movie' ELSE 'series' END),
{_search_cte(f"fields_{kind}", kind)}"""


RECOMMEND_FROM_FIELDS_SQL = f"""
WITH {_features_sql()}, {HYBRID_SQL}, {_fields_cte("movie")}, {_fields_cte("series")}
SELECT request_id, 'movie' AS kind, rank, id, title, similarity, distance FROM fields_movie
UNION ALL SELECT request_id, 'series', rank, id, title, similarity, distance FROM fields_series
"""


def _na(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN 'N/A' ELSE {expr} END"


ENRICH_RECOMMENDATIONS_SQL = f"""
WITH {_features_sql()}, {HYBRID_SQL}, {MOVIE_LISTS_SQL}, {SERIES_LISTS_SQL},
meta AS (SELECT id, title, overview,
                coalesce(array_to_string(list_transform(genres, lambda g: g.name), ', '), '') AS g,
                coalesce(array_to_string("cast", ', '), '') AS c,
                coalesce(array_to_string(directors, ', '), '') AS d,
                CAST(episodeCount AS VARCHAR) AS e, CAST(seasonCount AS VARCHAR) AS s FROM catalog)
SELECT 'movies' AS kind, l.query_id, l.rank, l.id, m.title, {_na('m.overview')} AS overview, {_na('m.g')} AS genres,
       {_na('m.c')} AS "cast", {_na('m.d')} AS directors, 'N/A' AS episode_count, 'N/A' AS season_count
FROM movie_lists l LEFT JOIN meta m ON m.id = l.id
UNION ALL
SELECT 'shows', l.query_id, l.rank, l.id, m.title, {_na('m.overview')}, {_na('m.g')}, {_na('m.c')}, 'N/A',
       {_na('m.e')}, {_na('m.s')}
FROM series_lists l LEFT JOIN meta m ON m.id = l.id
"""
