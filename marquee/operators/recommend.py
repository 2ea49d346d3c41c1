"""Content-based recommendation models: fitting, serving, decoration and feedback refinement.

A model of one kind holds its vocabulary (term, df, idf), for series the scaler statistics of the
two counts, the index vectors of its training titles and their metadata. Serving featurises a
query text under the vocabulary, appends the count z-scores for series, and runs the exact block
search against the index, excluding the title the request asked about.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import join_names
from marquee.operators import features as feat
from marquee.operators.catalog import serving_text
from marquee.operators.neighbors import nearest_neighbors, nearest_others, sparse_rows
from marquee.sources.tables import stored

#: Metric kind label of each catalog kind in the run registry.
REGISTRY_KIND = {"movie": "movies", "series": "shows"}


@dataclass
class ContentModel:
    kind: str                       # 'movie' or 'series'
    vocabulary: DataFrame           # kind, term, df, idf
    index: DataFrame                # id, terms, values (one row per indexed title)
    titles: DataFrame               # id, title; with serving_titles also what requests are resolved by
    scaler: dict = field(default_factory=dict)   # column -> (mean, std), series only

    @property
    def hybrid(self) -> bool:
        """Series models append the count z-scores; a text-only series model has no scaler."""
        return self.kind == "series" and bool(self.scaler)


def training_docs(complete: DataFrame, kind: str) -> DataFrame:
    return complete.filter(F.col("showType") == kind).select(F.lit(kind).alias("kind"), "id", "text")


def zscores(rows: DataFrame, stats: dict) -> DataFrame:
    return feat.apply_scaler(rows, stats, feat.SCALED).select("id", "z_episodes", "z_seasons")


def model_vectors(kind: str, weights: DataFrame, counted: DataFrame | None, stats: dict) -> DataFrame:
    """Long vectors ``(id, term, value)``: text weights, plus count z-scores when ``stats`` are given."""
    if kind == "series" and stats:
        return feat.hybrid_vectors(weights, zscores(counted, stats))
    return weights.select("id", "term", F.col("weight").alias("value"))


def serving_titles(titles: DataFrame) -> DataFrame:
    """What a model needs of the whole catalog to serve without it: titles, kinds, texts and counts."""
    return serving_text(titles).select("id", "title", "showType", "text", "episodeCount", "seasonCount")


def fit_model(complete: DataFrame, kind: str, titles: DataFrame | None = None) -> ContentModel:
    """Fit the vocabulary, scaler and index of one kind on complete training titles.

    ``titles`` may pass in the catalog's serving titles, to be saved with the model.
    Series models are hybrid (text plus counts); ``text_only`` derives one that searches by text alone.
    """
    rows = complete.filter(F.col("showType") == kind)
    docs = training_docs(complete, kind)
    # Term counts feed both the vocabulary and the weights: tokenise once.
    counts = stored(feat.term_counts(docs), "term-counts")
    vocab = stored(feat.fit_tfidf(docs, counts=counts), "vocabulary")
    weights = feat.apply_tfidf(docs, vocab, counts=counts)
    stats = feat.fit_scaler(rows, list(feat.SCALED)) if kind == "series" else {}
    long = model_vectors(kind, weights, rows, stats)
    vectors = sparse_rows(long, value="value")
    empty_t = F.array().cast("array<string>")
    empty_v = F.array().cast("array<double>")
    index = (rows.select("id").join(vectors, on="id", how="left")
                 .select("id", F.coalesce("terms", empty_t).alias("terms"),
                         F.coalesce("values", empty_v).alias("values")))
    return ContentModel(kind, vocab, stored(index, "model-index"), titles if titles is not None else rows.select("id", "title"), stats)


def text_only(model: ContentModel) -> ContentModel:
    """The same model searching by text alone, without another fit."""
    return replace(model, index=feat.text_part(model.index), scaler={}) if model.hybrid else model


def neighbor_lists(model: ContentModel, k: int = 10, metric: str = "cosine") -> DataFrame:
    """For every indexed title, its k-1 nearest other indexed titles (never itself)."""
    return nearest_others(model.index, k - 1, metric).withColumnRenamed("query_key", "query_id")


def query_vectors(model: ContentModel, queries: DataFrame) -> DataFrame:
    """Vectors of query texts ``(query_key, exclude_id, text[, episodeCount, seasonCount])``."""
    docs = queries.select(F.lit(model.kind).alias("kind"), F.col("query_key").alias("id"), "text")
    weights = feat.apply_tfidf(docs, model.vocabulary)
    counted = queries.select(F.col("query_key").alias("id"), "episodeCount", "seasonCount") if model.hybrid else None
    long = model_vectors(model.kind, weights, counted, model.scaler)
    vectors = sparse_rows(long, value="value").withColumnRenamed("id", "query_key")
    empty_t = F.array().cast("array<string>")
    empty_v = F.array().cast("array<double>")
    return (queries.select("query_key", "exclude_id").join(vectors, on="query_key", how="left")
                   .select("query_key", "exclude_id", F.coalesce("terms", empty_t).alias("terms"),
                           F.coalesce("values", empty_v).alias("values")))


def recommend(model: ContentModel, queries: DataFrame, k: int = 10, metric: str = "cosine") -> DataFrame:
    """k-1 recommendations per query, with the result title: ``(query_key, rank, id, title, similarity, distance)``."""
    found = nearest_neighbors(query_vectors(model, queries), model.index, k - 1, metric)
    return found.join(model.titles, on="id", how="left").select(
        "query_key", "rank", "id", "title", "similarity", "distance")


def recommend_for_titles(model: ContentModel, queries: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations for queries whose text is that of the title they exclude.

    Each title is searched once, however many queries ask about it.
    """
    queries = stored(queries, "requests")
    titles = queries.drop("query_key").dropDuplicates(["exclude_id"]).withColumn("query_key", F.col("exclude_id"))
    found = recommend(model, titles, k).withColumnRenamed("query_key", "exclude_id")
    return queries.select("query_key", "exclude_id").join(found, on="exclude_id").drop("exclude_id")


def enrich(lists: DataFrame, titles: DataFrame, kind: str) -> DataFrame:
    """Decorate list rows with overview, genres, cast and directors or counts; missing values are N/A."""
    def na(c):
        return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)

    meta = titles.select(
        "id", "title", "overview",
        join_names(F.col("genres"), ", ", "name").alias("genres"),
        join_names(F.col("cast"), ", ").alias("cast"),
        join_names(F.col("directors"), ", ").alias("directors"),
        F.col("episodeCount").cast("string").alias("episode_count"),
        F.col("seasonCount").cast("string").alias("season_count"))
    out = lists.join(meta, on="id", how="left")
    movie = kind == "movie"
    return out.select(
        F.lit(REGISTRY_KIND[kind]).alias("kind"), "query_id", "rank", "id", "title",
        na(F.col("overview")).alias("overview"), na(F.col("genres")).alias("genres"),
        na(F.col("cast")).alias("cast"),
        (na(F.col("directors")) if movie else F.lit("N/A")).alias("directors"),
        (F.lit("N/A") if movie else na(F.col("episode_count"))).alias("episode_count"),
        (F.lit("N/A") if movie else na(F.col("season_count"))).alias("season_count"))


def refine_with_feedback(model: ContentModel, queries: DataFrame, already: DataFrame, n: int = 5,
                         excluded_max: int = 9) -> DataFrame:
    """n further titles per query text, none of them already recommended for the query.

    ``queries``: ``(query_key, exclude_id, text)`` with the seed title's text and the feedback;
    ``already``: ``(query_key, id)`` with at most ``excluded_max`` rows per query. The search asks
    for ``n + excluded_max`` results beyond the seed, so after removing the earlier ones the best
    n remaining are exact.
    """
    found = nearest_neighbors(query_vectors(model, queries), model.index, n + excluded_max)
    rest = found.join(already, on=["query_key", "id"], how="left_anti")
    w = Window.partitionBy("query_key").orderBy("rank")
    return (rest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
                .select("query_key", F.col("rank").cast("int"), "id", "similarity"))
