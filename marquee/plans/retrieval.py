"""Retrieval preparation jobs: pending titles, chunking, embedding, vector records and upserts.

The nightly job embeds every catalog title that the processed ledger does not hold yet, upserts its
chunk vectors into a new store version, and only then appends the titles to the ledger, so a
failure before the ledger write simply repeats the work on the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import strip_ws
from marquee.operators import retrieval as rt
from marquee.operators.catalog import CONTENT_TYPE, KINDS
from marquee.operators.history import crawled_copies
from marquee.operators.latent import LatentEncoder
from marquee.operators.neighbors import nearest_neighbors
from marquee.plans.catalog_reports import CATALOG_SQL
from marquee.plans.ingest import catalog
from marquee.session import run_dir
from marquee.sources.catalog_pages import catalog_from_pages
from marquee.sources.tables import read_table, stored

RUN_TIME = dt.datetime(2027, 1, 2, 1, 15, 0, tzinfo=dt.timezone.utc)


def _content_type() -> F.Column:
    return (F.when(F.col("showType") == "movie", CONTENT_TYPE["movie"])
             .when(F.col("showType") == "series", CONTENT_TYPE["series"]))


def overview_chunks(titles: DataFrame, *keep: str) -> DataFrame:
    """Chunks of every movie or series overview: content id and type, title, index and text; ``keep`` names further columns."""
    docs = (titles.filter(F.col("overview").isNotNull())
                  .select(F.col("id").alias("content_id"), _content_type().alias("content_type"), "title", "overview", *keep)
                  .filter(F.col("content_type").isNotNull()))
    return rt.chunk_texts(docs, "overview", ["content_id", "content_type", "title", *keep])


def pending_embedding_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles not yet embedded, by kind, compared by decimal id with the ledger."""
    return rt.pending_titles(catalog(spark, root), read_table(spark, root, "embed_ledger")).select("kind", "id", "title")


PENDING_EMBEDDING_TITLES_SQL = f"""
WITH {CATALOG_SQL},
c AS (SELECT CASE showType WHEN 'movie' THEN 'movie' WHEN 'series' THEN 'show' END AS kind, id, title FROM catalog)
SELECT kind, id, title FROM c
WHERE kind IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM embed_ledger l WHERE l.kind = c.kind AND l.id = CAST(c.id AS VARCHAR))
"""


def chunk_overviews(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping chunks of at most 350 characters of every catalog overview."""
    return overview_chunks(catalog(spark, root)).select("content_id", "content_type", "title", "chunk_index",
                                                         "chunk_text")


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """The same chunking over the long multilingual documents table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return rt.chunk_texts(docs, "text", ["doc_id"])


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """One fixed-length vector per overview chunk from the default hashing encoder."""
    return rt.embed_chunks(chunk_overviews(spark, root)).select("content_id", "chunk_index", "values")


def vector_records(spark: SparkSession, root: str) -> DataFrame:
    """Vector-store records of every overview chunk."""
    return rt.vector_records(rt.embed_chunks(chunk_overviews(spark, root)))


def _latest_copies(records: DataFrame) -> DataFrame:
    """Per non-null id, the copy of the greatest crawl (then smallest page and position)."""
    valid = records.filter(F.col("id").isNotNull())
    order = F.struct(F.col("job_id"), (-F.col("page_no")).alias("p"), (-F.col("position")).alias("q"))
    picked = valid.groupBy("id").agg(F.max_by(F.struct("title", "overview", "showType"), order).alias("v"))
    return picked.select("id", "v.title", "v.overview", "v.showType")


def upsert_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Upsert re-embedded titles (overview changed in a later crawl) into a versioned store."""
    records = catalog_from_pages(read_table(spark, root, "title_pages"))
    first = catalog(spark, root)
    latest = _latest_copies(records)
    changed = (latest.join(first.select("id", F.col("overview").alias("_first")), on="id")
                     .filter(~F.col("overview").eqNullSafe(F.col("_first"))).drop("_first"))
    store = rt.VectorStore(spark, run_dir(spark, "vector-store"))
    store.upsert(rt.vector_records(rt.embed_chunks(overview_chunks(first))))
    update = rt.vector_records(rt.embed_chunks(overview_chunks(changed)))
    store.upsert(update, replace_content=changed.select(F.col("id").alias("content_id")))
    out = store.read()
    return out.select("id", F.col("metadata.content_id").alias("content_id"),
                      F.col("metadata.chunk_index").alias("chunk_index"),
                      F.col("metadata.chunk_text").alias("chunk_text"))


def content_changes(records: DataFrame) -> DataFrame:
    """What each crawl changes of the contents to store: (id, job_id, title, overview, showType, stored, was_stored).

    A title is stored while its latest copy is a movie or series with overview text, and changes when one of
    the three columns does. A title has at most one copy per crawl, so its window stays small.
    """
    stored_now = F.coalesce(F.col("showType").isin(*KINDS) & (strip_ws(F.col("overview")) != ""), F.lit(False))
    crawls, now = Window.partitionBy("id").orderBy("job_id"), F.when(F.col("stored"), F.struct("title", "overview", "showType"))
    copies = crawled_copies(records).select("id", "job_id", "title", "overview", "showType", stored_now.alias("stored"))
    return (copies.withColumn("_before", F.lag(now).over(crawls)).where(~F.col("_before").eqNullSafe(now))
                  .withColumn("was_stored", F.col("_before").isNotNull()).drop("_before"))


def store_crawls(pages: DataFrame, store: rt.VectorStore, encoder=None) -> DataFrame:
    """Write one version of the vector store per crawl and report what each changed.

    All crawls go into one write, and only new or changed overviews are chunked and embedded. The windows
    over all crawls hold one row per crawl.
    """
    changes = stored(content_changes(catalog_from_pages(pages)), "content-changes")
    crawls = stored(pages.select("job_id").distinct().withColumn("version", F.row_number().over(Window.orderBy("job_id"))), "crawls")
    numbered = changes.join(crawls, "job_id")
    chunks = overview_chunks(numbered.where("stored"), "version")
    store.write(rt.vector_records(rt.embed_chunks(chunks, encoder), "version"),
                numbered.select(F.col("id").alias("content_id"), "version"), versions=crawls.count())
    counts = changes.groupBy("job_id").agg(F.count_if(F.expr("stored and not was_stored")).alias("added"),
                                           F.count_if(F.expr("was_stored and not stored")).alias("removed"),
                                           F.count_if(F.expr("stored and was_stored")).alias("replaced"))
    per_crawl = crawls.join(counts, "job_id", "left").fillna(0)
    return per_crawl.select("job_id", F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("version")).alias("titles"),
                            "added", "removed", "replaced")


def vector_store_versions(spark: SparkSession, root: str) -> DataFrame:
    """The vector store as it was after every crawl: titles held, added, removed and replaced per version."""
    return store_crawls(read_table(spark, root, "title_pages"), rt.VectorStore(spark, run_dir(spark, "vector-versions")))


VECTOR_STORE_VERSIONS_SQL = f"""
WITH {CATALOG_SQL},
copies AS (
  SELECT job_id, s.id AS id, CASE WHEN s.showType IN ('movie', 'series') AND NOT regexp_full_match(s.overview, '\\s*')
                                  THEN {{'t': s.title, 'o': s.overview, 'k': s.showType}} END AS now
  FROM (SELECT *, row_number() OVER (PARTITION BY s.id, job_id ORDER BY page_no, position) AS rn FROM records WHERE s.id IS NOT NULL)
  WHERE rn = 1),
steps AS (SELECT job_id, now, lag(now) OVER (PARTITION BY id ORDER BY job_id) AS before FROM copies),
counts AS (SELECT job_id, count(*) FILTER (before IS NULL AND now IS NOT NULL) AS added,
                  count(*) FILTER (before IS NOT NULL AND now IS NULL) AS removed,
                  count(*) FILTER (before IS NOT NULL AND now IS NOT NULL AND before IS DISTINCT FROM now) AS replaced
           FROM steps GROUP BY 1),
crawls AS (SELECT DISTINCT job_id FROM title_pages)
SELECT job_id, CAST(sum(coalesce(added, 0) - coalesce(removed, 0)) OVER (ORDER BY job_id) AS BIGINT) AS titles,
       coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, coalesce(replaced, 0) AS replaced
FROM crawls LEFT JOIN counts USING (job_id)
"""


def closest_chunks(texts: DataFrame, records: DataFrame, encoder, k: int = 5) -> DataFrame:
    """The k stored chunks closest in meaning to each text: (text, rank, id, similarity, metadata).

    ``texts`` has one column, ``text``. Equal texts are searched once. A text that shares no direction with
    any chunk, such as one without words, finds nothing. Equally close chunks rank by the hash of their id.
    """
    queries = stored(texts.where("text is not null").distinct().select(
        "text", F.xxhash64("text").alias("query_key"), encoder.encode(F.col("text")).cast("array<double>").alias("values")), "searches")
    index = stored(records.select(F.xxhash64("id").alias("number"), "id", "metadata", F.col("values").cast("array<double>").alias("values")), "chunks")
    found = nearest_neighbors(queries.withColumn("exclude_id", F.lit(None).cast("long")), index.select(F.col("number").alias("id"), "values"),
                              k, dense=True).where("similarity > 0").withColumnRenamed("id", "number")
    return found.join(queries.select("query_key", "text"), "query_key").join(index.drop("values"), "number").select(
        "text", "rank", "id", "similarity", "metadata")


def search_chunks_by_feedback(spark: SparkSession, root: str) -> DataFrame:
    """The five overview chunks closest in meaning to what each user asked for.

    The encoder learns from the overviews, so a chunk can be found by words that it does not contain.
    """
    chunks = stored(overview_chunks(catalog(spark, root)), "overview-chunks")
    encoder, store = LatentEncoder.fit(chunks, "chunk_text"), rt.VectorStore(spark, run_dir(spark, "vector-store"))
    store.upsert(rt.vector_records(rt.embed_chunks(chunks, encoder)))
    feedback = read_table(spark, root, "rec_feedback").select("request_id", "feedback").distinct()
    found = closest_chunks(feedback.select(F.col("feedback").alias("text")), store.read(), encoder)
    return feedback.join(found, F.col("feedback") == F.col("text")).select(
        "request_id", "feedback", "rank", F.col("id").alias("chunk_id"), "metadata.content_id", "metadata.title", "metadata.chunk_text", "similarity")


def ingest_pending(spark: SparkSession, titles: DataFrame, ledger_path: str, store: rt.VectorStore,
                   run_time: dt.datetime, encoder=None) -> DataFrame:
    """Embed every pending title, upsert its chunks, then append it to the ledger.

    Returns one row per processed title with the number of records upserted (0 for a title
    without overview text, which is still recorded).
    """
    ledger = spark.read.schema(schemas.EMBED_LEDGER).parquet(ledger_path)
    pending = rt.pending_titles(titles, ledger).select("kind", "id", "title", "overview").checkpoint()
    chunks = rt.chunk_texts(pending.withColumnRenamed("id", "content_id").withColumnRenamed("kind", "content_type"),
                            "overview", ["content_id", "content_type", "title"])
    records = rt.vector_records(rt.embed_chunks(chunks, encoder)).checkpoint()
    store.upsert(records, replace_content=pending.select(F.col("id").alias("content_id")))
    counts = records.groupBy(F.col("metadata.content_id").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("chunks"))
    done = (pending.select("kind", "id").join(counts, on="id", how="left")
                   .select("kind", F.col("id").cast("string").alias("id"),
                           F.coalesce("chunks", F.lit(0)).alias("chunks"),
                           F.lit(run_time).cast("timestamp").alias("parsed_timestamp")))
    done = done.checkpoint()
    done.select("kind", "id", "parsed_timestamp").write.mode("append").parquet(ledger_path)
    return done


def embed_pending_overviews(spark: SparkSession, root: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The nightly job over a copy of the processed ledger, into a fresh vector store."""
    work = run_dir(spark, "embed-pending")
    ledger_path = f"{work}/ledger"
    read_table(spark, root, "embed_ledger").write.parquet(ledger_path)
    store = rt.VectorStore(spark, f"{work}/store")
    return ingest_pending(spark, catalog(spark, root), ledger_path, store, run_time)


def vector_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every embedding, its k most similar other embeddings by cosine."""
    emb = read_table(spark, root, "embeddings")
    q = emb.select(F.col("vec_id").alias("query_key"), F.col("vec_id").alias("exclude_id"),
                   F.col("embedding").cast("array<double>").alias("values"))
    ix = emb.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("values"))
    out = nearest_neighbors(q, ix, k, "cosine", dense=True)
    return out.select(F.col("query_key").alias("query_id"), "rank", F.col("id").alias("vec_id"), "similarity")


VECTOR_TOP_K_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
n AS (SELECT vec_id, v, coalesce(sqrt(list_sum(list_transform(v, lambda x: x * x))), 0) AS nrm FROM e),
pairs AS (SELECT a.vec_id AS q, b.vec_id AS r,
                 CASE WHEN a.nrm > 0 AND b.nrm > 0 THEN list_dot_product(a.v, b.v) / (a.nrm * b.nrm) ELSE 0 END AS sim
          FROM n a JOIN n b ON a.vec_id <> b.vec_id)
SELECT q AS query_id, rank, r AS vec_id, sim AS similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY q ORDER BY round(sim, 9) DESC, r) AS INTEGER) AS rank FROM pairs)
WHERE rank <= 10
"""
