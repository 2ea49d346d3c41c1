"""Content features: TF-IDF vocabulary and weights, count z-scores, hybrid vectors, seeded splits.

Vectors are long sparse tables ``(kind, id, term, weight)``; nothing is made dense. Formulas:
raw counts, ``idf = ln((1 + N) / (1 + df)) + 1`` and L2-normalised weights; the scaler uses the
population deviation and 1 for a constant column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.stopwords import ENGLISH_STOP_WORDS
from marquee.functions.text import tokens

#: Reserved terms of the two count dimensions of hybrid vectors.
EPISODES_TERM = "__episodes"
SEASONS_TERM = "__seasons"


def term_counts(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Occurrences of every non-stop token per document: ``(kind, id, term, tf)``."""
    exploded = docs.select("kind", "id", F.explode(tokens(F.col("text"))).alias("term"))
    if stop_words:
        exploded = exploded.filter(~F.col("term").isin(list(stop_words)))
    return exploded.groupBy("kind", "id", "term").agg(F.count(F.lit(1)).alias("tf"))


def distinct_terms(text: F.Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> F.Column:
    """The distinct non-stop tokens of a text."""
    return F.array_except(tokens(text), F.array(*map(F.lit, stop_words)).cast("array<string>"))


def fit_tfidf(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
              counts: DataFrame | None = None) -> DataFrame:
    """Vocabulary of each kind: ``(kind, term, df, idf)`` over documents ``(kind, id, text)``.

    ``counts`` may pass in the documents' term counts when they are already computed.
    """
    # Documents per kind: one number per kind (movie, series) comes to the driver and returns as
    # a literal map, so no join is needed to attach it.
    sizes = {r["kind"]: r["n"] for r in docs.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv]) if sizes else None
    counts = counts if counts is not None else term_counts(docs, stop_words)
    dfs = counts.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("df"))
    n = n_docs[F.col("kind")] if n_docs is not None else F.lit(0)
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return dfs.select("kind", "term", F.col("df").cast("bigint"), idf.alias("idf"))


def apply_tfidf(docs: DataFrame, vocab: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                counts: DataFrame | None = None) -> DataFrame:
    """Unit-length weights ``(kind, id, term, weight)``; terms outside the vocabulary are ignored.

    The norm is a window per document, bounded by the document's distinct terms. It adds up in the order
    of terms, so that a weight does not depend on the order in which rows arrive.
    """
    counts = counts if counts is not None else term_counts(docs, stop_words)
    counts = counts.join(vocab.select("kind", "term", "idf"), on=["kind", "term"])
    raw = counts.withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(
        Window.partitionBy("kind", "id").orderBy("term").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return raw.select("kind", "id", "term", (F.col("raw") / norm).alias("weight"))


def fit_scaler(rows: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (deviation 1 when it is 0 or undefined).

    One aggregate row comes back to the driver: two numbers per column.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    row = rows.agg(*aggs).first()
    stats = {}
    for c in columns:
        mean = row[f"{c}__mean"] or 0.0
        std = row[f"{c}__std"]
        stats[c] = (float(mean), float(std) if std else 1.0)
    return stats


def apply_scaler(rows: DataFrame, stats: dict[str, tuple[float, float]], names: dict[str, str]) -> DataFrame:
    """Add a z-score column per scaled column: ``(value - mean) / deviation``."""
    out = rows
    for c, (mean, std) in stats.items():
        out = out.withColumn(names[c], (F.col(c).cast("double") - F.lit(mean)) / F.lit(std))
    return out


SCALED = {"episodeCount": "z_episodes", "seasonCount": "z_seasons"}


def hybrid_vectors(weights: DataFrame, zscores: DataFrame) -> DataFrame:
    """Text weights plus the two z-scores as extra, unweighted dimensions: ``(id, term, value)``.

    ``zscores`` has one row per series ``(id, z_episodes, z_seasons)``; both dimensions are
    kept even when 0, and no renormalisation happens. A text term spelled like a reserved term
    gets the prefix ``text:``, which no token can hold, and stays a dimension of its own.
    """
    term = F.when(F.col("term").isin(EPISODES_TERM, SEASONS_TERM), F.concat(F.lit("text:"), "term")).otherwise(F.col("term"))
    text = weights.select("id", term.alias("term"), F.col("weight").alias("value"))
    counts = zscores.select("id", F.explode(F.array(
        F.struct(F.lit(EPISODES_TERM).alias("term"), F.col("z_episodes").alias("value")),
        F.struct(F.lit(SEASONS_TERM).alias("term"), F.col("z_seasons").alias("value")))).alias("d"))
    return text.unionByName(counts.select("id", "d.term", "d.value"))


def text_part(vectors: DataFrame) -> DataFrame:
    """Hybrid vectors (terms, values) without their two count dimensions; text terms get their own spelling back."""
    entries = F.filter(F.arrays_zip("terms", "values"), lambda e: ~e["terms"].isin(EPISODES_TERM, SEASONS_TERM))
    return vectors.withColumn("_text", entries).withColumns({
        "terms": F.transform("_text.terms", lambda term: F.regexp_replace(term, "^text:", "")),
        "values": F.col("_text.values")}).drop("_text")


def split_train_test(rows: DataFrame, test_fraction: float, seed: int = 42, key: str = "id") -> DataFrame:
    """Seeded split that depends only on seed and key: stable on any cluster and partitioning.

    A 64-bit hash of (seed, key) is mapped to [0, 1); keys below ``test_fraction`` are test.
    Adding rows never moves existing ones.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return rows.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))
