"""A text encoder learned from the texts themselves: words used in the same texts point the same way.

Words fall into a fixed number of buckets, so the model has the same size for any corpus. Its directions are
the leading ones of the matrix of texts and buckets, found by randomised subspace iteration: each pass reads
every text once, and Spark adds up what the tasks found before anything reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.stopwords import ENGLISH_STOP_WORDS
from marquee.functions.text import tokens
from marquee.sources.tables import stored

#: Buckets whose sums travel in one row.
BLOCK = 64


def word_buckets(text: Column, buckets: int) -> Column:
    """The bucket of every word of a text that is not a stop word."""
    words = F.filter(tokens(text), lambda word: ~word.isin(list(ENGLISH_STOP_WORDS)))
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"))


def weighted(row: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and their weights, scaled to unit length."""
    found, counts = np.unique(np.asarray(row, dtype=np.int64), return_counts=True)
    weights = counts * idf[found]
    return found, weights / (np.linalg.norm(weights) or 1.0)


def _spread(rows: DataFrame, idf: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The matrix of texts, transposed and multiplied with itself and the directions."""
    width = directions.shape[1]
    model = rows.sparkSession.sparkContext.broadcast((idf, directions))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, directions = model.value
        sums = np.zeros(directions.shape)
        for batch in batches:
            for row in batch["words"]:
                found, weights = weighted(row, idf)
                sums[found] += np.outer(weights, weights @ directions[found])
        for at in range(0, len(sums), BLOCK):
            if sums[at:at + BLOCK].any():
                yield pd.DataFrame({"at": [at], "sums": [sums[at:at + BLOCK].ravel()]})

    parts = rows.mapInPandas(add_up, "at int, sums array<double>").withColumn("sums", array_to_vector("sums"))
    total = np.zeros(directions.shape)
    for block in parts.groupBy("at").agg(vector_to_array(Summarizer.sum(F.col("sums"))).alias("sums")).toLocalIterator():
        total[block["at"]:block["at"] + BLOCK] = np.reshape(block["sums"], (-1, width))
    model.unpersist()
    return total


class LatentEncoder:
    """Vectors of ``directions.shape[1]`` numbers and unit length; a text without known words gets zeros."""

    def __init__(self, idf: np.ndarray, directions: np.ndarray):
        self.idf, self.directions = idf, directions

    @classmethod
    def fit(cls, texts: DataFrame, column: str, dim: int = 128, buckets: int = 1 << 14, passes: int = 4, seed: int = 7) -> LatentEncoder:
        """Learn from all texts of a column. Driver and tasks hold ``buckets`` x (``dim`` + 16) numbers each."""
        rows = stored(texts.select(word_buckets(F.col(column), buckets).alias("words")).where(F.size("words") > 0), "word-buckets")
        count, frequencies = rows.count(), np.zeros(buckets)
        for bucket, texts_with in rows.select(F.explode(F.array_distinct("words")).alias("b")).groupBy("b").count().toLocalIterator():
            frequencies[bucket] = texts_with
        idf = np.where(frequencies > 0, np.log((1 + count) / (1 + frequencies)) + 1, 0.0)
        directions = np.random.default_rng(seed).standard_normal((buckets, dim + 16))
        for _ in range(passes):
            directions = _spread(rows, idf, np.linalg.qr(directions)[0])
        return cls(idf, np.linalg.svd(directions, full_matrices=False)[0][:, :dim])

    def encode(self, text: Column) -> Column:
        idf, directions = self.idf, self.directions.astype(np.float32)

        @F.pandas_udf("array<float>")
        def vectors(words: pd.Series) -> pd.Series:
            out = []
            for row in words:
                found, weights = weighted([] if row is None else row, idf)
                vector = weights @ directions[found]
                length = np.linalg.norm(vector)
                out.append((vector / length if length > 1e-6 else np.zeros_like(vector)).astype(np.float32))
            return pd.Series(out)

        return vectors(word_buckets(text, len(idf)))
