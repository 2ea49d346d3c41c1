"""Ranked search of a set of questions over all documents, by the words they share.

Every document is folded into a small sketch: each word adds weight to one of a few hundred cells, and
a cell keeps the largest weight that fell into it. The cells of a question's words then add up to at
least the document's true score. Documents are scored exactly in falling order of that bound, until no
bound reaches a question's worst result so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch
from marquee.llm.texts import byte_list, item_blocks, parts_of, plain_text
from marquee.sources.tables import read_table

TOP = 50
#: Cells of a sketch; fewer cells make bounds looser and more documents to score, never other results.
CELLS = 512
#: Documents whose sketches are held at once, and how many are scored before the limit is looked at again.
SIDE_BY_SIDE, SCORED_AT_ONCE = 512, 64


def term_counts(docs: DataFrame, terms: Broadcast, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, n, terms, counts) of all texts with a word: all their words, and how often each asked term occurs."""
    narrow = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        size = len(known) + 1
        for part in parts_of(batches):
            texts = [plain_text(t).split() for t in byte_list(part.column(1))]
            n = np.array([len(t) for t in texts], np.int64)
            coded = [np.fromiter(map(known.get, t, repeat(size - 1)), np.int64, len(t)) for t in texts]
            keys, counts = np.unique(np.repeat(np.arange(len(n)) * size, n) + np.concatenate(coded), return_counts=True)
            asked = keys % size < size - 1
            keys, counts = keys[asked], counts[asked]
            starts = np.searchsorted(keys, np.arange(len(n) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(starts, (x).astype(np.int32)) for x in (keys % size, counts)]
            found = pa.RecordBatch.from_arrays([part.column(0), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])
            yield found.filter(pa.array(n > 0))

    return narrow.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Ranking:
    """The best results (score, document) of one question so far, best first; equal scores by the smaller document."""

    def __init__(self, top: int):
        self.top, self.scores, self.docs = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def limit(self) -> int:
        """Score that a further document must reach at least."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.limit
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
        best = np.lexsort((docs, -scores))[:self.top]
        self.scores, self.docs = scores[best], docs[best]


class Scorer:
    """Scores documents for all questions of a block."""

    def __init__(self, questions: list[np.ndarray], weights: np.ndarray, documents: int, words: int, top: int):
        self.questions, self.weights, self.documents, self.words, self.top = questions, weights, documents, words, top
        self.cells = np.array([xxhash.xxh32_intdigest(i.to_bytes(8, "little")) % CELLS for i in range(len(weights))], np.int64)
        self.starts = np.cumsum([0, *map(len, questions)])[:-1]

    def impacts(self, n: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to a score in a document of ``n`` words, in whole numbers."""
        lengths = 50 + 50 * n * self.documents // self.words
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths))

    def add(self, rankings: list[Ranking], docs: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Rank documents, given as their ids and, in order of (row, term), what each of their terms adds."""
        sketches = np.zeros((len(docs), CELLS), np.int64)
        np.maximum.at(sketches, (rows, self.cells[terms]), impacts)
        bounds = np.add.reduceat(sketches[:, self.cells[np.concatenate(self.questions)]], self.starts, axis=1)
        keys = np.append(rows * len(self.weights) + terms, -1)
        impacts = np.append(impacts, 0)
        for question, ranking, bound in zip(self.questions, rankings, bounds.T):
            open_rows = np.flatnonzero(bound >= ranking.limit)
            open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
            for at in range(0, len(open_rows), SCORED_AT_ONCE):
                chosen = open_rows[at:at + SCORED_AT_ONCE]
                if bound[chosen[0]] < ranking.limit:
                    break
                wanted = chosen[:, None] * len(self.weights) + question
                places = np.searchsorted(keys[:-1], wanted)
                ranking.add(np.where(keys[places] == wanted, impacts[places], 0).sum(1), docs[chosen])


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: (item id, rank, doc_id, score).

    Words are runs of letters, digits and signs beyond ASCII; only A-Z are lower-cased. Rare words and
    short documents weigh more, and each word of an item counts once. Equal scores rank by document id, a
    whole number; documents without an id come first. A null text has no words. Texts of several items
    with the same id count as one text, repeated documents as several. Items are taken in blocks of
    bounded size, with one pass over the documents for each.
    """
    spark, scratch, results = docs.sparkSession, Scratch("search"), []
    kind = items.select(item_column).schema[0].dataType.simpleString()
    # Texts with the same id must not fall into different blocks.
    whole = items.groupBy(item_column).agg(F.array_join(F.collect_set(F.col(item_text).cast("string")), " ").alias(item_text))
    for block in item_blocks(whole, item_column, item_text):
        asked = [(key, set(plain_text(text).split())) for key, text in block]
        asked = [(key, words) for key, words in asked if words]
        known = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words in asked))))}
        counted = scratch.keep(term_counts(docs, spark.sparkContext.broadcast(known), id_column, text_column))
        total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
        if not known or not total.documents:
            continue
        weights = np.full(len(known), math.floor(1000 * math.log(2 * total.documents + 2)), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row.term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * row["count"] + 1)))
        questions = [np.sort(np.array([known[w] for w in words], np.int64)) for _, words in asked]
        shared = spark.sparkContext.broadcast((Scorer(questions, weights, total.documents, total.words, top),
                                               [key for key, _ in asked]))

        def rank(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer, keys = shared.value
            rankings = [Ranking(top) for _ in keys]
            for batch in batches:
                for at in range(0, batch.num_rows, SIDE_BY_SIDE):
                    part = batch.slice(at, SIDE_BY_SIDE)
                    ids = part.column(0).fill_null(-2**63).to_numpy()
                    sizes = np.diff(part.column(2).offsets.to_numpy())
                    rows = np.repeat(np.arange(len(ids)), sizes)
                    terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                    scorer.add(rankings, ids, rows, terms, scorer.impacts(part.column(1).to_numpy()[rows], terms, counts))
            for key, ranking in zip(keys, rankings):
                if len(ranking.docs):
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(ranking.docs), item_type), pa.array(ranking.docs),
                                                      pa.array(ranking.scores)], [item_column, "doc_id", "score"])

        from pyspark.sql.pandas.types import to_arrow_schema
        schema = f"`{item_column}` {kind}, doc_id long, score long"
        item_type = to_arrow_schema(spark.createDataFrame([], schema).schema).types[0]
        results.append(counted.mapInArrow(rank, schema))
    if not results:
        results = [spark.createDataFrame([], f"`{item_column}` {kind}, doc_id long, score long")]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy(item_column).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        item_column, "rank", F.nullif("doc_id", F.lit(-2**63)).alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents closest to every benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
