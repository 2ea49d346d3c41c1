"""Toxicity scores from a small convolutional text classifier.

Words are hashed into buckets with an embedding each. Filters over one, two and three neighbouring
words slide over the text, each keeps its strongest response, and a logistic output joins them. A
filter's response is a sum of one table look-up per word, so scoring costs a few additions a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import byte_list, map_texts, parts_of
from marquee.sources.tables import read_table

BUCKETS = 1 << 15
EMBEDDING = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
#: A word's embedding is the sum of those of its first 6 bytes, its first 8 and all of it.
STEMS = (6, 8, None)
#: Bytes of the longest word taken as one. Longer ones, as in scripts without spaces, are cut into pieces
#: of half that size, each overlapping half of the next.
LONGEST_WORD = 24
#: Labelled documents the classifier is fitted on at most, half of them toxic where there are enough, and
#: the share of them kept to choose thresholds.
SAMPLE = 3000
CALIBRATION = 0.2
EPOCHS = 15
#: Letters and digits as they are, every other ASCII sign a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case, long ones in overlapping pieces that leave nothing out."""
    words = text.lower().translate(_PLAIN).split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    size = LONGEST_WORD // 2
    return [piece for word in words for piece in (
        [word] if len(word) <= LONGEST_WORD else [word[i:i + size] for i in range(0, len(word) - size // 2, size // 2)])]


def buckets(text: bytes) -> np.ndarray:
    """Buckets (stem, word) of a text's words, with end marks around them; bucket 0 is the mark."""
    words = words_of(text)
    coded = np.zeros((len(STEMS), len(words) + len(WIDTHS)), np.int32)
    for row, size in zip(coded, STEMS):
        row[1:len(words) + 1] = np.array([crc32(w[:size], size or 0) for w in words], np.int64) % (BUCKETS - 1) + 1
    return coded


@dataclass
class TextClassifier:
    """Embeddings (bucket, d), filters per width (filter, place, d), and the output layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def probability(self, best: np.ndarray) -> float:
        """Output for the strongest response of every filter."""
        signal = np.maximum(best + self.bias, 0) @ self.weights + self.offset
        return float(1 / (1 + np.exp(-np.clip(signal, -30, 30))))

    def scores(self, texts: list[bytes]) -> list[float]:
        """Probability of label 1 for each text, from look-up tables of every filter place's response."""
        table = self.embedding @ np.concatenate([bank.reshape(-1, EMBEDDING) for bank in self.filters]).T
        found = []
        for text in texts:
            coded = buckets(text)
            response, at, best = sum(table[row] for row in coded), 0, []
            for width in WIDTHS:
                places = response[:, at:at + FILTERS * width].reshape(-1, FILTERS, width)
                size = len(places) - width + 1
                best.append(sum(places[j:j + size, :, j] for j in range(width)).max(0))
                at += FILTERS * width
            found.append(self.probability(np.concatenate(best)))
        return found


def train(texts: list[bytes], labels: list[int], seed: int = 0, epochs: int = EPOCHS) -> TextClassifier:
    """Fit by stochastic gradient descent with per-weight steps; slopes pass the pooled places alone."""
    rng = np.random.default_rng(seed)
    count = FILTERS * len(WIDTHS)
    model = TextClassifier(
        rng.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32),
        [rng.normal(0, 0.3, (FILTERS, w, EMBEDDING)).astype(np.float32) for w in WIDTHS],
        np.zeros(count, np.float32), rng.normal(0.3, 0.1, count).astype(np.float32), -1.0)
    coded, labels = [buckets(t) for t in texts], np.asarray(labels, float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    steps = [np.full_like(x, 1e-3) for x in (model.embedding, *model.filters, model.bias, model.weights)]

    def move(value, step, at, slope, rate=0.05):
        step[at] += slope * slope
        value[at] -= rate * slope / np.sqrt(step[at])

    for _ in range(epochs):
        for i in rng.permutation(len(coded)).tolist():
            vectors = model.embedding[coded[i]].sum(0)
            best, where = [], []
            for bank in model.filters:
                size = len(vectors) - bank.shape[1] + 1
                response = sum(vectors[j:j + size] @ bank[:, j].T for j in range(bank.shape[1]))
                where.append(response.argmax(0))
                best.append(response.max(0))
            best = np.concatenate(best)
            error = model.probability(best) - labels[i]
            if abs(error) < 0.02:
                continue
            # Both labels weigh the same, whatever their share.
            error *= 0.5 / share if labels[i] else 0.5 / (1 - share)
            active = np.maximum(best + model.bias, 0)
            back = error * model.weights * (active > 0)
            move(model.weights, steps[-1], slice(None), error * active)
            move(model.bias, steps[-2], slice(None), back)
            model.offset -= 0.02 * error
            for number, bank in enumerate(model.filters):
                slope = back[number * FILTERS:(number + 1) * FILTERS, None, None]
                at = where[number][:, None] + np.arange(bank.shape[1])
                passed = slope * bank
                move(bank, steps[1 + number], slice(None), slope * vectors[at])
                for row in coded[i]:
                    move(model.embedding, steps[0], row[at], passed)
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray, usual: float = 0.5) -> float:
    """Threshold with the fewest errors of both kinds, each weighed by its label's share; the nearest to ``usual``.

    Only thresholds from 0.3 to 0.9 count, so that a few odd rows cannot reject nearly everything or nothing.
    """
    if len(set(labels.tolist())) < 2:
        return usual
    cuts = np.unique(np.append((np.sort(scores)[1:] + np.sort(scores)[:-1]) / 2, usual))
    cuts = cuts[(cuts >= 0.3) & (cuts <= 0.9)]
    missed = [(scores[labels == 1] < c).mean() + (scores[labels == 0] >= c).mean() for c in cuts]
    return float(min(zip(missed, np.abs(cuts - usual), cuts))[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[TextClassifier, dict[str, float]]:
    """Classifier and one threshold per language, from at most ``sample`` labelled documents.

    Rows are chosen by a hash of their id, so the choice does not depend on partitions. Documents and
    labels are matched by doc_id; null labels and repeated labels of an id beyond its largest are left
    out. Languages with too few calibration rows use 0.5. Without any labels every score is the same.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    halves = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(sample // 2) for label in (0, 1)]
    chosen = halves[0].unionByName(halves[1])
    rows = sorted(docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").collect(),
                  key=lambda r: (crc32(str(r.doc_id).encode()), str(r.text)))
    texts, marks = [(r.text or "").encode() for r in rows], np.array([r.toxic for r in rows], int)
    held = int(len(rows) * CALIBRATION)
    model = train(texts[held:], marks[held:].tolist())
    scores = np.array(model.scores(texts[:held]))
    langs = np.array([str(r.lang) for r in rows[:held]], object)
    enough = [x for x in set(langs.tolist()) if (langs == x).sum() >= 30]
    return model, {x: best_threshold(scores[langs == x], marks[:held][langs == x]) for x in sorted(enough)}


def score_toxicity(docs: DataFrame, model: TextClassifier, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score): probability from 0 to 1 that each text is toxic, one row per input row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_column, text_column, "score double",
                     lambda part: [shared.value.scores(byte_list(part.column(1)))])


def held_out(doc_id: Column) -> Column:
    """Documents whose labels the classifier never sees: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learned_from_labels(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[TextClassifier, dict[str, float]]:
    """Classifier and thresholds from the labels of a feed folder that are not held out."""
    return fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose score stays below the threshold of their language, unchanged; other languages use 0.5.

    Whole rows pass through the scoring task, so nothing is joined and every column keeps its value.
    """
    model, thresholds = learned_from_labels(spark, docs, folder)
    shared = spark.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, text):
            limits = [thresholds.get(x, 0.5) for x in part.column(lang).to_pylist()]
            scores = shared.value.scores(byte_list(part.column(text)))
            yield part.filter(pa.array([s < limit for s, limit in zip(scores, limits)]))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, folder, "documents")
    model, _ = learned_from_labels(spark, docs, folder)
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
