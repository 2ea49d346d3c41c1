"""Log-likelihood of whole documents under a language model learned from the corpus itself.

Word counts cover every training document. The commonest words are symbols of a recurrent network of
their own; every other word falls into one of its buckets, and costs the bucket's probability in its
context times the word's share of the bucket's counts. So every word is scored in context by its own
count, while the network stays as small as it is on any corpus. The network starts from a small bounded
sample, then every task trains a copy on all training documents it reads, and the copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.recurrent_lm import RecurrentModel, frequency_classes
from marquee.llm.storage import Scratch
from marquee.llm.texts import byte_list, parts_of
from marquee.sources.tables import read_table

END = b"\n"  # the end of a document as a token; no word holds white space
#: The network's symbols: so many of the commonest words, and so many buckets for all others.
OWN_WORDS, BUCKETS = 2048, 2048
#: Words whose counts every task holds; counts of others are joined.
KNOWN_WORDS = 200_000
#: Documents the network starts from, and the words a task counts before it hands them on.
FIRST_DOCUMENTS, FIRST_CHARS, COUNTED_WORDS = 1500, 20_000, 400_000
FIRST_RATE, RATE = 0.01, 0.004
#: Bytes of text scored side by side: the more, the fewer steps go to a few long documents alone.
SCORED_BYTES = 10_000_000


class Vocabulary(NamedTuple):
    """Counts of the commonest words, commonest first, and totals over all training tokens."""

    words: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int
    own: int  # words with a network symbol of their own; the buckets' symbols follow
    bucket_tokens: np.ndarray  # training tokens of each bucket
    bucket_words: np.ndarray  # distinct words of each bucket

    @property
    def end(self) -> int:
        """Network symbol of a document's end."""
        return self.own + BUCKETS


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and one end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) over all tokens of all texts; a null text is only an end."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])
        for part in parts_of(batches, 0):
            for text in byte_list(part.column(0)):
                seen.update(tokens_of(text))
            if len(seen) > COUNTED_WORDS:
                yield handed_on()
                seen.clear()
        yield handed_on()

    return (docs.select(F.col(text_column).cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """The commonest words of a table of counts, KNOWN_WORDS at most; words of equal count enter together."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    # Counts to three digits: a few thousand steps, however large the corpus.
    digits = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10("n")) - 2, F.lit(0)))
    steps = counts.groupBy((F.floor(F.col("n") / digits) * digits).cast("long").alias("least")).count().collect()
    least, words = None, 0
    for step in sorted(steps, reverse=True):
        words += step["count"]
        if words > KNOWN_WORDS + 1:
            break
        least = step.least
    common = counts.where((F.col("word") != F.lit(END)) & (F.col("n") >= F.lit(least).cast("long")))
    top = common.toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, known = [bytes(w) for w in top.word], top.n.to_numpy(np.int64)
    own = min(OWN_WORDS, len(words))
    sums = np.zeros((2, BUCKETS), np.int64)
    bucket = (F.crc32("word") % BUCKETS).cast("int")
    for row in counts.where(F.col("word") != F.lit(END)).groupBy(bucket.alias("bucket")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sums[:, row.bucket] = row.n, row.words
    for word, n in zip(words[:own], known):
        sums[:, crc32(word) % BUCKETS] -= (n, 1)
    return Vocabulary({w: i for i, w in enumerate(words)}, known, total.tokens or 0, total.distinct, own, *sums)


def _symbols(vocabulary: Vocabulary, words: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Network symbols of a document's words, closed by the end."""
    symbols = np.append(ids, vocabulary.end)
    others = np.flatnonzero(ids >= vocabulary.own)
    symbols[others] = [vocabulary.own + crc32(words[i]) % BUCKETS for i in others.tolist()]
    return symbols


def _numbered(vocabulary: Vocabulary, text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Words of a text and their numbers by frequency; words beyond the vocabulary share the next number."""
    words = text.lower().split()
    return words, np.fromiter(map(vocabulary.words.get, words, repeat(len(vocabulary.words))), np.int64, len(words))


def train_network(docs: DataFrame, vocabulary: Vocabulary, ends: int, text_column: str = "text") -> RecurrentModel:
    """Network trained on all given documents; ``ends`` is how many there are."""
    spark = docs.sparkSession
    counts = np.concatenate([vocabulary.counts[:vocabulary.own], vocabulary.bucket_tokens, [ends]])
    first = RecurrentModel(frequency_classes(counts, max(round(len(counts) ** 0.5 / 2), 8)), counts)
    memory = [np.full_like(w, 1e-7) for w in first.weights]
    # Every task sends its share of the sample only: about twice the documents wanted, however many there are.
    share = min(1.0, 2 * FIRST_DOCUMENTS / max(ends, 1))
    sample = (docs.select(F.xxhash64(text_column).alias("_order"), F.col(text_column).alias("_text"))
              .where((F.length("_text") <= FIRST_CHARS) & (F.col("_order") <= min(int(share * 2**64) - 2**63, 2**63 - 1)))
              .orderBy("_order").limit(FIRST_DOCUMENTS).collect())
    stream = [_symbols(vocabulary, *_numbered(vocabulary, r["_text"].encode())) for r in sample]
    if not stream:
        return first
    for _ in range(2):
        first.train(np.concatenate(stream), vocabulary.end, memory, FIRST_RATE)
    shared = spark.sparkContext.broadcast((vocabulary, first, memory))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start, past = shared.value
        own = RecurrentModel(start.classes, np.zeros(len(start.classes)), weights=[w.copy() for w in start.weights])
        past, seen = [p.copy() for p in past], 0
        for part in parts_of(batches, 0):
            stream = np.concatenate([_symbols(words, *_numbered(words, t)) for t in byte_list(part.column(0))])
            own.train(stream, words.end, past, RATE)
            seen += len(stream)
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights])
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())],
                                             ["seen", "weights"])

    def joined(a, b):
        return a[0] + b[0], a[1] + b[1]

    trained = docs.select(F.col(text_column).cast("string")).mapInArrow(learn, "seen long, weights binary")
    seen, total = trained.rdd.map(lambda r: (r.seen, np.float32(r.seen) * np.frombuffer(r.weights, np.float32))).treeReduce(
        joined, 3)
    cuts = np.cumsum([w.size for w in first.weights])[:-1]
    weights = [x.reshape(w.shape) for x, w in zip(np.split(total / seen, cuts), first.weights)]
    return RecurrentModel(first.classes, counts, weights=weights)


def _score_tasks(docs: DataFrame, model: Broadcast, id_column: str, text_column: str) -> DataFrame:
    """Per document what its task can tell alone, and the words whose counts it does not hold."""
    docs = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = docs.schema[0].dataType.simpleString()
    names = ["key", id_column, "n_tokens", "n_known", "base", "score", "words"]
    types = [pa.int64(), None, pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, ends = model.value
        size, own = len(vocabulary.words), vocabulary.own
        # log10(count + 1); a word beyond the vocabulary adds its own once its count is joined.
        logs = np.log10(np.append(vocabulary.counts + 1.0, 1.0))
        whole = np.log10(vocabulary.tokens + vocabulary.distinct + 1)
        # A word's share of its bucket, in which an unknown word counts once.
        buckets = np.log10(vocabulary.bucket_tokens + vocabulary.bucket_words + 1.0)
        key = TaskContext.get().partitionId() << 33
        for part in parts_of(batches, size=SCORED_BYTES):
            coded = [_numbered(vocabulary, t) for t in byte_list(part.column(1))]
            streams = [_symbols(vocabulary, words, ids) for words, ids in coded]
            found = network.score(streams, vocabulary.end) / np.log(10)
            rows = []
            for (words, ids), symbols, likelihood in zip(coded, streams, found.tolist()):
                unlisted = np.flatnonzero(ids == size)
                base = logs[ids].sum() + np.log10(ends + 1.0) - whole * (len(ids) + 1)
                others = np.flatnonzero(ids >= own)
                rows.append((key, len(ids) + 1, len(ids) - len(unlisted) + (ends > 0), base,
                             likelihood + (logs[ids[others]] - buckets[symbols[others] - own]).sum(), [words[i] for i in unlisted]))
                key += 1
            columns = list(zip(*rows))
            columns.insert(1, None)
            yield pa.RecordBatch.from_arrays([part.column(0) if t is None else pa.array(c, t)
                                              for c, t in zip(columns, types)], names)

    return docs.mapInArrow(score, f"key long, `{id_column}` {kind}, n_tokens long, n_known long, base double, "
                                  "score double, words array<binary>")


def score_documents(docs: DataFrame, training: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Likelihood of every text in ``docs`` under a model of ``training``, one row per input row.

    Gives (id, n_tokens, n_known, train_tokens, base_score, score): tokens with the end, how many of
    them occur in training, all training tokens, and log10 probabilities under add-one counts and
    under the network. A null or empty text is only its end. Without training documents every word is
    unknown. Repeated rows and null ids are scored like others.
    """
    spark, scratch = docs.sparkSession, Scratch("likelihood")
    counts = scratch.keep(count_words(training, text_column))
    vocabulary = vocabulary_of(counts)
    ended = counts.where(F.col("word") == F.lit(END)).first()
    ends = ended.n if ended else 0
    network = train_network(training, vocabulary, ends, text_column)
    model = spark.sparkContext.broadcast((vocabulary, network, ends))
    scored = scratch.keep(_score_tasks(docs, model, id_column, text_column))
    others = scored.select("key", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("key").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("_logs"), F.count("n").alias("_known"))
    more, known = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.join(others, "key", "left").select(
        id_column, "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: one in seven, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, docs.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
