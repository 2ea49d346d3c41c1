"""The learned encoder finds texts by meaning, where word matching cannot."""

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.latent import LatentEncoder, _spread, weighted
from marquee.operators.retrieval import HashingEncoder, embed_chunks, vector_records
from marquee.plans import retrieval

TOPICS = 6


def topic_texts(rng, topic, words, count):
    """Texts made up for the test: each draws eight words from its topic."""
    return [" ".join(f"topic{topic}word{w}" for w in rng.choice(words, 8)) for _ in range(count)]


def chunk_table(spark, texts):
    rows = [(i, "movie", f"{topic}", 0, text) for i, (topic, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "content_id long, content_type string, title string, chunk_index int, chunk_text string")


def test_texts_are_found_without_a_shared_word(spark):
    rng = np.random.default_rng(1)
    texts = [(t, text) for t in range(TOPICS) for text in topic_texts(rng, t, np.arange(24), 60)]
    # Stored chunks use the first half of a topic's words only, searches the second half only.
    stored = chunk_table(spark, [(t, text) for t in range(TOPICS) for text in topic_texts(rng, t, np.arange(12), 10)])
    asked = {text: str(t) for t in range(TOPICS) for text in topic_texts(rng, t, np.arange(12, 24), 3)}
    searches = spark.createDataFrame([(text,) for text in [*asked, *asked, "", "\U0001F44D", None]], "text string")

    def right(encoder):
        found = retrieval.closest_chunks(searches, vector_records(embed_chunks(stored, encoder)), encoder).collect()
        assert {r.text for r in found} <= set(asked) and len({(r.text, r.rank) for r in found}) == len(found)
        return sum(asked[r.text] == r.metadata.title for r in found) / (5 * len(asked))

    learned = LatentEncoder.fit(chunk_table(spark, texts), "chunk_text", dim=TOPICS)
    assert right(learned) > 0.95
    assert right(HashingEncoder()) < 0.6


def test_distributed_product_equals_the_matrix_product(spark):
    rng = np.random.default_rng(2)
    rows = [rng.integers(0, 100, rng.integers(1, 30)).tolist() for _ in range(50)]
    idf, directions = rng.random(100) + 1, rng.standard_normal((100, 5))
    matrix = np.zeros((50, 100))
    for i, row in enumerate(rows):
        found, weights = weighted(row, idf)
        matrix[i, found] = weights
    table = spark.createDataFrame([(r,) for r in rows], "words array<int>").repartition(4)
    assert np.allclose(_spread(table, idf, directions), matrix.T @ matrix @ directions)


def test_feedback_finds_overview_chunks(spark, odd):
    rows = retrieval.search_chunks_by_feedback(spark, odd).collect()
    chunks = {f"{r.content_id}_{r.chunk_index}": r.chunk_text for r in retrieval.chunk_overviews(spark, odd).collect()}
    assert rows and all(chunks[r.chunk_id] == r.chunk_text and 0 < r.similarity <= 1 + 1e-6 for r in rows)
    assert len({(r.request_id, r.feedback, r.rank) for r in rows}) == len(rows) and max(r["rank"] for r in rows) == 5


def test_no_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], "chunk_text string")
    encoder = LatentEncoder.fit(empty, "chunk_text", dim=4, buckets=256)
    vector = spark.createDataFrame([("word",)], "text string").select(encoder.encode(F.col("text"))).first()[0]
    assert vector == [0.0] * 4
