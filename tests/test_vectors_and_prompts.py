"""Embedded chunks, vector records, prompts and the series run on the odd tables."""

import math

from marquee.plans import retrieval


def test_every_chunk_gets_one_vector_and_one_record(spark, odd):
    chunks = {(r.content_id, r.chunk_index): r for r in retrieval.chunk_overviews(spark, odd).collect()}
    vectors = {(r.content_id, r.chunk_index): r["values"] for r in retrieval.embed_chunks(spark, odd).collect()}
    records = retrieval.vector_records(spark, odd).collect()
    assert chunks and set(vectors) == set(chunks) and len(records) == len(chunks)
    by_text = {}
    for key, values in vectors.items():
        length = math.sqrt(sum(v * v for v in values))
        assert len(values) == 768 and (length == 0 or abs(length - 1) < 1e-4)
        assert by_text.setdefault(chunks[key].chunk_text, values) == values
    for record in records:
        about = record.metadata
        chunk = chunks[about.content_id, about.chunk_index]
        assert record.id == f"{about.content_id}_{about.chunk_index}" and record["values"] == vectors[about.content_id, about.chunk_index]
        assert (about.title, about.chunk_text, about.content_type) == (chunk.title, chunk.chunk_text, chunk.content_type)
