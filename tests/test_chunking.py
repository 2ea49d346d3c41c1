"""Chunking laws on made-up texts, and the distributed chunker on a small table."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.chunking import split_text
from marquee.operators import retrieval
from marquee.operators.retrieval import chunk_texts


def check_laws(text, chunks, size=350):
    norm = (text or "").replace(" ", " ")
    for c in chunks:
        assert 1 <= len(c) <= size
        assert c == c.strip()
        assert c in norm
    covered = "".join(ch for ch in norm if not ch.isspace())
    joined = "".join(ch for c in chunks for ch in c if not ch.isspace())
    # every non-space character appears, in order, allowing overlap repeats
    it = iter(joined)
    assert all(ch in it for ch in covered)


def test_edge_sizes():
    assert split_text("") == []
    assert split_text(None) == []
    assert split_text("   \n ") == []
    assert split_text("a" * 350) == ["a" * 350]
    assert len(split_text("a" * 351)) == 2
    padded = "  " + "word " * 69 + "  "
    assert split_text(padded) == [padded.strip()]


def test_no_break_spaces_become_spaces():
    assert split_text("a b") == ["a b"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["alpha", "beta", "γάμμα", "海辺の", " ", "\n", "\n\n", " ", "x" * 60, "\t"]),
                max_size=300))
def test_laws_hold(pieces):
    text = "".join(pieces)
    check_laws(text, split_text(text))


def test_long_text_overlaps():
    rnd = random.Random(7)
    text = " ".join(rnd.choice(["harbor", "night", "river", "a", "castle"]) for _ in range(2000))
    chunks = split_text(text)
    check_laws(text, chunks)
    assert len(chunks) > 20


def test_chunk_texts_numbers_from_zero(spark):
    df = spark.createDataFrame([(1, "b " * 400), (1, "short"), (2, None), (3, "")], "doc_id long, text string")
    rows = chunk_texts(df, "text", ["doc_id"]).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r["chunk_index"])
    assert 2 not in by_doc and 3 not in by_doc
    assert sorted(by_doc[1]).count(0) == 2


def test_chunks_of_a_large_batch_leave_in_pieces():
    """A task's memory holds the chunks of a few texts, not of a whole batch."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": ["word " * 200] * 1000})
    parts = list(retrieval._chunked(batch, ["doc_id", "chunk_index", "chunk_text"], 350, 75))
    per_text = len(split_text("word " * 200))
    assert sum(p.num_rows for p in parts) == 1000 * per_text
    assert max(p.num_rows for p in parts) == retrieval.TEXTS * per_text
