"""Steps that move whole vectors or texts hold few of them at a time."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.retrieval import _hash_vectors, distinct_records
from marquee.operators.statistics import crawl_terms


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hashed_vectors_take_little_more_memory_than_their_numbers(spark):
    hashes = pa.array([None, [], *np.random.default_rng(1).integers(-2**62, 2**62, (4000, 20)).tolist()], pa.list_(pa.int64()))
    encode = _hash_vectors(768).func
    tracemalloc.start()
    vectors = encode(hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * vectors.values.nbytes
    lengths = np.linalg.norm(vectors.values.to_numpy().reshape(-1, 768), axis=1)
    assert not lengths[:2].any() and np.allclose(lengths[2:], 1)


def test_records_are_sorted_once_to_drop_repeated_ids(spark):
    rows = spark.createDataFrame([(f"{i % 7}_0", [0.5] * 4, i % 2) for i in range(40)], "id string, values array<float>, version int")
    records = distinct_records(rows.withColumn("metadata", F.lit(None).cast(schemas.VECTOR_RECORD["metadata"].dataType)))
    assert sorted((r.version, r.id) for r in records.collect()) == [(v, f"{i}_0") for v in (0, 1) for i in range(7)]
    steps = plan(records).split("== Initial Plan ==")[-1]
    assert steps.count("Sort [") == 1 and "Aggregate" not in steps


def test_terms_of_a_crawl_are_summed_up_where_the_texts_lie(spark):
    rows = spark.createDataFrame([("a", "movie", "Moon and moon river"), ("a", "movie", "The river"), ("b", "series", "")],
                                 "job_id string, kind string, text string")
    terms = crawl_terms(rows)
    assert sorted(map(tuple, terms.collect())) == [("a", "movie", "moon", 1), ("a", "movie", "river", 2)]
    steps = plan(terms).split("== Initial Plan ==")[-1]
    assert steps.count("Exchange") == 1 and "Join" not in steps
