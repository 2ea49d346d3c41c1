"""The vector store keeps every version readable and stores only what changes."""

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.retrieval import VectorStore
from marquee.plans import retrieval
from marquee.sources.tables import read_table
from sqlcheck import duck


def record(content, chunk, text):
    return (f"{content}_{chunk}", [0.5], ("t", chunk, content, text, "movie"))


def texts(store, version=None):
    return {r.id: r.metadata.chunk_text for r in store.read(version).collect()}


def test_old_versions_stay_and_updates_write_only_themselves(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path / "store"))
    assert store.versions() == [] and texts(store) == {}
    rows = lambda *r: spark.createDataFrame(list(r), schemas.VECTOR_RECORD)
    assert store.upsert(rows(record(1, 0, "a"), record(1, 1, "b"), record(2, 0, "c"), record(None, 0, "x"))) == 1
    assert store.upsert(rows(record(1, 0, "new"), record(1, 0, "new"))) == 2
    assert store.upsert(rows(), replace_content=spark.createDataFrame([(2,)], "content_id long")) == 3
    assert store.compact() == 4
    assert store.upsert(rows(record(3, 0, "d"))) == 5
    kept = {"None_0": "x"}
    assert texts(store, 1) == {"1_0": "a", "1_1": "b", "2_0": "c", **kept}
    assert texts(store, 2) == {"1_0": "new", "2_0": "c", **kept}
    assert texts(store, 3) == texts(store, 4) == {"1_0": "new", **kept}
    assert texts(store) == {"1_0": "new", "3_0": "d", **kept}
    assert spark.read.parquet(f"{store.root}/versions-000002-000002/records").count() == 1
    with pytest.raises(ValueError):
        store.read(6)


def test_broken_write_is_no_version(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path))
    store.upsert(spark.createDataFrame([record(1, 0, "a")], schemas.VECTOR_RECORD))
    # A job lost before it finished the list of contents leaves records alone.
    spark.createDataFrame([(*record(1, 0, "lost"), 2)], schemas.STORED_RECORD).write.parquet(f"{tmp_path}/versions-000002-000002/records")
    assert store.versions() == [1] and texts(store) == {"1_0": "a"}
    assert store.upsert(spark.createDataFrame([record(1, 0, "b")], schemas.VECTOR_RECORD)) == 3
    assert texts(store) == {"1_0": "b"} and texts(store, 1) == {"1_0": "a"}


def test_every_crawl_is_a_version_of_the_titles_known_by_then(spark, odd, tmp_path):
    pages, store = read_table(spark, odd, "title_pages"), VectorStore(spark, str(tmp_path / "store"))
    report = sorted(retrieval.store_crawls(pages, store).collect())
    assert store.versions() == list(range(1, len(report) + 1))
    for number in {1, len(report) // 2, len(report)}:
        latest = duck(odd, f"""
            SELECT s.id AS id, s.overview AS overview, s.showType AS kind
            FROM (SELECT *, row_number() OVER (PARTITION BY s.id ORDER BY job_id DESC, page_no, pos) AS rn
                  FROM (SELECT job_id, page_no, unnest(shows) AS s, generate_subscripts(shows, 1) AS pos
                        FROM title_pages WHERE message IS NULL AND job_id <= '{report[number - 1].job_id}')
                  WHERE s.id IS NOT NULL) WHERE rn = 1""")
        held = {r.id for r in latest.itertuples() if r.kind in ("movie", "series") and isinstance(r.overview, str) and r.overview.strip()}
        found = store.read(number).select(F.col("metadata.content_id").alias("id"), "id").toDF("content", "record").collect()
        assert {r.content for r in found} == held and len(held) == report[number - 1].titles
        assert len({r.record for r in found}) == len(found)
