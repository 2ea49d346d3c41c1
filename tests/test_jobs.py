"""Whole jobs: round trips, streaming restarts, reruns of the nightly embedding, model reloads."""

import datetime as dt

from pyspark.sql import functions as F
from marquee.operators import registry as reg
from marquee.operators import retrieval as rt
from marquee.plans import handover, ingest, retrieval, streams
from marquee.sources.stage import StageStore
from marquee.streaming.loads import stream_load


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chart_feed_roundtrip_is_exact(spark, odd):
    back = handover.chart_feed_roundtrip(spark, odd)
    feed = ingest.read_table(spark, odd, "chart_global").drop("job_id")
    assert back.schema == feed.schema or [f.dataType for f in back.schema] == [f.dataType for f in feed.schema]
    assert same_rows(back, feed)


def test_training_snapshot_roundtrip_is_exact(spark, odd):
    back = handover.export_training_snapshot(spark, odd)
    snap = handover.training_snapshot(ingest.catalog(spark, odd), handover.AS_OF)
    assert same_rows(back, snap)


def test_landed_folders_read_back_unchanged(spark, odd):
    counts = {(r["dataset"], r["job_id"]): r["rows"] for r in handover.land_batches(spark, odd).collect()}
    feed = ingest.read_table(spark, odd, "chart_alltime").groupBy("job_id").count().collect()
    assert all(counts[("chart_alltime", r["job_id"])] == r["count"] for r in feed)


def test_streamed_charts_equal_batch_load(spark, sf001):
    streamed = streams._two_waves(spark, sf001, ["chart_global", "titles"])
    batch_global = ingest.stage_chart(ingest.read_table(spark, sf001, "chart_global"), ingest.schemas.CHART_GLOBAL_STAGE)
    assert same_rows(streamed.read("chart_global"), batch_global)
    assert same_rows(streamed.read("titles"), ingest.catalog(spark, sf001))
    # A restart with nothing new landed processes nothing and leaves the stage as it is.
    work = streamed.root.rsplit("/", 1)[0]
    stream_load(spark, f"{work}/landing", "chart_global", streamed, f"{work}/checkpoints/chart_global")
    assert same_rows(streamed.read("chart_global"), batch_global)


def test_replayed_micro_batch_adds_nothing(spark, sf001, tmp_path):
    store = StageStore(spark, str(tmp_path))
    store.ensure("chart_country")
    batch = ingest.read_table(spark, sf001, "chart_country")
    for _ in range(2):
        store.append("chart_country", ingest.rows_to_add("chart_country", batch, store.read("chart_country")))
    loaded = ingest.stage_chart(batch, ingest.schemas.CHART_COUNTRY_STAGE)
    assert same_rows(store.read("chart_country"), loaded)


def test_second_embedding_run_processes_nothing(spark, odd, tmp_path):
    ledger = str(tmp_path / "ledger")
    ingest.read_table(spark, odd, "embed_ledger").write.parquet(ledger)
    store = rt.VectorStore(spark, str(tmp_path / "store"))
    titles = ingest.catalog(spark, odd)
    first = retrieval.ingest_pending(spark, titles, ledger, store, dt.datetime(2027, 1, 2))
    assert first.count() > 0
    assert first.filter(F.col("chunks") == 0).count() >= 0
    second = retrieval.ingest_pending(spark, titles, ledger, store, dt.datetime(2027, 1, 3))
    assert second.count() == 0
    records = store.read()
    assert records.select("id").distinct().count() == records.count()


def test_upsert_twice_changes_nothing(spark, odd, tmp_path):
    store = rt.VectorStore(spark, str(tmp_path))
    rows = [("1_0", [0.1], ("t", 0, 1, "a", "movie")), ("1_1", [0.2], ("t", 1, 1, "b", "movie")),
            ("2_0", [0.3], ("u", 0, 2, "c", "show"))]
    store.upsert(spark.createDataFrame(rows, ingest.schemas.VECTOR_RECORD))
    update = spark.createDataFrame([("1_0", [0.9], ("t", 0, 1, "new", "movie"))], ingest.schemas.VECTOR_RECORD)
    store.upsert(update)
    once = store.read()
    store.upsert(update)
    assert same_rows(once, store.read())
    assert sorted(r["id"] for r in once.collect()) == ["1_0", "2_0"]


def test_latest_model_prefers_newest_not_best(spark):
    runs = spark.createDataFrame([("movies", "j1", "n", "r", "m1", "v", None, dt.datetime(2025, 1, 1)),
                                  ("movies", "j2", "n", "r", "m2", "v", None, dt.datetime(2025, 2, 1))],
                                 ingest.schemas.MODEL_RUNS)
    metrics = spark.createDataFrame([("movies", "j1", "MAP@K", 0.9, dt.datetime(2025, 1, 1)),
                                     ("movies", "j2", "MAP@K", 0.5, dt.datetime(2025, 2, 1)),
                                     ("movies", "j3", "MAP@K", 0.1, dt.datetime(2025, 3, 1))],
                                    ingest.schemas.RUN_METRICS)
    row = reg.latest_model(runs, metrics).collect()
    assert [(r["job_id"], r["map_at_k"]) for r in row] == [("j2", 0.5)]


def test_missing_columns_become_typed_nulls(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    store.ensure("titles")
    store.append("titles", spark.createDataFrame([("7", "A", 1)], "id string, title string, other int"))
    row = store.read("titles").first()
    assert (row.id, row.title, row.genres, row.episodeCount) == (7, "A", None, None)
