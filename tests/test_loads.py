"""Insert-only load rules on small batches with repeated keys, late rows and null keys."""

import datetime as dt

from marquee.operators.loads import first_batch_per_period, new_keys, new_periods
from marquee.plans import ingest
from marquee.sources.stage import StageStore


def test_new_keys_inserts_unseen_ids_once(spark):
    stage = spark.createDataFrame([(1, "old"), (2, "old")], "id long, v string")
    batch = spark.createDataFrame([("j2", 0, 0, 2, "new"), ("j2", 0, 1, 3, "first"), ("j2", 1, 0, 3, "second"),
                                   ("j3", 0, 0, 3, "later"), ("j2", 0, 2, None, "null id")],
                                  "job_id string, page_no int, position int, id long, v string")
    rows = new_keys(batch, stage, "id", ["job_id", "page_no", "position"], ["id", "v"]).collect()
    assert [(r["id"], r["v"]) for r in rows] == [(3, "first")]


def test_new_periods_keeps_whole_first_batch_of_new_weeks(spark):
    w1, w2 = dt.date(2024, 1, 7), dt.date(2024, 1, 14)
    stage = spark.createDataFrame([(w1, "a")], "week date, t string")
    batch = spark.createDataFrame([("j1", w1, "late"), ("j1", w2, "x"), ("j1", w2, "x"), ("j2", w2, "revised")],
                                  "job_id string, week date, t string")
    rows = new_periods(batch, stage, "week", ["week", "t"]).collect()
    assert sorted(r["t"] for r in rows) == ["x", "x"]


def test_first_batch_per_period(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2)], "job_id string, p int")
    got = first_batch_per_period(df, ["p"]).collect()
    assert sorted((r["job_id"], r["p"]) for r in got) == [("a", 1), ("c", 2)]


def test_second_load_adds_nothing(spark, sf001, tmp_path):
    store = StageStore(spark, str(tmp_path))
    feed = ingest.read_table(spark, sf001, "chart_global")
    first = ingest.load_into(store, "chart_global", feed)
    again = ingest.load_into(store, "chart_global", feed)
    assert first.added_rows > 0 and again.added_rows == 0
    assert again.stage_rows == first.stage_rows
    titles = ingest.read_table(spark, sf001, "title_pages")
    one = ingest.load_into(store, "titles", titles)
    two = ingest.load_into(store, "titles", titles)
    assert two.added_rows == 0 and two.stage_rows == one.stage_rows


def test_audit_running_sum_equals_stage(spark, sf001):
    audit = ingest.load_audit(spark, sf001).toPandas()
    for name, frame in audit.groupby("dataset"):
        frame = frame.sort_values("job_id")
        assert (frame["stage_rows"].diff().fillna(frame["stage_rows"]) == frame["added_rows"]).all()
    titles_total = audit[audit.dataset == "titles"]["added_rows"].sum()
    assert titles_total == ingest.catalog(spark, sf001).count()


def test_latest_batch_report(spark, sf001):
    rows = {r["dataset"]: r for r in ingest.load_latest_batch(spark, sf001).collect()}
    assert set(rows) == set(ingest.DATASETS)
    for r in rows.values():
        assert r["job_id"] is not None and 0 <= r["added_rows"] <= r["raw_rows"]
    assert rows["titles"]["stage_rows"] == ingest.catalog(spark, sf001).count()
