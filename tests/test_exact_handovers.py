"""Nothing changes on the way through text files: rows made up with padding, empty texts and microseconds."""

import datetime as dt
from marquee.sources import feeds, landing

ROWS = [("j1", " pad ", dt.datetime(2026, 5, 1, 12, 0, 0, 123456)), ("j1", "", None), ("j2", None, None),
        ("j2", 'a "quote"\nand\ttab', dt.datetime(2026, 5, 1))]


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


SCHEMA = "job_id string, title string, at timestamp"


def test_text_feeds_keep_padding_and_empty_texts(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    feeds.write_csv_snapshot(rows, str(tmp_path / "csv"))
    assert same_rows(feeds.read_csv_snapshot(spark, str(tmp_path / "csv"), rows.schema), rows)
    feeds.write_tsv(rows.drop("at"), str(tmp_path / "tsv"))
    assert same_rows(feeds.read_tsv(spark, str(tmp_path / "tsv"), rows.drop("at").schema), rows.drop("at"))


def test_landing_keeps_microseconds_and_replaces_a_job(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    landing.land_batches(rows, str(tmp_path), "feed")
    landing.land_batches(rows.where("job_id = 'j2'"), str(tmp_path), "feed")
    assert same_rows(landing.read_landed(spark, str(tmp_path), "feed", rows.schema), rows)


def test_texts_that_look_like_null_survive(spark, tmp_path):
    # Made up for the test.
    rows = [("\\N", "a"), ("", "b"), (None, "c"), ("null", "d"), ("  x ", "e"), ('"', "f"), ("line\nbreak", "g")]
    df = spark.createDataFrame(rows, "text string, name string")
    feeds.write_tsv(df, str(tmp_path / "tsv"))
    feeds.write_csv_snapshot(df, str(tmp_path / "csv"))
    assert {tuple(r) for r in feeds.read_tsv(spark, str(tmp_path / "tsv"), df.schema).collect()} == set(rows)
    assert {tuple(r) for r in feeds.read_csv_snapshot(spark, str(tmp_path / "csv"), df.schema).collect()} == set(rows)
    assert any("\n\tc" in part.read_text() for part in (tmp_path / "tsv").glob("part*"))
