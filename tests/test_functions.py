"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.dates import duration_parts, snapshot_date
from marquee.functions.text import (clean_description, extracted_title, flatten_list_text, normalized_key,
                                    title_label, tokens)
from marquee.sources.video_responses import integer_or_null


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_snapshot_date_is_tuesday_of_monday_week(spark):
    got = one_col(spark, [dt.datetime(2024, 11, 18, 0, 5), dt.datetime(2024, 11, 24, 23, 59),
                          dt.datetime(2024, 11, 19, 12)], snapshot_date, "timestamp")
    assert got == [dt.date(2024, 11, 19)] * 3


def test_extracted_title(spark):
    got = one_col(spark, ["Harbor | Trailer | Studio", "A|B", None, " | x", "No separator"], extracted_title)
    assert got == ["Harbor", "A|B", None, "", "No separator"]


def test_clean_description_markers(spark):
    # Descriptions below are made up for the test.
    values = ["Plot.\n\nSUBSCRIBE now", " \tPlot\r\n\r\nAbout Streamside:\r\nmore\n ", "\n\nWatch on Streamside",
              "keep \n\nsubscribe lower-case", None, "Text\n\nAbout Streamside then\n\nSUBSCRIBE"]
    got = one_col(spark, values, clean_description)
    assert got == ["Plot.", "Plot", "", "keep \n\nsubscribe lower-case", None, "Text"]


def test_durations(spark):
    df = spark.createDataFrame([(v,) for v in ["PT1H2M3S", "PT45S", "PT100H", "P0D", "P1DT2H", "PT90S", None,
                                               "bogus", "PT2M31S"]], "d string")
    parts = duration_parts(F.col("d"))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert [r["overall_time"] for r in rows] == ["01:02:03", "00:00:45", "100:00:00", "00:00:00", "26:00:00",
                                                 "00:00:90", None, None, "00:02:31"]
    assert [r["duration_seconds"] for r in rows] == [3723, 45, 360000, 0, 93600, 90, None, None, 151]
    assert (rows[5]["hours"], rows[5]["minutes"], rows[5]["seconds"]) == (0, 0, 90)


def test_numbers_too_large_or_followed_by_a_line_give_null(spark):
    df = spark.createDataFrame([(v,) for v in ["PT99999999999999999999S", "P999999999999999999D", "PT1S\n", "PT7S"]], "d string")
    rows = df.select(*[c.alias(n) for n, c in duration_parts(F.col("d")).items()]).collect()
    assert [tuple(r) for r in rows] == [(None,) * 5] * 3 + [(0, 0, 7, "00:00:07", 7)]
    assert one_col(spark, ["12\n", "12", "+7", "99999999999999999999"], integer_or_null) == [None, 12, 7, None]


def test_flatten_variants(spark):
    values = ["[{'id': drama, 'name': Drama}]", "['A', 'B']", "A, B", None, "", "[ 'x' ,, \"y\" ]"]
    words = one_col(spark, values, lambda c: flatten_list_text(c))
    vals = one_col(spark, values, lambda c: flatten_list_text(c, values_only=True))
    assert vals[0] == "drama Drama}"
    assert words[1] == "A B" and words[2] == "A B"
    assert words[3] == "" and vals[3] == ""
    assert words[4] == ""
    assert words[5] == "x  y"


def test_label_and_keys(spark):
    df = spark.createDataFrame([("Harbor", 2021), ("Harbor", None), (None, 2021)], "t string, y int")
    assert [r[0] for r in df.select(title_label(F.col("t"), F.col("y"))).collect()] == ["Harbor (2021)", "Harbor", None]
    assert one_col(spark, ["  Harbor\t", "   ", None], normalized_key) == ["harbor", None, None]


def test_tokens_keep_accents_and_drop_single_letters(spark):
    got = one_col(spark, ["Café déjà-vu a b2 x_y ÉTÉ 海辺"], tokens)
    assert got[0] == ["café", "déjà", "vu", "b2", "x_y", "été", "海辺"]
