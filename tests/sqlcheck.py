"""Compare a Spark result with a DuckDB statement over the same input tables."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["title_pages", "video_responses", "video_categories", "video_comments", "chart_global", "chart_country",
          "chart_alltime", "rec_requests", "rec_feedback", "model_runs", "run_metrics", "embed_ledger", "embeddings",
          "documents"]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    return str(v)


def rows(df):
    return sorted(tuple(str(_cell(v)) for v in r) for r in df.itertuples(index=False))


def assert_same(spark_df, root, sql):
    got = spark_df.toPandas()
    exp = duck(root, sql)
    assert list(got.columns) == list(exp.columns)
    assert rows(got) == rows(exp)
