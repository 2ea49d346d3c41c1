"""Text hand-overs: tab-separated chart feeds and the CSV training snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.landing import MICROSECONDS

#: Text keeps its white space, quotes are doubled, and lines may break inside quotes. A null is an empty
#: field, an empty text a pair of quotes.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _exact_reading() -> dict:
    """Reader settings that take no text for null: the word for null is one that no file can hold yet."""
    return {**EXACT, "nullValue": uuid.uuid4().hex, "multiLine": True, "mode": "FAILFAST"}


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text with a header row; nulls are empty fields."""
    df.write.mode("errorifexists").options(sep="\t", **EXACT).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a tab-separated feed by column position under ``schema``; header names are ignored."""
    return spark.read.schema(schema).options(
        sep="\t", enforceSchema=True, **_exact_reading()).csv(path)


def _is_nested(t: T.DataType) -> bool:
    return isinstance(t, (T.ArrayType, T.StructType, T.MapType))


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """CSV with a header; nested columns travel as JSON text, quotes are doubled (RFC 4180)."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if _is_nested(f.dataType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("errorifexists").options(timestampFormat=MICROSECONDS, **EXACT).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV snapshot back under its explicit schema, decoding the JSON list columns."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if _is_nested(f.dataType) else f.dataType, True)
                                for f in schema.fields])
    raw = spark.read.schema(text_schema).options(
        timestampFormat=MICROSECONDS, **_exact_reading()).csv(path)
    return raw.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if _is_nested(f.dataType)
                        else F.col(f.name) for f in schema.fields])
