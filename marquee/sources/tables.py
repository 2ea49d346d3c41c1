"""Read the input tables of a feed folder under their explicit schemas; keep intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.session import run_dir, use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under the engine's schema for that table."""
    use_utc(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.INPUTS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    For tables that a job reads several times: nothing stays in the executors' memory afterwards,
    and a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
