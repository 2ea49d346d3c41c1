"""Typed stage tables stored as Parquet folders under one root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.session import path_exists

log = logging.getLogger(__name__)

#: name -> (schema, partition column or None)
STAGE_TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "titles": (schemas.TITLES, None),
    "videos": (schemas.VIDEOS, None),
    "chart_global": (schemas.CHART_GLOBAL_STAGE, "week"),
    "chart_country": (schemas.CHART_COUNTRY_STAGE, "week"),
    "chart_alltime": (schemas.CHART_ALLTIME_STAGE, "extraction_date"),
}


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows under the columns and types of a stage table, matched by name.

    A column that a batch lacks becomes a typed null, other columns are left out, and a value that does
    not fit its type fails the load.
    """
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


class StageStore:
    """The five stage tables (and their raw tables) of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/stage/{name}"

    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def ensure(self, name: str) -> None:
        """Create the stage table empty, with its fixed types, when it does not exist yet."""
        if path_exists(self.spark, self.path(name)):
            return
        schema, part = STAGE_TABLES[name]
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        schema, _ = STAGE_TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[f.name for f in schema.fields])

    def append(self, name: str, rows: DataFrame) -> None:
        schema, part = STAGE_TABLES[name]
        rows = conform(rows, schema)
        if part:
            # Rebalancing by period sizes files by their data and splits a period too large for one task.
            rows.hint("rebalance", F.col(part)).write.mode("append").partitionBy(part).parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self.path(name))

    def replace_raw(self, name: str, batch: DataFrame) -> DataFrame:
        """Replace the raw table of a dataset with the batch being loaded, and read it back."""
        batch.write.mode("overwrite").parquet(self.raw_path(name))
        return self.spark.read.schema(batch.schema).parquet(self.raw_path(name))

    def count(self, name: str) -> int:
        return self.read(name).count()
