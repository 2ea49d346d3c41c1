"""Landed batches: JSON lines in one folder per dataset and job id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Timestamps as text without loss.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_batches(df: DataFrame, root: str, dataset: str) -> str:
    """Write every row as one JSON object per line under ``<root>/<dataset>/job_id=<job>/``.

    Each job's folder is replaced as a whole and appears only once it is complete, so landing a job
    again changes nothing and a reader never sees half of a batch. Other jobs' folders stay.
    """
    path = f"{root.rstrip('/')}/{dataset}"
    # Rebalancing by job id sizes files by their data and splits a job that is too large for one task.
    (df.hint("rebalance", F.col("job_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("timestampFormat", MICROSECONDS).partitionBy("job_id").json(path))
    return path


def read_landed(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """Read a landed dataset back under its schema; ``job_id`` comes from the folder names."""
    path = f"{root.rstrip('/')}/{dataset}"
    fields = [f for f in schema.fields if f.name != "job_id"] + [T.StructField("job_id", T.StringType(), True)]
    df = spark.read.schema(T.StructType(fields)).json(path)
    return df.select(*[f.name for f in schema.fields])


def landed_counts(landed: DataFrame, dataset: str) -> DataFrame:
    """Rows landed per job id."""
    return (landed.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(dataset).alias("dataset"), "job_id", "rows"))


def latest_job_id(df: DataFrame) -> str | None:
    """The greatest job id of a batch table (job ids sort in time order), or None when empty."""
    return df.agg(F.max("job_id")).first()[0]
