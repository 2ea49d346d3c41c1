"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import run_dir


class Scratch:
    """Tables written under the cluster's shared checkpoint folder during one run of one job."""

    def __init__(self, label: str):
        self.label = label
        self.made: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table once and read it back: cuts the lineage, and its rows no longer change."""
        spark = df.sparkSession
        path = run_dir(spark, self.label)
        # Snappy's buffers lie outside the heap until a collection: many small files would pile them up.
        df.write.option("compression", "zstd").parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        self.made[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        path = self.made.pop(id(stored), None)
        if path:
            spark = stored.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
