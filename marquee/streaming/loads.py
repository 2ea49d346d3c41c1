"""Incremental loads as Structured Streaming jobs over the landing folders.

Each landed batch (job id) is one folder written in a single job, so every micro-batch holds whole
batches. A micro-batch applies the same insert-only rule as the batch loads against the stage table
(new ids, new weeks, new snapshot dates), and the rule makes replays harmless: a micro-batch that
is run again after a failure finds its keys already staged and adds nothing. With
``availableNow`` the query processes everything landed so far and stops; the checkpoint makes the
next start pick up only batches landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.plans.ingest import LANDED_SCHEMA, rows_to_add, stamped_alltime
from marquee.sources.stage import StageStore


def landed_stream(spark: SparkSession, landing: str, dataset: str) -> DataFrame:
    """Rows of a dataset's landed batches as a stream; ``job_id`` comes from the folder names."""
    schema = LANDED_SCHEMA[dataset]
    fields = [f for f in schema.fields if f.name != "job_id"] + [T.StructField("job_id", T.StringType(), True)]
    return spark.readStream.schema(T.StructType(fields)).json(f"{landing.rstrip('/')}/{dataset}")


def stream_load(spark: SparkSession, landing: str, dataset: str, store: StageStore, checkpoint: str,
                categories: DataFrame | None = None, comments: DataFrame | None = None) -> None:
    """Consume every batch landed for ``dataset`` so far into its stage table, then stop."""
    store.ensure(dataset)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = stamped_alltime(batch) if dataset == "chart_alltime" else batch
        store.append(dataset, rows_to_add(dataset, rows, store.read(dataset), categories, comments))

    query = (landed_stream(spark, landing, dataset).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
