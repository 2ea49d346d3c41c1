"""Title history kept up to date by a stream of crawls, with each title's last copy in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee import schemas
from marquee.operators.history import VERSIONED, with_end
from marquee.streaming.loads import landed_stream

VERSION = "id long, version int, from_job_id string, copy string"
_VALUES = T.StructType([f for f in schemas.TITLES.fields if f.name in VERSIONED])


def new_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Versions that a title's newly crawled copies open; the state is its last version, crawl and copy's digest.

    Crawls up to the last one seen are skipped, so reading a crawl again changes nothing.
    """
    version, last, digest = state.get if state.exists else (0, "", "")
    copies = pd.concat(batches).sort_values(["job_id", "page_no", "position"]).drop_duplicates("job_id")
    opened = []
    for copy in copies[copies.job_id > last].itertuples():
        last = copy.job_id
        if copy.digest != digest:
            version, digest = version + 1, copy.digest
            opened.append((key[0], version, last, copy.copy))
    state.update((version, last, digest))
    yield pd.DataFrame(opened, columns=["id", "version", "from_job_id", "copy"])


def stream_history(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Add the versions that all crawls landed since the last run open to a history table, then stop.

    Crawls must land in the order of their job ids, each as a whole. The checkpoint holds the state of
    every title and what was written, so a restart neither loses nor repeats a version.
    """
    copy = F.to_json(F.struct(*VERSIONED), {"ignoreNullFields": "false"})
    copies = (landed_stream(spark, landing, "titles").where("id is not null")
              .select("id", "job_id", "page_no", "position", copy.alias("copy")).withColumn("digest", F.sha2("copy", 256)))
    versions = copies.groupBy("id").applyInPandasWithState(
        new_versions, VERSION, "version int, job_id string, digest string", "append", GroupStateTimeout.NoTimeout)
    (versions.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The history table with typed columns and the crawl that ended each version."""
    rows = spark.read.schema(VERSION).parquet(table)
    return with_end(rows.select("id", "version", "from_job_id", F.from_json("copy", _VALUES).alias("values")).select(
        "id", "version", "from_job_id", "values.*"))
