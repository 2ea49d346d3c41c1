"""Versions of catalog titles over all crawls: what an insert-only load forgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.loads import first_copy

#: What makes up a version; the crawl's year describes the crawl, not the title.
VERSIONED = [f.name for f in schemas.TITLES.fields if f.name not in ("id", "year")]


def crawled_copies(records: DataFrame) -> DataFrame:
    """One record per title and crawl: the first on the crawl's pages. Records without an id are left out."""
    return first_copy(records.where("id is not null"), ["id", "job_id"], ["page_no", "position"], VERSIONED)


def with_end(versions: DataFrame) -> DataFrame:
    """Versions (id, version, from_job_id, values) with the crawl that opened the next one, null for the current one."""
    following = F.lead("from_job_id").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "from_job_id", following.alias("to_job_id"), *VERSIONED)


def title_versions(records: DataFrame) -> DataFrame:
    """Every version of every title, with the crawls between which it held.

    A crawl's copy opens a version when it differs from the copy before in any column; nulls equal nulls.
    A title has at most one copy per crawl, so its window stays small however many titles there are.
    """
    crawls = Window.partitionBy("id").orderBy("job_id")
    now = F.struct(*VERSIONED)
    changed = crawled_copies(records).withColumn("_before", F.lag(now).over(crawls)).where(~F.col("_before").eqNullSafe(now))
    return with_end(changed.select("id", F.row_number().over(crawls).alias("version"), F.col("job_id").alias("from_job_id"), *VERSIONED))
