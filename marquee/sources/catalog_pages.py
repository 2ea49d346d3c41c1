"""Catalog API pages to flat show records (the catalog extract)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas

SHOW_FIELDS = [f.name for f in schemas.SHOW.fields]


def catalog_from_pages(pages: DataFrame) -> DataFrame:
    """One record per listed show of every good page.

    Error pages (``message`` set) and null or empty ``shows`` lists give nothing; null list
    elements are skipped but keep their 0-based ``position``. Nothing is deduplicated, trimmed
    or re-cased, and the crawl's ``year`` is copied onto each record.
    """
    listed = (pages.filter(F.col("message").isNull())
                   .select("job_id", "page_no", "year", F.posexplode("shows").alias("position", "show"))
                   .filter(F.col("show").isNotNull()))
    cols = []
    for f in schemas.CATALOG_RECORD.fields:
        if f.name in ("job_id", "page_no", "position", "year"):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"show.{f.name}").alias(f.name))
    return listed.select(*cols)
