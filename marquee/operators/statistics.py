"""Vocabulary and count statistics of the training titles, kept current crawl by crawl.

Loads only ever insert titles, so document frequencies, counts and sums of squares add up over crawls. Each
update stores what its crawls add, and a full refit is never needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.catalog import KINDS, TITLE_COLUMNS, complete_training_titles
from marquee.operators.features import distinct_terms
from marquee.operators.loads import new_keys
from marquee.session import list_dirs, path_exists, run_dir
from marquee.sources.catalog_pages import catalog_from_pages
from marquee.sources.tables import stored

#: What an update stores, in the order it is written: the last table completes the update.
TABLES = {
    "ids": "id long",
    "terms": "job_id string, kind string, term string, df long",
    "counts": "job_id string, kind string, documents long, episodes long, episodes_squared long, seasons long, seasons_squared long",
}


def crawl_terms(complete: DataFrame) -> DataFrame:
    """Texts that hold a term, per crawl and kind: (job_id, kind, term, df).

    Each text lies in one row, so its distinct terms are found there and only counts are shuffled.
    """
    return complete.select("job_id", "kind", F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy(
        "job_id", "kind", "term").agg(F.count("*").alias("df"))


class ModelStatistics:
    """Statistics of one catalog under one folder, as additions per crawl."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        """One of the stored tables over all complete updates."""
        done = [f"{self.root}/{u}/{name}" for u in list_dirs(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{u}/counts/_SUCCESS")]
        return self.spark.read.schema(TABLES[name]).parquet(*done) if done else self.spark.createDataFrame([], TABLES[name])

    def update(self, pages: DataFrame) -> None:
        """Add the titles that new crawls bring; crawls already applied change nothing.

        Crawls come in ascending order, one or many at a time. Only the new crawls' pages and the stored ids
        are read. An update that is cut short leaves no trace in the statistics and can be repeated.
        """
        pages = pages.join(self.read("counts").select("job_id").distinct(), "job_id", "left_anti")
        crawls = stored(pages.select("job_id").distinct(), "new-crawls")
        if crawls.isEmpty():
            return
        titles = stored(new_keys(catalog_from_pages(pages), self.read("ids"), "id", ["job_id", "page_no", "position"],
                                 [*TITLE_COLUMNS, "job_id"]), "new-titles")
        complete = complete_training_titles(titles, "job_id").withColumnRenamed("showType", "kind")
        terms = crawl_terms(complete)

        def sums(column: str, name: str) -> list:
            value = F.col(column).cast("long")
            return [F.sum(value).alias(name), F.sum(value * value).alias(f"{name}_squared")]

        counts = complete.groupBy("job_id", "kind").agg(F.count("*").alias("documents"), *sums("episodeCount", "episodes"), *sums("seasonCount", "seasons"))
        kinds = crawls.withColumn("kind", F.explode(F.array(*map(F.lit, KINDS))))
        folder = f"{self.root}/{run_dir(self.spark, 'update').rsplit('/', 1)[1]}"
        for name, rows in (("ids", titles.select("id")), ("terms", terms), ("counts", kinds.join(counts, ["job_id", "kind"], "left").fillna(0))):
            rows.write.mode("errorifexists").parquet(f"{folder}/{name}")

    def vocabulary(self) -> DataFrame:
        """Every term of each kind with its document frequency and smoothed idf: (kind, term, df, idf)."""
        documents = self.read("counts").groupBy("kind").agg(F.sum("documents").alias("n"))
        return self.read("terms").groupBy("kind", "term").agg(F.sum("df").alias("df")).join(F.broadcast(documents), "kind").select(
            "kind", "term", "df", (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))

    def history(self) -> DataFrame:
        """The statistics as they were after each crawl, one row per kind and crawl.

        Running totals go over one row per crawl, however many titles the crawls hold.
        """
        terms = self.read("terms")
        frequencies = terms.groupBy("kind", "job_id").agg(F.sum("df").alias("df"))
        first = terms.groupBy("kind", "term").agg(F.min("job_id").alias("job_id")).groupBy("kind", "job_id").agg(F.count("*").alias("new_terms"))
        rows = self.read("counts").join(frequencies, ["kind", "job_id"], "left").join(first, ["kind", "job_id"], "left").fillna(0)
        so_far = Window.partitionBy("kind").orderBy("job_id")
        total = {c: F.sum(c).over(so_far) for c in rows.columns if c not in ("kind", "job_id")}
        known = (F.col("kind") == "series") & (total["documents"] > 0)

        def mean(name: str):
            return F.when(known, total[name] / total["documents"])

        def deviation(name: str):
            n, s, squares = (total[c].cast("double") for c in ("documents", name, f"{name}_squared"))
            return F.when(known, F.sqrt(F.greatest(n * squares - s * s, F.lit(0.0))) / n)

        return rows.select("kind", "job_id", total["documents"].alias("documents"), total["new_terms"].alias("terms"), "new_terms",
                           total["df"].alias("df_total"), mean("episodes").alias("mean_episodes"), deviation("episodes").alias("sd_episodes"),
                           mean("seasons").alias("mean_seasons"), deviation("seasons").alias("sd_seasons"))
