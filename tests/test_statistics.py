"""Statistics kept crawl by crawl equal a full refit, and repeated crawls change nothing."""

import math

from pyspark.sql import functions as F

from marquee.operators.statistics import ModelStatistics
from marquee.plans.recommendations import tfidf_vocabulary
from marquee.sources.tables import read_table


def rounded(df):
    return sorted((r.kind, r.term, r.df, round(r.idf, 9)) for r in df.collect())


def test_updates_equal_a_refit_and_can_be_repeated(spark, odd, tmp_path):
    pages, statistics = read_table(spark, odd, "title_pages"), ModelStatistics(spark, str(tmp_path / "statistics"))
    crawls = sorted(r.job_id for r in pages.select("job_id").distinct().collect())
    for first, last in ((0, 2), (1, len(crawls) // 2), (len(crawls) // 2, len(crawls))):
        statistics.update(pages.where(F.col("job_id").isin(crawls[first:last])))
    before = sorted(statistics.history().collect())
    statistics.update(pages)
    assert sorted(statistics.history().collect()) == before and len(before) == 2 * len(crawls)
    assert rounded(statistics.vocabulary()) == rounded(tfidf_vocabulary(spark, odd))


def test_an_update_cut_short_does_not_count(spark, odd, tmp_path):
    pages, statistics = read_table(spark, odd, "title_pages"), ModelStatistics(spark, str(tmp_path))
    # A lost job leaves ids and terms without the counts that complete an update.
    spark.range(10 ** 6).write.parquet(f"{tmp_path}/update-lost/ids")
    statistics.update(pages)
    documents = {r.kind: r.n for r in statistics.read("counts").groupBy("kind").agg(F.sum("documents").alias("n")).collect()}
    assert documents["movie"] > 0 and all(math.isfinite(r.idf) for r in statistics.vocabulary().collect())
