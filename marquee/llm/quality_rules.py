"""Quality verdicts for documents from rules learned on labelled text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decision_list import Rule, first_match, learn
from marquee.llm.quality_stats import COUNTS, with_text_statistics
from marquee.sources.tables import read_table

#: Labelled documents that rules are learned from at most, chosen by a hash of their id.
SAMPLE = 4000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def measures(stats: str = "_stats") -> dict[str, Column]:
    """Measures that rules may test, each a share or a mean so that they do not grow with the text."""
    count = {name: F.col(f"{stats}.{name}").cast("double") for name in COUNTS}
    words, chars = F.greatest(count["n_words"], F.lit(1.0)), F.greatest(count["word_chars"], F.lit(1.0))
    return {
        "word_length": count["word_chars"] / words,
        "symbols_per_word": count["n_symbols"] / words,
        "repeated_share": count["n_repeat_words"] / words,
        "duplicate_lines_per_word": count["n_dup_lines"] / words,
        "capital_share": count["n_capitals"] / chars,
        "exclaims_per_word": count["n_exclaims"] / words,
    }


def base_failed(stats: str = "_stats") -> Column:
    """Texts too short to judge, or made up mostly of repetition."""
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def learn_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Rules that recognise documents labelled 0, from statistics of at most ``sample`` labelled documents.

    Null labels do not count; of repeated labels of an id the largest does. Documents that fail the base
    checks are left out, since rules only judge the others. Without labels there are no rules.
    """
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample))
    known = with_text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    values = measures()
    # The base checks are applied to the collected rows: as a filter they would run before the join, on all texts.
    rows = known.select(F.xxhash64("doc_id").alias("_order"), "_quality", base_failed().alias("_failed"),
                        *(v.alias(k) for k, v in values.items())).collect()
    return learn([({name: r[name] for name in values}, r["_quality"] == 0) for r in sorted(rows) if not r["_failed"]])


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``_stats``, ``_failed`` (base checks) and ``_rule``: the first learned rule that rejects, or 0.

    Every row gets a verdict; a null or empty text fails the base checks.
    """
    judged = with_text_statistics(docs)
    return judged.withColumns({"_failed": base_failed(), "_rule": first_match(rules, measures())})


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base checks and every rule learned from the folder's labels, unchanged."""
    rules = learn_rules(docs, read_table(spark, folder, "labels"))
    # The whole document is one column meanwhile, so its own columns may have any name.
    whole = docs.select(F.struct("*").alias("_whole"), "text")
    return judge_quality(whole, rules).where("not _failed and _rule = 0").select("_whole.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, with the number of the rule that rejected it."""
    docs = read_table(spark, folder, "documents")
    judged = judge_quality(docs.select("doc_id", "text"), learn_rules(docs, read_table(spark, folder, "labels")))
    return judged.select("doc_id", *(f"_stats.{name}" for name in COUNTS[:5]), F.col("_failed").alias("base_failed"),
                         (~F.col("_failed") & (F.col("_rule") == 0)).alias("kept"), F.col("_rule").alias("rule"))
