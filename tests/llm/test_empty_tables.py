"""Operators on tables without rows give results without rows."""

import pytest

from marquee.llm import document_likelihood, packing, quality_rules, simhash_dedup, text_fingerprints, toxicity
from marquee.llm.texts import vocabulary_file


@pytest.mark.parametrize("apply", [
    lambda docs, labels: packing.pack_documents(docs, vocabulary_file(docs.sparkSession, "byte_bpe_50k.json")),
    lambda docs, labels: simhash_dedup.near_duplicates(docs),
    lambda docs, labels: text_fingerprints.compare_with_next(docs),
    lambda docs, labels: document_likelihood.score_documents(docs, docs),
    lambda docs, labels: quality_rules.judge_quality(docs, quality_rules.learn_rules(docs, labels)),
    lambda docs, labels: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)[0]),
], ids=["packing", "near_duplicates", "fingerprints", "likelihood", "quality", "toxicity"])
def test_no_rows_give_no_rows(spark, apply):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert apply(docs, labels).count() == 0
