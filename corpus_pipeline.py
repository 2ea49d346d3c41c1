"""Turn raw documents into packed training windows: filter, deduplicate, pack.

Each stage takes the documents that the one before it kept. All but the last return them with their
columns unchanged; the last returns the place of every piece of text in the training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.packing import pack_documents
from marquee.llm.quality_rules import good_documents
from marquee.llm.simhash_dedup import first_of_each_group
from marquee.llm.storage import Scratch
from marquee.llm.texts import vocabulary_file
from marquee.llm.toxicity import without_toxic
from marquee.sources.tables import read_table


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return first_of_each_group(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in windows of 2048 tokens."""
    return pack_documents(docs, vocabulary_file(spark, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", without_toxic),
    ("near duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written once and read by the next."""
    docs, scratch = read_table(spark, folder, "documents"), Scratch("pipeline")
    for _, stage in STAGES:
        kept = scratch.keep(stage(spark, docs, folder))
        scratch.drop(docs)
        docs = kept
    return docs
