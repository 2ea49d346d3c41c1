"""Token counts of whole documents under a byte-level vocabulary."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_tokens import tokenizer_of
from marquee.llm.texts import map_texts, text_list, vocabulary_file
from marquee.sources.tables import read_table

#: Documents above this many tokens do not fit the usual context window.
CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, vocabulary: Broadcast, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: (id, n_bytes, n_tokens), one row per input row.

    Counts equal those of the ``tokenizers`` library without added special tokens; special strings
    inside a text count as one token each. A null text counts as empty and has no tokens. Repeated
    rows are counted each, an empty table gives no rows, and other columns are not read.
    """
    def work(part: pa.RecordBatch) -> list:
        texts = part.column(1)
        sizes = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
        return [sizes, pa.array(tokenizer_of(vocabulary.value).count(text_list(texts)), pa.int64())]

    return map_texts(docs, id_column, text_column, "n_bytes long, n_tokens long", work)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in tokens of every document, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_file(spark, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
