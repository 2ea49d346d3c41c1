"""Encode whole documents into SentencePiece ids with source offsets, and decode ids into text."""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.pieces import Encoded, piece_model
from marquee.llm.texts import map_texts, text_list, vocabulary_file
from marquee.sources.tables import read_table


def encode_documents(docs: DataFrame, model: Broadcast, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Pieces of every text: (id, ids, begins, ends), where piece i stands for source bytes [begins[i], ends[i]).

    Ids equal those of the ``sentencepiece`` library without begin and end ids. A null or empty text
    has no pieces. Every input row gives one row; other columns are not read.
    """
    def work(part: pa.RecordBatch) -> list:
        found = piece_model(model.value).encode(text_list(part.column(1)))
        return [pa.array([e.ids.astype("i4") for e in found], pa.list_(pa.int32())),
                pa.array([e.begins for e in found], pa.list_(pa.int64())),
                pa.array([e.ends for e in found], pa.list_(pa.int64()))]

    return map_texts(docs, id_column, text_column, "ids array<int>, begins array<long>, ends array<long>", work)


def decode_ids(ids: Column, model: Broadcast) -> Column:
    """Text of an array of ids, as the library decodes it; null gives an empty text."""
    @F.pandas_udf("string")
    def decode(column):
        return column.map(lambda x: piece_model(model.value).decode([] if x is None else list(x)))

    return decode(ids)


@functools.cache
def _decimals(size: int) -> list[str]:
    return list(map(str, range(size)))


def coding_digests(docs: DataFrame, model: Broadcast, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Proof of a round trip for every text, without moving its ids out of the task.

    Gives (id, n_tokens, ids_sha256, decoded_sha256, n_spanned_bytes): digests of the decimal ids
    joined by commas and of the decoded text, and how many source bytes the pieces' spans cover.
    """
    def digests(coder, encoded: Encoded) -> tuple:
        ids = encoded.ids.tolist()
        joined = ",".join(map(_decimals(coder.size).__getitem__, ids))
        return (len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids).encode()).hexdigest(), int((encoded.ends - encoded.begins).sum()))

    def work(part: pa.RecordBatch) -> list:
        coder = piece_model(model.value)
        return list(map(list, zip(*(digests(coder, e) for e in coder.encode(text_list(part.column(1)))))))

    return map_texts(docs, id_column, text_column,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string, n_spanned_bytes long", work)


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip digests of every document under the 32k piece model."""
    return coding_digests(read_table(spark, folder, "documents"), vocabulary_file(spark, "piece_bpe_32k.model"))
