"""Near-duplicate documents by SimHash over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.anchors import near_links
from marquee.llm.components import connected_components
from marquee.llm.storage import Scratch
from marquee.llm.texts import byte_list, map_texts
from marquee.sources.tables import read_table

#: Words to a shingle and bits that fingerprints of near duplicates may differ in.
SHINGLE_WORDS, MOST_BITS = 4, 4
SEED = 42
_PLACE = 256 * np.arange(8)
#: Set bits of every byte value, the lowest first.
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of a UTF-8 text: bit i is set if more than half of its shingles' hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter than a shingle is one
    shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:] or ends[-1:])],
                      "<u8")
    votes = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, bits): the 64-bit fingerprint of every text as a signed long; null counts as empty."""
    def work(part: pa.RecordBatch) -> list:
        return [np.array([simhash(t, width) for t in byte_list(part.column(1))], np.uint64).view(np.int64)]

    return map_texts(docs, id_column, text_column, "bits long", work)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MOST_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group every document with all it resembles: (id, bits, component_id), one row per input row.

    Fingerprints within ``distance`` bits are linked, and linked documents share the component named
    by the smallest id in it. Exact copies count once in the search. Texts without words share the
    fingerprint zero and are linked like any other. A null id belongs to its text's component but
    never names one, unless no other id is there. An empty table gives no rows.
    """
    marked = Scratch("fingerprints").keep(fingerprints(docs, width, id_column, text_column))
    single = marked.groupBy("bits").agg(F.min(id_column).alias("_first"))
    groups = connected_components(near_links(single, distance, "bits"))
    joined = single.join(groups, single.bits == groups.node, "left").select(
        "bits", "_first", F.coalesce("component", "bits").alias("_group"))
    named = joined.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return marked.join(joined.join(named, "_group").select("bits", "component_id"), "bits").select(
        id_column, "bits", "component_id")


def first_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MOST_BITS) -> DataFrame:
    """Documents without near duplicates: of each group one stays, unchanged.

    It is the one with the smallest doc_id; documents without an id come last. Different texts that share
    an id are different documents, and repeated rows are one.
    """
    name = "_document"
    while name in docs.columns:
        name += "_"
    known = docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    firsts = near_duplicates(known, width, distance, name).where(F.col(name) == F.col("component_id")).select(name).distinct()
    return known.join(firsts, name, "left_semi").dropDuplicates([name]).drop(name)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
