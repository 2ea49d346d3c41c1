"""Document fingerprints whose likeness follows the share of text that documents have in common."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch
from marquee.llm.texts import parts_of, text_list
from marquee.sources.tables import read_table

BITS = 128
#: Terms whose votes are counted at once.
TERMS_AT_ONCE = 1 << 15
#: Bytes to a term, at every length of text: about a word, or two characters of a script without spaces.
RUN_BYTES = 6
SEEDS = (0x9E3779B97F4A7C15, 0x3C6EF372FE94F82A)
#: Fingerprints within this many bits count as near: with one word in fifty replaced, nine of ten texts stay within.
NEAR_BITS = 14
#: Bits of a block that the search flips in each fingerprint it looks up.
FLIPS = 2


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of every 64-bit value: any changed bit changes about half of the result."""
    values = values + np.uint64(seed)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def fingerprint(text: str) -> bytes:
    """SimHash of a text: its terms' hashes vote on each bit, with a weight that grows with the term's count.

    Terms are all runs of RUN_BYTES bytes, with A-Z lower-cased and white space as single spaces. A
    shorter text is one run; a text without words has no votes: all bits are 0.
    """
    plain = b" ".join(text.encode().lower().split())
    if not plain:
        return bytes(BITS // 8)
    # Every run is read as the low bytes of a 64-bit number.
    plain = plain.ljust(RUN_BYTES, b"\0") + bytes(8 - RUN_BYTES)
    runs = np.empty(len(plain) - 7, "<u8")
    for start in range(min(8, len(runs))):
        runs[start::8] = np.frombuffer(plain, "<u8", (len(plain) - start) // 8, start)
    runs &= np.uint64((1 << 8 * RUN_BYTES) - 1)
    terms, counts = np.unique(runs, return_counts=True)
    votes, total = np.zeros(BITS), 0.0
    for at in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[at:at + TERMS_AT_ONCE]
        hashes = np.column_stack([_mixed(some, seed) for seed in SEEDS])
        weights = (1 + np.log(counts[at:at + TERMS_AT_ONCE])).astype(np.float32)
        votes += weights @ np.unpackbits(hashes.view(np.uint8), axis=1)
        total += float(weights.sum())
    return np.packbits(votes > total / 2).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two weighted term sets, from 0 (unrelated) to 1 (equal fingerprints)."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / BITS)))


def edited(text: str, following: str) -> str:
    """A text whose last third is replaced by the beginning of another."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _beside_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows (range, guest, place, doc_id, text) in which every document's next one, by falling id, shares its range.

    The ids are cut into ranges of about equal size; the largest id of each range also visits the
    range above it, and the largest of all visits the lowest. Null ids come last.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("place", F.array(*map(F.lit, shares)), 10 * ranges)).first()[0] if shares else []
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(place):
        return pd.Series(np.searchsorted(cuts, place, "right"))

    tops = docs.groupBy(range_of("place").alias("range")).agg(F.max("place").alias("top")).orderBy("range").collect()
    above = {t.top: upper.range for t, upper in zip(tops, [*tops[1:], *tops[:1]])}

    @F.pandas_udf("int")
    def visited(place):
        return place.map(above).astype("Int32")

    spots = F.array(F.struct(range_of("place").alias("range"), F.lit(False).alias("guest")),
                    F.struct(visited("place").alias("range"), F.lit(True).alias("guest")))
    return docs.select(F.explode(F.filter(spots, lambda s: s["range"].isNotNull())).alias("spot"), "*").select(
        "spot.*", "place", "doc_id", "text")


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, and their likeness to it and to the next text.

    The edited form ends in the beginning of the next document by falling id (after the last: the
    first). A null text counts as empty; repeated ids follow each other in the order of their texts;
    a single document follows itself. Every input row gives one row.
    """
    spark = docs.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # range, guest, id, text and fingerprint of the row before
        for part in parts_of(batches, 3):
            rows = []
            spans, guests, ids = (part.column(i).to_pylist() for i in range(3))
            for span, guest, name, text in zip(spans, guests, ids, text_list(part.column(3))):
                own = fingerprint(text)
                if before and before[0] == span and not before[1]:
                    _, _, earlier, written, mark = before
                    new = edited(written, text)
                    changed = fingerprint(new)
                    rows.append((earlier, len(written), hashlib.sha256(new.encode()).hexdigest(), mark.hex(),
                                 changed.hex(), likeness(mark, changed), likeness(mark, own)))
                before = (span, guest, name, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    from pyspark.sql.pandas.types import to_arrow_schema
    types = to_arrow_schema(spark.createDataFrame([], schema).schema).types
    placed = _beside_next(docs, ranges)
    return (placed.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "guest", F.desc("place"), "text")
            .select("range", "guest", "doc_id", "text").mapInArrow(compare, schema)
            .withColumnRenamed("doc_id", id_column))


def near_fingerprints(queries: DataFrame, index: DataFrame, distance: int = NEAR_BITS) -> DataFrame:
    """All pairs (query, found, bits) of 128-bit hexadecimal fingerprints that differ in up to ``distance`` bits.

    The fingerprint is cut into so many blocks that every near pair differs in at most FLIPS bits of one
    of them. The index is filed under each of its blocks; a query looks up its blocks with every choice
    of up to FLIPS bits flipped, about 1,800 keys at 14 bits, so queries should be few beside the index.
    Repeated fingerprints count once, null ones not at all.
    """
    blocks = max(3, distance // (FLIPS + 1) + 1)
    cuts = [BITS * i // blocks for i in range(blocks + 1)]

    def keyed(df: DataFrame, name: str, flips: int) -> DataFrame:
        masks = [np.array([sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(end - start), n)])
                 for start, end in zip(cuts, cuts[1:])]
        rows = max(1, 200_000 // sum(map(len, masks)))

        def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, rows):
                    marks = np.frombuffer(bytes.fromhex("".join(batch.column(0).slice(at, rows).to_pylist())), np.uint8)
                    bits = np.unpackbits(marks).reshape(-1, BITS)
                    keys = [number << 48 | (bits[:, start:end] @ (1 << np.arange(end - start)))[:, None] ^ mask
                            for number, (start, end, mask) in enumerate(zip(cuts, cuts[1:], masks))]
                    keys = np.concatenate(keys, axis=1)
                    halves = marks.view(">i8").astype(np.int64).reshape(-1, 2).repeat(keys.shape[1], axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.ravel(), halves[:, 0], halves[:, 1])],
                                                     ["key", f"{name}0", f"{name}1"])

        return df.select("fingerprint").where("fingerprint is not null").distinct().mapInArrow(
            spread, f"key long, {name}0 long, {name}1 long")

    apart = sum((F.bit_count(F.col(f"query{i}").bitwiseXOR(F.col(f"found{i}"))) for i in range(2)), F.lit(0))
    # The keys compress to a tenth of what they take in memory: Spark would take them for small enough to broadcast.
    pairs = (keyed(queries, "query", FLIPS).hint("merge").join(keyed(index, "found", 0), "key").withColumn("bits", apart)
             .where(F.col("bits") <= distance).drop("key").distinct())
    return pairs.select(*(F.lower(F.concat(*(F.lpad(F.hex(f"{name}{i}"), 16, "0") for i in range(2)))).alias(name)
                          for name in ("query", "found")), "bits")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and for every hundredth id the number of documents near it, itself included."""
    marked = Scratch("fingerprints").keep(compare_with_next(read_table(spark, folder, "documents")))
    sizes = marked.groupBy("fingerprint").count()
    asked = marked.where("doc_id % 100 = 0").select("doc_id", "fingerprint")
    pairs = near_fingerprints(asked, sizes)
    near = pairs.join(sizes, pairs.found == sizes.fingerprint).groupBy("query").agg(F.sum("count").alias("n_near"))
    counts = asked.join(near, asked.fingerprint == near["query"]).select("doc_id", "n_near").distinct()
    return marked.join(counts, "doc_id", "left")
