"""Retrieval preparation: pending titles, chunks, embeddings, vector records and a versioned store.

Chunking and the default encoder are the only Python steps; both run in Arrow batches
on the executors, one text at a time, so a long text costs its own length and nothing more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marquee import schemas
from marquee.functions.chunking import OVERLAP, SIZE, split_text
from marquee.functions.text import tokens
from marquee.operators.catalog import CONTENT_TYPE
from marquee.session import list_dirs, path_exists

DIM = 768
#: Texts cut into chunks or turned into vectors at a time.
TEXTS = 256


def pending_titles(titles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog movies and series whose decimal id is not yet in the ledger under their kind."""
    kind = F.when(F.col("showType") == "movie", CONTENT_TYPE["movie"]).when(F.col("showType") == "series",
                                                                              CONTENT_TYPE["series"])
    cands = titles.select(kind.alias("kind"), "id", "title", "overview").filter(F.col("kind").isNotNull())
    done = ledger.select("kind", F.col("id").alias("_sid")).filter(F.col("_sid").isNotNull())
    return cands.join(done, on=(cands["kind"] == done["kind"]) & (cands["id"].cast("string") == done["_sid"]),
                      how="left_anti")


def _chunked(batch: pa.RecordBatch, names: list[str], size: int, overlap: int):
    """Chunks of the texts in a batch's last column, TEXTS texts at a time, so that few lie in memory together."""
    for start in range(0, batch.num_rows, TEXTS):
        *keys, texts = batch.slice(start, TEXTS).columns
        chunks = [split_text(t, size, overlap) for t in texts.to_pylist()]
        row = pa.array([i for i, of_text in enumerate(chunks) for _ in of_text], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(key.take(row) for key in keys), pa.array([n for of_text in chunks for n in range(len(of_text))], pa.int32()),
             pa.array([chunk for of_text in chunks for chunk in of_text], pa.string())], names=names)


def chunk_texts(docs: DataFrame, text: str, keys: list[str], size: int = SIZE, overlap: int = OVERLAP) -> DataFrame:
    """One row per chunk: ``keys``, ``chunk_index`` (from 0 per row) and ``chunk_text``."""
    rows = docs.select(*keys, F.col(text).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("chunk_index", IntegerType()), StructField("chunk_text", StringType())])
    return rows.mapInArrow(lambda batches: (part for batch in batches for part in _chunked(batch, schema.names, size, overlap)), schema)


def _hash_vectors(dim: int):
    @F.arrow_udf("array<float>")
    def vectors(hashes: pa.Array) -> pa.Array:
        out = np.zeros((len(hashes), dim), np.float32)
        for start in range(0, len(hashes), TEXTS):
            part = hashes.slice(start, TEXTS)
            lengths = np.nan_to_num(pc.list_value_length(part).to_numpy(zero_copy_only=False)).astype(np.int64)
            h = part.flatten().to_numpy(zero_copy_only=False)
            cell = np.repeat(np.arange(len(part)) * dim, lengths) + np.mod(h, dim)
            v = np.bincount(cell, np.where((h >> 40) & 1, -1.0, 1.0), len(part) * dim).reshape(-1, dim)
            norm = np.sqrt((v * v).sum(axis=1, keepdims=True))
            out[start:start + TEXTS] = np.divide(v, norm, out=v, where=norm > 0)
        return pa.ListArray.from_arrays(np.arange(len(hashes) + 1, dtype=np.int32) * dim, out.ravel())
    return vectors


class HashingEncoder:
    """Offline feature-hashing encoder: token hashes (computed in the JVM) folded into ``dim`` signed
    buckets and scaled to unit length. Any object with ``encode(text: Column) -> Column`` returning an
    array of floats can replace it."""

    def __init__(self, dim: int = DIM):
        self.dim = dim

    def encode(self, text: F.Column) -> F.Column:
        hashes = F.transform(tokens(text), lambda t: F.xxhash64(t))
        return _hash_vectors(self.dim)(hashes)


def embed_chunks(chunks: DataFrame, encoder=None) -> DataFrame:
    encoder = encoder or HashingEncoder()
    return chunks.withColumn("values", encoder.encode(F.col("chunk_text")))


def vector_records(embedded: DataFrame, *keep: str) -> DataFrame:
    """Store records: id '<content id>_<chunk index>', the vector and five metadata fields; ``keep`` names further columns."""
    return embedded.select(
        F.concat_ws("_", F.col("content_id").cast("string"), F.col("chunk_index").cast("string")).alias("id"),
        F.col("values").cast("array<float>").alias("values"),
        F.struct(F.col("title"), F.col("chunk_index").cast("int").alias("chunk_index"),
                 F.col("content_id").cast("long").alias("content_id"), F.col("chunk_text"),
                 F.col("content_type")).alias("metadata"), *keep)


def _numbered(folder: str) -> tuple[int, int]:
    """First and last version of a folder named 'versions-<first>-<last>'."""
    _, first, last = folder.split("-")
    return int(first), int(last)


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per version and id, each partition in that order. Whole vectors are sorted once, after the shuffle."""
    before = F.lag(F.lit(True)).over(Window.partitionBy("version", "id").orderBy("id"))
    return records.withColumn("_before", before).where("_before is null").drop("_before").sortWithinPartitions("version", "id")


class VectorStore:
    """Vector records in numbered versions under one folder, each readable for as long as the store exists.

    A version stores only the contents that it changes: their ids, and the records they have from then on
    (none for a removed content). Reading a version takes each content's records from the last version up
    to it that changed the content, so an update writes what it brings and shares all else with the
    versions before. ``compact`` keeps reads short after many updates. No write touches an earlier one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> list[str]:
        return [n for n in list_dirs(self.spark, self.root) if n.startswith(("versions-", "whole-"))]

    def _writes(self) -> list[str]:
        """Complete writes in order; one cut short by a lost job has records but no finished list of contents."""
        return sorted((n for n in self._folders() if path_exists(self.spark, f"{self.root}/{n}/contents/_SUCCESS")), key=_numbered)

    def versions(self) -> list[int]:
        return [v for n in self._writes() for v in range(_numbered(n)[0], _numbered(n)[1] + 1)]

    def read(self, version: int | None = None) -> DataFrame:
        """The records of a version, by default the newest; a store without versions is empty."""
        writes = self._writes()
        if version is None:
            version = _numbered(writes[-1])[1] if writes else 0
        elif version not in self.versions():
            raise ValueError(f"the store has no version {version}")
        writes = [n for n in writes if _numbered(n)[0] <= version]
        whole = max((i for i, n in enumerate(writes) if n.startswith("whole-")), default=0)
        if not writes:
            return self.spark.createDataFrame([], schemas.VECTOR_RECORD)

        def table(name: str, schema) -> DataFrame:
            paths = [f"{self.root}/{n}/{name}" for n in writes[whole:]]
            return self.spark.read.schema(schema).parquet(*paths).where(F.col("version") <= version)

        last = table("contents", schemas.STORED_CONTENT).groupBy("content_id").agg(F.max("version").alias("last"))
        records = table("records", schemas.STORED_RECORD)
        current = records.join(last, F.col("metadata.content_id").eqNullSafe(F.col("content_id")) & (F.col("version") == F.col("last")))
        return current.select(*schemas.VECTOR_RECORD.fieldNames())

    def write(self, records: DataFrame, contents: DataFrame, versions: int = 1, prefix: str = "versions") -> int:
        """Add one or more versions in one job and return the number of the last.

        ``contents`` (content_id, version) lists what each version replaces or removes, and ``records`` has
        the records that these contents then hold, with the same ``version``, counted from 1 in this write.
        """
        # Numbered past every folder, complete or not, so a retry never collides with a broken write.
        before = max((_numbered(n)[1] for n in self._folders()), default=0)
        folder = f"{self.root}/{prefix}-{before + 1:06d}-{before + versions:06d}"

        def numbered(rows: DataFrame, schema) -> DataFrame:
            return rows.withColumn("version", (F.col("version") + before).cast("int")).select(*schema.fieldNames())

        # Files sorted by version let a read of an old one skip most of what came later.
        (distinct_records(numbered(records, schemas.STORED_RECORD))
            .write.mode("errorifexists").parquet(f"{folder}/records"))
        # The contents of the written records count as listed, and the list completes the write.
        written = self.spark.read.schema(schemas.STORED_RECORD).parquet(f"{folder}/records").select(
            F.col("metadata.content_id").alias("content_id"), "version")
        (numbered(contents, schemas.STORED_CONTENT).union(written).distinct()
            .write.mode("errorifexists").parquet(f"{folder}/contents"))
        return before + versions

    def upsert(self, records: DataFrame, replace_content: DataFrame | None = None) -> int:
        """Write a new version in which every content id of the update (and of ``replace_content``) has
        exactly the update's records; all other records stay. Returns the new version's number."""
        replaced = replace_content if replace_content is not None else self.spark.createDataFrame([], "content_id long")
        return self.write(records.withColumn("version", F.lit(1)), replaced.withColumn("version", F.lit(1)))

    def compact(self) -> int:
        """Write the newest version's records as a new version that is read without any before it."""
        current = self.read().withColumn("version", F.lit(1))
        return self.write(current, self.spark.createDataFrame([], schemas.STORED_CONTENT), prefix="whole")
