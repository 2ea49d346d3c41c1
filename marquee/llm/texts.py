"""Helpers for operators that read whole texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text worked on at once in a task; a longer text is a part of its own.
PART_BYTES = 2_000_000
#: Letters, digits and all signs beyond ASCII as they are, A-Z lower-cased, every other sign a space.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Bytes of text in one block of a stated set of items, which every task holds at once.
BLOCK_BYTES = 1_000_000


def parts_of(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts (column number ``text``) hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def text_list(column: pa.Array) -> list[str]:
    """Texts of a column; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def byte_list(column: pa.Array) -> list[bytes]:
    """Texts of a column as UTF-8; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def plain_text(text: bytes) -> bytes:
    """A UTF-8 text of the same length with spaces around its words, A-Z lower-cased."""
    return text.translate(_PLAIN)


def item_blocks(items: DataFrame, id_column: str, text_column: str, size: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """A stated set of items as lists of (id, text), each list with about ``size`` bytes of text; one empty list if none.

    Rows come in the order of their ids, and repeated rows once. The driver holds one list at a time.
    """
    rows = items.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    block, held = [], 0
    for row in rows.distinct().orderBy("id", "text").toLocalIterator():
        text = row.text.encode()
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append((row.id, text))
        held += len(text)
    yield block


def map_texts(docs: DataFrame, id_column: str, text_column: str, schema: str,
              work: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Rows (id, *results) of a function from (id, text) rows to the arrays of the other columns.

    ``schema`` names the result columns; the id column keeps its own name and type. Only the two
    columns are read, so extra columns of any name do no harm.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    kind = narrow.schema[0].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            found = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(part)]
            yield pa.RecordBatch.from_arrays([part.column(0), *found], names)

    full = f"`{id_column}` {kind}, {schema}"
    names = [f.name for f in narrow.sparkSession.createDataFrame([], full).schema]
    return narrow.mapInArrow(run, full)


def vocabulary_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Content of a tokenizer file (a few megabytes) for all tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
