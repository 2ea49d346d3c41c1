"""Pack whole documents into fixed training windows with little padding.

Documents are cut into full windows and one remainder. Only the histogram of remainder lengths, a few
thousand numbers, reaches the driver. There, combinations of two or three lengths that fill a window
are enumerated, non-negative least squares decides how often to use each, and what rounding leaves is
packed greedily. Every piece then finds its place from its length and its rank among equal lengths.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.byte_tokens import tokenizer_of
from marquee.llm.storage import Scratch
from marquee.llm.texts import parts_of, text_list, vocabulary_file
from marquee.sources.tables import read_table

WINDOW_TOKENS = 2048
#: Id that ends every document.
END_ID = 1
#: Middle lengths tried beside each longest one in combinations of three, which bounds the plan's size.
MIDDLES = 12
SWEEPS = 30

Pattern = tuple[int, ...]


def combinations_of(window: int, lengths: set[int]) -> list[Pattern]:
    """Combinations of two and three of the given lengths that fill a window exactly."""
    pairs = [(a, window - a) for a in range(window // 2, window) if {a, window - a} <= lengths]
    triples = set()
    for longest in range(-(-window // 3), window - 1):
        rest = window - longest
        for shortest in np.unique(np.linspace(1, rest // 2, MIDDLES).astype(int)).tolist():
            triples.add(tuple(sorted((longest, rest - shortest, shortest), reverse=True)))
    return pairs + sorted(t for t in triples if lengths.issuperset(t))


def non_negative_counts(patterns: list[Pattern], histogram: dict[int, int]) -> list[float]:
    """How often to use each pattern: least squares against the histogram with no negative count.

    Solved by coordinate descent, one pattern after another, until a sweep changes next to nothing.
    """
    left = {length: float(count) for length, count in histogram.items()}
    parts = [list(Counter(p).items()) for p in patterns]
    norms = [sum(n * n for _, n in part) for part in parts]
    uses, scale = [0.0] * len(patterns), max(1.0, float(sum(histogram.values())))
    for _ in range(SWEEPS):
        moved = 0.0
        for i, part in enumerate(parts):
            step = max(-uses[i], sum(n * left[length] for length, n in part) / norms[i])
            if step:
                uses[i] += step
                moved += abs(step)
                for length, n in part:
                    left[length] -= n * step
        if moved < 1e-4 * scale:
            break
    return uses


def plan(histogram: dict[int, int], window: int = WINDOW_TOKENS) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how many windows each fills; together they use every piece exactly once."""
    left = {length: count for length, count in histogram.items() if count}
    chosen: list[tuple[Pattern, int]] = []
    if left.get(window):
        chosen.append(((window,), left.pop(window)))

    def use(pattern: Pattern, most: int) -> None:
        needed = Counter(pattern)
        times = min(most, *(left.get(length, 0) // n for length, n in needed.items()))
        if times > 0:
            chosen.append((pattern, times))
            for length, n in needed.items():
                left[length] -= times * n

    patterns = combinations_of(window, set(left))
    for pattern, uses in sorted(zip(patterns, non_negative_counts(patterns, left)), key=lambda x: -x[1]):
        use(pattern, round(uses))
    # What rounding left: the longest piece first, then always the longest that still fits.
    lengths = sorted(length for length, count in left.items() if count)
    while lengths:
        gap, pattern, taken = window, [], Counter()
        at = len(lengths) - 1
        while at >= 0:
            length = lengths[at]
            fits = min(gap // length, left[length])
            if fits:
                pattern += [length] * fits
                taken[length] = fits
                gap -= fits * length
            at = min(at, bisect_right(lengths, gap)) - 1
        use(tuple(pattern), max(left.values()))
        lengths = [length for length in lengths if left[length]]
    return chosen


def _runs(chosen: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every slot of the plan."""
    used: Counter = Counter()
    runs, sequence = [], 0
    for pattern, times in chosen:
        offset = 0
        for length in pattern:
            runs.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return runs


def cut_documents(docs: DataFrame, vocabulary: Broadcast, window: int, end_id: int, id_column: str,
                  text_column: str) -> DataFrame:
    """Pieces of at most a window: (id, start, length, ids_crc32, doc_tokens, task, place).

    ``place`` numbers the pieces of equal length that one task made.
    """
    docs = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = docs.schema[0].dataType.simpleString()
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "task", "place"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, end = TaskContext.get().partitionId(), Counter(), np.uint32(end_id).tobytes()
        for part in parts_of(batches):
            rows, owners = [], []
            for owner, ids in enumerate(tokenizer_of(vocabulary.value).encode(text_list(part.column(1)))):
                ids += end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start:start + 4 * window]
                    length = len(piece) // 4
                    rows.append((start // 4, length, crc32(piece), len(ids) // 4, task, seen[length]))
                    owners.append(owner)
                    seen[length] += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owners)), *columns], names)

    return docs.mapInArrow(cut, f"`{id_column}` {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def pack_documents(docs: DataFrame, vocabulary: Broadcast, window: int = WINDOW_TOKENS, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place of every piece of every document: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    Each document is its ids and one end id; a null or empty text is the end id alone. Pieces of a
    sequence follow each other without gaps from offset 0. Repeated rows are packed each; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = Scratch("pieces").keep(cut_documents(docs, vocabulary, window, end_id, id_column, text_column))
    counts = pieces.groupBy("task", "length").count()
    histogram = {r.length: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    runs = spark.createDataFrame(_runs(plan(histogram, window)),
                                 "length long, from_rank long, to_rank long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("place")
    return (pieces.join(ranks, ["task", "length"])
            .join(F.broadcast(runs), (pieces.length == runs.length) & (rank >= F.col("from_rank")) & (rank < F.col("to_rank")))
            .select(id_column, "start", pieces.length, "ids_crc32", "doc_tokens",
                    (F.col("sequence") + rank - F.col("from_rank")).alias("sequence_id"), "offset"))


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file(spark, "byte_bpe_50k.json"))
