"""Find and remove passages of test items in training documents.

The items' normalised words form one suffix automaton. Documents stream through it word by word, and
it tracks the longest run of words that ends there and that some item has too. A run at least as long
as a window is a shared passage, so items are found wherever they start and however they are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch
from marquee.llm.suffix_automaton import SuffixAutomaton
from marquee.llm.texts import byte_list, item_blocks, parts_of, plain_text
from marquee.sources.tables import read_table

#: Words in a row that make a shared passage; a shorter item counts when it occurs whole.
WINDOW = 10
#: Share of a document's words in shared passages beyond which the whole document goes.
MAX_SHARE = 0.5
_FOUND = "struct<n_words:long,begins:array<int>,ends:array<int>,items:array<string>>"


def merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Spans (begin, end) in order, overlapping and touching ones joined."""
    joined: list[list[int]] = []
    for begin, end in sorted(map(tuple, spans)):
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([begin, end])
    return joined


def _with_passages(docs: DataFrame, items: DataFrame, text_column: str, window: int, item_column: str,
                   item_text: str) -> tuple[DataFrame, str]:
    """Documents with one more column, and its name: their number of words, shared spans of words, and items.

    The items are taken in blocks of bounded size, one pass over the documents for each.
    """
    scratch, name = Scratch("passages"), "_passages"
    while name in docs.columns:
        name += "_"
    spark, text = docs.sparkSession, docs.columns.index(text_column)
    found = docs.withColumn(name, F.lit(None).cast(_FOUND))
    for number, block in enumerate(item_blocks(items, item_column, item_text)):
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(
            ((None if key is None else str(key), plain_text(words).split()) for key, words in block), window))

        def search(batches: Iterable[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for part in parts_of(batches, text):
                rows = []
                for source, before in zip(byte_list(part.column(text)), part.column(part.num_columns - 1).to_pylist()):
                    words = plain_text(source).split()
                    spans = list(zip(before["begins"], before["ends"])) if before else []
                    owners = set(before["items"]) if before else set()
                    last = None
                    for match in automaton.value.matches(words):
                        # A run that grows word by word is one span.
                        if last and match.begin == last[0]:
                            last[1] = match.end
                        else:
                            last = [match.begin, match.end]
                            spans.append(last)
                        owners.update(match.owners)
                    spans = merged(spans)
                    rows.append({"n_words": len(words), "begins": [s[0] for s in spans], "ends": [s[1] for s in spans],
                                 "items": sorted(owners - {None})})
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(rows, part.schema.types[-1])], part.schema.names)

        found = (scratch.keep(found) if number else found).mapInArrow(search, found.schema)
    return found, name


def shared_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = WINDOW, item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """What every document shares with a set of items: (id, n_words, begins, ends, items), one row per input row.

    ``begins`` and ``ends`` are the shared spans in words, in order and apart; ``items`` are the ids, as
    texts in order, of items with a window in the document. Case of A-Z and signs between words don't
    matter. A null text has no words. Rows of items with the same id are all its texts; an item without
    an id still makes its words shared, but is not named.
    """
    found, name = _with_passages(docs.select(id_column, F.col(text_column).cast("string").alias(text_column)), items,
                                 text_column, window, item_column, item_text)
    return found.select(id_column, F.col(f"{name}.*"))


def without_passages(docs: DataFrame, items: DataFrame, text_column: str = "text", window: int = WINDOW,
                     max_share: float = MAX_SHARE, item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents with shared passages cut out of their texts; other columns and clean texts stay as they are.

    A document with more than ``max_share`` of its words in such passages is left out as a whole.
    """
    found, name = _with_passages(docs, items, text_column, window, item_column, item_text)
    text = docs.columns.index(text_column)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, text):
            texts, kept = part.column(text).to_pylist(), []
            for row, shared in enumerate(part.column(part.num_columns - 1).to_pylist()):
                hit = sum(shared["ends"]) - sum(shared["begins"])
                kept.append(hit <= max_share * shared["n_words"])
                if hit and kept[-1]:
                    source = texts[row].encode()
                    places = [m.span() for m in re.finditer(rb"[^ ]+", plain_text(source))]
                    at, rest = 0, []
                    for begin, end in zip(shared["begins"], shared["ends"]):
                        rest.append(source[at:places[begin][0]])
                        at = places[end - 1][1]
                    texts[row] = b"".join([*rest, source[at:]]).decode()
            columns = [pa.array(texts, c.type) if i == text else c for i, c in enumerate(part.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-1]).filter(pa.array(kept, pa.bool_()))

    return found.mapInArrow(cut, docs.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and a digest of those items."""
    found = shared_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    total = (F.aggregate("ends", F.lit(0).cast("long"), lambda a, b: a + b)
             - F.aggregate("begins", F.lit(0).cast("long"), lambda a, b: a + b))
    return found.select("doc_id", "n_words", total.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (total > 0).alias("contaminated"))
