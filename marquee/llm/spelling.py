"""Group spelling variants: rare words that are one letter away from a much more frequent word.

Picture two tries of all words, one read forwards and one backwards. A place in a word is a pair of
nodes: what stands before it, and what stands after it. Leave out one letter, and two words that differ
in that letter alone have the same pair; so does the word that lacks the letter. Joining words on those
pairs finds all neighbours exactly, without comparing words with each other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch
from marquee.llm.texts import parts_of, text_list

#: Letters of a word: A to Z and the accented ones of Western Europe.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent a neighbour must be to count as the right form.
FORM_RATIO = 5
#: Words a task counts before it hands them on, and letters it takes apart at once.
COUNTED_WORDS, LETTERS_AT_ONCE = 400_000, 200_000
_BASE = 0x9E3779B97F4A7C15


def count_letter_runs(docs: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n) over all texts: runs of letters of at least ``least_length``, A-Z lower-cased."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            words = [w.encode().lower().decode() for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for part in parts_of(batches, 0):
            for text in text_list(part.column(0)):
                seen.update(pattern.findall(text))
            if len(seen) > COUNTED_WORDS:
                yield handed_on()
                seen.clear()
        yield handed_on()

    return (docs.select(F.col(text_column).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def node_numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie nodes before every letter and after the last, forwards and backwards, of all words in a row; and word lengths.

    A node's number is a 64-bit hash of the letters on the way to it, so every task numbers it alike;
    two words would need equal hashes on both sides of a letter to be taken for neighbours wrongly.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    places = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, _BASE, np.uint64))
    mixed = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)

    def summed(values: np.ndarray) -> np.ndarray:
        """Sums of all letters before each of the size + 1 places of each word."""
        running = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
        at = np.repeat(starts, sizes + 1) + _counting(sizes + 1)
        return running[at] - np.repeat(running[starts], sizes + 1)

    before = summed(mixed * powers[places])
    backwards = summed(mixed * powers[np.repeat(sizes, sizes) - 1 - places])
    ends = np.cumsum(sizes + 1) - 1
    return before.view(np.int64), (np.repeat(backwards[ends], sizes + 1) - backwards).view(np.int64), sizes


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each of the given sizes, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def node_pairs(words: DataFrame) -> DataFrame:
    """(before, after, id, n, whole, first) for every letter left out of a word, and for every place between letters.

    ``whole`` marks the latter. Leaving out any letter of a run like "ll" gives the same word; ``first``
    marks the first of them.
    """
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, 0, LETTERS_AT_ONCE):
            texts = part.column(0).to_pylist()
            before, after, sizes = node_numbers(texts)
            inner = np.delete(np.arange(len(before)), np.cumsum(sizes + 1) - 1)
            letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            first = np.append(True, letters[1:] != letters[:-1])
            first[np.cumsum(sizes) - sizes] = True
            rows = np.repeat(np.arange(len(texts)), sizes)
            for kind in (
                    [before[inner], after[inner + 1], rows, np.zeros(len(inner), bool), first],
                    [before, after, np.repeat(np.arange(len(texts)), sizes + 1), np.ones(len(before), bool), np.zeros(len(before), bool)]):
                ids, counts = (part.column(i).to_numpy()[kind[2]] for i in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*kind[:2], ids, counts, *kind[3:])],
                                                 ["before", "after", "id", "n", "whole", "first"])

    return words.select("word", "id", "n").mapInArrow(
        spread, "before long, after long, id long, n long, whole boolean, first boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, near_n, near_id) for every word of a table (word, id, n) with a neighbour: one letter more, less or other.

    ``near_id`` is the neighbour of largest n, of several the one with the smallest id. Words must be
    distinct. All words of one pair of nodes differ in one letter, so there are no more of them than letters.
    """
    met = (node_pairs(words).groupBy("before", "after").agg(F.collect_list(F.struct("id", "n", "whole", "first")).alias("met"))
           .where(F.size("met") > 1).select(F.explode("met").alias("one"), "met"))
    one = F.col("one")
    others = F.filter("met", lambda m: (m["id"] != one["id"]) & ((m["whole"] == one["whole"]) | m["first"] | one["first"]))
    near = met.select(one["id"].alias("id"), F.transform(others, lambda m: F.struct((-m["n"]).alias("less"), m["id"].alias("id"))).alias("near"))
    return near.where(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best")).select(
        "id", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.id").alias("near_id"))


def roots(forms: DataFrame) -> DataFrame:
    """(id, root) of a table (id, form) whose chains have no circles: the last form that following them leads to.

    Every round doubles the steps taken, and words that have arrived take no part in the next.
    """
    scratch = Scratch("roots")
    going = steps = scratch.keep(forms.select("id", F.col("form").alias("root")))
    settled = steps.limit(0)
    while not going.isEmpty():
        after = scratch.keep(going.join(steps.select(F.col("id").alias("root"), F.col("root").alias("_next")), "root", "left")
                             .select("id", F.coalesce("_next", "root").alias("root"), F.col("_next").isNull().alias("_there")))
        settled = settled.unionByName(after.where("_there").drop("_there"))
        going = after.where("not _there").drop("_there")
        steps = settled.unionByName(going)
    return settled


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of a corpus with its frequent neighbour: (word, form, root, n, n_near, form_n).

    Words are runs of letters that are long and frequent enough. ``form`` is the most frequent word one
    letter away, of several the smallest in code-point order, if it occurs at least ``ratio`` times as
    often; else null. ``root`` follows forms to the last, or is the word itself. A null text has no words.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or chains could run in circles")
    scratch = Scratch("words")
    counts = count_letter_runs(docs, text_column, least_length).where(F.col("n") >= least_count)
    # Ids follow the order of the words, so that the smallest id is the smallest word.
    words = scratch.keep(counts.orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    near = scratch.keep(words.select("id", "n").join(near_words(words), "id", "left").withColumn(
        "form", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near_id"))))
    formed = near.where("form is not null").select("id", "form", F.col("near_n").alias("form_n"))
    named = words.select("id", "word")
    formed = (formed.join(roots(formed), "id").join(named.toDF("form", "_form"), "form").join(named.toDF("root", "_root"), "root")
              .select("id", "_form", "_root", "form_n"))
    return words.join(near.select("id", "n_near"), "id").join(formed, "id", "left").select(
        "word", F.col("_form").alias("form"), F.coalesce("_root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
