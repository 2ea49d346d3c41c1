"""Text statistics for quality rules, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
#: Words in a window whose repetition within a text counts.
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(
            F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, WINDOW))).alias("hash"), i.alias("at")))

    def twice(ordered: Column) -> Column:
        # Equal windows stand side by side once sorted.
        return F.sort_array(F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"])
                                     | (w["hash"] == F.get(ordered, i + 1)["hash"]))["at"])

    whole = F.slice(let(F.transform(words, lambda w: F.xxhash64(w)), windows), 1, F.size(words) - WINDOW + 1)
    covered = F.aggregate(
        let(F.sort_array(whole), twice), F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda a, at: F.struct((a["total"] + F.least(F.lit(WINDOW), at - a["last"])).alias("total"), at.alias("last")),
        lambda a: a["total"])
    return F.when(F.size(words) > WINDOW, covered).otherwise(0).cast("long")


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add one struct column ``_stats`` with the counts named in COUNTS; a null text has none of anything.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line. The struct's name keeps clear of the table's own columns.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    stats = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit("[\\x20\\x09-\\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclaims")))
    return docs.withColumn("_stats", stats)
