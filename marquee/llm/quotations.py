"""Conversations without quotations: replies linked to the messages they quote, in reading order.

Messages quote earlier ones in lines that start with ``>``, once for every level of nesting. Each run
of lines of one level is a passage. Its normalised text is hashed and joined to the first message of
the conversation that wrote that text itself, so a passage is found by its content, however deep it
is nested and however many messages repeat it. A passage that quotes a message in part is found by
its paragraphs and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.quality_stats import let
from marquee.llm.storage import Scratch

MARKS = r"^[ \t]*((?:>[ \t]*)+)"
#: The line that mail programs put above a quotation, at the end of the text before it.
INTRODUCTION = r"(?i)(?:^|\n)[ \t]*(?:on [^\n]{0,200} wrote|[^\n]{0,80} (?:wrote|schrieb|a écrit|escribió))[ \t]*:\s*\z"


def passages(text: Column) -> Column:
    """Runs of lines of equal quotation level: array of (level, text), own words at level 0."""
    lines = F.transform(F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("text")))

    def runs(rows: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: (i == 0) | (
            F.get(rows, i)["level"] != F.get(rows, i - 1)["level"]))
        return let(starts, lambda heads: F.transform(heads, lambda at, i: F.struct(
            F.get(rows, at)["level"].alias("level"),
            F.array_join(F.slice(rows, at + 1, F.coalesce(F.get(heads, i + 1), F.size(rows)) - at)["text"], "\n").alias("text"))))

    return let(lines, runs)


def passage_key(text: Column) -> Column:
    """Hash of a passage's letters and digits in lower case; null if it has none."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.btrim(plain) != "", F.xxhash64(F.btrim(plain)))


def pieces(text: Column) -> Column:
    """A passage whole, its paragraphs and its lines."""
    return F.concat(F.array(text), F.split(text, "\n\\s*\n"), F.split(text, "\n"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """Quoted passages and their sources: (conv_id, turn, place, level, source_turn).

    ``messages`` has one row per conv_id and turn, with its passages in ``parts``. A passage's source is
    the first message of the conversation that wrote it as its own words, whole or as one of its
    paragraphs or lines, if that message came earlier. Without one it is the earlier message that wrote
    most of the passage's own paragraphs and lines first, of several the latest, as repeated lines count
    for the message before; else null. Passages without letters or digits are no quotations.
    """
    parts = messages.select("conv_id", "turn", F.posexplode("parts").alias("place", "part"))
    own = parts.where("part.level = 0").select("conv_id", "turn", F.explode(F.array_distinct(pieces(F.col("part.text")))).alias("text"))
    sources = (own.select("conv_id", passage_key(F.col("text")).alias("key"), "turn").where("key is not null")
               .groupBy("conv_id", "key").agg(F.min("turn").alias("source_turn")))
    quoted = parts.where("part.level > 0").select(
        "conv_id", "turn", "place", "part.level", passage_key(F.col("part.text")).alias("whole"),
        F.explode(F.array_distinct(F.transform(pieces(F.col("part.text")), passage_key))).alias("key"))
    found = quoted.where("whole is not null and key is not null").join(sources, ["conv_id", "key"], "left").withColumn(
        "source_turn", F.when(F.col("source_turn") < F.col("turn"), F.col("source_turn")))
    votes = found.groupBy("conv_id", "turn", "place", "level", "source_turn").agg(
        F.max(F.col("key") == F.col("whole")).alias("whole"), F.count("*").alias("n"))
    best = F.max(F.when(F.col("source_turn").isNotNull(), F.struct("whole", "n", "source_turn")))
    return votes.groupBy("conv_id", "turn", "place", "level").agg(best["source_turn"].alias("source_turn"))


def with_threads(replies: DataFrame) -> DataFrame:
    """Add to every message the turn that opened its thread, and its distance (thread, depth).

    Follows reply_to for all open messages at once, doubling the distance in every round. A message is
    settled once it reaches one whose thread is known, and takes no part in later rounds.
    """
    scratch = Scratch("threads")
    state = scratch.keep(replies.select("*", F.coalesce("reply_to", "turn").alias("thread"),
                                        F.col("reply_to").isNotNull().cast("int").alias("depth")))
    settled, going = state.where("depth = 0"), state.where("depth > 0")
    while not going.isEmpty():
        known = settled.withColumn("_open", F.lit(False)).unionByName(going.withColumn("_open", F.lit(True)))
        above = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_next"),
                             F.col("depth").alias("_more"), "_open")
        after = scratch.keep(going.join(above, ["conv_id", "thread"]).select(
            *replies.columns, F.col("_next").alias("thread"), (F.col("depth") + F.col("_more")).alias("depth"), "_open"))
        settled = settled.unionByName(after.where("not _open").drop("_open"))
        going = after.where("_open").drop("_open")
    return settled


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages without quotations, in reply order: (conv_id, thread, turn, depth, reply_to, role, text, n_quotes).

    A message replies to the source of its first outermost quotation that has one, and otherwise to
    nothing: it opens a thread, named by its turn. Rows are sorted by conversation, thread and turn,
    which puts every reply after what it answers. Of repeated rows of a turn the smallest (role, text)
    stays; rows without conv_id or turn are left out; a null text counts as empty. Lines of a message's own
    keep their indentation, and line ends become line feeds. Other columns are not read.
    """
    single = Scratch("messages").keep(
        messages.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn")
        .agg(F.min(F.struct("role", F.coalesce("text", F.lit("")).alias("text"))).alias("message"))
        .select("conv_id", "turn", "message.role", passages(F.col("message.text")).alias("parts")))
    replies = quotation_links(single).groupBy("conv_id", "turn").agg(
        F.min(F.when(F.col("source_turn").isNotNull(), F.struct("level", "place", "source_turn")))["source_turn"].alias("reply_to"),
        F.count("*").alias("n_quotes"))
    threads = with_threads(single.select("conv_id", "turn").join(replies, ["conv_id", "turn"], "left"))
    own = F.array_join(F.transform("parts", lambda part, i: F.when(part["level"] == 0, F.when(
        i < F.size("parts") - 1, F.regexp_replace(part["text"], INTRODUCTION, "")).otherwise(part["text"]))), "\n")
    # Blank lines around a removed quotation go; a message that quotes nothing stays as it is.
    text = F.when(F.size("parts") > 1, F.regexp_replace(own, r"\A(?:[ \t]*\n)+|\s+\z", "")).otherwise(own)
    return single.join(threads, ["conv_id", "turn"]).orderBy("conv_id", "thread", "turn").select(
        "conv_id", "thread", "turn", "depth", "reply_to", "role",
        text.alias("text"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"))
