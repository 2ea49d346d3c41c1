"""Titles that a language model chose, from the free text of its replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalized_key, strip_ws

#: What may stand around a title on its line: list marks, numbers, stars and quotes.
_AROUND = r"^(?:[-•]\s+|\d+[.)]\s+)?[*_\"“”]*|[*_\"“”:]*$"


def reply_lines(reply: Column) -> Column:
    """The lines of a reply that hold text, without white space around them."""
    return F.filter(F.transform(F.split(reply, r"\r\n?|\n"), strip_ws), lambda line: line != "")


def chosen_titles(replies: DataFrame, titles: DataFrame, seeds: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` catalog titles that replies name: (request_id, feedback, rank, id, title, introduction).

    A line is a title if the catalog has it among titles of the asked kind, whatever its case and the
    marks around it; of several such rows the smallest id counts. Everything else, such as refusals,
    opening sentences and invented titles, is no title. ``seeds`` has the kind and the asked title's id of
    every request (request_id, kind, seed_id); that title is no choice, and a repeated one counts once.
    The line below a title introduces it, unless it is a title itself. Of several replies to one feedback
    the newest that names a title counts.
    """
    lines = (replies.join(seeds, "request_id").select("reply_id", "request_id", "feedback", "kind", "seed_id", F.posexplode(
        reply_lines(F.col("reply"))).alias("place", "line")))
    known = titles.where("title is not null").groupBy(F.col("showType").alias("kind"), normalized_key(F.col("title")).alias("key")).agg(
        F.min("id").alias("id"), F.min_by("title", "id").alias("title"))
    as_written, bare = normalized_key(F.col("line")), normalized_key(F.regexp_replace("line", _AROUND, ""))
    # A title may itself begin with a number or end in a quote: the line as it stands is tried too.
    found = (lines.withColumn("key", F.explode(F.array_distinct(F.array(as_written, bare)))).join(known, ["kind", "key"], "left")
             .groupBy("request_id", "feedback", "reply_id", "seed_id", "place", "line").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "title"))).alias("t")))
    order = Window.partitionBy("reply_id").orderBy("place")
    below = found.withColumn("introduction", F.when(
        F.lead("t.id").over(order).isNull() & ~F.lead("line").over(order).startswith("**"), F.lead("line").over(order)))
    firsts = (below.where("t.id is not null and t.id != seed_id").groupBy("request_id", "feedback", "reply_id", "t.id")
              .agg(F.min(F.struct("place", "t.title", "introduction")).alias("first")))
    newest = firsts.groupBy("request_id", "feedback").agg(F.max("reply_id").alias("reply_id"))
    rank = F.row_number().over(Window.partitionBy("reply_id").orderBy("first.place"))
    return (firsts.join(newest, ["request_id", "feedback", "reply_id"]).withColumn("rank", rank).where(F.col("rank") <= n)
            .select("request_id", "feedback", "rank", "id", "first.title", "first.introduction"))
