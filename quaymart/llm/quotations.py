"""Conversations from quoted replies: link each message to the one it quotes, and drop the quotes.

Works with DataFrame operations only.  A line's quote level is its number of
leading ``>`` marks.  The passages of a message are, for each level, all of its
lines together, every paragraph, and every single line.  Quoted passages are
normalised, hashed and joined to the earliest message that has the same passage
as its own text; that table has one row for each different passage, so one that
very many messages quote multiplies nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.session import materialize

MARKS = r"^\s*>[\s>]*"


def own_text(text: Column | str) -> Column:
    """A text without its quoted lines and the blank lines around them; empty for null."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(MARKS))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame) -> DataFrame:
    """(id, sent, level, kind, size, passage): quote level, length and hash of every passage that isn't blank.

    kind is 0 for all lines of a level, 1 for a paragraph (lines of one level without a blank one between)
    and 2 for a line.  Case, spaces and line breaks within a passage don't count.
    """
    def line(value: Column) -> Column:
        marks = F.regexp_extract(value, MARKS, 0)
        text = F.trim(F.regexp_replace(F.lower(F.regexp_replace(value, MARKS, "")), r"\s+", " "))
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), text.alias("text"))

    def joined(line: Column, before: Column) -> Column:
        same = (line["level"] == before["level"]) & (line["text"] != "") & (before["text"] != "")
        return F.concat(F.when(same, " ").otherwise(F.concat(F.lit("\n"), line["level"], F.lit(" "))), line["text"])

    def paragraph(text: Column) -> Column:
        return F.struct(F.substring_index(text, " ", 1).cast("int").alias("level"),
                        F.regexp_replace(text, "^[0-9]+ ", "").alias("text"))

    def whole(level: Column) -> Column:
        parts = F.filter("paragraphs", lambda p: (p["level"] == level) & (p["text"] != ""))
        return F.struct(level.alias("level"), F.array_join(F.transform(parts, lambda p: p["text"]), " ").alias("text"))

    def of_kind(kind: int, found: Column) -> Column:
        return F.transform(found, lambda p: F.struct(p["level"].alias("level"), F.lit(kind).alias("kind"),
                                                     p["text"].alias("text")))

    none = F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("text")))
    return (messages.select("id", "sent", F.transform(F.split("text", "\n"), line).alias("lines"))
            .withColumn("text", F.array_join(F.zip_with("lines", F.concat(none, "lines"), joined), ""))
            .withColumn("paragraphs", F.transform(F.split(F.substring("text", 2, 2147483647), "\n"), paragraph))
            .withColumn("levels", F.array_distinct(F.transform("paragraphs", lambda p: p["level"])))
            .select("id", "sent", F.explode(F.concat(
                of_kind(0, F.transform("levels", whole)), of_kind(1, F.col("paragraphs")),
                of_kind(2, F.col("lines")))).alias("found"))
            .select("id", "sent", "found.*").where("text <> ''")
            .select("id", "sent", "level", "kind", F.length("text").alias("size"), F.md5("text").alias("passage")))


def reply_links(messages: DataFrame) -> DataFrame:
    """(id, parent) for each message that quotes an earlier one.

    The parent is a source of the lowest quote level that has one.  There, a source of the whole quote comes
    before one of a paragraph, and that before one of a line.  Of several, it is the one whose passage the
    fewest messages have, then the one with the most quoted text, then the earliest.
    """
    found = passages(messages)
    sources = found.where("level = 0").groupBy("kind", "passage").agg(
        F.min(F.struct("sent", "id")).alias("source"), F.count("*").alias("holders"))
    return (found.where("level > 0").join(sources, ["kind", "passage"])
            .where(F.col("source.sent") < F.col("sent"))
            .groupBy("id", "level", "kind", "source").agg(F.min("holders").alias("holders"), F.sum("size").alias("size"))
            .groupBy("id").agg(F.min(F.struct("level", "kind", "holders", (-F.col("size")).alias("size"),
                                              "source")).alias("best"))
            .select("id", F.col("best.source.id").alias("parent")))


def conversations(messages: DataFrame, id_col: str = "id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """(conversation_id, depth, sent, id, parent, text) of every message, in reply order.

    conversation_id is the message that a chain of replies goes back to, depth the number of replies in
    between, and text the message without quotes.  Within a conversation, rows are in order of depth,
    then time.  Messages that quote nothing known begin a conversation.  Repeated ids keep their rows
    and share their links; rows with a null id or time are returned without links to others.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"),
                           F.coalesce(text_col, F.lit("")).alias("text"))
    links = materialize(reply_links(rows.where("id IS NOT NULL AND sent IS NOT NULL")), "links")
    active, found = links.select("id", F.col("parent").alias("up"), F.lit(1).alias("depth")), []
    known = active
    while not active.isEmpty():  # each round doubles how far up the messages look that have not met their first one
        beyond = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        looked = materialize(active.join(beyond, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "ups")
        found.append(looked.where("NOT moved").drop("moved"))
        active = looked.where("moved").drop("moved")
        known = reduce(DataFrame.unionByName, found, active)
    ups = known
    return (rows.join(ups.select("id", "up", "depth"), "id", "left").join(links, "id", "left")
            .select(F.coalesce("up", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "sent", "id", "parent", own_text(F.col("text")).alias("text"))
            .orderBy("conversation_id", "depth", "sent", "id"))
