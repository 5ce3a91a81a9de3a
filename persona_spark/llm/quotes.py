"""Conversations from messages that quote each other, without the quotes.

Lines starting with ``>`` are quotes; every further ``>`` is one level deeper. What a message
quotes at the first level, together with everything nested in it, is the message it answers. Normalised
quoted passages are hashed and joined to the hashes of earlier messages. Following the links up
gives each message its conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import id_ranges, materialise

QUOTE = r"^(\s*>)+"
ATTRIBUTION = r"^\s*On .{1,200} wrote:\s*$"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[^>]", ""))


def _digest(lines: Column) -> Column:
    """Hash of the lines' words and quote levels, whatever their case and spacing; null without words."""
    text = F.array_join(F.transform(lines, lambda x: F.concat(F.repeat(F.lit(">"), x["level"]), F.regexp_replace(F.lower(x["words"]), r"\s+", ""))), "\n")
    own = F.filter(lines, lambda x: F.btrim(x["words"]) != "")
    return F.when(F.size(own) > 0, F.xxhash64(F.regexp_replace(text, r"\n>*(?=\n|$)|^>*\n", "")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add to messages (text): ``own_text`` and the hashes of their passages.

    ``whole`` and ``own`` identify the message with and without the quotes in it;
    ``quoted_whole`` and ``quoted_own`` are what the answered message's would be. Lines that only
    announce a quote ("On ... wrote:") are part of neither.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda line: F.struct(
        _level(line).alias("level"), F.regexp_replace(line, QUOTE, "").alias("words"))), lambda x: ~x["words"].rlike(ATTRIBUTION))
    at = lambda level: F.filter("_lines", lambda x: x["level"] == level)
    inner = F.transform(F.filter("_lines", lambda x: x["level"] > 0), lambda x: F.struct((x["level"] - 1).alias("level"), x["words"].alias("words")))
    return messages.withColumn("_lines", lines).withColumns({
        "own_text": F.btrim(F.array_join(F.transform(at(0), lambda x: x["words"]), "\n"), F.lit(" \t\r\n")),
        "whole": _digest(F.col("_lines")), "own": _digest(at(0)), "quoted_whole": _digest(inner),
        "quoted_own": _digest(F.transform(at(1), lambda x: F.struct(F.lit(0).alias("level"), x["words"].alias("words")))),
    }).drop("_lines")


def latest_before(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """For each question (passage, message_id) the latest answer's smaller message_id with that passage.

    Ids are searched range by range, so a passage in very many messages is spread over many tasks:
    first within the question's own range, then in the nearest earlier one that has the passage.
    """
    rows = questions.select("passage", "message_id", F.lit(None).cast("long").alias("found")).union(
        answers.select("passage", "message_id", F.col("message_id")))
    rows = id_ranges(answers, "message_id")[1](rows)
    ends = rows.groupBy("passage", "part").agg(F.max("found").alias("last"))
    before = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("passage", "part", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("passage", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max("found").over(earlier)).where("found is null").join(ends, ["passage", "part"])
            .select("message_id", F.coalesce("near", "carried").alias("parent_id")).where("parent_id is not null"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Build conversations from messages (message_id, text, more columns).

    A smaller message_id means sent earlier. Returns message_id, parent_id, conversation_id (its
    first message), depth (0 for that one), own_text and the other columns. Sorted by
    conversation_id, depth and message_id, every reply follows what it answers. A message
    answers the latest earlier one that equals its whole quote, nested quotes included, or else the
    latest whose own words equal the quote's first level. Messages without a match, and null or empty ones,
    start a conversation. Repeated message_ids keep one row, the first by text. Further columns named like
    a result column are left out.
    """
    others = [c for c in messages.columns if c not in ("message_id", "text", "parent_id", "conversation_id", "depth", "own_text")]
    one = messages.where("message_id is not null").select("message_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    one = one.groupBy("message_id").agg(F.min_by(F.struct("text", "others"), F.coalesce("text", F.lit(""))).alias("m")).select("message_id", "m.*")
    parsed = materialise(parse_quotes(one), "parsed_messages")
    hashes = lambda column: parsed.where(F.col(column).isNotNull()).select("message_id", F.col(column).alias("passage"))
    full = latest_before(hashes("quoted_whole"), hashes("whole")).select("message_id", F.col("parent_id").alias("full"))
    part = latest_before(hashes("quoted_own"), hashes("own")).select("message_id", F.col("parent_id").alias("part"))
    links = materialise(parsed.select("message_id").join(full, "message_id", "left").join(part, "message_id", "left")
                        .select("message_id", F.coalesce("full", "part").alias("parent_id")), "reply_links")

    # Each round doubles how far up a message looks; those that have reached the top stay out of the join.
    paths = links.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                         F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNotNull().alias("open"))
    while not paths.where("open").isEmpty():
        above = paths.select(F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"), F.col("open").alias("_open"))
        further = paths.where("open").drop("open").join(above, "top").select(
            "message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_open").alias("open"))
        paths = materialise(paths.where("NOT open").union(further), "reply_paths")
    return (parsed.join(links, "message_id").join(paths, "message_id")
            .select("message_id", "parent_id", F.col("top").alias("conversation_id"), "depth", *[f"others.{c}" for c in others], "own_text"))
