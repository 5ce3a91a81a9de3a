"""Removing repeated lines, also those that differ from an earlier line by one character.

Two lines within one edit (a character replaced, added or removed) have a deletion variant in
common. Writing out all variants of all lines would square their length, so lines first have to
agree with another line in one half, then in all but one sixteenth. Only in that segment are
characters left out, and the hashes of the results joined. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialise

SEGMENTS = 16

# Of two lines within one edit, let m be the longer one's length: n or n + 1 for a line of n
# characters. The edit lies before or after the middle, so the other half is equal.
HALVES = """flatten(transform(array(n, n + 1), m -> array(
    xxhash64(0, m, left(line, int(m div 2))),
    xxhash64(1, m, substr(line, int(n - m + m div 2 + 1))))))"""

# The same with segments: a hash of all but the segment from a to b, and what the line has there.
SEGMENT_HOLES = f"""flatten(transform(array(n, n + 1), m -> transform(sequence(0, {SEGMENTS - 1}), s -> struct(
    xxhash64(m, s, left(line, int(s * m div {SEGMENTS})), substr(line, int(n - m + (s + 1) * m div {SEGMENTS} + 1))) AS hole,
    substr(line, int(s * m div {SEGMENTS} + 1), int(n - m + (s + 1) * m div {SEGMENTS} - s * m div {SEGMENTS})) AS segment,
    m = n AS longer))))"""

# The longer line leaves out one character (at ``place``), the shorter one none (place 0).
VARIANTS = """IF(longer,
    transform(sequence(1, length(segment)), i -> struct(i AS place, xxhash64(hole, concat(left(segment, i - 1), substr(segment, i + 1))) AS variant)),
    array(struct(0 AS place, xxhash64(hole, segment) AS variant)))"""


def document_lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, without outer white space: at (doc_id, line number), line, n, id."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (lines.select(F.struct("doc_id", "line_no").alias("at"), F.btrim("line", F.lit(" \t\r")).alias("line"))
            .withColumn("n", F.length("line")).where(F.col("n") > 0).withColumn("id", F.unhex(F.md5("line"))))


def near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """For each different line within one edit of an earlier one: its id and that line's place, ``near``.

    Only lines with ``halves`` take part.
    """
    halves = distinct.select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("half")
    wanted = halves.join(shared, "half", "left_semi").select("id").distinct().join(distinct.select("id", "first"), "id")
    texts = materialise(lines.join(wanted, "id").where("at = first").select("id", "first", "line", "n"), "line_candidates")

    holes = texts.select("id", "first", F.explode(F.expr(SEGMENT_HOLES)).alias("h")).select("id", "first", "h.*")
    shared = holes.groupBy("hole").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("hole")
    variants = materialise(holes.join(shared, "hole", "left_semi").select("id", "first", F.explode(F.expr(VARIANTS)).alias("v"))
                           .select("id", "first", "v.*"), "line_variants")
    # Lines that leave out the same place, or of which one leaves out none, are within one edit.
    # So each needs comparing with the earliest such line only.
    by_place = variants.groupBy("variant", "place").agg(F.min(F.struct("first", "id")).alias("same"))
    by_variant = by_place.groupBy("variant").agg(F.min("same").alias("any"), F.min(F.when(F.col("place") == 0, F.col("same"))).alias("whole"))
    met = variants.join(by_place, ["variant", "place"]).join(by_variant, "variant")
    earlier = F.array("same", "whole", F.when(F.col("place") == 0, F.col("any")))
    pairs = met.select("id", "first", F.explode(earlier).alias("other")).where("other.first < first").select("id", "other").distinct()
    text = texts.select("id", "line")
    other = texts.select(F.col("id").alias("other_id"), F.col("line").alias("other_line"))
    checked = (pairs.join(text, "id").join(other, F.col("other.id") == F.col("other_id"))
               .where(F.levenshtein("line", "other_line", 1).between(0, 1)))
    return checked.groupBy("id").agg(F.min("other.first").alias("near"))


def repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Lines that repeat an earlier one, exactly or but for one character.

    Earlier means a smaller doc_id, or the same one and a smaller line number (from 0). One row
    per repeated line: doc_id, line_no, and the earliest line it repeats, kept_doc_id and
    kept_line_no. Lines under ``min_chars`` characters count as repeated only if they are equal: in
    short ones a single character often makes another word. Blank lines and null texts give no rows.
    """
    lines = document_lines(docs)
    distinct = materialise(lines.withColumn("halves", F.when(F.col("n") >= min_chars, F.expr(HALVES))).groupBy("id").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("times"), F.first("halves").alias("halves")), "distinct_lines")
    near = near_lines(lines, distinct)
    kept = (distinct.select("id", "first", "times").join(near, "id", "left").where("times > 1 OR near IS NOT NULL")
            .select("id", F.least("first", "near").alias("kept")))
    return lines.select("at", "id").join(kept, "id").where("at != kept").select(
        "at.doc_id", "at.line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The documents without their repeated lines. Those with no line of their own go.

    Repeated lines under ``min_chars`` characters are cut only with the whole document: beside other
    lines, they belong to the text. Documents that had no text from the start stay as they are.
    Other columns are kept.
    """
    repeated = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias("_repeated"))
    length = lambda line: F.length(F.btrim(line, F.lit(" \t\r")))
    own = F.filter(F.split("text", "\n"), lambda line, i: (length(line) > 0) & ~F.array_contains("_repeated", i))
    left = F.filter(F.split("text", "\n"), lambda line, i: (length(line) < min_chars) | ~F.array_contains("_repeated", i))
    joined = docs.join(repeated.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")
    return (joined.where(F.col("_repeated").isNull() | (F.size(own) > 0))
            .withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns))
