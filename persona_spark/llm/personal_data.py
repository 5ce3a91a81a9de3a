"""Personal data in text: exact formats first, then identifiers found by their contexts.

E-mail addresses, IP addresses, card and phone numbers in standard form are the seeds. Their
neighbouring words are lexical patterns. Spark scores the graph of patterns and the identifiers
they surround: a pattern is as good as the share of known identifiers among what it surrounds,
an identifier as good as its patterns. After a few rounds, good patterns point out identifiers
that no format describes, such as a phone number in a local notation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialise, python_ready

KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile(r"[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The rest of a word from its first digit, or from its first other character between two letters.
IDENTIFIER = re.compile(r"(?:[0-9]|(?<=[^\W\d_])(?:[^\w\s]|_)+(?=[^\W\d_]))\S*")
DIGIT_GROUPS = re.compile(r"(?<![0-9])\(?[0-9]++(?:[ ()-]{1,3}[0-9]++)+")
EDGES = ".,;:!?()[]{}<>\"'|"


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything in standard form, in that order; ends are exclusive."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the two words before it, and the words on both sides."""
    before = text[max(0, start - 80):start].lower().split()[-2:]
    after = text[end:end + 40].lower().split()[:1]
    found = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def words(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit, or with another character between letters, without punctuation around them."""
    done = 0
    for m in IDENTIFIER.finditer(text):
        start, end = m.span()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = end
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        yield start, end


def digit_groups(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digit groups with spaces, brackets or hyphens between them."""
    for m in DIGIT_GROUPS.finditer(text):
        yield m.start() + (m[0][0] == "(" and ")" not in m[0]), m.end()


def unknown(spans: Iterable[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans of 5 to 64 characters that touch no known one; both are sorted."""
    i = 0
    for start, end in spans:
        while i < len(known) and known[i][1] <= start:
            i += 1
        if 5 <= end - start <= 64 and (i == len(known) or known[i][0] >= end):
            yield start, end


def identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int | None]]:
    """Possible identifiers outside the known spans: start, end, and for a word in a run of digit groups the run's start."""
    known = sorted((a, b) for a, _, b in known)
    runs, i = [x for x in unknown(digit_groups(text), known) if " " in text[x[0]:x[1]]], 0
    yield from ((a, b, None) for a, b in runs)
    for start, end in unknown(words(text), known):
        while i < len(runs) and runs[i][1] <= start:
            i += 1
        yield start, end, runs[i][0] if i < len(runs) and runs[i][0] < end else None


SPAN = "struct<start:long,kind:int,end:long>"
FOUND_SCHEMA = (f"doc_id long, spans array<{SPAN}>, "
                "mentions array<struct<start:long,end:long,run:long,kind:int,instance:string,patterns:array<string>>>")


def _read_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            spans = format_spans(text)
            mentions = [(a, b, None, kind, text[a:b].lower(), contexts(text, a, b)) for a, kind, b in spans if b - a <= 64]
            mentions += [(a, b, run, None, text[a:b].lower(), contexts(text, a, b)) for a, b, run in identifiers(text, spans)]
            rows.append((doc_id, [dict(start=a, kind=k, end=b) for a, k, b in spans],
                         [dict(start=a, end=b, run=r, kind=k, instance=i, patterns=p) for a, b, r, k, i, p in mentions]))
        yield pd.DataFrame(rows, columns=["doc_id", "spans", "mentions"])


def can_be(kind: str) -> Column:
    """Whether the column ``instance`` can be of a kind: only e-mail addresses do without digits."""
    return (F.col(kind) == KINDS.index("email")) | F.col("instance").rlike("[0-9]")


def score_patterns(links: DataFrame, rounds: int = 3, least_seeds: int = 5) -> DataFrame:
    """Score (pattern, kind) from distinct ``links`` of pattern, instance and kind (null: unknown).

    Only patterns around at least ``least_seeds`` different known identifiers of a kind take
    part. Each round sets a pattern's score to the mean score of its instances, and an unknown
    instance's score to the mean of its patterns; known ones keep 1 for their kind and 0 for others.
    """
    seeded = (links.where("kind is not null").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
              .where(F.col("seeds") >= least_seeds).select("pattern", F.col("kind").alias("target")))
    graph = materialise(links.join(seeded, "pattern").where(F.col("kind").isNotNull() | can_be("target")).select(
        "pattern", "target", "instance", F.when(F.col("kind").isNotNull(), (F.col("kind") == F.col("target")).cast("double")).alias("known")),
        "pattern_graph")
    scores = graph.groupBy("pattern", "target").agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("score"))
    for _ in range(rounds):
        instances = (graph.where("known is null").join(scores, ["pattern", "target"])
                     .groupBy("instance", "target").agg(F.avg("score").alias("belief")))
        scores = materialise(
            graph.join(instances, ["instance", "target"], "left").groupBy("pattern", "target")
            .agg(F.avg(F.coalesce("known", "belief", F.lit(0.0))).alias("score")), "pattern_scores")
    return scores.withColumnRenamed("target", "kind")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, confidence: float = 0.8) -> DataFrame:
    """Per document (doc_id, text): doc_id, ``format_spans`` and ``spans`` (arrays of start, kind, end).

    ``spans`` adds to the standard formats the identifiers whose patterns score at least
    ``confidence`` for a kind; an identifier fitting several kinds gets the best one. Offsets are
    code points. Null and empty texts have no spans; every input row gives one row. Repeated
    doc_ids share what the contexts add, so ids should be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    read = materialise(python_ready(texts).mapInPandas(_read_text, FOUND_SCHEMA), "personal_data")
    mentions = read.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    uses = mentions.withColumn("pattern", F.explode("patterns"))
    scores = score_patterns(uses.select("pattern", "instance", "kind").distinct()).where(F.col("score") >= confidence)
    span = F.struct("start", "kind", "end")
    added = (uses.where("kind is null").select("doc_id", "start", "end", "run", "instance", "pattern")
             .join(scores.select("pattern", "kind", "score"), "pattern").where(can_be("kind"))
             .groupBy("doc_id", "start", "end", "run").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
             # A whole run of digit groups takes the place of the words in it.
             .groupBy("doc_id", F.coalesce("run", "start")).agg(F.max(F.when(F.col("run").isNull(), span)).alias("whole"), F.collect_list(span).alias("parts"))
             .groupBy("doc_id").agg(F.flatten(F.collect_list(F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.col("parts")))).alias("added")))
    both = F.concat("spans", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))
    return read.select("doc_id", "spans").join(added, "doc_id", "left").select(
        "doc_id", F.col("spans").alias("format_spans"), F.array_sort(both).alias("spans"))
