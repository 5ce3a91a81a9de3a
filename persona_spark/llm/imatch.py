"""I-Match fingerprints: the mid-frequency terms of a text, hashed over randomised lexicon subsets.

The lexicon holds the terms whose document frequency lies in a band, so neither function words
nor names and typing errors count. Each of several random hash orders nests the lexicon into
ever smaller subsets. A fingerprint part is the hash of a text's sorted terms in the smallest
subset that still has one. Texts sharing many terms thus share many parts, at any length.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_ranges, python_ready

TERM = re.compile(r"\w+")
PARTS = 32
HELD_TERMS = 300_000


def terms(text: str) -> set[str]:
    return set(TERM.findall(text.lower()))


def lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.1) -> list[str]:
    """Sorted terms found in a share of all documents within the band, and in two documents at least.

    As no document can hold more terms than it has, the list is at most the mean number of
    different terms per document divided by ``least_share``, however many documents there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(terms(text))
                if len(held) > HELD_TERMS:
                    yield pd.DataFrame(held.items(), columns=["term", "n"])
                    held = Counter()
        yield pd.DataFrame(held.items(), columns=["term", "n"]).astype({"term": "object", "n": "int64"})

    total = docs.count()
    counts = (python_ready(docs.where("text is not null").select("text")).mapInPandas(count, "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    band = counts.where(F.col("n").between(max(2, int(np.ceil(least_share * total))), max(2, int(most_share * total))))
    return sorted(r["term"] for r in band.select("term").collect())


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprinter:
    """Fingerprints over a fixed lexicon: ``PARTS`` hashes of 32 bits each."""

    def __init__(self, words: Iterable[str]):
        self.index = {w: i for i, w in enumerate(words)}
        self.hashes = _mixed(np.array([xxhash.xxh64_intdigest(w) for w in self.index], np.uint64))
        salts = _mixed(np.arange(1, PARTS + 1, dtype=np.uint64))
        orders = [_mixed(self.hashes ^ s) for s in salts]
        # The subset a term still belongs to: each is half as large as the one before.
        self.depth = np.array([np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) for x in orders], np.uint8)

    def parts(self, text: str) -> np.ndarray:
        """The fingerprint's hashes; a text without lexicon terms is hashed by all its terms."""
        found = terms(text)
        at = sorted(self.index[t] for t in found if t in self.index)
        if not at:
            whole = xxhash.xxh64_intdigest(" ".join(sorted(found))) if found else 0
            return np.full(PARTS, whole & 0xFFFFFFFF, np.uint32)
        depth = self.depth[:, at]
        chosen = depth == depth.max(axis=1, keepdims=True)
        return (_mixed((chosen * self.hashes[at]).sum(axis=1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=1)
def _fingerprinter(words: tuple[str, ...]) -> Fingerprinter:
    return Fingerprinter(words)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal parts, 0 to 1."""
    return float((a == b).mean())


def by_descending_id(docs: DataFrame) -> DataFrame:
    """Documents in partitions sorted by descending doc_id, each followed by its successor's row.

    Columns: part, borrowed, doc_id, text. Every part ends with a borrowed copy of the first
    document of the next one (the last part's is the very first document). Only the part
    bounds and one id per part reach the driver.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n, with_part = id_ranges(rows, "doc_id")
    tops = sorted((r["part"], r["top"]) for r in with_part(rows.select("doc_id")).groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    lends = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    lent = docs.sparkSession.createDataFrame(lends, "doc_id long, to int")
    own = F.struct(F.col("part"), F.lit(0).alias("borrowed"))
    copies = F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("to").alias("part"), F.lit(1).alias("borrowed"))))
    dealt = with_part(rows).join(F.broadcast(lent), "doc_id", "left").select(F.explode(copies).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
    return dealt.repartitionById(n, "part").sortWithinPartitions("part", "borrowed", F.desc("doc_id"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_documents(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.1) -> DataFrame:
    """Fingerprint every document (doc_id, text) and an edited form of its text.

    The edit replaces the last half of the text's code points (rounded down) by the first as
    many of the next document's, in descending doc_id; after the last comes the first. Returns
    per document: doc_id, n_chars, the edited text's sha256, both fingerprints in hexadecimal,
    and how alike the document's fingerprint is to the edited one and to the next document's.
    Null texts count as empty, and texts without terms all share one fingerprint.
    """
    rows = by_descending_id(docs) if docs.take(1) else None
    if rows is None:
        return docs.sparkSession.createDataFrame([], RESULT)
    words = docs.sparkSession.sparkContext.broadcast(tuple(lexicon(docs, least_share, most_share)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = _fingerprinter(words.value).parts
        held = None
        for batch in batches:
            out = []
            for borrowed, doc_id, text in zip(batch["borrowed"], batch["doc_id"], batch["text"]):
                own = parts(text) if held or not borrowed else None
                if held:
                    before, before_text, before_parts = held
                    n = len(before_text)
                    edited = before_text[:n - n // 2] + text[:n // 2]
                    changed = parts(edited)
                    out.append((before, n, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                before_parts.tobytes().hex(), changed.tobytes().hex(),
                                likeness(before_parts, changed), likeness(before_parts, own)))
                held = None if borrowed else (doc_id, text, own)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    return python_ready(rows).mapInPandas(compare, RESULT)
