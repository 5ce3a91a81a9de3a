"""Finding benchmark passages in documents, even with small edits.

A passage of m characters that occurs with at most k edits shares m + 1 - q(k + 1) character
q-grams or more with the document, all within k + 1 neighbouring diagonals (offset in the
document minus offset in the passage). Shared q-grams are counted in overlapping bands of
diagonals; bands that reach the bound are verified by aligning the passage within the band.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import python_ready

Q = 10
FILTER_BITS = 22
BLOCK_CHARS = 4_000_000


def code_points(text: str) -> np.ndarray:
    """Lower-case code points, one per character of the text, with every white space as a space."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)


def grams(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all q-grams, by start."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = codes[:n].astype(np.uint64)
    for i in range(1, Q):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[i:n + i]
    return h ^ (h >> np.uint64(29))


def edits_in_band(passage: np.ndarray, text: np.ndarray, shift: int, width: int) -> tuple[int, int, int]:
    """Fewest edits that turn the passage into some stretch of ``text``, and that stretch.

    Only diagonals from ``shift`` to ``shift + width - 1`` are aligned. Returns (edits, start, end).
    """
    m, big = len(passage), 1 << 20
    steps = np.arange(width)
    columns = steps + shift
    cost = np.where((columns >= 0) & (columns <= len(text)), 0, big)
    begin = columns.copy()
    for i in range(m):
        at = steps + shift + i  # the text character aligned with passage character i
        inside = (at >= 0) & (at < len(text))
        same = np.zeros(width, bool)
        same[inside] = text[at[inside]] == passage[i]
        replace = np.where(inside, cost + ~same, big)
        skip = np.append(cost[1:] + 1, big)  # passage character without a counterpart
        from_skip = skip < replace
        new = np.where(from_skip, skip, replace)
        origin = np.where(from_skip, np.append(begin[1:], 0), begin)
        # Extra text characters: the best cell to the left plus the distance to it.
        score = new * width - steps * width + steps
        best = np.minimum.accumulate(score - steps) // width
        source = np.maximum.accumulate(np.where(new - steps == best, steps, 0))
        cost = np.minimum(best + steps, big)
        begin = origin[source]
        cost = np.where((at + 1 >= 0) & (at + 1 <= len(text)), cost, big)
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end + shift + m


def unedited_in_band(passage: np.ndarray, text: np.ndarray, shift: int, width: int) -> int | None:
    """Where the passage first stands in ``text`` as it is, on the same diagonals as ``edits_in_band``."""
    first = max(shift, 0)
    part, wanted = text[first:max(first, shift + width - 1 + len(passage))].tobytes(), passage.tobytes()
    at = part.find(wanted)
    while at % passage.itemsize and at >= 0:
        at = part.find(wanted, at + 1)
    return None if at < 0 else first + at // passage.itemsize


@dataclass
class PassageIndex:
    """q-grams of a block of passages: sorted hashes with passage number and offset."""

    items: list[int]
    passages: list[np.ndarray]
    edit_share: float

    def __post_init__(self) -> None:
        hashes = [grams(p) for p in self.passages]
        number = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        offset = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])
        every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes, self.number, self.offset = every[order], number[order], offset[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        length = np.array([len(p) for p in self.passages], int)
        most = np.maximum(0, (length - Q) // Q)  # beyond that the bound would fall below one
        self.edits = np.minimum((length * self.edit_share).astype(int), most)
        self.bound = np.maximum(1, length + 1 - Q * (self.edits + 1))

    def bands(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage number, first diagonal, width) of the bands that share enough q-grams."""
        h = grams(codes)
        at = np.flatnonzero(self.present[h >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, h[at], "left")
        times = np.searchsorted(self.hashes, h[at], "right") - low
        at = np.repeat(at, times)
        if not len(at):
            return []
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(at))
        number, diagonal = self.number[entry], at - self.offset[entry]
        step = self.edits[number] + 1
        band = diagonal // step
        # Bands are two steps wide and start at every step, so any k + 1 diagonals lie in one.
        low, span = int(band.min()) - 1, int(band.max() - band.min()) + 2
        places, which = np.unique(np.concatenate([number * span + band - low, number * span + band - 1 - low]), return_inverse=True)
        most = int(self.offset.max()) + 1
        grams_shared = np.unique(which * most + np.tile(self.offset[entry], 2))  # each q-gram of the passage counts once
        counts = np.bincount(grams_shared // most, minlength=len(places))
        passage, band = places // span, places % span + low
        enough = counts >= self.bound[passage]
        step = self.edits[passage[enough]] + 1
        return list(zip(passage[enough].tolist(), (band[enough] * step).tolist(), (2 * step).tolist()))

    def matches(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every passage found; of overlapping finds the best."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for p, shift, width in self.bands(codes):
            start = unedited_in_band(self.passages[p], codes, shift, width)
            if start is None:
                edits, start, end = edits_in_band(self.passages[p], codes, shift, width)
            else:
                edits, end = 0, start + len(self.passages[p])
            if edits <= self.edits[p]:
                found.setdefault(p, []).append((edits, start, end))
        kept = []
        for p, spans in found.items():
            chosen: list[tuple[int, int, int]] = []
            for edits, start, end in sorted(set(spans)):
                at = bisect_left(chosen, (start, end))  # chosen stretches are in order and don't overlap
                if (at == 0 or chosen[at - 1][1] <= start) and (at == len(chosen) or chosen[at][0] >= end):
                    chosen.insert(at, (start, end, edits))
            kept += [(self.items[p], *span) for span in chosen]
        return sorted(kept)


def passage_blocks(benchmark: DataFrame, edit_share: float) -> Iterator[PassageIndex]:
    """Indexes over consecutive passages of at most about ``BLOCK_CHARS`` characters each."""
    items, passages, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null and item_id is not null")
    for row in rows.distinct().toLocalIterator():
        codes = code_points(row["text"].strip())
        if len(codes) < Q:
            continue
        items.append(row["item_id"])
        passages.append(codes)
        size += len(codes)
        if size >= BLOCK_CHARS:
            yield PassageIndex(items, passages, edit_share)
            items, passages, size = [], [], 0
    if items:
        yield PassageIndex(items, passages, edit_share)


MATCHES = "doc_id long, item_id long, start long, end long, edits long"


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """Where documents (doc_id, text) hold a benchmark passage (item_id, text).

    One row per find: doc_id, item_id, start, end (code points of the document) and edits, at
    most ``edit_share`` of the passage's length and few enough for its q-grams to tell. Letter
    case and the kind of white space don't matter. Null and empty texts match nothing, nor do
    passages under 10 characters. The benchmark is the query set: it is held in blocks of
    bounded size, and documents are read once per block without a shuffle.
    """
    spark = docs.sparkSession
    texts = python_ready(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null"))
    found = spark.createDataFrame([], MATCHES)
    for index in passage_blocks(benchmark, edit_share):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *m) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for m in shared.value.matches(code_points(text))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        found = found.union(texts.mapInPandas(search, MATCHES))
    return found


def drop_documents_with_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """The documents, with all their columns, in which ``find_passages`` finds nothing.

    Rows are filtered where they are, without a shuffle.
    """
    kept = python_ready(docs)
    for index in passage_blocks(benchmark, edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not (t and shared.value.matches(code_points(t))) for t in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept
