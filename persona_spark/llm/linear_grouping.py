"""Packing whole documents into as few sequences as possible, by linear grouping.

Only documents longer than a sequence are cut. The number of pieces of each length (at most one
number per length) reaches the driver, which plans for lengths, not for documents:

1. Large pieces are sorted by length and divided into groups of equal size. Within a group all
   lengths count as the longest one.
2. With so few different sizes, every combination that fits a sequence can be listed. A linear
   program finds how often to use each so that all large pieces find a place.
3. The actual lengths take the places of their group's size, which leaves gaps.
4. Small pieces go, longest first, where they leave the least room, and to new sequences when no
   gap is left.

Equal sequences are planned once and counted, so the plan's size depends on the number of
lengths, not on the number of documents. Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialise, python_ready, tokenizer_file

END_OF_TEXT = 1
CACHED_WORDS = 200_000
LARGE_SHARE = 4  # pieces longer than this part of a sequence are large
GROUPS = (6, 12, 24, 48)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, those from 256 on for the other bytes in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class LowerCaseWords:
    """Ids of words of lower-case letters alone, many at a time.

    The tokenizer marks the last byte of a word. Here a zero byte after the word does so: it joins
    that byte before any other two parts join, as those of the lowest rank do first.
    """

    def __init__(self, model: dict):
        import tiktoken

        end, byte = "</w>", byte_of_character()
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        tokens = [c + end for c in byte if byte[c]] + [c for c in byte if byte[c]] + [left + right for left, right in merges]
        as_bytes = [bytes(byte[c] for c in t.removesuffix(end)) + b"\x00" * t.endswith(end) for t in tokens]
        ranks = {t: i for i, t in enumerate(as_bytes)} | {b"\x00": len(tokens)}
        self.encoding = tiktoken.Encoding("lower-case-words", pat_str="[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        self.ends = np.array([t.endswith(end) for t in tokens])

    @staticmethod
    def knows(word: str) -> bool:
        return word.isalpha() and word == word.lower() and (word.isascii() or unicodedata.is_normalized("NFC", word))

    def encode(self, words: list[str]) -> list[bytes]:
        ranks = np.array(self.encoding.encode_ordinary("\x00".join([*words, ""])), np.int64)
        ids, ends = self.ids[ranks].tobytes(), ((np.flatnonzero(self.ends[ranks]) + 1) * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


class WordIds:
    """Ids of a text by a tokenizer that drops white space and case, encoding each different word once.

    ``definition`` is the tokenizer's JSON. No token spans a space or line break, or a letter and
    the punctuation after it, so the ids of a text are those of its parts. Strings that name
    special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.lower_case = LowerCaseWords(json.loads(definition)["model"])
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word and the punctuation at its end."""
        stem = word.rstrip(".,;:!?")
        if not stem or not stem[-1].isalnum():
            return word, ""
        return (stem.lower() if stem.isascii() else stem), word[len(stem):]

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        for known in (self.words, self.stems):
            if len(known) > CACHED_WORDS:
                known.clear()
        if new := {word: self.parts(word) for word in set(words).difference(self.words)}:
            stems = {part for parts in new.values() for part in parts}.difference(self.stems)
            plain = [stem for stem in stems if self.lower_case.knows(stem)]
            self.stems.update(zip(plain, self.lower_case.encode(plain)))
            others = list(stems.difference(plain))
            for stem, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
                self.stems[stem] = np.array(found.ids, "<u4").tobytes()
            for word, (stem, end) in new.items():
                self.words[word] = self.stems[stem] + self.stems[end]
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def whole_pieces(docs: DataFrame, window: int, vocabulary_file: str | None = None) -> DataFrame:
    """Documents' ids, each followed by one end-of-text id 1, cut only where longer than ``window``.

    One row per piece. ``place`` numbers the pieces of one length within the task that wrote them.
    """
    with open(vocabulary_file or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _word_ids(definition.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, task in zip(batch["doc_id"], batch["text"], batch["task"]):
                ids = encoder.encode(text) + end
                for number, at in enumerate(range(0, len(ids), 4 * window)):
                    piece = ids[at:at + 4 * window]
                    length = len(piece) // 4
                    rows.append((doc_id, number, at // 4, length, zlib.crc32(piece), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.spark_partition_id().alias("task"))
    return python_ready(texts).mapInPandas(cut, PIECES)


def grouped_sizes(counts: np.ndarray, smallest: int, groups: int) -> np.ndarray:
    """For each length from ``smallest`` on, the longest length of its group; 0 for the others.

    Groups hold about equally many pieces, except where one length fills more than a group.
    """
    total = int(counts[smallest:].sum())
    size_of = np.zeros(len(counts), np.int64)
    longest, taken = 0, 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        if counts[length]:
            if not longest or taken * groups >= total:
                longest, taken = length, 0
            size_of[length] = longest
            taken += int(counts[length])
    return size_of


def configurations(sizes: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill a sequence with the given sizes, as how often each size is used."""
    found: list[list[int]] = []

    def extend(used: list[int], first: int, room: int) -> None:
        for i in range(first, len(sizes)):
            if sizes[i] <= room:
                more = used.copy()
                more[i] += 1
                found.append(more)
                extend(more, i, room - int(sizes[i]))

    extend([0] * len(sizes), 0, window)
    return np.array(found, np.int64).reshape(-1, len(sizes))


def fewest_sequences(ways: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often to use each configuration so that every size is used ``wanted`` times, with the
    fewest sequences.

    The linear program is solved by the simplex method, starting from sequences of one size each. It
    leaves at most one configuration per size, whose repeats are rounded down. Tiny differences
    in ``wanted`` keep it from going round in circles at ties.
    """
    n = len(wanted)
    wanted = wanted * (1 + 1e-9 * np.arange(n))
    basis = [int(np.argmax(np.where((ways.sum(axis=1) == ways[:, i]), ways[:, i], 0))) for i in range(n)]
    while True:
        inverse = np.linalg.inv(ways[basis].T.astype(float))
        repeats = np.maximum(inverse @ wanted, 0)
        gain = ways @ inverse.sum(axis=0) - 1
        best = int(np.argmax(gain))
        if gain[best] < 1e-9:
            break
        change = inverse @ ways[best]
        steps = np.full(n, np.inf)
        np.divide(repeats, change, out=steps, where=change > 1e-9)
        basis[int(np.argmin(steps))] = best
    x = np.zeros(len(ways), np.int64)
    x[basis] = np.floor(repeats + 1e-6)
    return x


class Gaps:
    """Planned sequences by the room left in them: lengths so far, and how many such sequences."""

    def __init__(self, window: int):
        self.window = window
        self.by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def add(self, lengths: tuple[int, ...], repeats: int) -> None:
        if repeats:
            self.by_room.setdefault(self.window - sum(lengths), []).append((lengths, repeats))

    def best_fit(self, length: int, pieces: int) -> None:
        """Put pieces of one length where they leave the least room, or in new sequences."""
        rooms = [room for room in self.by_room if room >= length]
        heapq.heapify(rooms)
        while pieces:
            room = heapq.heappop(rooms) if rooms else self.window
            each = room // length
            alike = self.by_room.pop(room, None) if room < self.window else [((), -(-pieces // each))]
            while alike:
                lengths, repeats = alike.pop()
                full = min(repeats, pieces // each)
                self.add(lengths + (length,) * each, full)
                pieces -= full * each
                if full < repeats:
                    self.add(lengths + (length,) * pieces, int(pieces > 0))
                    self.add(lengths, (repeats - full - int(pieces > 0)) if lengths else 0)
                    pieces = 0
                    for rest in alike:
                        self.add(*rest)
                    break

    def sequences(self) -> list[tuple[tuple[int, ...], int]]:
        return [plan for room in sorted(self.by_room) for plan in self.by_room[room]]


Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(counts: np.ndarray, window: int, groups: int) -> Plan:
    """Lengths that share a sequence, and how many sequences look like that; they use up ``counts``."""
    left = counts.astype(np.int64).copy()
    gaps = Gaps(window)
    gaps.add((window,), int(left[window]))
    left[window] = 0
    large = window // LARGE_SHARE + 1
    size_of = grouped_sizes(left, large, groups)
    sizes = np.unique(size_of[size_of > 0])[::-1]
    if len(sizes):
        ways = configurations(sizes, window)
        repeats = fewest_sequences(ways, np.array([left[size_of == size].sum() for size in sizes]))
        waiting = {size: [length for length in np.flatnonzero(size_of == size).tolist() if left[length]] for size in sizes.tolist()}
        for i in np.flatnonzero(repeats):
            places = np.repeat(sizes, ways[i]).tolist()
            todo = int(repeats[i])
            while todo:
                lengths, free = [], left.copy()
                for size in places:
                    while not free[waiting[size][-1]]:
                        waiting[size].pop()
                    lengths.append(waiting[size][-1])
                kinds, each = np.unique(lengths, return_counts=True)
                alike = int(min(todo, (left[kinds] // each).min()))
                if not alike:  # the last pieces of a length share a sequence with the next one
                    lengths = []
                    for size in places:
                        length = next(n for n in reversed(waiting[size]) if free[n])
                        free[length] -= 1
                        lengths.append(length)
                    kinds, each = np.unique(lengths, return_counts=True)
                    alike = 1
                left[kinds] -= alike * each
                gaps.add(tuple(lengths), alike)
                todo -= alike
    for length in np.flatnonzero(left)[::-1].tolist():
        gaps.best_fit(length, int(left[length]))
    return gaps.sequences()


def shortest_plan(counts: np.ndarray, window: int) -> Plan:
    """The plan with the fewest sequences of several numbers of groups.

    Many groups waste little room within large pieces' sequences; few leave gaps that small pieces fill better.
    """
    return min((plan_sequences(counts, window, groups) for groups in GROUPS), key=lambda plan: sum(repeats for _, repeats in plan))


def _places(plan: Plan) -> pd.DataFrame:
    """Which pieces of each length, by number, go to which sequences and at what offset."""
    rows, first = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows.append((length, repeats, first, offset))
            offset += length
        first += repeats
    places = pd.DataFrame(rows, columns=["length", "repeats", "first", "offset"]).astype("int64").sort_values("length", kind="stable")
    places["number"] = places.groupby("length")["repeats"].cumsum() - places["repeats"]
    return places


def pack_whole_documents(docs: DataFrame, window: int = 4096, vocabulary_file: str | None = None) -> DataFrame:
    """Pack all documents (doc_id, text) into few sequences of at most ``window`` tokens.

    One row per piece: doc_id, piece (from 0), start, length, crc32 of its ids, sequence_id and
    the offset there. Null texts count as empty, which leaves the end-of-text id alone. Repeated
    doc_ids are packed as separate documents, empty tables give no rows, and other columns are
    ignored.
    """
    pieces = materialise(whole_pieces(docs, window, vocabulary_file), "whole_pieces")
    by_task = materialise(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths_by_task")
    counts = np.zeros(window + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    places = _places(shortest_plan(counts, window))
    step = int(counts.max()) + 1
    keys = (places["length"] * step + places["number"]).to_numpy(np.int64)
    first, number, offset = (places[c].to_numpy(np.int64) for c in ("first", "number", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = (batch.pop("place") + batch.pop("before")).to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() * step + own, side="right") - 1
            batch["sequence_id"] = first[at] + own - number[at]
            batch["offset"] = offset[at]
            yield batch

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", "place", "before")
    return numbered.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
