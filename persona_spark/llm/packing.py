"""Packing tokenised documents into fixed-length training sequences.

Documents are cut at multiples of the window, so every document leaves whole windows and one
shorter tail. Only the histogram of piece lengths (at most ``window`` numbers) reaches the
driver. There, combinations of two or three lengths that fill a window exactly are enumerated,
their repeat counts are fitted to the histogram by non-negative least squares and rounded, and
what is left over is packed greedily. Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialise, python_ready, tokenizer_file

END_OF_TEXT = 0
CACHED_WORDS = 150_000
RANK_GROUP_ROWS = 1_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCachingEncoder:
    """Byte-level BPE ids of a text, encoding each different word only once.

    ``ranks`` is the vocabulary as lines of base64 token and id. Its split rule never joins a
    space with the word before it, so the ids of a text are those of its space-separated words,
    each with its leading space. Texts where a space touches other white space are encoded
    whole. Strings that name special tokens are ordinary text.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        tokens = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(t): int(i) for t, i in tokens})
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        words = text.split(" ")
        first = words.pop(0)
        if first[-1:].isspace():
            return self._ids(text)
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            if not w or w[0].isspace() or w[-1].isspace():
                return self._ids(text)
            known[w] = self._ids(" " + w)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> WordCachingEncoder:
    return WordCachingEncoder(ranks)


PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, window: int = 1024, vocabulary_file: str | None = None) -> DataFrame:
    """Cut every document's ids (its text's, then one end-of-text id 0) into pieces of at most ``window``.

    One row per piece: doc_id, start, length, crc32 of its ids, ids of the whole document. A
    null text counts as empty, which leaves the end-of-text id alone.
    """
    with open(vocabulary_file or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                for at in range(0, n, window):
                    piece = ids[4 * at:4 * (at + window)]
                    rows.append((doc_id, at, len(piece) // 4, zlib.crc32(piece), n))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return python_ready(texts).mapInPandas(cut, PIECE_SCHEMA)


def filling_combinations(present: np.ndarray, window: int) -> np.ndarray:
    """All combinations of two or three present lengths that add up to ``window``.

    One row of three lengths each, longest first; 0 stands for no third piece.
    """
    have = np.zeros(window + 1, bool)
    have[present] = True
    have[0] = True
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[keep], b[keep], c[keep]
    keep = have[a] & have[b] & have[c]
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 6_000) -> np.ndarray:
    """Non-negative repeat counts x minimising ||A x - counts||², by greedy coordinate descent.

    Column i of A says how often each length stands in combination i. Every step solves the
    one coordinate that lowers the error most, which keeps the solution sparse. It ends when no
    coordinate would move by half a sequence, as counts are rounded afterwards.
    """
    x = np.zeros(len(combos))
    if not len(combos):
        return x
    left = counts.astype(float).copy()
    left[0] = 0.0
    a, b, c = combos.T
    norm = ((a == b) * 2.0 + (b == c) * (c > 0) * 2.0 + (a == c) * 2.0) + 2.0 + (c > 0)
    for _ in range(steps):
        move = np.maximum((left[a] + left[b] + left[c]) / norm, -x)
        best = int(np.argmax(move * move * norm))
        if abs(move[best]) < 0.5:
            break
        x[best] += move[best]
        np.subtract.at(left, combos[best], move[best])
        left[0] = 0.0
    return x


def plan_sequences(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; together they use up ``counts``.

    ``counts[l]`` is the number of pieces of length l, for l from 0 to ``window``.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: list[int], wanted: int) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        repeats = int(min(wanted, (left[kinds] // each).min()))
        if repeats > 0:
            left[kinds] -= repeats * each
            plan.append((tuple(sorted(map(int, lengths), reverse=True)), repeats))

    use([window], int(left[window]))
    combos = filling_combinations(np.flatnonzero(left), window)
    x = np.rint(fit_repeats(combos, left))
    for i in np.argsort(-x, kind="stable"):
        if x[i] < 1:
            break
        use([n for n in combos[i] if n], int(x[i]))
    while left.any():
        chosen: list[int] = []
        free, room = left.copy(), window
        while room > 0 and free[:room + 1].any():
            longest = int(np.flatnonzero(free[:room + 1])[-1])
            chosen.append(longest)
            free[longest] -= 1
            room -= longest
        use(chosen, int(left.max()))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences and at what offset."""
    rows, first = [], 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, repeats, first, offset))
            offset += n
        first += repeats
    places = pd.DataFrame(rows, columns=["length", "repeats", "first", "offset"]).sort_values("length", kind="stable")
    places["rank"] = places.groupby("length")["repeats"].cumsum() - places["repeats"]
    return places


def pack_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Give every piece (doc_id, start, length, ...) a ``sequence_id`` and an ``offset`` in it.

    The pieces of a sequence follow each other without gaps and never exceed ``window``.
    ``pieces`` is read three times, so pass a written table. Equal lengths are numbered in
    small hashed groups, so a length that many copies share is spread over many tasks.
    """
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    if not counts.any():
        return pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long"))
    places = _places(plan_sequences(counts, window))
    step = int(counts.max()) + 1
    keys = (places["length"] * step + places["rank"]).to_numpy()
    first, rank, offset = (places[c].to_numpy() for c in ("first", "rank", "offset"))

    groups = F.array([F.lit(int(n) // RANK_GROUP_ROWS + 1) for n in counts])
    hashed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.element_at(groups, F.col("length").cast("int") + 1)))
    sizes = hashed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ranked = (hashed.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).select(*pieces.columns, "_rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(keys, (batch["length"] * step + batch["_rank"]).to_numpy(), side="right") - 1
            batch["sequence_id"] = first[at] + batch.pop("_rank").to_numpy() - rank[at]
            batch["offset"] = offset[at]
            yield batch

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return python_ready(ranked).mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, window: int = 1024, vocabulary_file: str | None = None) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of ``window`` tokens; one row per piece.

    Every id lies in exactly one piece. Empty tables give no rows; repeated doc_ids are packed as
    separate documents; columns other than doc_id and text are ignored.
    """
    return pack_pieces(materialise(token_pieces(docs, window, vocabulary_file), "token_pieces"), window)
