"""Frequent phrases whose words belong together, from a weighted de Bruijn graph of words.

A graph of order k has phrases of k - 1 words as nodes and phrases of k words as edges between
the nodes that overlap. Only edges are counted in the texts, and with them the shorter phrases
that end a piece of text. The count of any shorter phrase follows from these: it is the flow out
of its nodes, plus the pieces that end with it.

The graph grows in rounds (words, pairs, then the full order). What is too rare in one round
breaks the texts there in the next, so long phrases are only counted where all their parts are
frequent. Pairs are counted by hash, as they only serve to break texts, and what is frequent travels as
a bit table of fixed size. Rare phrases that slip through are counted exactly in the last round
and then dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import materialise, python_ready, shuffles_released

TO_WORDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
END = b"\xff"  # stands between pieces; never a byte of UTF-8
BLOCK_BYTES = 8_000_000
FILTER_BITS = 26
SLICE_BITS = 16


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return codes ^ (codes >> np.uint64(33))


def word_codes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.fromiter((zlib.crc32(w, seed) for w in words), np.uint64, len(words))


def phrase_codes(codes: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, given the codes of their first, second, ... words."""
    code = np.zeros(len(codes[0]), np.uint64)
    for following in codes:
        code = mixed(code * np.uint64(3) + following)
    return code


class Frequent:
    """Bit tables of the frequent phrases of each length counted so far."""

    def __init__(self) -> None:
        self.tables: dict[int, np.ndarray] = {}

    def add(self, phrases: DataFrame, length: int) -> None:
        """Set the bits of all phrases (hash ``code``) of one length, slice by slice on the executors."""
        def join(rows: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(1 << SLICE_BITS, np.uint8)
            bits[rows["at"]] = 1
            return pd.DataFrame({"slice": [rows["slice"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})

        place = F.shiftrightunsigned("code", 64 - FILTER_BITS)
        places = phrases.select(place.alias("at")).distinct().select(F.shiftright("at", SLICE_BITS).alias("slice"), (F.col("at") % (1 << SLICE_BITS)).alias("at"))
        table = np.zeros((1 << FILTER_BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
        for row in places.groupBy("slice").applyInPandas(join, "slice long, bits binary").collect():  # the table's fixed size
            table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        self.tables[length] = table.ravel()

    def has(self, codes: list[np.ndarray]) -> np.ndarray:
        at = (phrase_codes(codes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.tables[len(codes)][at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


class Block:
    """The words of some texts of one language.

    ``ids`` has a number per word, 0 where nothing can cross: at the end of a piece and at rare
    words. ``joined`` says whether a word and the next one stand together and are frequent.
    """

    def __init__(self, lang: str, text: bytes, frequent: Frequent):
        spaced = text.translate(TO_WORDS).replace(b"\n", b" \xff ")
        words = pc.split_pattern(pa.array([spaced], pa.large_binary()), b" ").flatten().dictionary_encode()
        self.vocabulary, ids = words.dictionary, words.indices.to_numpy().astype(np.int64) + 1
        plain = self.vocabulary.to_pylist()
        self.codes = np.append(np.uint64(0), word_codes(lang, plain))
        keep = frequent.has([self.codes]) if 1 in frequent.tables else np.ones(len(self.codes), bool)
        keep[1:] &= np.array([w != END for w in plain], bool)
        blank = np.append(False, np.array([w == b"" for w in plain], bool))
        ids = ids[~blank[ids]]
        self.ids = np.append(np.where(keep[ids], ids, 0), 0)
        self.joined = np.append((self.ids[:-1] > 0) & (self.ids[1:] > 0), False)
        if 2 in frequent.tables:
            at = np.flatnonzero(self.joined)
            self.joined[at] = frequent.has([self.codes[self.ids[at]], self.codes[self.ids[at + 1]]])

    def pairs(self) -> pa.RecordBatch:
        """Hashes of the different pairs of words, and how often each stands there."""
        at = np.flatnonzero(self.joined)
        codes, counts = np.unique(phrase_codes([self.codes[self.ids[at]], self.codes[self.ids[at + 1]]]), return_counts=True)
        return pa.record_batch({"code": codes.view(np.int64), "n": counts})

    def edges(self, lang: str, order: int) -> pa.RecordBatch:
        """Different phrases that start at the words, and how often each does.

        A phrase has ``order`` words, or fewer where the piece ends or a rare word or pair breaks it.
        Beyond order 1, words without a successor are left out, as words were counted before.
        """
        starts = np.flatnonzero(self.ids if order == 1 else self.joined)
        ids, joined = np.append(self.ids, np.zeros(order, np.int64)), np.append(self.joined, np.zeros(order, bool))
        columns, unbroken = [ids[starts]], np.ones(len(starts), bool)
        for i in range(1, order):
            unbroken = unbroken & joined[starts + i - 1]
            columns.append(np.where(unbroken, ids[starts + i], 0))
        group = columns[0]
        for column in columns[1:]:
            group = pd.factorize(group * len(self.codes) + column)[0]
        _, first, counts = np.unique(group, return_index=True, return_counts=True)
        parts = [self.vocabulary.take(pa.array(c[first] - 1, mask=c[first] == 0)) for c in columns]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", self.vocabulary.type), null_handling="skip")
        return pa.record_batch({"lang": pa.repeat(lang, len(first)), "phrase": phrases.cast(pa.large_string()).cast(pa.string()), "n": counts})


def from_blocks(texts: DataFrame, frequent: Frequent, count: Callable[[str, Block], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``count`` finds in the texts (lang, text), taken in blocks of one language."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text.encode())
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from (count(k, Block(k, b"\n".join(block), shared.value)) for k, block in waiting.items())
                    waiting, size = {}, 0
        yield from (count(k, Block(k, b"\n".join(block), shared.value)) for k, block in waiting.items())

    return texts.mapInArrow(counted, schema)


def count_edges(texts: DataFrame, order: int, frequent: Frequent) -> DataFrame:
    """Edges of the graph and phrases that end a piece: lang, phrase, n."""
    found = from_blocks(texts, frequent, lambda lang, block: block.edges(lang, order), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def hashed_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, words in batch.groupby("lang")["phrase"]:
            yield pd.DataFrame({"code": phrase_codes([word_codes(lang, [w.encode() for w in words])]).view(np.int64)})


def node_counts(edge_counts: DataFrame, least: int) -> DataFrame:
    """lang, phrase, words and n of all phrases of two words or more that occur ``least`` times.

    What leaves a node, with the pieces that end there, are the edges and ends that start with
    its phrase.
    """
    lengths = F.sequence(F.lit(2), F.size("split"))
    starts = edge_counts.withColumn("split", F.split("phrase", " ")).select("lang", "n", "split", F.explode(lengths).alias("words"))
    return (starts.groupBy("lang", F.array_join(F.slice("split", F.lit(1), F.col("words")), " ").alias("phrase"), "words")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def phrase_counts(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the frequent phrases of up to ``longest`` words, and of all words per language."""
    frequent = Frequent()
    every_word = materialise(count_edges(texts, 1, frequent), "word_counts")
    words = every_word.where(F.col("n") >= least)
    frequent.add(words.mapInPandas(hashed_words, "code long"), 1)
    if longest > 2:
        pairs = from_blocks(texts, frequent, lambda lang, block: block.pairs(), "code long, n long")
        frequent.add(pairs.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least), 2)
    longer = materialise(node_counts(count_edges(texts, longest, frequent), least), "phrase_counts")
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("total"))
    return words.withColumn("words", F.lit(1)).unionByName(longer), totals


def compacted(counts: DataFrame) -> DataFrame:
    """The phrases left when unary paths are merged.

    A phrase that always continues with the same word, or always follows the same one, is a node with
    a single edge that carries its whole flow. It merges into that edge, the longer phrase.
    """
    split = F.split("phrase", " ")
    parts = F.array(F.array_join(F.slice(split, F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice(split, F.lit(2), F.col("words") - 1), " "))
    edges_ = counts.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "n").distinct()
    return counts.join(edges_, ["lang", "phrase", "n"], "left_anti")


def exact_score(a: Column, total: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * total / (left * right)) in whole numbers of up to 38 digits."""
    a, total, left, right = (c.cast("decimal(38,0)") for c in (a, total, left, right))
    return F.call_function("div", a * total * F.lit(1000).cast("decimal(38,0)"), left * right)


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language whose words occur together far more often than by chance.

    ``docs`` has text and lang. A-Z are lower-cased; pieces end at .,;:!? and line breaks, words
    at spaces and tabs. A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is
    scored by its weakest cut into two parts, which occur l and r times: 1000 * a * n / (l * r),
    rounded down, where n counts the language's words. Phrases that only ever occur within a
    longer one of the same count are left to that one. Columns: lang, rank, phrase, a, l, r, n, score.

    Null languages count as ``und``, null texts as empty. Repeated rows count again; empty tables
    give no rows, and other columns are ignored. Ties go by count, then by the phrase's bytes.
    """
    texts = python_ready(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null"))
    with shuffles_released(docs.sparkSession):
        counts, totals = phrase_counts(texts, longest, least)
    split = F.split("phrase", " ")
    cuts = compacted(counts.where("words > 1")).select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
    parts = counts.select("lang", "phrase", "n")
    scored = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(totals, "lang")
              .withColumn("score", exact_score(F.col("a"), F.col("total"), F.col("l"), F.col("r"))))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
