"""Language identification word by word, with a linear-chain conditional random field.

Every word gets a score per language from its affixes, character trigrams and, for frequent
words, itself. Learned transitions between neighbouring words make a change of language cost
something. Forward-backward turns both into a probability per word and language, so text that
switches languages is labelled piece by piece. A document's language is the one with the
largest mean probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, python_ready

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 15
SLOTS = 16
CACHED_WORDS = 400_000
GROUP_CELLS = 200_000
SLICE_ROWS = 2_000
UNKNOWN = "und"


class FeatureNumbers(dict):
    """Number of a feature by its name, hashed once."""

    def __missing__(self, name: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[name] = n = zlib.crc32(name.encode("utf-8", "surrogatepass")) % (FEATURES - 1) + 1
        return n


NUMBERS = FeatureNumbers()


def word_features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features: prefixes and suffixes of 1 to 3 letters, up to eight trigrams, the word if frequent."""
    marked = f"<{word}>"
    names = [f"p{word[:1]}", f"p{word[:2]}", f"p{word[:3]}", f"s{word[-1:]}", f"s{word[-2:]}", f"s{word[-3:]}",
             f"w{word}" if word in lexicon else "unlisted"]
    names += {marked[i:i + 3] for i in range(min(8, len(marked) - 2))}
    return [NUMBERS[n] for n in names]


def feature_matrix(words: list[str], lexicon: frozenset[str]) -> np.ndarray:
    """One row of ``SLOTS`` feature numbers per word, filled up with 0."""
    rows = [(word_features(w, lexicon) + [0] * SLOTS)[:SLOTS] for w in words]
    return np.array(rows, np.int32).reshape(len(words), SLOTS)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals (step, sequence, label) and, if asked to ``count``, expected transitions of all sequences.

    ``scores`` has the same shape; steps from a sequence's length on are padding and get 0.
    """
    steps, sequences, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (ahead[t - 1] @ move) * local[t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    back, counts = np.ones((sequences, labels), local.dtype), np.zeros((labels, labels))
    marginals = np.zeros_like(local)
    for t in range(steps - 1, -1, -1):
        inside = (t < lengths)[:, None]
        p = ahead[t] * back
        marginals[t] = np.where(inside, p / p.sum(axis=1, keepdims=True), 0)
        if t:
            after = local[t] * back
            if count:
                both = ahead[t - 1][:, :, None] * move * after[:, None, :]
                counts += (both / both.sum(axis=(1, 2), keepdims=True) * inside[:, :, None]).sum(axis=0)
            b = after @ move.T
            back = np.where(inside, b / b.sum(axis=1, keepdims=True), 1)
    return marginals, counts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: frozenset[str]

    def __post_init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Forget all words seen so far."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "scores")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.forget()

    def word_scores(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Row numbers in ``scores`` of every text's words; new words are scored first."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.known]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.scores = np.concatenate([self.scores, self.weights[feature_matrix(part, self.lexicon)].sum(axis=1)])
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def marginals(self, texts: list[list[str]]) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the text, its words' probabilities per language) of all texts with words."""
        rows = self.word_scores(texts)
        alike: dict[int, list[int]] = {}
        for i, words in enumerate(texts):
            if words:
                alike.setdefault(len(words).bit_length(), []).append(i)
        for bits, group in alike.items():
            size = max(1, GROUP_CELLS >> bits)  # bounds the padded words held at once
            for at in range(0, len(group), size):
                part = group[at:at + size]
                lengths = np.array([len(rows[i]) for i in part])
                scores = np.zeros((lengths.max(), len(part), len(self.languages)), np.float32)
                for column, i in enumerate(part):
                    scores[:len(rows[i]), column] = self.scores[rows[i]]
                found, _ = forward_backward(scores, lengths, self.transitions)
                yield from ((i, found[:len(rows[i]), column]) for column, i in enumerate(part))

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text with its most probable language."""
        words = WORD.findall(text.lower())
        return [(w, self.languages[k]) for _, p in self.marginals([words]) for w, k in zip(words, p.argmax(axis=1))]

    def languages_of(self, texts: list[str]) -> list[tuple[str, float]]:
        """Per text the language with the largest mean probability, and that probability."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        # Number signs such as ½ count as word characters, so a text may have words but no letter.
        for i, p in self.marginals([WORD.findall(t.lower()) if any(map(str.isalpha, t)) else [] for t in texts]):
            mean = p.mean(axis=0, dtype=np.float64)
            out[i] = (self.languages[int(mean.argmax())], float(min(1.0, mean.max())))
        return out


def fit_sequences(sequences: list[list[str]], labels: list[list[int]], languages: list[str],
                  epochs: int = 8, rate: float = 0.3, least_uses: int = 5) -> LanguageModel:
    """Maximum-likelihood weights and transitions from labelled word sequences, by AdaGrad."""
    counts = Counter(w for s in sequences for w in s)
    lexicon = frozenset(w for w, n in counts.items() if n >= least_uses)
    k = len(languages)
    weights, moves = np.zeros((FEATURES, k), np.float32), np.zeros((k, k), np.float32)
    weight_steps, move_steps = np.full_like(weights, 1e-2), np.full_like(moves, 1e-2)
    features = [feature_matrix(s, lexicon) for s in sequences]
    order = np.random.default_rng(7)
    for _ in range(epochs):
        shuffled = order.permutation(len(sequences))
        for batch in np.split(shuffled, range(64, len(shuffled), 64)):
            lengths = np.array([len(sequences[i]) for i in batch])
            used = np.zeros((lengths.max(), len(batch), SLOTS), np.int32)
            truth = np.zeros((lengths.max(), len(batch), k), np.float32)
            seen = np.zeros((k, k))
            for column, i in enumerate(batch):
                used[:lengths[column], column] = features[i]
                truth[np.arange(lengths[column]), column, labels[i]] = 1
                np.add.at(seen, (labels[i][:-1], labels[i][1:]), 1)
            marginals, expected = forward_backward(weights[used].sum(axis=2), lengths, moves, count=True)
            ids, where = np.unique(used, return_inverse=True)
            slope = np.zeros((len(ids), k), np.float32)
            np.add.at(slope, where.reshape(used.shape), (truth - marginals)[:, :, None, :])
            slope[ids == 0] = 0
            slope -= 1e-3 * weights[ids]
            weight_steps[ids] += slope ** 2
            weights[ids] += rate * slope / np.sqrt(weight_steps[ids])
            slope = (seen - expected).astype(np.float32) - 1e-2 * moves
            move_steps += slope ** 2
            moves += rate * slope / np.sqrt(move_steps)
    return LanguageModel(languages, weights, moves, lexicon)


def fit_languages(docs: DataFrame, per_language: int = 500, excerpt_chars: int = 600) -> LanguageModel | None:
    """Learn from at most ``per_language`` documents (doc_id, text, lang) of each language, by hashed id.

    Held-out ids are never used. Each document gives one excerpt. Training sequences join
    excerpts of one to three documents, which shows the model how languages change within a
    text. Returns None if no document with a language has words.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())
    if not languages:
        return None
    sample = None
    for language in languages:  # each limit is a bounded top-k by hash
        part = usable.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language).select("doc_id")
        sample = part if sample is None else sample.union(part)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - excerpt_chars + 1)).cast("int") + 1
    rows = (docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").join(F.broadcast(sample.distinct()), "doc_id")
            .select("lang", F.substring(F.col("text"), start, F.lit(excerpt_chars)).alias("text")).collect())
    excerpts = sorted((WORD.findall(r["text"].lower()), languages.index(r["lang"])) for r in rows)
    excerpts = [(words, k) for words, k in excerpts if words]
    if not excerpts:
        return None
    pick = np.random.default_rng(11)
    sequences, labels = [], []
    for words, k in excerpts:
        joined, truth = list(words[:40]), [k] * len(words[:40])
        for j in pick.integers(len(excerpts), size=pick.integers(3)):
            more = excerpts[j][0][:int(pick.integers(5, 40))]
            joined += more
            truth += [excerpts[j][1]] * len(more)
        sequences.append(joined)
        labels.append(truth)
    return fit_sequences(sequences, labels, languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and score (0 to 1), from the whole text alone.

    ``und`` with score 0 stands for null texts, texts without letters, and a missing model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[at:at + SLICE_ROWS]
                found = shared.value.languages_of(part["text"].tolist()) if shared.value else [(UNKNOWN, 0.0)] * len(part)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return python_ready(texts).mapInPandas(identify, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.35) -> DataFrame:
    """The documents, with all their columns, whose language reaches ``least_score``.

    Null texts and texts without letters go. Rows are filtered where they are, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = shared.value.languages_of(texts) if shared.value else [(UNKNOWN, 0.0)] * len(texts)
                yield part.filter(pa.array([x != UNKNOWN and p >= least_score for x, p in found], pa.bool_()))
        if shared.value:  # an idle worker would keep the words while later steps need the memory
            shared.value.forget()

    return python_ready(docs).mapInArrow(keep, docs.schema)
