"""Text quality from compression: does a text shrink more with good or with bad examples at hand?

Two zstandard dictionaries are made from excerpts of good and of bad labelled texts. A text is
compressed with each; the difference of the two sizes, divided by their sum, is high for texts
that resemble the good ones. A logistic curve fitted on further labelled excerpts turns it into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, python_ready

BLOCK = 2_048
SAMPLE_BYTES = 1_024


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float
    level: int = 3


def build_dictionary(texts: list[bytes], size: int = 32_000) -> bytes:
    """A zstandard dictionary trained on the texts; too few of them serve as they are."""
    import zstandard

    samples = [t[i:i + SAMPLE_BYTES] for t in texts for i in range(0, len(t), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[:size]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes, level: int):
    import zstandard

    settings = {"write_content_size": False, "write_checksum": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=level, **settings)
    examples = zstandard.ZstdCompressionDict(dictionary)
    examples.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=examples, **settings)


def size_difference(text: str, good: bytes, bad: bytes, level: int = 3) -> float:
    """(size with bad examples - size with good ones) / their sum, over the whole text in blocks.

    Blocks keep the examples in reach of every part of a long text. Empty texts give 0.
    """
    data = text.encode("utf-8", "surrogatepass")
    sizes = [0, 0]
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        sizes[0] += len(_compressor(good, level).compress(block))
        sizes[1] += len(_compressor(bad, level).compress(block))
    return (sizes[1] - sizes[0]) / max(1, sum(sizes))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression on one feature, by Newton's method."""
    X, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(X @ beta, -30, 30)))
        gradient = X.T @ (weight * (y - p)) - ridge * beta
        step = np.linalg.solve((X * (weight * p * (1 - p))[:, None]).T @ X + ridge * np.eye(2), gradient)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1_500,
                excerpt_chars: int = 2_000) -> CompressionModel:
    """Learn from at most ``per_class`` labelled documents of each class (chosen by hashed id).

    Held-out ids are never used. Each document gives one excerpt of at most ``excerpt_chars``;
    a third of them fill the dictionaries, the rest fit the curve, weighted to the classes'
    shares among all labels. With only one class or none, every score is that share (or 0.5).
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    shares = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    sample = None
    for value in (0, 1):  # each limit is a bounded top-k by hash
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.union(part)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - excerpt_chars + 1)).cast("int") + 1
    rows = (docs.select("doc_id", "text").where("text != ''").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "label", F.substring(F.col("text"), start, F.lit(excerpt_chars)).alias("text")).collect())
    rows.sort(key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))

    examples: dict[int, bytes] = {}
    fitted: list = []
    for value in (0, 1):
        texts = [r["text"].encode("utf-8", "surrogatepass") for r in rows if r["label"] == value]
        cut = (len(texts) + 2) // 3
        examples[value] = build_dictionary(texts[:cut])
        fitted += [r for r in rows if r["label"] == value][cut:]
    total = sum(shares.values())
    if len({r["label"] for r in fitted}) < 2:
        share = (shares.get(1, 0) + 1) / (total + 2)
        return CompressionModel(examples[1], examples[0], 0.0, float(np.log(share / (1 - share))))
    x = np.array([size_difference(r["text"], examples[1], examples[0]) for r in fitted])
    y = np.array([r["label"] for r in fitted], float)
    weight = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum()) * len(y) / total
    return CompressionModel(examples[1], examples[0], *fit_logistic(x, y, weight))


def score_quality(docs: DataFrame, model: CompressionModel, keep_from: float = 0.7) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher for good text) and predicted (1 from ``keep_from`` on).

    Whole texts are scored, from the text alone. Null and empty texts get the score of a text
    that shrinks equally with both dictionaries.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([size_difference(t, model.good, model.bad, model.level) for t in batch["text"]], float)
            p = 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p, "predicted": (p >= keep_from).astype("int32")})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return python_ready(texts).mapInPandas(score, "doc_id long, score double, predicted int")
