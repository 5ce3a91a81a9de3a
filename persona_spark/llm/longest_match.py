"""Counting greedy longest-match tokens in linear time.

A trie holds the vocabulary. Each node also knows, for the moment a text leaves the trie there,
how many tokens the matched string is worth (``popped``) and the node of what then remains
(``fail``). A count is thus a single walk over the bytes, without building any token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import python_ready, tokenizer_file

CACHED_WORDS = 200_000
START = 0


class LongestMatchCounter(dict):
    """Number of greedy longest-match tokens of a word; used as a dictionary, it remembers words.

    ``continuations`` are the tokens allowed after a word's first one (word-piece vocabularies
    mark them); without them, ``tokens`` serve at every position. A word that can't be matched
    whole counts as one unknown token.
    """

    def __init__(self, tokens: Iterable[bytes], continuations: Iterable[bytes] | None = None):
        super().__init__()
        self.go: dict[int, int] = {}
        self.fail, self.popped = [-1], [0]
        ends = {self._insert(START, t) for t in tokens if t}
        self.rest = START
        if continuations is not None:
            self.rest = self._node()
            ends |= {self._insert(self.rest, t) for t in continuations if t}
        self._link(ends)

    def _node(self) -> int:
        self.fail.append(-1)
        self.popped.append(0)
        return len(self.fail) - 1

    def _insert(self, node: int, token: bytes) -> int:
        for byte in token:
            edge = node << 8 | byte
            if edge not in self.go:
                self.go[edge] = self._node()
            node = self.go[edge]
        return node

    def _link(self, ends: set[int]) -> None:
        """Set ``fail`` and ``popped`` level by level, as each needs those of shorter strings."""
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.go.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        level = list(dict.fromkeys((START, self.rest)))
        while level:
            deeper = []
            for parent in level:
                for byte, node in children.get(parent, ()):
                    deeper.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = self.rest, 1
                        continue
                    back, count = self.fail[parent], self.popped[parent]
                    while back >= 0 and (back << 8 | byte) not in self.go:
                        back, count = self.fail[back], count + self.popped[back]
                    if back >= 0:
                        self.fail[node], self.popped[node] = self.go[back << 8 | byte], count
            level = deeper

    def count(self, word: bytes) -> int:
        go, fail, popped = self.go, self.fail, self.popped
        node, total = START, 0
        for byte in word:
            while (child := go.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = child
        while node not in (START, self.rest):
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(word.encode("utf-8", "surrogatepass"))
        return n


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> LongestMatchCounter:
    return LongestMatchCounter(base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line)


def text_tokens(counter: LongestMatchCounter, text: str) -> tuple[int, int]:
    """Words and tokens of a text. A word reaches from one space to the next and includes the first."""
    words = text.split(" ")
    first = counter.count(words[0].encode("utf-8", "surrogatepass"))
    words = [" " + w for w in words[1:]]
    return len(words) + bool(text), first + sum(map(counter.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, n_tokens by greedy longest match.

    ``vocabulary_file`` lists a byte-level vocabulary as base64 tokens with their ids. Null and
    empty texts have no tokens; repeated rows are counted each; other columns are ignored.
    """
    with open(vocabulary_file or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            counts = [text_tokens(counter, t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in counts],
                                "n_tokens": [n for _, n in counts]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return python_ready(texts).mapInPandas(count, "doc_id long, n_words long, n_tokens long")
