"""Packing of whole documents: ids as by the tokenizer, nothing lost or split, and few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from persona_spark.llm import linear_grouping


def test_documents_stay_whole_and_sequences_have_no_gaps(documents):
    texts = [None, "", "One", "a  b\n c ", "don't  stop ² <|endoftext|>", "é ́x y\x1cz w \r\n ÉTÉ ΣΑΣ", "x" * 500,
             *["same text here"] * 60, *["Word%d, " % i * (i * 5) for i in range(40)]]
    rows = linear_grouping.pack_whole_documents(documents(texts).repartition(3), window=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    by_sequence = defaultdict(list)
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"]) for r in rows) == [
        (d, i, at, min(64, len(whole) - at)) for d, whole in ids.items() for i, at in enumerate(range(0, len(whole), 64))]
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= -(-sum(map(len, ids.values())) // 64) + 2


def test_empty_table_gives_no_pieces(documents):
    assert linear_grouping.pack_whole_documents(documents([])).count() == 0


@pytest.mark.parametrize("kind", ["mixed", "large only", "thirds", "one length", "tiny"])
def test_plans_use_up_the_histogram(kind):
    pick, window = np.random.default_rng(2), 300
    lengths = {"mixed": np.minimum(pick.lognormal(4.3, 0.9, 20_000).astype(int) + 1, window), "large only": pick.integers(101, 301, 5_000),
               "thirds": np.repeat([100, 101, 99], 500), "one length": np.full(77, 151), "tiny": np.ones(1000, int)}[kind]
    counts = np.bincount(lengths, minlength=window + 1)
    plan = linear_grouping.shortest_plan(counts, window)
    used = np.zeros_like(counts)
    for together, repeats in plan:
        assert sum(together) <= window and repeats > 0
        np.add.at(used, list(together), repeats)
    assert (used == counts).all()
    sequences = sum(repeats for _, repeats in plan)
    over_half = int((lengths > window // 2).sum())
    bound = max(-(-lengths.sum() // window), over_half)
    assert sequences <= bound * (1.08 if kind == "large only" else 1.002) + 1


def test_configurations_and_linear_program():
    # Halves and thirds of a window of 12: five sixes, seven fours.
    sizes = np.array([6, 4])
    ways = linear_grouping.configurations(sizes, 12)
    assert sorted(map(tuple, ways.tolist())) == [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (2, 0)]
    x = linear_grouping.fewest_sequences(ways, np.array([6, 9]))
    assert (x @ ways).tolist() == [6, 9] and x.sum() == 6
