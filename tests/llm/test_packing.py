"""Packing keeps every token once, without gaps, and wastes little."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from persona_spark.llm import packing


def test_pieces_and_sequences_hold_every_id_once(documents):
    texts = [None, "", "one", "a  b\n c ", "don't  stop ² <|endoftext|>", *["same text here"] * 40, *["word%d " % i * (i * 7) for i in range(40)]]
    rows = packing.pack_documents(documents(texts), window=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        by_document[r["doc_id"]].append((r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_document) == set(ids)
    for spans, whole in [(s, len(ids[d])) for d, s in by_document.items()] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == whole if whole is not None else at <= 64


def test_empty_table_gives_no_pieces(documents):
    assert packing.pack_documents(documents([]), window=64).count() == 0


def test_plan_uses_up_the_histogram_with_little_padding():
    counts = np.random.default_rng(1).poisson(300, 257)
    counts[0] = 0
    plan = packing.plan_sequences(counts, 256)
    used = np.zeros_like(counts)
    for lengths, repeats in plan:
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), repeats)
    assert (used == counts).all()
    assert (counts * np.arange(257)).sum() / (256 * sum(r for _, r in plan)) > 0.98
