"""Similarity joins and line dedup against all-pairs versions."""

import random

import numpy as np
import pandas as pd
import pytest

from persona_spark.llm import line_dedup, shingle_join
from persona_spark.llm.components import components


def joined(nodes, links):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_equal_plain_search(spark):
    pick = random.Random(2)
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)] + [(7, 7)]
    want = joined({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def brute_shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("filter_keys", [1_000, 0])
def test_similar_documents_equal_all_pairs(documents, monkeypatch, filter_keys):
    monkeypatch.setattr(shingle_join, "FILTER_KEYS", filter_keys)
    pick = random.Random(5)
    base = [[pick.choice("alpha beta gamma delta eps zeta eta".split()) + str(pick.randrange(30)) for _ in range(40)] for _ in range(6)]
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three"]
    for _ in range(150):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(1000)}"
        texts.append(" ".join(words[:pick.choice([40, 40, 38])]) + (" a common closing line of seven words" if pick.random() < 0.5 else ""))
    sets = [brute_shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = joined(range(len(texts)), links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(documents(texts)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    kept = shingle_join.drop_near_duplicates(documents(texts))
    assert kept.columns == documents(texts).columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_similar_sets_always_share_enough_first_shingles():
    pick = np.random.default_rng(1)
    common = np.arange(0, 4_000, 9, dtype=np.uint64) << np.uint64(50)
    for percent in (50, 75, 90):
        for n in range(1, 120):
            base = np.unique(pick.integers(0, 4_000, n).astype(np.uint64) << np.uint64(50))
            other = np.unique(np.r_[base[pick.random(len(base)) < 0.9], pick.integers(0, 4_000, n // 12).astype(np.uint64) << np.uint64(50)])
            overlap = len(np.intersect1d(base, other))
            if not len(other) or not shingle_join.linked(overlap, len(base), len(other), percent):
                continue
            rows = pd.DataFrame(shingle_join._first_shingles(np.array([1, 2]), [base, other], common, percent, 1), columns=["at", "sets", "shingles"])
            homes = pd.DataFrame(shingle_join._meetings(rows, 3), columns=["home", "sets", "shared"])
            met = shingle_join._met_in_all(homes).set_index("set_key")["shared"]
            for key, size in ((1, len(base)), (2, len(other))):
                assert met[key] >= shingle_join.least_meetings(shingle_join.least_overlap(size, percent), percent)


@pytest.mark.parametrize("limit, most", [("TILE_SETS", 8), ("TILE_SHINGLES", 400)])
def test_tiles_of_a_large_family_find_the_same_links(documents, monkeypatch, limit, most):
    texts = [" ".join(f"w{k}" for k in range(60)) + f" end{i} of{i % 7}" for i in range(40)]
    monkeypatch.setattr(shingle_join, limit, most)
    assert {r["component_id"] for r in shingle_join.similar_documents(documents(texts)).collect()} == {0}


def test_empty_tables(documents):
    assert shingle_join.similar_documents(documents([])).count() == 0
    assert line_dedup.repeated_lines(documents([])).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i + 1:] == b[i:] if len(a) > len(b) else a[i:] == b[i + 1:]


def test_repeated_lines_equal_all_pairs(documents):
    pick = random.Random(3)
    base = ["".join(pick.choice("abé ") for _ in range(n)).strip().ljust(20, "x") for n in (20, 21, 33, 64, 65, 200)]

    def edit(line):
        at, c = pick.randrange(len(line)), pick.choice("abcé")
        return pick.choice([line, line[:at] + c + line[at + 1:], line[:at] + c + line[at:], line[:at] + line[at + 1:]])

    texts = [None, "", "short\nshort\n\nshore\n \n short"] + ["\n".join(edit(edit(pick.choice(base))) for _ in range(4)) for _ in range(50)]
    lines = [((d, i), x.strip(" \t\r")) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n"))]
    lines = [(at, x) for at, x in lines if x]
    alike = lambda x, y: x == y or min(len(x), len(y)) >= 20 and one_edit(x, y)
    want = {at: next((b for b, y in lines if b < at and alike(x, y)), None) for at, x in lines}
    got = {(r[0], r[1]): (r[2], r[3]) for r in line_dedup.repeated_lines(documents(texts)).collect()}
    assert got == {at: b for at, b in want.items() if b}


def test_documents_lose_their_repeated_lines_only(documents):
    line = "This line is repeated in several documents."
    docs = documents([line + "\nshort", "own words\n" + line.replace("several", "sevoral"), line, None, ""])
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: line + "\nshort", 1: "own words", 3: None, 4: ""}


def test_copies_go_with_their_short_lines(documents):
    text = "This line is long enough to be compared.\nShort one.\n\nBye."
    docs = documents([text, text, "Something else that nobody wrote before.\nBye.", "Bye.\n" + text + "\nNew."])
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {0: text, 2: "Something else that nobody wrote before.\nBye.", 3: "Bye.\nShort one.\n\nBye.\nNew."}
