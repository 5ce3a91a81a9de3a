"""The manifest's digests and proofs against a plain tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from persona_spark.llm import hash_tree


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top digest, and per first node the siblings on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i - i % 3
            way.append((nodes[first:i], nodes[i + 1:first + 3]))
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def folded(node, way):
    for left, right in way:
        node = digest(*left, node, *right)
    return node


def made_up_rows():
    rows = [(i, f"text {i}\nü", "en" if i % 4 else None, "big", i) for i in range(200)]
    rows += [(1000 + i, None if i == 3 else "", "de", None, None) for i in range(10)]
    rows += [(2000, "alone\n", "fr", "one", 5), (2001, "a\nb", "fr", "two", 3), (2001, "a\nb", "fr", "two", 3), (None, "x", "fr", "two", 1)]
    return rows + [(3000 + i, "z", "en", "é" * (i + 1), 1) for i in range(12)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, digest string, position int")
    got = hash_tree.verified_manifest(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, levels).collect()

    order = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0))
    sources = list(dict.fromkeys(r[3] for r in order))
    trees = {s: plain_tree([leaf((r[0], r[3], r[2], r[4], r[1])) for r in order if r[3] == s]) for s in sources}
    root, ways = plain_tree([trees[s][0] for s in sources])
    want = []
    for s, above in zip(sources, ways):
        for r, way in zip([r for r in order if r[3] == s], trees[s][1]):
            path = way + above
            received = leaf((r[0], r[3], r[2], r[4], r[1] and r[1].replace("\n", "")))
            top = folded(received, path)
            proof = digest(*[d for left, right in path for d in left + right])
            want.append((r[0], leaf((r[0], r[3], r[2], r[4], r[1])), trees[s][0], root, proof, received, top, top == root))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert 0 < sum(r["verified"] for r in got) < len(got)


def test_lone_row_and_empty_table(documents):
    only, = hash_tree.verified_manifest(documents(["x"])).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] and only["verified"]
    assert only["proof_sha256"] == digest()
    assert hash_tree.verified_manifest(documents([])).count() == 0
