"""A manifest of a dataset as a tree of SHA-256 digests, with which any single row can be verified.

Rows become leaves, ordered within their source. Every few consecutive nodes become their parent,
up to one node per source, and the sources' nodes likewise become the root. While a parent is
hashed, the state of its hash is copied before each child is added. To see what root another
version of a row leads to, each ancestor resumes the copy made before the child that changed, and
only the replacement and the children to its right are hashed.

Spark works on runs of ``FANOUT ** levels`` neighbouring nodes. One round makes each run one node of
the next, much smaller table, so no task holds a whole source and the number of rounds grows
with the logarithm of the rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import positions
from .common import materialise, python_ready

FANOUT = 3
LEVELS = 7  # per round; a run then holds 2,187 nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields in order: ``-`` for a null, else UTF-8 length, colon and value."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Run:
    """The tree over one run of neighbouring nodes.

    A run that begins a tree without filling up is the whole tree and ends in one node. Any
    other run is raised by all ``levels``, also when a single node is left on the way, as the
    nodes next to it are raised as far.
    """

    def __init__(self, digests: list[str], number: int, levels: int):
        self.nodes = [[d.encode() for d in digests]]
        self.states: list[list] = []  # per node, its parent's hash before the node is added
        while len(self.states) < levels and (number > 0 or len(digests) == FANOUT ** levels or len(self.nodes[-1]) > 1):
            below, above, states = self.nodes[-1], [], []
            for first in range(0, len(below), FANOUT):
                parent = hashlib.sha256()
                for digest in below[first:first + FANOUT]:
                    states.append(parent.copy())
                    parent.update(digest)
                above.append(parent.hexdigest().encode())
            self.states.append(states)
            self.nodes.append(above)

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """Per level, the digests to the left and to the right of node i or its ancestor."""
        found = []
        for below in self.nodes[:-1]:
            first = i - i % FANOUT
            found.append((b"".join(below[first:i]), b"".join(below[i + 1:first + FANOUT])))
            i //= FANOUT
        return found

    def states_of(self, i: int) -> list:
        """Per level, the parent's hash before node i or its ancestor."""
        found = []
        for states in self.states:
            found.append(states[i])
            i //= FANOUT
        return found


def fold(digest: bytes, states: list, rights: list[bytes]) -> bytes:
    """The top digest when ``digest`` takes its place below the resumed parents."""
    for state, right in zip(states, rights):
        parent = state.copy()
        parent.update(digest)
        parent.update(right)
        digest = parent.hexdigest().encode()
    return digest


NODES = "tree string, position long, digest string"
PATHS = "tree string, position long, path array<struct<left: string, right: string>>, subroot string, root string"


def _runs(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("run", F.floor(F.col("position") / FANOUT ** levels).cast("long"))


def _raised(key: tuple, rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    tree, number = key
    run = Run(rows.sort_values("position")["digest"].tolist(), number, levels)
    return pd.DataFrame({"tree": [tree], "position": [number], "digest": [run.nodes[-1][0].decode()]})


def raise_trees(nodes: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Tables of nodes, from those given (tree, position from 0, digest) up to one node per tree."""
    tables = [nodes]
    while len(tables) == 1 or tables[-1].agg(F.max("position")).first()[0]:
        runs = _runs(tables[-1].select("tree", "position", "digest"), levels).groupBy("tree", "run")
        raised = runs.applyInPandas(lambda key, rows: _raised(key, rows, levels), NODES)
        tables.append(materialise(raised, "hash_tree_nodes"))
    return tables


def _extended(key: tuple, rows: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    rows = rows.sort_values("position")
    run, top = Run(rows["digest"].tolist(), key[1], levels), above.iloc[0]
    path = [[{"left": a.decode(), "right": b.decode()} for a, b in run.siblings(i)] + list(top["path"]) for i in range(len(rows))]
    return pd.DataFrame({"tree": rows["tree"], "position": rows["position"], "path": path, "subroot": top["subroot"], "root": top["root"]})


def paths_down(tables: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Siblings on the way to the root for every node of the first table, given those of the last."""
    for nodes in reversed(tables[:-1]):
        runs = _runs(nodes.select("tree", "position", "digest"), levels).groupBy("tree", "run")
        above = runs.cogroup(above.groupBy("tree", "position")).applyInPandas(lambda key, a, b: _extended(key, a, b, levels), PATHS)
    return above


PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, received_leaf string, "
          "folded_root string, verified boolean")


def _proved(key: tuple, rows: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    rows = rows.sort_values("position")
    run, top = Run(rows["digest"].tolist(), key[1], levels), above.iloc[0]
    lefts, rights = ([step[side].encode() for step in top["path"]] for side in ("left", "right"))
    states = [hashlib.sha256(left) for left in lefts]
    shared = b"".join(left + right for left, right in zip(lefts, rights))
    proofs, folded = [], []
    for i, received in enumerate(rows["received"]):
        own = run.siblings(i)
        proofs.append(hashlib.sha256(b"".join(a + b for a, b in own) + shared).hexdigest())
        folded.append(fold(received.encode(), run.states_of(i) + states, [right for _, right in own] + rights).decode())
    return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": top["subroot"], "root": top["root"],
                         "proof_sha256": proofs, "received_leaf": rows["received"], "folded_root": folded,
                         "verified": [f == top["root"] for f in folded]})


def verified_manifest(docs: DataFrame, received: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text), and whether received rows fit it.

    ``received`` names the fields that reached another place, as expressions over ``docs``;
    fields left out arrived as they were. One row per document: its leaf, its source's subroot,
    the root, the digest of all siblings from the leaf up to the root, the received row's leaf,
    the root it leads to with the original siblings, and whether that is the manifest's root.

    Leaves ascend by doc_id, a null first; rows with one doc_id by leaf. Rows with a null source
    form a tree of their own, before the others. Repeated rows are separate leaves, empty tables give
    no rows, and other columns are ignored.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                         row_digest(fields).alias("digest"), row_digest(fields | (received or {})).alias("received"))
    order = [F.col("doc_id"), F.col("digest"), F.col("received")]
    numbered = positions(python_ready(leaves), "tree", order).withColumn("position", F.col("position") - 1)
    tables = raise_trees(materialise(numbered, "hash_tree_leaves"), levels)
    subroots = positions(tables[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest"), "all", [F.col("name")])
    sources = raise_trees(materialise(subroots.select(F.col("all").alias("tree"), F.col("position") - 1, "digest", "name")
                                      .toDF("tree", "position", "digest", "name"), "hash_tree_sources"), levels)
    top = sources[-1].select("tree", "position", F.array().cast("array<struct<left: string, right: string>>").alias("path"),
                             F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above = (paths_down(sources, top, levels).select("position", "path", "root").join(sources[0].select("position", "name", "digest"), "position")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root"))
    above = paths_down(tables[1:], above, levels)
    runs = _runs(tables[0], levels).groupBy("tree", "run")
    return runs.cogroup(above.groupBy("tree", "position")).applyInPandas(lambda key, a, b: _proved(key, a, b, levels), PROOFS)
