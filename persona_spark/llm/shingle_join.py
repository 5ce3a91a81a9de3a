"""Exact Jaccard self-join of documents on word shingles, with signature trees.

1. Every text becomes a set of hashed five-word shingles; equal sets count once.
2. All sets order their shingles alike, common ones last. Similar sets share several of their first
   ones, so these alone decide which sets can have a partner; most sets leave here.
3. The remaining sets' shingles are dealt by hash range to find those that several sets share. A set
   that shares too few can't reach the similarity and leaves. The others keep as keys their rarest
   shared shingles, so many that any two similar sets have a key in common.
4. Sets connected by keys form families. Within a family, a tree of nodes with OR-combined token
   bitmaps and size ranges is traversed against itself; pairs of nodes whose largest possible
   overlap is too small are pruned, and the pairs of sets left are compared exactly. Families
   larger than a tile are compared tile by tile in separate tasks.
5. Links become components.

Between steps, arrays of many sets travel packed in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .common import materialise, partitions_for, python_ready
from .components import components

WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PACK_SHINGLES = 300_000
BUCKET_SHINGLES = 1_000_000
TILE_SETS = 1_024
TILE_SHINGLES = 1_000_000
FILTER_BITS = 1 << 27  # 16 MB, sent to every executor
FILTER_KEYS = FILTER_BITS // 8
LEAF_SETS = 32
COMMON = 255  # the rarity class of frequent shingles, which rank last


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, as far as the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, BASE_INVERSE))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(text: str) -> np.ndarray:
    """A hash per word, in order. A-Z are lower-cased; words end at a space or at tab to carriage return."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.r_[True, gap, True]))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = POWERS.to(len(data))
    lower = data + np.where((data >= 65) & (data <= 90), 33, 1).astype(np.uint8)
    total = np.r_[np.uint64(0), np.cumsum(lower * up, dtype=np.uint64)]
    return _mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; of all its words if it has fewer."""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return words
    width = min(n, WORDS)
    joined = words[:n - width + 1].copy()
    for i in range(1, width):
        joined = joined * BASE + words[i:n - width + 1 + i]
    return np.unique(_mixed(joined + np.uint64(width)))


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles a set of n must share with any set that is similar enough."""
    return -(-n * percent // 100)


def linked(overlap: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (n + m - overlap)


def set_key(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def _distinct_sets(texts: Iterator[str], wanted: Callable[[int], bool] = lambda key: True) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Keys and shingles of the different non-empty sets with a wanted key, in packs of bounded size."""
    keys: dict[int, np.ndarray] = {}
    size = 0
    for text in texts:
        hashes = shingles(text)
        if len(hashes) and (key := set_key(hashes)) not in keys and wanted(key):
            keys[key] = hashes
            size += len(hashes)
            if size >= PACK_SHINGLES:
                yield list(keys), list(keys.values())
                keys, size = {}, 0
    if keys:
        yield list(keys), list(keys.values())


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = np.array([(set_key(s), len(s)) for s in map(shingles, batch["text"])], np.int64).reshape(-1, 2)
        keys, sizes = sets[:, 0], sets[:, 1]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": pd.arrays.IntegerArray(keys, sizes == 0)})


def frequent_shingles(texts: DataFrame, sets: int, share: float = 0.001, least: int = 200) -> np.ndarray:
    """Sorted shingles that stand in more than ``share`` of all sets (and in ``least`` or more).

    As sets hold a bounded number of shingles on average, no more than that average divided by
    ``share`` can qualify. Each pack reports the shingles that exceed half the share within it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, packed in _distinct_sets(t for b in batches for t in b["text"]):
            values, counts = np.unique(np.concatenate(packed), return_counts=True)
            often = counts > max(2, len(keys) * share / 2)
            yield pd.DataFrame({"shingle": values[often].view(np.int64), "n": counts[often]})

    found = (texts.mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(least, share * sets)).select("shingle").collect())
    return np.sort(np.array([r["shingle"] for r in found], np.int64).view(np.uint64))


def _is_common(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(hashes), bool)
    return common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes


def least_meetings(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles a set of n shares with any similar set of n or more."""
    return least_overlap(n, percent) // 8 + 1


def _first_shingles(keys: np.ndarray, packed: list[np.ndarray], common: np.ndarray, percent: int, buckets: int) -> Iterator[tuple]:
    """Every set's first shingles, dealt by one half of their hash; sets that have common ones among these come without shingles.

    Of n shingles, all but ``least_overlap`` can be missing in a similar set. With ``least_meetings``
    more, two similar sets have at least the smaller one's ``least_meetings`` in common.
    """
    sizes = np.array([len(p) for p in packed])
    first = sizes - least_overlap(sizes, percent) + least_meetings(sizes, percent)
    hashes, owner = np.concatenate(packed), np.repeat(np.arange(len(packed)), sizes)
    rare = ~_is_common(hashes, common)
    hashes, owner = hashes[rare], owner[rare]
    counts = np.bincount(owner, minlength=len(packed))
    chosen = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] < first[owner]
    hashes, owner = hashes[chosen], owner[chosen]
    bucket = (hashes.astype(np.uint32).astype(np.uint64) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    for at, entries, _, _ in _by_place(bucket, owner):
        yield at, keys[owner[entries]].tobytes(), (hashes[entries] >> np.uint64(32)).astype(np.uint32).tobytes()
    if len(open_sets := keys[counts < first]):
        yield int(open_sets[0] % buckets), open_sets.tobytes(), b""


def _meetings(rows: pd.DataFrame, buckets: int) -> Iterator[tuple]:
    """Of one bucket, how many first shingles each set shares with another set, sent to these sets' homes.

    Only the other half of each hash is compared: a chance match lets a set stay that the next step drops.
    """
    undecided = rows["shingles"].str.len() == 0
    stay = np.frombuffer(b"".join(rows["sets"][undecided]), np.int64)
    sets = np.frombuffer(b"".join(rows["sets"][~undecided]), np.int64)
    hashes = np.frombuffer(b"".join(rows["shingles"]), np.uint32)
    order = np.lexsort((sets, hashes))
    sets, hashes = sets[order], hashes[order]
    new = np.ones(len(sets), bool)  # a set may come from several packs
    new[1:] = (sets[1:] != sets[:-1]) | (hashes[1:] != hashes[:-1])
    sets, hashes = sets[new], hashes[new]
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    keys, shared = np.unique(sets[times[which] > 1], return_counts=True)
    keys, shared = np.r_[keys, stay], np.r_[shared, np.full(len(stay), 1 << 40)]
    for home, entries, _, _ in _by_place(keys % buckets, keys):
        yield home, keys[entries].tobytes(), shared[entries].tobytes()


def _met_in_all(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one home, how many first shingles each set shares in all buckets together."""
    sets, shared = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("sets", "shared"))
    keys, which = np.unique(sets, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, which, shared)
    return pd.DataFrame({"set_key": keys, "shared": total})


def sets_with_partners(texts: DataFrame, sets: DataFrame, common: Broadcast, shingles_in_all: int, percent: int) -> DataFrame:
    """The rows of ``sets`` (set_key, first, n) that can have a similar set, and a few more."""
    buckets = max(partitions_for(texts), shingles_in_all // (2 * BUCKET_SHINGLES) + 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, packed in _distinct_sets(t for b in batches for t in b["text"]):
            yield pd.DataFrame(_first_shingles(np.array(keys, np.int64), packed, common.value, percent, buckets), columns=["at", "sets", "shingles"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_meetings(rows, buckets), columns=["home", "sets", "shared"])

    met = (texts.select("text").mapInPandas(deal, "at int, sets binary, shingles binary")
           .groupBy("at").applyInPandas(meet, "home int, sets binary, shared binary")
           .groupBy("home").applyInPandas(_met_in_all, "set_key long, shared long"))
    smallest = F.ceil(F.col("n") * percent / 100)  # size of the smallest similar set
    return sets.join(met, "set_key").where(F.col("shared") > F.floor(F.ceil(smallest * percent / 100) / 8)).select("set_key", "first", "n")


def key_filter(keys: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of the column ``set_key``, as 64-bit words: at most ``FILTER_BITS``, of which each key sets two."""
    bits = min(FILTER_BITS, 1 << max(16, (16 * count).bit_length()))
    places = F.array(F.col("set_key").bitwiseAND(bits - 1), F.shiftrightunsigned("set_key", 32).bitwiseAND(bits - 1))
    words = (keys.select(F.explode(places).alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toArrow())
    found = np.zeros(bits // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def in_filter(words: np.ndarray, key: int) -> bool:
    places = (key & (64 * len(words) - 1), (key >> 32) & (64 * len(words) - 1))
    return all(int(words[p >> 6]) >> (p & 63) & 1 for p in places)


PACK = "at int, home int, sets binary, sizes binary, counts binary, shingles binary, ranks binary"
COLUMNS = [c.split()[0] for c in PACK.split(", ")]


def _pack(at: int, home: int, sets: np.ndarray, sizes: np.ndarray, counts: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> tuple:
    return (at, home, sets.astype(np.int64).tobytes(), sizes.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(),
            hashes.astype(np.uint64).tobytes(), ranks.astype(np.uint8).tobytes())


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    """sets, sizes, counts, shingles and ranks of all rows, joined."""
    return [np.frombuffer(b"".join(rows[c]), t) for c, t in zip(COLUMNS[2:], (np.int64, np.int32, np.int32, np.uint64, np.uint8))]


def _by_place(place: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per place: its entries, their different owners and how many entries each has."""
    order = np.argsort(place, kind="stable")
    bounds = np.flatnonzero(np.diff(place[order])) + 1
    for entries in np.split(order, bounds) if len(order) else []:
        owners, counts = np.unique(owner[entries], return_counts=True)
        yield int(place[entries[0]]), entries, owners, counts


def _deal(keys: np.ndarray, packed: list[np.ndarray], common: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Rare shingles go to the bucket of their hash range, common ones and sizes to the set's home."""
    sizes = np.array([len(p) for p in packed])
    hashes, owner = np.concatenate(packed), np.repeat(np.arange(len(packed)), sizes)
    known = _is_common(hashes, common)
    rare, rare_owner = hashes[~known], owner[~known]
    bucket = ((rare >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    for at, entries, owners, counts in _by_place(bucket, rare_owner):
        yield _pack(at, -1, keys[owners], sizes[:0], counts, rare[entries], np.zeros(0))
    counts = np.bincount(owner[known], minlength=len(keys))
    frequent, ends = hashes[known], np.cumsum(counts)
    for home, entries, owners, _ in _by_place(keys % buckets, np.arange(len(keys))):
        own = np.concatenate([frequent[ends[i] - counts[i]:ends[i]] for i in owners])
        yield _pack(home, home, keys[owners], sizes[owners], counts[owners], own, np.full(len(own), COMMON))


def _shared(rows: pd.DataFrame, buckets: int) -> Iterator[tuple]:
    """Of one bucket, the shingles that stand in several sets, sent to these sets' homes."""
    sets, _, counts, hashes, _ = _unpack(rows)
    first = np.zeros(len(sets), bool)
    first[np.unique(sets, return_index=True)[1]] = True  # a set may come from several packs
    owner = np.repeat(np.arange(len(sets)), counts)
    hashes, owner = hashes[first[owner]], owner[first[owner]]
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    times = times[which]
    hashes, owner, times = hashes[times > 1], owner[times > 1], times[times > 1]
    ranks = np.minimum(np.log2(np.maximum(times, 1)) * 8, COMMON - 1)
    for home, entries, owners, counts in _by_place(sets[owner] % buckets, owner):
        entries = np.sort(entries)
        yield _pack(home, home, sets[owners], sets[:0], counts, hashes[entries], ranks[entries])


CANDIDATE = "set_key long, n int, shared binary, keys array<long>"


def _candidates(rows: pd.DataFrame, percent: int) -> Iterator[tuple]:
    """Of one home, the sets that share enough, with the keys under which they must meet."""
    with_size = rows["sizes"].str.len() > 0
    size_of: dict[int, int] = {}
    parts = []
    for own, group in ((True, rows[with_size]), (False, rows[~with_size])):
        sets, sizes, counts, hashes, ranks = _unpack(group)
        if own:
            keep = np.zeros(len(sets), bool)
            keep[np.unique(sets, return_index=True)[1]] = True
            size_of = dict(zip(sets.tolist(), sizes.tolist()))
            chosen = np.repeat(keep, counts)
            parts.append((np.repeat(sets, counts)[chosen], hashes[chosen], ranks[chosen]))
        else:
            parts.append((np.repeat(sets, counts), hashes, ranks))
    sets, hashes, ranks = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, ranks, sets))
    sets, hashes = sets[order], hashes[order]
    keys, starts, counts = np.unique(sets, return_index=True, return_counts=True)
    n = np.array([size_of[k] for k in keys.tolist()], np.int64)
    spare = counts - least_overlap(n, percent)
    for i in np.flatnonzero(spare >= 0):
        own = hashes[starts[i]:starts[i] + counts[i]]
        yield int(keys[i]), int(n[i]), np.sort(own).tobytes(), own[:spare[i] + 1].view(np.int64).tolist()


class SignatureTree:
    """Sets by size, in nodes with the OR of their token bitmaps and their smallest and largest size."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.bits, self.sizes = bits[self.order], sizes[self.order]
        edges = np.arange(0, len(sizes), LEAF_SETS)
        level = (np.bitwise_or.reduceat(self.bits, edges, axis=0), np.minimum.reduceat(self.sizes, edges), np.maximum.reduceat(self.sizes, edges))
        self.levels = [level]
        while len(level[1]) > 1:
            edges = np.arange(0, len(level[1]), 2)
            level = tuple(f.reduceat(x, edges, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum), level))
            self.levels.append(level)

    def leaf(self, i: int) -> slice:
        return slice(i * LEAF_SETS, (i + 1) * LEAF_SETS)


def similar_pairs(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked sets in both trees, by traversing the trees together."""
    top_a, top_b = len(a.levels) - 1, len(b.levels) - 1
    stack = [(top_a, 0, top_b, 0)]
    while stack:
        la, i, lb, j = stack.pop()
        if a is b and la == lb and i > j:
            continue
        (bits_a, min_a, max_a), (bits_b, min_b, max_b) = a.levels[la], b.levels[lb]
        most = min(int(np.bitwise_count(bits_a[i] & bits_b[j]).sum()), int(max_a[i]), int(max_b[j]))
        if not linked(most, int(min_a[i]), int(min_b[j]), percent):
            continue
        if la == lb == 0:
            x, y = a.leaf(i), b.leaf(j)
            overlap = np.array([np.bitwise_count(row & b.bits[y]).sum(axis=1, dtype=np.int64) for row in a.bits[x]])
            rows, columns = np.nonzero(linked(overlap, a.sizes[x, None], b.sizes[None, y], percent))
            yield a.order[rows + x.start], b.order[columns + y.start]
        elif la >= lb:
            stack += [(la - 1, k, lb, j) for k in (2 * i, 2 * i + 1) if k < len(a.levels[la - 1][1])] if a is not b or la > lb else [
                (la - 1, k, lb - 1, m) for k in (2 * i, 2 * i + 1) for m in (2 * j, 2 * j + 1)
                if k < len(a.levels[la - 1][1]) and m < len(b.levels[lb - 1][1])]
        else:
            stack += [(la, i, lb - 1, k) for k in (2 * j, 2 * j + 1) if k < len(b.levels[lb - 1][1])]


def spanning_links(shared: list[bytes], sizes: np.ndarray, split: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar, as positions. From ``split`` on, sets form a second tile.

    With two tiles, only pairs across them are compared. Of the links found, those within what
    is already connected are left out.
    """
    hashes = [np.frombuffer(s, np.uint64) for s in shared]
    tokens, which = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    bits = np.zeros((len(hashes), len(tokens) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, which >> 6), np.uint64(1) << (which & 63).astype(np.uint64))
    first = SignatureTree(bits[:split], sizes[:split])
    second = SignatureTree(bits[split:], sizes[split:]) if split < len(sizes) else first
    root = list(range(len(sizes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for rows, columns in similar_pairs(first, second, percent):
        for i, j in zip(rows.tolist(), (columns + (split if second is not first else 0)).tolist()):
            if (x := top(i)) != (y := top(j)):
                root[x] = y
                links.append((i, j))
    return links


def _link_unit(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    found = []
    for (_, i, j), group in rows.groupby(["family", "i", "j"], sort=False):
        group = group.sort_values(["tile", "set_key"])
        keys, split = group["set_key"].tolist(), int((group["tile"] == i).sum())
        found += [(keys[a], keys[b]) for a, b in spanning_links(group["shared"].tolist(), group["n"].to_numpy(np.int64), split, percent)]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def similar_sets(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between set keys that connect all similar sets of the texts (doc_id, text).

    ``sets`` has each different set's key, smallest doc_id (``first``) and size ``n``.
    """
    def totals(some: DataFrame) -> Row:
        return some.agg(F.count(F.lit(1)).alias("sets"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()

    spark, every = texts.sparkSession, totals(sets)
    common = spark.sparkContext.broadcast(frequent_shingles(texts.select("text"), every["sets"]))
    partnered = materialise(sets_with_partners(texts, sets, common, every["shingles"], percent), "partnered_sets")
    left = totals(partnered)
    buckets = max(partitions_for(texts), left["shingles"] // BUCKET_SHINGLES + 1)
    if left["sets"] <= FILTER_KEYS:
        words = spark.sparkContext.broadcast(key_filter(partnered, left["sets"]))
        wanted = lambda key: in_filter(words.value, key)
    else:  # too many for a filter: shuffle the texts instead
        texts = texts.join(partnered.select(F.col("first").alias("_first")), F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
        wanted = lambda key: True

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, packed in _distinct_sets((t for b in batches for t in b["text"]), wanted):
            yield pd.DataFrame(_deal(np.array(keys, np.int64), packed, common.value, buckets), columns=COLUMNS)

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["home"] >= 0
        return pd.concat([rows[own], pd.DataFrame(_shared(rows[~own], buckets), columns=COLUMNS)])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_candidates(rows, percent), columns=["set_key", "n", "shared", "keys"])

    candidates = materialise(texts.select("text").mapInPandas(deal, PACK).groupBy("at").applyInPandas(share, PACK)
                             .groupBy("home").applyInPandas(choose, CANDIDATE), "similar_candidates")
    uses = candidates.select("set_key", F.explode("keys").alias("key"))
    least = uses.groupBy("key").agg(F.min("set_key").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = components(uses.join(least.select("key", "b"), "key").select(F.col("set_key").alias("a"), "b"))
    members = candidates.select("set_key", "n", F.length("shared").alias("bytes")).join(families, F.col("set_key") == F.col("node"))
    tiles = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / TILE_SETS, F.sum("bytes") / (8 * TILE_SHINGLES))).cast("int").alias("tiles"))
    placed = (candidates.select("set_key", "n", "shared").join(families, F.col("set_key") == F.col("node")).join(tiles, "component")
              .withColumn("tile", F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: F.struct(F.least("tile", k).alias("i"), F.greatest("tile", k).alias("j")))
    units = placed.withColumn("pair", F.explode(pairs)).select(
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * buckets))).otherwise(F.xxhash64("component", "pair")).alias("unit"),
        F.col("component").alias("family"), "pair.i", "pair.j", "tile", "set_key", "n", "shared")
    return units.groupBy("unit").applyInPandas(lambda rows: _link_unit(rows, percent), "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their shingle sets' Jaccard similarity is ``percent`` or more;
    component_id is the smallest doc_id reachable by links. Documents without words, or with a
    null text, link with nothing. Repeated rows are copies of each other.
    """
    texts = python_ready(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    members = materialise(texts.mapInPandas(_sets, "doc_id long, n_shingles long, set_key long"), "shingle_sets")
    sets = members.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
    groups = components(similar_sets(texts, sets, percent))
    labelled = sets.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first", F.coalesce("component", "set_key").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labelled.join(smallest, "component").select("set_key", "component_id")
    return members.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id among their near duplicates."""
    kept = similar_documents(docs, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
