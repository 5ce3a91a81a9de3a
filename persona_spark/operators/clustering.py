"""k-means clustering and cluster metrics as DataFrame jobs.

Points are rows ``(key, x array<double>)``. Centres are small (k x d numbers per fit) and ship
with the task, the way MLlib broadcasts its centres. Every Lloyd round is one job: each
partition assigns its points with a vectorised NumPy kernel (``mapInPandas``) and emits only
per-(fit, cluster) partial sums, which Spark aggregates. Many fits (several k, several starts)
run together: each point is assigned for every fit in the same pass, so a sweep of 6 k values
x 10 starts costs one job per round, not sixty.

k-means++ seeding draws each new centre with probability proportional to the squared distance
to the centres chosen so far. The draw is distributed: every point gets the key
``-ln(u) / D^2`` with ``u`` a seeded hash of the point key, and the smallest key wins (a
weighted reservoir of size one), so the choice is repeatable for a seed and independent of
partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_positions
from ..session import ship_package

KEY = "customer_id"


# --------------------------------------------------------------------------- expressions

def as_points(df: DataFrame, features: list[str], key: str = KEY, keep: list[str] | None = None) -> DataFrame:
    """(key, x) with x the feature values as array<double>, nulls as 0; ``keep`` adds columns."""
    return df.select(F.col(key), *(keep or []), F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]).alias("x"))


def _sqdist(x: Column, m: Column) -> Column:
    return F.aggregate(F.zip_with(x, m, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def _lit_vec(v) -> Column:
    return F.array(*[F.lit(float(a)) for a in v])


def _lit_centres(centres: list[list[float]]) -> Column:
    return F.array(*[_lit_vec(c) for c in centres])


def nearest(x: Column, centres: list[list[float]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the smaller index."""
    return F.array_min(F.transform(_lit_centres(centres), lambda m, j: F.struct(_sqdist(x, m).alias("d2"), j.alias("cluster"))))


def assign(points: DataFrame, centres: list[list[float]], key: str = KEY) -> DataFrame:
    """(key, cluster, distance) to the nearest of the given centres."""
    best = nearest(F.col("x"), centres)
    return points.select(key, best["cluster"].cast("int").alias("cluster"), F.sqrt(best["d2"]).alias("distance"))


# --------------------------------------------------------------------------- Lloyd rounds

@dataclass
class Fit:
    """State of one k-means fit."""

    fit_id: int
    k: int
    seed: int
    centres: list[list[float]]
    inertia: float | None = None
    rounds: int = 0
    converged: bool = False
    sizes: list[int] | None = None


PARTIAL_SCHEMA = "fid int, cluster int, n long, sse double, far_d2 double, far array<double>, sums array<double>"


def _stack(pdf) -> np.ndarray:
    return np.stack(pdf["x"].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 0))


def _squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """(points x centres) squared Euclidean distances, summed over dimensions in order."""
    diff = x[:, None, :] - c[None, :, :]
    sq = diff * diff
    out = sq[:, :, 0].copy()
    for i in range(1, sq.shape[2]):
        out += sq[:, :, i]
    return out


def _partial_sums(fits: list[tuple[int, np.ndarray]]):
    """Per-partition kernel: nearest centre of every point for every fit, and member sums."""
    def run(batches):
        acc = {}
        for pdf in batches:
            if not len(pdf):
                continue
            x = _stack(pdf)
            for fid, c in fits:
                k = len(c)
                d2 = _squared_distances(x, c)
                lab = d2.argmin(axis=1)
                best = d2[np.arange(len(x)), lab]
                a = acc.setdefault(fid, {"n": np.zeros(k, np.int64), "sse": np.zeros(k), "sums": np.zeros((k, x.shape[1])),
                                         "far_d2": np.full(k, -1.0), "far": np.zeros((k, x.shape[1]))})
                a["n"] += np.bincount(lab, minlength=k)
                a["sse"] += np.bincount(lab, weights=best, minlength=k)
                for i in range(x.shape[1]):
                    a["sums"][:, i] += np.bincount(lab, weights=x[:, i], minlength=k)
                for j in np.unique(lab):
                    idx = np.flatnonzero(lab == j)
                    top = idx[best[idx].argmax()]
                    if best[top] > a["far_d2"][j]:
                        a["far_d2"][j], a["far"][j] = best[top], x[top]
        rows = []
        for fid, a in acc.items():
            for j in np.flatnonzero(a["n"]):
                rows.append((fid, int(j), int(a["n"][j]), float(a["sse"][j]), float(a["far_d2"][j]),
                             a["far"][j].tolist(), a["sums"][j].tolist()))
        if rows:
            yield pd.DataFrame(rows, columns=["fid", "cluster", "n", "sse", "far_d2", "far", "sums"])
    return run


def _lloyd_pass(points: DataFrame, fits: list[Fit], dim: int) -> dict:
    """Assign every point for every fit and aggregate member sums per (fit, cluster).

    Each partition sums its members locally (vectorised) and emits one row per (fit, cluster),
    which a shuffle combines before anything reaches the driver.
    """
    ship_package(points.sparkSession)
    kernel = _partial_sums([(f.fit_id, np.array(f.centres, dtype=np.float64)) for f in fits])
    part = points.select("x").mapInPandas(kernel, PARTIAL_SCHEMA)
    aggs = [F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.max_by("far", "far_d2").alias("far"),
            F.max("far_d2").alias("far_d2")] + [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dim)]
    out = {}
    for r in part.groupBy("fid", "cluster").agg(*aggs).collect():
        out[(r["fid"], r["cluster"])] = r
    return out


def run_lloyd(points: DataFrame, fits: list[Fit], dim: int, fixed_rounds: int | None = None,
              tol: float = 1e-10, relocate_empty: bool = True) -> list[Fit]:
    """Lloyd iterations for all fits at once.

    With ``fixed_rounds`` every fit runs exactly so many update rounds and an empty cluster
    keeps its centre. Otherwise a fit stops when no centre moves by more than ``tol`` (relative
    to the centre's size), and an empty cluster is moved to the point farthest from its centre.
    After the loop each fit's inertia and sizes describe the assignment to its final centres.
    """
    active = [f for f in fits]
    while active:
        stats = _lloyd_pass(points, active, dim)
        still = []
        for f in active:
            new, moved = [], 0.0
            far = max((stats[(f.fit_id, j)] for j in range(f.k) if (f.fit_id, j) in stats),
                      key=lambda r: r["far_d2"], default=None)
            for j, old in enumerate(f.centres):
                r = stats.get((f.fit_id, j))
                if r is None or r["n"] == 0:
                    c = list(far["far"]) if (relocate_empty and fixed_rounds is None and far is not None and far["far_d2"] > 0) else old
                else:
                    c = [r[f"s{i}"] / r["n"] for i in range(dim)]
                scale = max(1.0, max(abs(a) for a in old) if old else 1.0)
                moved = max(moved, max(abs(a - b) for a, b in zip(c, old)) / scale if old else 0.0)
                new.append(c)
            f.centres = new
            f.rounds += 1
            f.converged = fixed_rounds is None and moved <= tol
            if not f.converged and f.rounds != fixed_rounds:
                still.append(f)
        active = still
    final = _lloyd_pass(points, fits, dim)
    for f in fits:
        f.sizes = [final[(f.fit_id, j)]["n"] if (f.fit_id, j) in final else 0 for j in range(f.k)]
        f.inertia = float(sum(final[(f.fit_id, j)]["sse"] for j in range(f.k) if (f.fit_id, j) in final))
    return fits


# --------------------------------------------------------------------------- seeding

_M64 = (1 << 64) - 1


def _mix64(z: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def uniform_draws(keys: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Repeatable uniforms in (0, 1) from integer point keys, a seed and a step."""
    base = np.uint64((seed * 0x9E3779B97F4A7C15 + step * 0x632BE59BD9B4E019) & _M64)
    with np.errstate(over="ignore"):
        z = _mix64(keys.astype(np.int64).view(np.uint64) + base)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _draw_kernel(todo: list[tuple[int, int, list[list[float]]]], step: int, key: str):
    """Per-partition kernel: each fit's best key -ln(u)/D^2 (or u for the first centre)."""
    def run(batches):
        best: dict[int, tuple[float, list]] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            x = _stack(pdf)
            keys = pdf[key].to_numpy()
            for fid, seed, chosen in todo:
                u = uniform_draws(keys, seed, step)
                if not chosen:
                    score = u
                else:
                    d2 = _squared_distances(x, np.array(chosen)).min(axis=1)
                    with np.errstate(divide="ignore"):
                        score = np.where(d2 > 0, -np.log(u) / np.where(d2 > 0, d2, 1.0), np.inf)
                i = int(score.argmin())
                if np.isfinite(score[i]) and (fid not in best or score[i] < best[fid][0]):
                    best[fid] = (float(score[i]), x[i].tolist())
        if best:
            yield pd.DataFrame([(f, s, v) for f, (s, v) in best.items()], columns=["fid", "score", "x"])
    return run


def kmeans_pp_init(points: DataFrame, specs: list[tuple[int, int, int]], key: str = KEY) -> list[Fit]:
    """k-means++ centres for each (fit_id, k, seed), all fits drawn in the same passes.

    Point keys must be integers; they seed the repeatable draws.
    """
    ship_package(points.sparkSession)
    chosen: dict[int, list[list[float]]] = {fid: [] for fid, _, _ in specs}
    kmax = max(k for _, k, _ in specs)
    for step in range(kmax):
        todo = [(fid, k, seed) for fid, k, seed in specs if len(chosen[fid]) < k]
        if not todo:
            break
        kernel = _draw_kernel([(fid, seed, chosen[fid]) for fid, _, seed in todo], step, key)
        part = points.select(key, "x").mapInPandas(kernel, "fid int, score double, x array<double>")
        picks = part.groupBy("fid").agg(F.min_by("x", "score").alias("x")).collect()
        got = {r["fid"]: list(r["x"]) for r in picks}
        for fid, k, seed in todo:
            if fid in got:
                chosen[fid].append(got[fid])
            else:
                # Fewer distinct points than k: repeat the last centre; the cluster stays empty.
                chosen[fid].append(list(chosen[fid][-1]))
    return [Fit(fid, k, seed, chosen[fid]) for fid, k, seed in specs]


def ordered_init(points: DataFrame, ks: list[int], key: str = KEY) -> dict[int, list[list[float]]]:
    """Initial centres by key order: centre j of k is the point at position floor(j*n/k)."""
    pos = global_positions(points, key)
    n = points.count()
    wanted = sorted({(j * n) // k for k in ks for j in range(k)})
    at = {r["position"]: list(r["x"]) for r in pos.where(F.col("position").isin(wanted)).select("position", "x").collect()}
    return {k: [at[(j * n) // k] for j in range(k)] for k in ks}


# --------------------------------------------------------------------------- fits

def dimension(points: DataFrame) -> int:
    return len(points.select("x").first()["x"])


def fit_fixed_rounds(points: DataFrame, ks: list[int], rounds: int = 20, key: str = KEY) -> dict[int, Fit]:
    """Deterministic k-means for each k: ordered seeding and exactly ``rounds`` Lloyd rounds."""
    init = ordered_init(points, ks, key)
    fits = [Fit(i, k, 0, init[k]) for i, k in enumerate(ks)]
    run_lloyd(points, fits, len(init[ks[0]][0]), fixed_rounds=rounds)
    return {f.k: f for f in fits}


def fit_kmeans(points: DataFrame, ks: list[int], n_starts: int = 10, seed: int = 42,
               key: str = KEY) -> dict[int, Fit]:
    """k-means++ with ``n_starts`` seeded starts per k, run to convergence; the lowest inertia wins."""
    specs = []
    for k in ks:
        for s in range(n_starts):
            specs.append((len(specs), k, seed + s))
    fits = kmeans_pp_init(points, specs, key)
    run_lloyd(points, fits, len(fits[0].centres[0]))
    best: dict[int, Fit] = {}
    for f in fits:
        b = best.get(f.k)
        if b is None or f.inertia < b.inertia - 1e-12 * max(1.0, abs(b.inertia)):
            best[f.k] = f
    for f in best.values():
        f.centres = sort_centres(f.centres)
    return best


def sort_centres(centres: list[list[float]]) -> list[list[float]]:
    """Number clusters by their sorted centres so labels do not depend on the start."""
    return sorted(centres)


# --------------------------------------------------------------------------- metrics

def cluster_stats(labelled: DataFrame, dim: int) -> dict[int, tuple[int, list[float]]]:
    """cluster -> (size, mean vector) of labelled points (key, x, cluster)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dim)]
    return {r["cluster"]: (r["n"], [r[f"m{i}"] for i in range(dim)])
            for r in labelled.groupBy("cluster").agg(*aggs).collect()}


def _centre_of(stats: dict, col: str = "cluster") -> Column:
    ks = sorted(stats)
    m = F.create_map(*[x for c in ks for x in (F.lit(c), _lit_vec(stats[c][1]))])
    return m[F.col(col)]


def inertia(labelled: DataFrame, dim: int) -> float:
    """Sum of squared distances of points to their cluster's mean."""
    stats = cluster_stats(labelled, dim)
    if not stats:
        return 0.0
    return float(labelled.select(F.sum(_sqdist(F.col("x"), _centre_of(stats))).alias("w")).first()["w"] or 0.0)


def calinski_harabasz(labelled: DataFrame, dim: int) -> float | None:
    """(B / (k - 1)) / (W / (n - k)); null when k < 2 or n = k; 1 when W = 0."""
    stats = cluster_stats(labelled, dim)
    if len(stats) < 2:
        return None
    return _ch_index(stats, inertia(labelled, dim), dim)


TILE_POINTS = 32_768  # most points of a tile on average
LEAST_TILES = 24  # so that smaller inputs also give every core some pairs
PART_POINTS = 1_024
TILE = "tile int, keys binary, labels binary, x binary"
PARTIAL = "tile int, part int, other int, keys binary, labels binary, sums binary"


def _pack_tile(points: pd.DataFrame) -> pd.DataFrame:
    """All points of one tile in one row."""
    points = points.sort_values("k")
    return pd.DataFrame([(int(points["tile"].iloc[0]), points["k"].to_numpy(np.int64).tobytes(),
                          np.stack(points["c"].to_numpy()).astype(np.int32).tobytes(), _stack(points).tobytes())],
                        columns=["tile", "keys", "labels", "x"])


def distance_sums(x: np.ndarray, y: np.ndarray, x_in: np.ndarray, y_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's summed distances to the other side's members of each cluster, for both sides.

    ``x_in`` and ``y_in`` hold 1 where a point (row) is in a cluster (column). Distances are made
    in pieces that fit a core's cache, and each serves both sides. The differences ``a - b`` of a piece are the product
    of (a, 1) and (1, -b): that rounds as a subtraction does, and NumPy makes it several times faster.
    """
    x_sums, y_sums = np.zeros((len(x), y_in.shape[1])), np.zeros((len(y), x_in.shape[1]))
    x_sides = [np.stack([a, np.ones(len(x))], axis=1) for a in x.T]
    y_sides = [np.stack([np.ones(len(y)), -b]) for b in y.T]
    height, width = 128, 256
    space = np.empty((2, height, width))
    for j in range(0, len(y), width):
        columns = slice(j, j + width)
        y_parts = [np.ascontiguousarray(b[:, columns]) for b in y_sides]
        for i in range(0, len(x), height):
            rows = slice(i, i + height)
            total, diff = space[:, :len(x[rows]), :len(y[columns])]
            total[:] = 0.0
            for a, b in zip(x_sides, y_parts):
                np.matmul(a[rows], b, out=diff)
                np.multiply(diff, diff, out=diff)
                np.add(total, diff, out=total)
            np.sqrt(total, out=total)
            x_sums[rows] += total @ y_in[columns]
            y_sums[columns] += total.T @ x_in[rows]
    return x_sums, y_sums


def _pair_sums(clusters: list[tuple[int, int]]):
    """Kernel for two tiles (or one with itself): the distance sums of their points, in parts of bounded size."""
    def run(tiles: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for t in tiles.sort_values("tile").itertuples():
            keys = np.frombuffer(t.keys, np.int64)
            labels = np.frombuffer(t.labels, np.int32).reshape(len(keys), -1)
            member = np.stack([labels[:, j] == c for j, c in clusters], axis=1).astype(np.float64)
            sides.append((t.tile, keys, labels, np.frombuffer(t.x, np.float64).reshape(len(keys), -1), member))
        first, last = sides[0], sides[-1]
        found = distance_sums(first[3], last[3], first[4], last[4])
        out = []
        for (tile, keys, labels, _, _), other, sums in zip(sides, (last[0], first[0]), found):
            for at in range(0, len(keys), PART_POINTS):
                part = slice(at, at + PART_POINTS)
                own = (keys[part].tobytes(), labels[part].tobytes()) if tile == other else (None, None)
                out.append((tile, at // PART_POINTS, other, *own, sums[part].tobytes()))
        return pd.DataFrame(out, columns=["tile", "part", "other", "keys", "labels", "sums"])
    return run


def _point_silhouettes(clusters: list[tuple[int, int]], sizes: list[int]):
    """Kernel for one part of a tile: adds up its points' sums over all tiles and scores every labelling."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("other")
        own = rows[rows["other"] == rows["tile"]].iloc[0]
        keys = np.frombuffer(own["keys"], np.int64)
        labels = np.frombuffer(own["labels"], np.int32).reshape(len(keys), -1)
        sums = np.zeros((len(keys), len(clusters)))
        for s in rows["sums"]:
            sums += np.frombuffer(s, np.float64).reshape(sums.shape)
        out = []
        for j in range(labels.shape[1]):
            columns = [i for i, c in enumerate(clusters) if c[0] == j]
            n = np.array([sizes[i] for i in columns], dtype=np.float64)
            mine = labels[:, j, None] == np.array([clusters[i][1] for i in columns])
            a = sums[:, columns][mine] / np.maximum(n[mine.argmax(axis=1)] - 1, 1)
            b = np.where(mine, np.inf, sums[:, columns] / n).min(axis=1)
            most = np.maximum(a, b)
            scored = (n[mine.argmax(axis=1)] > 1) & np.isfinite(b) & (most > 0)
            s = np.where(scored, (np.where(scored, b, 0.0) - a) / np.where(scored, most, 1.0), 0.0)
            out.append(pd.DataFrame({"j": j, "k": keys, "cluster": labels[:, j], "s": s}))
        return pd.concat(out, ignore_index=True)
    return run


def silhouette_frames(labelled: DataFrame, label_cols: list[str], key: str = KEY, tile_points: int = TILE_POINTS) -> DataFrame:
    """Per-point silhouette for each labelling of the same points, exactly, Euclidean.

    Points are hashed into tiles of about ``tile_points`` or fewer, and every two tiles meet once, in a
    group of their own that holds nothing else. The work is quadratic, as the definition is, but
    no pair of points is ever a row, and a task's memory doesn't depend on the number of points: what leaves
    it is one sum per point and cluster. Returns (j, key, cluster, s) with j the position in ``label_cols``.
    """
    ship_package(labelled.sparkSession)
    labels = F.array(*[F.col(c).cast("int") for c in label_cols])
    sizes = labelled.select(F.posexplode(labels).alias("j", "c")).groupBy("j", "c").count().orderBy("j", "c").collect()
    clusters = [(r["j"], r["c"]) for r in sizes]
    n = sum(r["count"] for r in sizes if r["j"] == 0)
    tiles = max(1, math.ceil(n / tile_points), min(LEAST_TILES, math.ceil(n / PART_POINTS)))
    points = labelled.select(F.pmod(F.xxhash64(key), F.lit(tiles)).cast("int").alias("tile"),
                             F.col(key).cast("long").alias("k"), labels.alias("c"), "x")
    packed = points.groupBy("tile").applyInPandas(_pack_tile, TILE)
    met = packed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumn(
        "pair", F.least("tile", "_other").cast("long") * tiles + F.greatest("tile", "_other")).drop("_other")
    # A given number of partitions keeps the few bytes, which mean much work, from being put into few tasks.
    sums = (met.repartition(min(tiles * (tiles + 1) // 2, 2_000), "pair").groupBy("pair")
            .applyInPandas(_pair_sums(clusters), PARTIAL))
    scores = sums.groupBy("tile", "part").applyInPandas(_point_silhouettes(clusters, [r["count"] for r in sizes]),
                                                        "j int, k long, cluster int, s double")
    return scores.withColumnRenamed("k", key)


def silhouette_frame(labelled: DataFrame, key: str = KEY, tile_points: int = TILE_POINTS) -> DataFrame:
    """Per-point silhouette of the ``cluster`` labelling: (key, cluster, s)."""
    return silhouette_frames(labelled, ["cluster"], key, tile_points).drop("j")


def silhouettes(labelled: DataFrame, label_cols: list[str], key: str = KEY) -> tuple[int, list[float | None]]:
    """(n_points, mean silhouette per labelling); a score is null with fewer than two clusters."""
    counts = labelled.agg(F.count(F.lit(1)).alias("n"),
                          *[F.count_distinct(c).alias(f"k{i}") for i, c in enumerate(label_cols)]).first()
    scored = [i for i in range(len(label_cols)) if counts[f"k{i}"] >= 2]
    if not scored:
        return counts["n"], [None] * len(label_cols)
    frame = silhouette_frames(labelled, [label_cols[i] for i in scored], key)
    means = {r["j"]: r["s"] for r in frame.groupBy("j").agg(F.avg("s").alias("s")).collect()}
    out: list[float | None] = [None] * len(label_cols)
    for j, i in enumerate(scored):
        out[i] = float(means[j])
    return counts["n"], out


def silhouette(labelled: DataFrame, key: str = KEY) -> tuple[int, float | None]:
    """(n_points, mean silhouette); the score is null with fewer than two non-empty clusters."""
    n, s = silhouettes(labelled, ["cluster"], key)
    return n, s[0]


def calinski_harabasz_many(labelled: DataFrame, label_cols: list[str], dim: int) -> list[float | None]:
    """Calinski-Harabasz index of each labelling of the same points, in two passes for all.

    The first pass gives each cluster's size and mean, the second the within-cluster sum of
    squares around those means; both group by (labelling, cluster), so their state is
    k x dimensions numbers per labelling.
    """
    long = labelled.select("x", F.explode(F.array(*[
        F.struct(F.lit(i).alias("j"), F.col(c).cast("int").alias("cluster")) for i, c in enumerate(label_cols)])).alias("l")) \
        .select("x", "l.j", "l.cluster")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dim)]
    stats: dict[tuple[int, int], tuple[int, list[float]]] = {
        (r["j"], r["cluster"]): (r["n"], [r[f"m{i}"] for i in range(dim)])
        for r in long.groupBy("j", "cluster").agg(*aggs).collect()}
    if not stats:
        return [None] * len(label_cols)
    keys = sorted(stats)
    centre = F.create_map(*[x for jc in keys for x in (F.lit(jc[0] * 1_000_000 + jc[1]), _lit_vec(stats[jc][1]))])
    within = {r["j"]: r["w"] for r in long.groupBy("j").agg(
        F.sum(_sqdist(F.col("x"), centre[F.col("j") * 1_000_000 + F.col("cluster")])).alias("w")).collect()}
    out: list[float | None] = []
    for j in range(len(label_cols)):
        mine = {c: stats[(jj, c)] for jj, c in keys if jj == j}
        out.append(_ch_index(mine, within.get(j) or 0.0, dim))
    return out


def _ch_index(stats: dict[int, tuple[int, list[float]]], within: float, dim: int) -> float | None:
    k = len(stats)
    n = sum(s[0] for s in stats.values())
    if k < 2 or n == k:
        return None
    overall = [sum(s[0] * s[1][i] for s in stats.values()) / n for i in range(dim)]
    between = sum(s[0] * sum((s[1][i] - overall[i]) ** 2 for i in range(dim)) for s in stats.values())
    if within == 0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))


def sample_points(labelled: DataFrame, cap: int, seed: int = 42, key: str = KEY) -> DataFrame:
    """A repeatable sample of ``cap`` points: the smallest seeded hashes of the key."""
    return labelled.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(cap)


def silhouette_sampled(labelled: DataFrame, cap: int = 2000, seed: int = 42, key: str = KEY) -> tuple[int, int, float | None]:
    """(n_points, sample_size, silhouette): exact up to ``cap`` points, else on a seeded sample."""
    n = labelled.count()
    if n <= cap:
        return (n,) + silhouette(labelled, key)
    sample = sample_points(labelled, cap, seed, key).checkpoint()
    m, s = silhouette(sample, key)
    return n, m, s


def quality_grade(s: float | None) -> str:
    """Poor below 0.3, Fair below 0.5, Good below 0.7, else Excellent; Good when undefined."""
    if s is None:
        return "Good"
    if s < 0.3:
        return "Poor"
    if s < 0.5:
        return "Fair"
    if s < 0.7:
        return "Good"
    return "Excellent"


def elbow(ks: list[int], inertias: list[float], offset: int = 2) -> tuple[int, float | None]:
    """k one step past the largest second difference of inertia (first maximum wins)."""
    if len(ks) < 3:
        return ks[0], None
    d = [(inertias[i] - inertias[i + 1]) - (inertias[i + 1] - inertias[i + 2]) for i in range(len(ks) - 2)]
    j = max(range(len(d)), key=lambda i: (d[i], -i))
    return ks[j + offset], d[j]
