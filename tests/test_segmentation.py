"""Features, scaling, clustering and persona rules: worked examples, brute force and laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from persona_spark.functions.ranking import exact_quantiles, global_positions
from persona_spark.jobs import segmentation_jobs as sj
from persona_spark.operators import clustering as km
from persona_spark.plans import features as feat
from persona_spark.plans import personas as pz

METRICS_SCHEMA = ("customer_id bigint, period_start date, material_id bigint, total_sold_quantity bigint, "
                  "total_sold_transactions bigint, total_foc_quantity bigint, total_foc_transactions bigint, "
                  "foc_ratio double, median_sold_order_size double, median_foc_order_size double")


def _metrics(spark, rows):
    out = []
    for cust, mat, q, n, foc in rows:
        r = foc / (q + foc) if q + foc else None
        out.append((cust, None, mat, q, n, foc, 1 if foc else 0, r, None, None))
    return spark.createDataFrame(out, METRICS_SCHEMA)


def test_feature_worked_example(spark):
    # Customers 1, 2, 3 over materials 1, 2, 3 (sold, transactions, free goods).
    rows = [(1, 1, 60, 3, 20), (1, 2, 30, 2, 0), (1, 3, 10, 1, 10),
            (2, 1, 0, 0, 5), (2, 2, 50, 1, 0), (2, 3, 0, 0, 0),
            (3, 1, 0, 0, 0), (3, 2, 0, 0, 0), (3, 3, 0, 0, 0)]
    f = {r["customer_id"]: r for r in feat.customer_features(_metrics(spark, rows)).collect()}
    assert f[1]["total_sold_quantity"] == 100 and f[1]["active_materials_count"] == 3
    assert f[1]["material_concentration"] == pytest.approx(0.46)
    assert f[1]["weighted_avg_foc_ratio"] == pytest.approx(0.2)
    assert f[1]["max_foc_ratio"] == pytest.approx(0.5)
    assert f[1]["avg_transaction_size"] == pytest.approx(16.666667, abs=1e-6)
    assert f[2]["material_concentration"] == pytest.approx(1.0) and f[2]["weighted_avg_foc_ratio"] == 0
    assert f[2]["max_foc_ratio"] == pytest.approx(1.0) and f[2]["avg_transaction_size"] == pytest.approx(50)
    assert f[3]["material_concentration"] == 0 and f[3]["avg_transaction_size"] == 0 and f[3]["max_foc_ratio"] == 0
    top = [r["material_id"] for r in feat.feature_top_materials(_metrics(spark, rows)).orderBy("rank").collect()]
    assert top == [2, 1, 3]
    assert f[1]["top_1_material_quantity"] == 30 and f[2]["top_1_material_quantity"] == 50


def test_scalers_worked_example(spark):
    df = spark.createDataFrame([(i, float(v), 0.0, float(v)) for i, v in enumerate([1, 2, 4, 10])],
                               "customer_id bigint, total_sold_quantity double, foc_ratio double, total_sold_transactions double")
    s = feat.fit_standard(df)
    assert s.centres[0] == pytest.approx(4.25) and s.scales[0] == pytest.approx(3.491060, abs=1e-6)
    assert s.scales[1] == 1.0  # a constant column keeps scale 1
    r = feat.fit_robust(df)
    assert r.centres[0] == pytest.approx(3.0) and r.scales[0] == pytest.approx(3.75)
    back = {x["customer_id"]: x["total_sold_quantity"] for x in s.inverse(s.transform(df)).collect()}
    assert back == pytest.approx({0: 1.0, 1: 2.0, 2: 4.0, 3: 10.0})


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 500), rng.normal(0, 10, 301)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["v"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()}
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(vals, p)))


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    pos = global_positions(df, "k").collect()
    assert sorted(r["position"] for r in pos) == list(range(1000))
    assert all(r["position"] == r["k"] for r in pos)


def _labelled(spark, xs, labels):
    return spark.createDataFrame([(i, [float(x)], int(c)) for i, (x, c) in enumerate(zip(xs, labels))],
                                 "customer_id bigint, x array<double>, cluster int")


def test_cluster_metrics_worked_example(spark):
    lab = _labelled(spark, [1, 2, 4, 10], [0, 0, 1, 1])
    assert km.inertia(lab, 1) == pytest.approx(18.5)
    assert km.silhouette(lab)[1] == pytest.approx(0.336029, abs=1e-6)
    assert km.calinski_harabasz(lab, 1) == pytest.approx(3.270270, abs=1e-6)
    assert km.quality_grade(0.336029) == "Fair" and km.quality_grade(None) == "Good"
    stats = km.cluster_stats(lab, 1)
    assert stats[0][1] == [1.5] and stats[1][1] == [7.0]


def test_silhouette_edge_cases(spark):
    single = _labelled(spark, [1, 2, 3], [0, 0, 0])
    assert km.silhouette(single)[1] is None
    # A singleton scores 0, and equal points are still separate points.
    lab = _labelled(spark, [0, 0, 5], [0, 0, 1])
    s = {r["customer_id"]: r["s"] for r in km.silhouette_frame(lab).collect()}
    assert s[2] == 0.0 and s[0] == pytest.approx(1.0)


def _np_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _np_fixed_rounds(x, k, rounds):
    n = len(x)
    c = np.array([x[(j * n) // k] for j in range(k)])
    for _ in range(rounds):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        for j in range(k):
            if (lab == j).any():
                c[j] = x[lab == j].mean(axis=0)
    return np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1), c


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return sj.Prepared(spark, sf001)


def _points(prep):
    rows = sorted(prep.points.collect(), key=lambda r: r["customer_id"])
    return [r["customer_id"] for r in rows], np.array([r["x"] for r in rows])


def test_fixed_rounds_match_brute_force(prepared):
    ids, x = _points(prepared)
    fit = km.fit_fixed_rounds(prepared.points, [3], 20)[3]
    labels, centres = _np_fixed_rounds(x, 3, 20)
    assert np.allclose(np.array(fit.centres), centres, rtol=1e-9, atol=1e-9)
    got = {r["customer_id"]: r["cluster"] for r in km.assign(prepared.points, fit.centres).collect()}
    assert [got[i] for i in ids] == list(labels)


def test_silhouette_matches_brute_force(prepared):
    ids, x = _points(prepared)
    fit = km.fit_fixed_rounds(prepared.points, [3], 20)[3]
    lab = prepared.labelled(fit.centres)
    labels = {r["customer_id"]: r["cluster"] for r in lab.collect()}
    expected = _np_silhouette(x, np.array([labels[i] for i in ids]))
    assert km.silhouette(lab)[1] == pytest.approx(expected, abs=1e-9)
    n, m, s = km.silhouette_sampled(lab, cap=120, seed=42)
    assert n == len(ids) and m == 120 and abs(s - expected) < 0.1


def test_silhouette_over_many_tiles_matches_brute_force(spark):
    pick = np.random.default_rng(7)
    x = pick.normal(size=(300, 3)).round(1)
    x[:40] = x[0]  # equal points are still separate points
    labels = np.stack([pick.integers(0, 4, 300), pick.integers(0, 2, 300)], axis=1)
    labels[5, 0] = 9  # alone in its cluster
    points = spark.createDataFrame([(i, p.tolist(), *map(int, c)) for i, (p, c) in enumerate(zip(x, labels))],
                                   "customer_id bigint, x array<double>, four int, two int")
    rows = km.silhouette_frames(points, ["four", "two"], tile_points=20).collect()
    assert sorted((r["j"], r["customer_id"], r["cluster"]) for r in rows) == [(j, i, labels[i, j]) for j in (0, 1) for i in range(300)]
    for j in (0, 1):
        assert np.mean([r["s"] for r in rows if r["j"] == j]) == pytest.approx(_np_silhouette(x, labels[:, j]), abs=1e-12)


def test_kmeans_fit_laws(prepared):
    fits = km.fit_kmeans(prepared.points, [3, 4], n_starts=4, seed=42)
    ids, x = _points(prepared)
    for k, fit in fits.items():
        c = np.array(fit.centres)
        lab = {r["customer_id"]: (r["cluster"], r["distance"]) for r in km.assign(prepared.points, fit.centres).collect()}
        assert sorted(lab) == sorted(ids)
        labels = np.array([lab[i][0] for i in ids])
        assert set(labels) == set(range(k))
        d = np.sqrt(((x[:, None, :] - c[None]) ** 2).sum(-1))
        assert np.allclose(d[np.arange(len(ids)), labels], d.min(axis=1), rtol=1e-9)
        for j in range(k):
            assert np.allclose(x[labels == j].mean(axis=0), c[j], rtol=1e-6, atol=1e-9)
    again = km.fit_kmeans(prepared.points, [3], n_starts=4, seed=42)[3]
    assert np.allclose(np.array(again.centres), np.array(fits[3].centres))


def test_elbow_rule():
    assert km.elbow([2, 3, 4, 5, 6, 7], [100, 40, 30, 24, 20, 18]) == (4, 50)
    assert km.elbow([2, 3, 4, 5, 6, 7], [100, 40, 30, 24, 20, 18], offset=1)[0] == 3
    assert km.elbow([2, 3], [5, 4]) == (2, None)


def test_naming_rule_worked_example():
    rows = [{"cluster": 0, "size": 30, "v": 2, "l": 2, "f": 2}, {"cluster": 1, "size": 20, "v": 3, "l": 1, "f": 3},
            {"cluster": 2, "size": 9, "v": 1, "l": 3, "f": 1}]
    named = {c: p for c, p, _, _ in pz.name_clusters(rows)}
    assert named == {0: "Potentials", 1: "Loyalists", 2: "Champions"}
    scores = {c: (cs, ls) for c, _, cs, ls in pz.name_clusters(rows)}
    assert scores[2][0] == 9 and scores[0][1] == 34


def test_manual_map_and_generic_names(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "customer_id bigint, cluster int")
    got = {r["customer_id"]: r["persona"] for r in pz.apply_persona_map(labels, {0: "Loyalists", 1: "Champions"}).collect()}
    assert got == {1: "Loyalists", 2: "Champions", 3: "Cluster 2"}


def test_sales_share_order_keeps_other_names(spark):
    df = spark.createDataFrame([("Zeta", 10, 0.1), ("Champions", 5, 0.2), ("Alpha", 1, 0.0), ("Potentials", 0, 0.3)],
                               "persona string, total_sold_quantity bigint, weighted_avg_foc_ratio double")
    order = [(r["persona"], r["sort_order"]) for r in pz.persona_sales_share(df).collect()]
    assert order == [("Champions", 1), ("Potentials", 3), ("Alpha", 4), ("Zeta", 5)]


def test_model_round_trip_predicts_the_same(spark, sf0001):
    result = sj.model_roundtrip(spark, sf0001).collect()
    assert result and all(r["cluster"] == r["cluster_after"] and r["persona"] == r["persona_after"] for r in result)


def test_status_changes_chain(spark, sf0001):
    rows = sj.persona_status_change(spark, sf0001).collect()
    by = {}
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["period_key"])):
        assert r["old_persona"] != r["new_persona"]
        prev = by.get(r["customer_id"])
        if prev is not None:
            assert prev == r["old_persona"]
        by[r["customer_id"]] = r["new_persona"]


def test_segmentation_laws(spark, sf0001):
    out = sj.customer_segmentation(spark, sf0001, n_starts=3).collect()
    ids = [r["customer_id"] for r in out]
    assert len(ids) == len(set(ids))
    per_cluster = {}
    for r in out:
        per_cluster.setdefault(r["cluster"], set()).add(r["persona"])
        assert r["persona"] in pz.PERSONAS
    assert all(len(v) == 1 for v in per_cluster.values())
