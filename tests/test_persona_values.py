"""Cluster means, ranks, indicators and persona figures of four made-up customers, on the edges of every threshold."""

from __future__ import annotations

import pytest

from persona_spark.plans import personas as pz

from .compare import normalised, spark_rows

ROWS = [(1, 0, "Champions", 100, 10, 6, 0.5, 0.1, 0.2, 100.0), (2, 0, "Champions", 300, 30, 4, 0.7, 0.1, 0.4, 100.0),
        (3, 1, "Loyalists", 200, 20, 6, 1.0, 0.3, 0.3, 101.0), (4, 2, "Potentials", 0, 2, 2, 0.0, 0.0, 0.0, 50.0)]


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(ROWS, "customer_id long, cluster int, persona string, total_sold_quantity long, total_sold_transactions long, "
                                       "active_materials_count long, material_concentration double, weighted_avg_foc_ratio double, "
                                       "max_foc_ratio double, avg_transaction_size double")


def test_cluster_means(customers):
    got = pz.cluster_means(customers)
    assert got.columns[:4] == ["cluster", "customer_count", "share", "mean_total_sold_quantity"]
    assert spark_rows(got) == normalised([(0, 2, 0.5, 200.0, 20.0, 5.0, 0.6, 0.1, 0.3, 100.0), (1, 1, 0.25, 200.0, 20.0, 6.0, 1.0, 0.3, 0.3, 101.0),
                                          (2, 1, 0.25, 0.0, 2.0, 2.0, 0.0, 0.0, 0.0, 50.0)])


def test_ranks_and_grades(customers):
    found = {(r["feature"], r["cluster"]): (r["rank"], r["performance"]) for r in pz.cluster_ranks(pz.cluster_means(customers)).collect()}
    assert len(found) == 15
    assert [found["total_sold_quantity", c] for c in range(3)] == [(1, "Excellent"), (2, "Good"), (3, "Needs Improvement")]
    assert [found["weighted_avg_foc_ratio", c] for c in range(3)] == [(2, "Good"), (1, "Needs Improvement"), (3, "Excellent")]


def test_indicators_at_their_thresholds(customers):
    assert spark_rows(pz.business_indicators(pz.cluster_means(customers))) == [
        (0, "Medium", "Medium", "Medium"), (1, "High", "High", "High"), (2, "Low", "Low", "Low")]


def test_persona_figures(customers):
    assert spark_rows(pz.persona_kpis(customers)) == normalised([
        ("Champions", 2, 400, 200.0, 0.1, 20.0, 5.0, 0.5), ("Loyalists", 1, 200, 200.0, 0.3, 20.0, 6.0, 0.25), ("Potentials", 1, 0, 0.0, 0.0, 2.0, 2.0, 0.25)])
    shares = {r["persona"]: (r["sort_order"], r["sales_share"], r["customer_share"]) for r in pz.persona_sales_share(customers).collect()}
    assert shares == {"Champions": (1, 400 / 600, 0.5), "Loyalists": (2, 200 / 600, 0.25), "Potentials": (3, 0.0, 0.25)}
