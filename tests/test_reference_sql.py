"""Queries with a SQL statement of their result are compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from persona_spark.jobs import monitoring_jobs as mj
from persona_spark.jobs import quality_jobs as qj
from persona_spark.jobs import relational_jobs as rj
from persona_spark.jobs import warehouse_jobs as wj
from persona_spark.sources.tables import PROJECT_TABLES

from .compare import assert_same_bag
from .conftest import duckdb_views

CASES = {
    "check_regex": (qj.check_regex, qj.EMAIL_PATTERN_FAILURES_SQL),
    "check_between": (qj.check_between, qj.VALUES_OUTSIDE_RANGES_SQL),
    "check_in_set": (qj.check_in_set, qj.VALUES_OUTSIDE_SETS_SQL),
    "check_not_null": (qj.check_not_null, qj.NULL_COUNTS_SQL),
    "check_unique": (qj.check_unique, qj.DUPLICATE_KEYS_SQL),
    "check_row_count": (qj.check_row_count, qj.ROW_COUNT_DIFFERENCES_SQL),
    "check_row_count_between": (qj.check_row_count_between, qj.ROW_COUNTS_IN_BOUNDS_SQL),
    "check_relationship": (qj.check_relationship, qj.ORPHAN_KEYS_SQL),
    "stg_customers": (wj.stg_customers, wj.CLEANED_CUSTOMERS_SQL),
    "customer_analytics": (wj.customer_analytics, wj.CUSTOMER_TOTALS_SQL),
    "dim_material": (wj.dim_material, wj.MATERIAL_TOTALS_SQL),
    "customer_material_metrics": (wj.customer_material_metrics, wj.CUSTOMER_MATERIAL_TOTALS_SQL),
    "customer_features": (wj.customer_features, wj.CUSTOMER_FEATURES_SQL),
    "feature_top_materials": (wj.feature_top_materials, wj.TOP_MATERIALS_SQL),
    "select_business": (wj.select_business, wj.BUSINESS_FEATURES_SQL),
    "metric_latest": (mj.metric_latest, mj.LATEST_READINGS_SQL),
    "metric_counter": (mj.metric_counter, mj.COUNTER_RUNNING_TOTALS_SQL),
    "metric_window_stats": (mj.metric_window_stats, mj.TRAILING_WINDOW_STATS_SQL),
    "alert_evaluate": (mj.alert_evaluate, mj.RULE_STATES_AT_AS_OF_SQL),
    "metric_retention": (mj.metric_retention, mj.RETAINED_POINTS_SQL),
    "operation_tiers": (mj.operation_tiers, mj.OPERATION_TIERS_SQL),
    "operation_summary": (mj.operation_summary, mj.COMPONENT_PERFORMANCE_SQL),
    "outcome_stats": (mj.outcome_stats, mj.COMPONENT_OUTCOMES_SQL),
    "group_aggregate": (rj.group_aggregate, rj.MATERIAL_CODE_STATISTICS_SQL),
    "deduplicate": (rj.deduplicate, rj.DISTINCT_SALES_ROWS_SQL),
    "equi_join": (rj.equi_join, rj.SALES_WITH_CUSTOMERS_SQL),
    "map_batches": (rj.map_batches, rj.POSITIVE_SALES_NORMALISED_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb_views(folder, PROJECT_TABLES)
    assert_same_bag(job(spark, folder), con, sql)
