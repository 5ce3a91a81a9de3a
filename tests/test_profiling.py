"""Profiles of a small made-up table, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from persona_spark.jobs import profiling_jobs, warehouse_jobs
from persona_spark.operators import profiling as p

from .compare import spark_rows

NAN = float("nan")
ROWS = [("é", 1, 126, 1.0, True, 1), ("é", 1, 126, 1.0, True, 1), ("ab", 2, 127, NAN, None, 2), (None, 4, None, 4.0, False, None)]


@pytest.fixture(scope="module")
def tables(spark):
    return {"dim_t": spark.createDataFrame(ROWS, "code string, small int, edge int, x double, ok boolean, row_id long")}


@pytest.fixture(scope="module")
def empty(tables):
    return {name: df.limit(0) for name, df in tables.items()}


def by_column(df):
    return {r["column_name"]: tuple(r)[2:] for r in df.collect()}


def test_table_totals(tables, empty):
    assert spark_rows(p.table_profile(tables)) == [("dim_t", 6, 4, 4, round(4 / 24, 6), 1, 0.25)]
    assert spark_rows(p.table_profile(empty)) == [("dim_t", 6, 0, 0, None, 0, None)]
    assert by_column(p.duplicate_stats(tables)) == {c: (n, 4, 3, 25.0) for c, n in
                                                    {"code": 1, "small": 0, "edge": 1, "x": 0, "ok": 1, "row_id": 1}.items()}
    assert set(by_column(p.duplicate_stats(empty)).values()) == {(0, 0, 0, 0.0)}


def test_metadata(tables):
    row = p.table_metadata(tables | {"stg_a": tables["dim_t"].select("x"), "other": tables["dim_t"].select("x")}).collect()
    assert tuple(row[0]) == ("dim_t", "marts", 4, 6, ["code", "small", "edge", "x", "ok", "row_id"],
                             ["string", "int", "int", "double", "boolean", "bigint"], 4 * 6 * 8 / 1048576)
    assert [r["layer"] for r in row] == ["marts", "staging", "other"]


def test_numeric_summaries_skip_ids_nulls_and_nan(tables):
    got = by_column(p.describe_numeric(tables))
    assert set(got) == {"small", "edge", "x"}
    assert got["small"] == pytest.approx((4, 2, 2 ** 0.5, 1, 1, 1.5, 2.5, 4))
    assert got["edge"] == pytest.approx((3, 379 / 3, 3 ** -0.5, 126, 126, 126, 126.5, 127))
    assert got["x"] == pytest.approx((3, 2, 3 ** 0.5, 1, 1, 1, 2.5, 4))


def test_column_sizes(tables):
    sizes = {"x": (32, 3, 0, 1), "row_id": (32, 2, 1, 2), "small": (16, 3, 0, 3), "edge": (16, 2, 1, 4), "code": (6, 2, 1, 5), "ok": (4, 2, 1, 6)}
    assert by_column(p.column_footprint(tables)) == {
        c: (size, size / 106, distinct, nulls, nulls / 4, rank, rank <= 4) for c, (size, distinct, nulls, rank) in sizes.items()}


def test_narrower_types(tables, empty):
    """A type's largest value itself already asks for the next type."""
    assert by_column(p.narrow_types(tables)) == {
        "code": ("string", "string", None, None, False), "small": ("int", "tinyint", 1, 4, False), "edge": ("int", "smallint", 126, 127, False),
        "x": ("double", "double", None, None, False), "ok": ("boolean", "boolean", None, None, False), "row_id": ("bigint", "tinyint", 1, 2, False)}
    assert all(original == suggested for original, suggested, *_ in by_column(p.narrow_types(empty)).values())
    repeated = {"t": tables["dim_t"].unionAll(tables["dim_t"]).select("code")}
    assert by_column(p.narrow_types(repeated))["code"][-1] is True


def test_nested_columns_and_overview(spark):
    nested = spark.createDataFrame([], "a struct<b: array<int>>, m map<string, int>, l array<struct<c: int>>, s string")
    assert set(map(tuple, p.nested_columns(nested).collect())) == {("a", "OBJECT"), ("m", "OBJECT"), ("l", "ARRAY")}
    fact = spark.createDataFrame([(1, 7, 20240201), (1, 3, 20230501), (None, 7, 20240101)], "customer_id long, material_id long, date_key int")
    assert tuple(p.dataset_overview(fact).first()) == (3, 1, 2, date(2023, 5, 1), date(2024, 2, 1), [3, 7])


def test_overview_joins_nothing_to_the_transactions(spark, odd_dir):
    """No output needs the customer dimension, so it must not be computed from all transactions."""
    overview = profiling_jobs.dataset_overview(spark, odd_dir)
    assert "Join" not in overview._jdf.queryExecution().optimizedPlan().toString()
    fact = warehouse_jobs.fct_transactions(spark, odd_dir)
    assert overview.first()["row_count"] == fact.count() and overview.first()["customer_count"] == fact.select("customer_id").na.drop().distinct().count()
