"""Every extract line has one outcome, and the loaded ones are the fact's rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from persona_spark.plans import load_audit
from persona_spark.session import latest_version, work_dir


def test_outcomes_of_lines(spark):
    sales = spark.createDataFrame(
        [(1, 2020, 1, "M1", -5), (1, 2020, 1, "M1", -5), (9, 2020, 1, "M1", 2), (1, 2020, 13, None, 4), (1, 2019, 13, "M1", 4),
         (1, 2019, 2, "M1", 4), (1, 2020, 3, "M1", None)], "customer_id long, year int, month int, material_code string, quantity long")
    free = spark.createDataFrame([(1, 2024, 12, "M1", 0), (1, 2024, 12, "M1", 1)], "customer_id long, year int, month int, material_code string, quantity_foc long")
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_id long")
    target = work_dir(spark, "audit_test")
    got = load_audit.reconcile({"raw_sales_quantity": sales, "raw_free_of_charge_quantity": free}, customers, target)
    assert set(map(tuple, got.collect())) == {
        ("raw_sales_quantity", 202001, "loaded", 2, -10), ("raw_sales_quantity", 202001, "unknown_customer", 1, 2),
        ("raw_sales_quantity", None, "missing_value", 1, 4), ("raw_sales_quantity", None, "bad_month", 1, 4),
        ("raw_sales_quantity", 201902, "bad_year", 1, 4), ("raw_sales_quantity", 202003, "missing_value", 1, None),
        ("raw_free_of_charge_quantity", 202412, "bad_quantity", 1, 0), ("raw_free_of_charge_quantity", 202412, "loaded", 1, 1)}
    rejected = spark.read.parquet(latest_version(spark, f"{target}/raw_free_of_charge_quantity"))
    assert list(map(tuple, rejected.collect())) == [(1, 2024, 12, "M1", 0, "bad_quantity")]
