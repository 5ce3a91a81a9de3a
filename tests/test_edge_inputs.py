"""Inputs that once gave wrong results: odd values, partition folders, missing and mistyped tables."""

import datetime as dt
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from persona_spark.functions.exprs import digits_as_long
from persona_spark.jobs import inputs
from persona_spark.operators import quality as q
from persona_spark.plans import build
from persona_spark.plans import warehouse as wh
from persona_spark.session import latest_version
from persona_spark.sources.tables import read_source, with_source_row


def folder_with(source, *names, as_folder=()):
    """A new folder with copies of some tables; those in ``as_folder`` become folders of part files."""
    out = tempfile.mkdtemp(prefix="edge-")
    for name in names:
        target = f"{out}/{name}.parquet"
        if name in as_folder:
            os.makedirs(target)
            target += "/part-0.parquet"
        shutil.copy(f"{source}/{name}.parquet", target)
    return out


def test_ids_are_unique_when_partitions_hold_files_of_the_same_name(spark, sf0001):
    out = tempfile.mkdtemp(prefix="partitioned-")
    for year in (2023, 2024):
        os.makedirs(f"{out}/raw_sales_quantity.parquet/part={year}")
        shutil.copy(f"{sf0001}/raw_sales_quantity.parquet", f"{out}/raw_sales_quantity.parquet/part={year}/part-0.parquet")
    sales = wh.stg_sales(read_source(spark, out, "raw_sales_quantity"))
    assert sales.count() == sales.select("transaction_id").distinct().count() > 0


def test_a_later_export_replaces_the_earlier_one(spark, sf0001):
    fact, target = inputs.fact(spark, sf0001), tempfile.mkdtemp(prefix="export-")
    build.fact_export(fact, target)
    rows = {r["output"]: r["row_count"] for r in build.fact_export(fact.limit(5), target).collect()}
    assert rows == {"csv": 5, "parquet": 5, "sample": 5}
    assert spark.read.parquet(latest_version(spark, f"{target}/parquet")).count() == 5


def test_digits_are_read_without_a_pattern_per_row(spark):
    codes = {"M12": 12, "1-0\n2": 102, "abc": None, "": None, None: None, "\u0663x\U0001f6007": 7, "9" * 20: None, "aa0b0a5": 5}
    digits = digits_as_long("code")
    assert "regexp" not in str(digits)
    rows = spark.createDataFrame([(c,) for c in codes], "code string").select("code", digits.alias("n")).collect()
    assert {r["code"]: r["n"] for r in rows} == codes


def test_source_rows_leave_out_the_id_of_the_write(spark, tmp_path):
    for name in ("t1", "t2"):
        spark.range(20).repartition(3, "id").write.parquet(str(tmp_path / name))
    os.makedirs(tmp_path / "t3")
    os.link(next((tmp_path / "t1").glob("part-*.parquet")), tmp_path / "t3" / "own-name-01234567-89ab-cdef-0123-456789abcdef.parquet")
    rows = [{r["source_row"] for r in with_source_row(spark.read.parquet(str(tmp_path / t)), str(tmp_path / t), one_write=True).collect()}
            for t in ("t1", "t2", "t3")]
    assert rows[0] == rows[1] and len(rows[0]) == 20 and all(re.fullmatch(r"/part-[0-9]{5}-c000\.snappy\.parquet:[0-9]+", r) for r in rows[0])
    assert all(r.startswith("/own-name.parquet:") for r in rows[2])


def test_values_are_distinct_or_not(spark):
    rows = spark.createDataFrame([("a", "x", None), ("b", "x", None), (None, "y", None), (None, None, None)], "one string, two string, none string")
    assert [build.all_distinct(rows, c) for c in rows.columns] == [True, False, True]


def test_equal_hashes_of_different_values_are_no_repeats(spark, monkeypatch):
    rows = spark.createDataFrame([("a", "x"), ("b", "x")], "one string, two string")
    monkeypatch.setattr(build.F, "xxhash64", lambda *_: F.lit(1))
    assert [build.all_distinct(rows, c) for c in rows.columns] == [True, False]


def test_numbered_ids_are_compared_without_a_row_each(spark, monkeypatch):
    ids = spark.range(1_000).select(F.concat(F.lit("S:/part-"), (F.col("id") % 2).cast("string"), F.lit(":"), F.col("id").cast("string")).alias("line"))
    twice = ids.union(ids.where("line = 'S:/part-1:77'"))
    padded = spark.createDataFrame([("S:/a:1",), ("S:/a:01",), ("S:/a:x",), (None,)], "line string")
    assert [build.all_distinct(df, "line") for df in (twice, padded)] == [False, True]
    monkeypatch.delattr(build.F, "count_distinct")
    assert build.all_distinct(ids, "line")


def test_period_filters_reach_the_scan(spark, sf0001):
    plan = inputs.fact(spark, sf0001, (2024, 2024))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(year,2024)" in plan


def test_every_raw_expectation_is_counted(spark):
    """Rows made up to break each expectation a known number of times."""
    customers = spark.createDataFrame([(1, "A", None, "a@b.de"), (1, "B", "C", "a@b.de"), (None, "D", "E", " x@y.de"), (3, "F", "G", None)],
                                      "customer_id long, first_name string, last_name string, email string")
    sales = spark.createDataFrame([(1, 2019, 0, "M"), (None, 2024, 13, None), (2, None, 12, "M"), (2, 2025, None, "M")],
                                  "customer_id long, year int, month int, material_code string")
    results = q.raw_validation_suite({"raw_customer": customers, "raw_sales_quantity": sales.drop("material_code")}).collect()
    assert all(r["success"] == (r["observed"] == 0) for r in results)
    assert {(r["table_name"][4:9], r["check_name"], r["column_name"]): r["observed"] for r in results if not r["success"]} == {
        ("custo", "not_null", "customer_id"): 1, ("custo", "not_null", "last_name"): 1, ("custo", "unique", "customer_id"): 1,
        ("custo", "unique", "email"): 1, ("custo", "regex", "email"): 1, ("sales", "not_null", "customer_id"): 1, ("sales", "not_null", "year"): 1,
        ("sales", "not_null", "month"): 1, ("sales", "not_null", "material_code"): None, ("sales", "between", "month"): 2, ("sales", "between", "year"): 2}
    assert len(results) == 10 + 6
