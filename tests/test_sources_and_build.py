"""Round trips through every format, SQLite reads, lenient casts, builds, loads and checks."""

from __future__ import annotations

import os
import sqlite3
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from persona_spark.operators import quality as q
from persona_spark.plans import build
from persona_spark.plans import warehouse as wh
from persona_spark.sources.tables import read_source, read_table

CUSTOMER_SCHEMA = ("customer_id bigint, first_name string, last_name string, company string, email string, "
                   "country string, city string, phone string, support_rep_id bigint")


def odd_customers(spark):
    # Made-up customers for the test: quotes, delimiters, newlines, blanks, nulls, decomposed accents.
    rows = [(1, "Ana", "O\"Neil, Jr.", "", "ana@x.org", " spain ", "a\nb", None, 3),
            (2, "  Bo ", "Lee", None, None, "SPAIN", None, "+1", None),
            (2, "  Bo ", "Lee", None, None, "SPAIN", None, "+1", None),
            (3, "José", "Nuñez", "   ", "JOSE@X.ORG ", None, "tab\there", "", 8)]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_staging_ids_are_unique_and_stable(spark, odd_dir):
    a = wh.stg_sales(read_source(spark, odd_dir, "raw_sales_quantity"))
    b = wh.stg_sales(read_source(spark, odd_dir, "raw_sales_quantity"))
    assert a.select("transaction_id").distinct().count() == a.count()
    assert a.select("transaction_id").exceptAll(b.select("transaction_id")).isEmpty()
    # Without file provenance, equal rows are numbered by copy.
    raw = read_table(spark, odd_dir, "raw_sales_quantity")
    c = wh.stg_sales(raw)
    assert c.select("transaction_id").distinct().count() == raw.count()
    assert c.select("transaction_id").exceptAll(wh.stg_sales(raw).select("transaction_id")).isEmpty()


def test_incremental_load_laws(spark, sf0001):
    from persona_spark.jobs import inputs
    fact = inputs.fact(spark, sf0001)
    one = tempfile.mkdtemp(prefix="inc-") + "/t"
    build.incremental_load(fact, one, 202001, 202412)
    build.incremental_load(fact, one, 202001, 202412)
    pieces = tempfile.mkdtemp(prefix="inc-") + "/t"
    build.incremental_load(fact, pieces, 202001, 202206)
    build.incremental_load(fact, pieces, 202207, 202412)
    a = sorted(map(tuple, build.period_totals(spark, one).collect()))
    b = sorted(map(tuple, build.period_totals(spark, pieces).collect()))
    assert a == b and sum(r[1] for r in a) == fact.where(F.col("period_key").between(202001, 202412)).count()


def test_checks_fail_on_dirty_and_pass_on_clean(spark):
    # Made-up customer rows with a repeated id, a null id, a padded email and a malformed one.
    dirty = spark.createDataFrame([(1, "a@b.org"), (1, " c@d.org"), (None, "bad@"), (4, None)], "customer_id bigint, email string")
    clean = spark.createDataFrame([(1, "a@b.org"), (2, "c@d.org")], "customer_id bigint, email string")
    u = {r["columns"]: r["success"] for r in q.check_unique([("t", dirty, ["customer_id"])]).collect()}
    assert u == {"customer_id": False}
    assert q.check_unique([("t", clean, ["customer_id"])]).first()["success"]
    r = q.check_regex("t", dirty).first()
    assert (r["checked"], r["failing"], r["success"]) == (3, 2, False)
    assert q.check_regex("t", clean).first()["success"]
    nn = {r["column_name"]: r["success"] for r in q.check_not_null({"t": dirty}, {"t": ["customer_id", "nope"]}).collect()}
    assert nn == {"customer_id": False, "nope": False}
    comp = q.check_unique([("t", spark.createDataFrame([(None, None), (None, None), (1, None), (1, None)], "a bigint, b bigint"),
                            ["a", "b"])]).first()
    assert (comp["non_null_rows"], comp["distinct_values"], comp["duplicates"]) == (2, 1, 1)
    schema = {r["column_name"]: (r["issue"], r["severity"]) for r in
              q.check_schema(dirty, {"customer_id": "FLOAT", "email": "INTEGER", "gone": "STRING"}).collect()}
    assert schema == {"email": ("type", "error"), "gone": ("missing", "error")}
    empty = spark.createDataFrame([], "x bigint")
    comp_row = q.check_completeness({"e": empty}).first()
    assert comp_row["completeness"] is None and comp_row["success"] is False
