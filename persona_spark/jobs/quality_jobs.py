"""Quality-check jobs over the raw and monitoring tables of a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..sources.tables import RAW_TABLES, read_table
from ..functions.exprs import month_start
from . import inputs

# Row counts the raw-table contract states: customers, paid sales lines, free-goods lines.
CONTRACT_ROW_COUNTS = {"raw_customer": 59, "raw_sales_quantity": 500_000, "raw_free_of_charge_quantity": 500_000}
# Accepted ranges around those counts.
CONTRACT_ROW_BOUNDS = {"raw_customer": (50, 70), "raw_sales_quantity": (450_000, 550_000),
                       "raw_free_of_charge_quantity": (450_000, 550_000)}
REQUIRED_COLUMNS = {"raw_customer": ["customer_id", "first_name", "last_name", "email"],
                    "raw_sales_quantity": ["customer_id", "year", "month", "material_code"],
                    "raw_free_of_charge_quantity": ["customer_id", "year", "month", "material_code"]}
SALES_DESCRIPTOR = {"customer_id": "INTEGER", "year": "INTEGER", "month": "INTEGER", "material_code": "STRING",
                    "quantity": "FLOAT", "unit_price": "FLOAT"}
WINDOW = (datetime(2020, 1, 1), datetime(2024, 12, 31))


def raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in RAW_TABLES}


def default_as_of(spark: SparkSession, base_dir: str) -> datetime:
    """The latest metric event time: the 'now' of the monitoring data."""
    return read_table(spark, base_dir, "metric_points").select(F.max("ts")).first()[0]


def check_row_count(spark: SparkSession, base_dir: str, expected: dict | None = None) -> DataFrame:
    return q.check_row_count(raw_tables(spark, base_dir), expected or CONTRACT_ROW_COUNTS)


def check_row_count_between(spark: SparkSession, base_dir: str, bounds: dict | None = None) -> DataFrame:
    return q.check_row_count_between(raw_tables(spark, base_dir), bounds or CONTRACT_ROW_BOUNDS)


def check_columns_exist(spark: SparkSession, base_dir: str, required: dict | None = None) -> DataFrame:
    return q.check_columns_exist(raw_tables(spark, base_dir), required or REQUIRED_COLUMNS)


def check_not_null(spark: SparkSession, base_dir: str, columns: dict | None = None) -> DataFrame:
    return q.check_not_null(raw_tables(spark, base_dir), columns)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    t = raw_tables(spark, base_dir)
    return q.check_unique([("raw_customer", t["raw_customer"], ["customer_id"]),
                           ("raw_customer", t["raw_customer"], ["email"]),
                           ("raw_sales_quantity", t["raw_sales_quantity"], ["customer_id", "year", "month", "material_code"])])


def check_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_regex("raw_customer", read_table(spark, base_dir, "raw_customer"))


def check_between(spark: SparkSession, base_dir: str) -> DataFrame:
    t = raw_tables(spark, base_dir)
    specs = []
    for name, qty in (("raw_sales_quantity", "quantity"), ("raw_free_of_charge_quantity", "quantity_foc")):
        specs += [q.Between(name, "month", 1, 12), q.Between(name, "year", *q.YEAR_WINDOW), q.Between(name, qty, 1, None)]
    return q.check_between(t, specs)


def check_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    t = raw_tables(spark, base_dir)
    specs = []
    for name in ("raw_sales_quantity", "raw_free_of_charge_quantity"):
        specs += [(name, "material_code", q.MATERIAL_CODES), (name, "month", q.MONTHS)]
    return q.check_in_set(t, specs)


def check_schema(spark: SparkSession, base_dir: str, descriptor: dict | None = None) -> DataFrame:
    return q.check_schema(read_table(spark, base_dir, "raw_sales_quantity"), descriptor or SALES_DESCRIPTOR)


def check_completeness(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    names = list(RAW_TABLES) + ["metric_points", "trace_spans", "operation_log"]
    return q.check_completeness({n: read_table(spark, base_dir, n) for n in names}, threshold)


def check_temporal(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                   max_age_hours: float = 24.0) -> DataFrame:
    as_of = as_of or default_as_of(spark, base_dir)
    period = month_start("year", "month").cast("timestamp_ntz")
    specs = []
    for name in ("raw_sales_quantity", "raw_free_of_charge_quantity"):
        specs.append((name, read_table(spark, base_dir, name), "period", period, WINDOW, None))
    for name in ("metric_points", "operation_log"):
        specs.append((name, read_table(spark, base_dir, name), "ts", F.col("ts"), None, max_age_hours))
    return q.check_temporal(specs, as_of)


def check_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = read_table(spark, base_dir, "raw_customer")
    spans = read_table(spark, base_dir, "trace_spans")
    return q.check_relationship([
        ("raw_sales_quantity", read_table(spark, base_dir, "raw_sales_quantity"), "customer_id", "raw_customer", cust, "customer_id"),
        ("raw_free_of_charge_quantity", read_table(spark, base_dir, "raw_free_of_charge_quantity"), "customer_id",
         "raw_customer", cust, "customer_id"),
        ("trace_spans", spans, "parent_span_id", "trace_spans", spans, "span_id")])


def check_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = inputs.fact(spark, base_dir)
    return q.check_expression([
        ("foc_ratio_range", "customer_analytics", inputs.analytics(spark, base_dir), F.col("foc_ratio").between(0, 1)),
        ("foc_positive", "fct_transactions", fact.where(F.col("transaction_type") == "foc"), F.col("quantity") > 0),
        ("span_order", "trace_spans", read_table(spark, base_dir, "trace_spans"), F.col("end_time") >= F.col("start_time")),
    ])


def raw_validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.raw_validation_suite(raw_tables(spark, base_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_EMAIL = q.EMAIL_PATTERN.replace("'", "''")

EMAIL_PATTERN_FAILURES_SQL = f"""
SELECT 'raw_customer' AS table_name, 'email' AS column_name, count(email) AS checked,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}')) AS failing,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}')) = 0 AS success
FROM raw_customer
"""


def _range_sql(table: str, column: str, lo, hi) -> str:
    out = " OR ".join(([f"{column} < {lo}"] if lo is not None else []) + ([f"{column} > {hi}"] if hi is not None else []))
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({lo if lo is not None else 'NULL'} AS DOUBLE) "
            f"AS min_value, CAST({hi if hi is not None else 'NULL'} AS DOUBLE) AS max_value, count({column}) AS checked, "
            f"count(*) FILTER (WHERE {out}) AS failing, count(*) FILTER (WHERE {out}) = 0 AS success FROM {table}")


VALUES_OUTSIDE_RANGES_SQL = "\nUNION ALL\n".join(
    _range_sql(t, c, lo, hi) for t, qty in (("raw_sales_quantity", "quantity"), ("raw_free_of_charge_quantity", "quantity_foc"))
    for c, lo, hi in (("month", 1, 12), ("year", 2020, 2024), (qty, 1, None)))

_CODES = ", ".join(f"'{c}'" for c in q.MATERIAL_CODES)
VALUES_OUTSIDE_SETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS checked, "
    f"count(*) FILTER (WHERE {c} NOT IN ({vals})) AS failing, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({vals})) AS distinct_failing, "
    f"count(*) FILTER (WHERE {c} NOT IN ({vals})) = 0 AS success FROM {t}"
    for t in ("raw_sales_quantity", "raw_free_of_charge_quantity")
    for c, vals in (("material_code", _CODES), ("month", ", ".join(str(m) for m in q.MONTHS))))

_RAW_COLUMNS = {"raw_customer": ["customer_id", "first_name", "last_name", "company", "email", "country", "city", "phone",
                                 "support_rep_id"],
                "raw_sales_quantity": ["customer_id", "year", "month", "material_code", "quantity"],
                "raw_free_of_charge_quantity": ["customer_id", "year", "month", "material_code", "quantity_foc"]}
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) = 0 AS success FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols)

DUPLICATE_KEYS_SQL = """
SELECT 'raw_customer' AS table_name, 'customer_id' AS columns, count(customer_id) AS non_null_rows,
       count(DISTINCT customer_id) AS distinct_values, count(customer_id) - count(DISTINCT customer_id) AS duplicates,
       count(customer_id) = count(DISTINCT customer_id) AS success FROM raw_customer
UNION ALL
SELECT 'raw_customer', 'email', count(email), count(DISTINCT email), count(email) - count(DISTINCT email),
       count(email) = count(DISTINCT email) FROM raw_customer
UNION ALL
SELECT 'raw_sales_quantity', 'customer_id,year,month,material_code', n, d, n - d, n = d
FROM (SELECT (SELECT count(*) FROM raw_sales_quantity
              WHERE NOT (customer_id IS NULL AND year IS NULL AND month IS NULL AND material_code IS NULL)) AS n,
             (SELECT count(*) FROM (SELECT DISTINCT customer_id, year, month, material_code FROM raw_sales_quantity
              WHERE NOT (customer_id IS NULL AND year IS NULL AND month IS NULL AND material_code IS NULL))) AS d)
"""

ROW_COUNT_DIFFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({e} AS BIGINT) AS expected, count(*) AS observed, "
    f"count(*) - {e} AS difference, count(*) = {e} AS success FROM {t}" for t, e in CONTRACT_ROW_COUNTS.items())

ROW_COUNTS_IN_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({lo} AS BIGINT) AS min_rows, CAST({hi} AS BIGINT) AS max_rows, "
    f"count(*) AS observed, count(*) BETWEEN {lo} AND {hi} AS success FROM {t}"
    for t, (lo, hi) in CONTRACT_ROW_BOUNDS.items())

ORPHAN_KEYS_SQL = """
SELECT 'raw_sales_quantity.customer_id' AS child, 'raw_customer.customer_id' AS parent,
       (SELECT count(*) FROM raw_sales_quantity WHERE customer_id IS NOT NULL) AS checked_rows,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys, count(*) = 0 AS success
FROM raw_sales_quantity s WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'raw_free_of_charge_quantity.customer_id', 'raw_customer.customer_id',
       (SELECT count(*) FROM raw_free_of_charge_quantity WHERE customer_id IS NOT NULL),
       count(*), count(DISTINCT customer_id), count(*) = 0
FROM raw_free_of_charge_quantity s WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'trace_spans.parent_span_id', 'trace_spans.span_id',
       (SELECT count(*) FROM trace_spans WHERE parent_span_id IS NOT NULL),
       count(*), count(DISTINCT parent_span_id), count(*) = 0
FROM trace_spans s WHERE parent_span_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trace_spans p WHERE p.span_id = s.parent_span_id)
"""
