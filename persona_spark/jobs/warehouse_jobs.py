"""Jobs that return one warehouse model or feature table computed from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import features as feat
from ..plans import warehouse as wh
from ..session import new_version
from . import inputs


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.stg_customers(inputs.raw_customer(spark, base_dir))


def stg_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.staged_sales(spark, base_dir)


def stg_foc(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.staged_foc(spark, base_dir)


def transactions_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.unified(spark, base_dir)


def customer_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.analytics(spark, base_dir)


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.dim_customers(spark, base_dir)


def dim_material(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.dim_material(inputs.unified(spark, base_dir))


def fct_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.fact(spark, base_dir)


def customer_material_metrics(spark: SparkSession, base_dir: str, grain: str = "all") -> DataFrame:
    return inputs.metrics(spark, base_dir, grain)


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.customer_summary(inputs.metrics(spark, base_dir, "all", last_activity=True))


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.features(spark, base_dir)


def feature_top_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_top_materials(inputs.metrics(spark, base_dir, "all"))


def select_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.select_business(inputs.features(spark, base_dir))


def select_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.select_variance(inputs.features(spark, base_dir))


def select_hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.select_hybrid(inputs.features(spark, base_dir))


def scale_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    business = feat.select_business(inputs.features(spark, base_dir))
    return feat.fit_standard(business).transform(business)


def scale_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    business = feat.select_business(inputs.features(spark, base_dir))
    return feat.fit_robust(business).transform(business)


def scale_inverse(spark: SparkSession, base_dir: str) -> DataFrame:
    business = feat.select_business(inputs.features(spark, base_dir))
    scaler = feat.fit_standard(business)
    return scaler.inverse(scaler.transform(business))


def summary_import(wide: DataFrame, target: str) -> DataFrame:
    """Take over a wide customer summary: its cells as rows, and the customer features as a new version below ``target``."""
    metrics = wh.summary_to_metrics(wide)
    feat.customer_features(metrics).write.parquet(new_version(target))
    return metrics


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

CLEANED_CUSTOMERS_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       {_TRIM.format('first_name')} AS first_name,
       {_TRIM.format('last_name')} AS last_name,
       nullif(concat_ws(' ', nullif({_TRIM.format('first_name')}, ''), nullif({_TRIM.format('last_name')}, '')), '') AS full_name,
       CASE WHEN regexp_full_match({_TRIM.format('email')}, '{_EMAIL}') THEN lower({_TRIM.format('email')}) END AS email_clean,
       upper(nullif({_TRIM.format('country')}, '')) AS country_std,
       (email IS NULL OR {_TRIM.format('email')} = '') AS email_missing_flag,
       (company IS NULL OR {_TRIM.format('company')} = '') AS company_missing_flag
FROM raw_customer
"""

# Staged, typed and validated transactions of both kinds, as one relation ``u``.
UNIFIED_CTE = f"""
staged AS (
  SELECT 'sales' AS transaction_type, customer_id, year, month, upper({_TRIM.format('material_code')}) AS code,
         quantity,
         (customer_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND material_code IS NOT NULL
          AND quantity IS NOT NULL AND month BETWEEN 1 AND 12 AND year BETWEEN 2020 AND 2024) AS is_valid
  FROM raw_sales_quantity
  UNION ALL
  SELECT 'foc', customer_id, year, month, upper({_TRIM.format('material_code')}), quantity_foc,
         (customer_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND material_code IS NOT NULL
          AND quantity_foc IS NOT NULL AND month BETWEEN 1 AND 12 AND year BETWEEN 2020 AND 2024 AND quantity_foc > 0)
  FROM raw_free_of_charge_quantity),
u AS (
  SELECT transaction_type, customer_id, quantity, is_valid, code AS material_code,
         TRY_CAST(nullif(regexp_replace(code, '[^0-9]', '', 'g'), '') AS BIGINT) AS material_id,
         CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN year * 100 + month END AS period_key
  FROM staged)
"""

_TYPE_METRICS = """
  CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sales'), 0) AS BIGINT) AS total_sold_quantity,
  count(*) FILTER (WHERE transaction_type = 'sales') AS total_sold_transactions,
  CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'foc'), 0) AS BIGINT) AS total_foc_quantity,
  count(*) FILTER (WHERE transaction_type = 'foc') AS total_foc_transactions,
  CAST(median(quantity) FILTER (WHERE transaction_type = 'sales') AS DOUBLE) AS median_sold_order_size,
  CAST(median(quantity) FILTER (WHERE transaction_type = 'foc') AS DOUBLE) AS median_foc_order_size
"""

_RATIO = ("CASE WHEN total_sold_quantity + total_foc_quantity = 0 THEN NULL "
          "ELSE CAST(total_foc_quantity AS DOUBLE) / (total_sold_quantity + total_foc_quantity) END")

CUSTOMER_TOTALS_SQL = f"""
WITH {UNIFIED_CTE},
agg AS (SELECT customer_id, {_TYPE_METRICS} FROM u WHERE is_valid GROUP BY customer_id),
j AS (SELECT c.customer_id, coalesce(total_sold_quantity, 0) AS total_sold_quantity,
             coalesce(total_foc_quantity, 0) AS total_foc_quantity,
             coalesce(total_sold_transactions, 0) AS total_sold_transactions,
             coalesce(total_foc_transactions, 0) AS total_foc_transactions, median_sold_order_size, median_foc_order_size
      FROM (SELECT DISTINCT CAST(customer_id AS BIGINT) AS customer_id FROM raw_customer) c
      LEFT JOIN agg ON agg.customer_id = c.customer_id)
SELECT customer_id, CAST(total_sold_quantity AS BIGINT) AS total_sold_quantity,
       CAST(total_foc_quantity AS BIGINT) AS total_foc_quantity, {_RATIO} AS foc_ratio,
       CAST(total_sold_transactions AS BIGINT) AS total_sold_transactions,
       CAST(total_foc_transactions AS BIGINT) AS total_foc_transactions,
       median_sold_order_size, median_foc_order_size, ({_RATIO}) > 0.1 AS high_foc_flag
FROM j
"""

MATERIAL_TOTALS_SQL = f"""
WITH {UNIFIED_CTE}
SELECT material_id, min(material_code) AS material_code, CAST(min(period_key) AS INTEGER) AS first_period,
       CAST(max(period_key) AS INTEGER) AS last_period,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sales'), 0) AS BIGINT) AS total_sold_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'foc'), 0) AS BIGINT) AS total_foc_quantity,
       count(DISTINCT customer_id) AS customer_count
FROM u WHERE is_valid AND material_id IS NOT NULL GROUP BY material_id
"""

CUSTOMER_MATERIAL_TOTALS_SQL = f"""
WITH {UNIFIED_CTE},
m AS (SELECT customer_id, material_id, {_TYPE_METRICS} FROM u WHERE is_valid AND material_id IS NOT NULL
      GROUP BY customer_id, material_id)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(NULL AS DATE) AS period_start, material_id,
       total_sold_quantity, total_sold_transactions, total_foc_quantity, total_foc_transactions, {_RATIO} AS foc_ratio,
       median_sold_order_size, median_foc_order_size
FROM m
"""

_FEATURE_BASE = f"""
WITH {UNIFIED_CTE},
m AS (SELECT customer_id, material_id, {_TYPE_METRICS} FROM u WHERE is_valid AND material_id IS NOT NULL
      GROUP BY customer_id, material_id),
r AS (SELECT *, coalesce({_RATIO}, 0.0) AS r FROM m),
top AS (SELECT material_id, CAST(row_number() OVER (ORDER BY sum(total_sold_quantity) DESC, material_id) AS INTEGER) AS rk,
               CAST(sum(total_sold_quantity) AS BIGINT) AS total
        FROM m GROUP BY material_id QUALIFY rk <= 3),
f AS (SELECT r.customer_id, CAST(sum(total_sold_quantity) AS BIGINT) AS q, CAST(sum(total_sold_transactions) AS BIGINT) AS n,
             count(*) FILTER (WHERE total_sold_quantity > 0) AS active,
             sum(CAST(total_sold_quantity AS DOUBLE) * CAST(total_sold_quantity AS DOUBLE)) AS qq,
             sum(r * CAST(total_sold_quantity AS DOUBLE)) AS rq, max(r) AS max_r,
             {", ".join(f"CAST(coalesce(sum(total_sold_quantity) FILTER (WHERE rk = {i}), 0) AS BIGINT) AS t{i}q, "
                        f"CAST(coalesce(sum(total_sold_transactions) FILTER (WHERE rk = {i}), 0) AS BIGINT) AS t{i}n"
                        for i in (1, 2, 3))}
      FROM r LEFT JOIN top USING (material_id) GROUP BY r.customer_id)
"""

CUSTOMER_FEATURES_SQL = _FEATURE_BASE + """
SELECT CAST(customer_id AS BIGINT) AS customer_id, q AS total_sold_quantity, n AS total_sold_transactions,
       active AS active_materials_count,
       CASE WHEN q = 0 THEN 0.0 ELSE qq / (CAST(q AS DOUBLE) * CAST(q AS DOUBLE)) END AS material_concentration,
       CASE WHEN q = 0 THEN 0.0 ELSE rq / CAST(q AS DOUBLE) END AS weighted_avg_foc_ratio,
       CASE WHEN q = 0 THEN 0.0 ELSE rq / CAST(q AS DOUBLE) END AS foc_ratio,
       max_r AS max_foc_ratio,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(q AS DOUBLE) / n END AS avg_transaction_size,
       t1q AS top_1_material_quantity, t1n AS top_1_material_transactions,
       t2q AS top_2_material_quantity, t2n AS top_2_material_transactions,
       t3q AS top_3_material_quantity, t3n AS top_3_material_transactions
FROM f
"""

TOP_MATERIALS_SQL = _FEATURE_BASE + """
SELECT rk AS rank, material_id, total AS total_sold_quantity FROM top
"""

BUSINESS_FEATURES_SQL = _FEATURE_BASE + """
SELECT CAST(customer_id AS BIGINT) AS customer_id, q AS total_sold_quantity,
       CASE WHEN q = 0 THEN 0.0 ELSE rq / CAST(q AS DOUBLE) END AS foc_ratio, n AS total_sold_transactions
FROM f
"""

PERIOD_FACT_TOTALS_SQL = f"""
WITH {UNIFIED_CTE}
SELECT CAST(period_key AS INTEGER) AS period_key, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM u WHERE is_valid AND period_key BETWEEN 202001 AND 202412 GROUP BY period_key
"""
