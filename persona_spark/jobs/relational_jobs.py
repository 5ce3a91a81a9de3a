"""Joins, grouped aggregates, de-duplication, batch functions, samples and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational as rel
from ..plans import warehouse as wh
from ..sources.tables import read_table
from . import inputs

SALES_SCHEMA = "customer_id bigint, year int, month int, material_code string, quantity bigint"


def equi_join(spark: SparkSession, base_dir: str, how: str = "inner") -> DataFrame:
    return rel.equi_join(read_table(spark, base_dir, "raw_sales_quantity"), read_table(spark, base_dir, "raw_customer"),
                         ["customer_id"], how)


def group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = read_table(spark, base_dir, "raw_sales_quantity")
    return rel.group_aggregate(sales, "material_code", {"quantity": ["sum", "mean", "std", "var", "median"],
                                                         "customer_id": ["nunique"]})


def deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.deduplicate(read_table(spark, base_dir, "raw_sales_quantity"))


def map_batches(spark: SparkSession, base_dir: str, batch_size: int = 10_000) -> DataFrame:
    return rel.map_batches(read_table(spark, base_dir, "raw_sales_quantity"), rel.clean_positive_sales,
                           SALES_SCHEMA, batch_size)


def snapshot_filter(spark: SparkSession, base_dir: str, snapshot_date="latest", grain: str = "month") -> DataFrame:
    """Customer summary rows of one snapshot: 'latest' (default), a date, or None for all.

    The summary is built at ``grain`` so that each row's ``transaction_date`` is its period.
    """
    return rel.snapshot_filter(wh.customer_summary(inputs.metrics(spark, base_dir, grain)), snapshot_date)


def activity_filter(spark: SparkSession, base_dir: str, min_transactions: int = 5) -> DataFrame:
    """Customer summary rows whose sold transactions over all materials reach a minimum."""
    return rel.activity_filter(wh.customer_summary(inputs.metrics(spark, base_dir, "all", last_activity=True)), min_transactions, None)


def preview_sample(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return rel.preview_sample(read_table(spark, base_dir, "operation_log"), n, seed, key="event_id")


MATERIAL_CODE_STATISTICS_SQL = """
SELECT material_code, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS quantity_sum, avg(quantity) AS quantity_mean,
       stddev_samp(quantity) AS quantity_std, var_samp(quantity) AS quantity_var,
       CAST(median(quantity) AS DOUBLE) AS quantity_median, count(DISTINCT customer_id) AS customer_id_nunique
FROM raw_sales_quantity WHERE material_code IS NOT NULL GROUP BY material_code
"""

DISTINCT_SALES_ROWS_SQL = "SELECT DISTINCT * FROM raw_sales_quantity"

SALES_WITH_CUSTOMERS_SQL = """
SELECT s.customer_id, s.year, s.month, s.material_code, s.quantity, c.first_name, c.last_name, c.company, c.email,
       c.country, c.city, c.phone, c.support_rep_id
FROM raw_sales_quantity s JOIN raw_customer c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
"""

POSITIVE_SALES_NORMALISED_SQL = """
SELECT customer_id, year, month, upper(trim(material_code)) AS material_code, quantity
FROM raw_sales_quantity WHERE quantity > 0
"""


def approx_order_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of paid order size per customer (mergeable sketch)."""
    sales = inputs.unified(spark, base_dir).where(F.col("is_valid") & (F.col("transaction_type") == "sales"))
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales_rows"), q.alias("_q")).select(
        "customer_id", "sales_rows", F.col("_q")[0].cast("bigint").alias("approx_median"),
        F.col("_q")[1].cast("bigint").alias("approx_p90"))
