"""Shared inputs of the jobs, built lazily from the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import features as feat
from ..plans import warehouse as wh
from ..sources.tables import read_source, read_table


def raw_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_customer")


def _raw_lines(spark: SparkSession, base_dir: str, table: str, years: tuple[int, int] | None) -> DataFrame:
    """Raw lines, of the given first to last year only; that filter reaches the file scan."""
    lines = read_source(spark, base_dir, table)
    return lines if years is None else lines.where(F.col("year").between(*years))


def staged_sales(spark: SparkSession, base_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    return wh.stg_sales(_raw_lines(spark, base_dir, "raw_sales_quantity", years))


def staged_foc(spark: SparkSession, base_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    return wh.stg_foc(_raw_lines(spark, base_dir, "raw_free_of_charge_quantity", years))


def unified(spark: SparkSession, base_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    return wh.transactions_unified(staged_sales(spark, base_dir, years), staged_foc(spark, base_dir, years))


def analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.customer_analytics(raw_customer(spark, base_dir), unified(spark, base_dir))


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.dim_customers(wh.stg_customers(raw_customer(spark, base_dir)), analytics(spark, base_dir))


def fact(spark: SparkSession, base_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    return wh.fct_transactions(unified(spark, base_dir, years), dim_customers(spark, base_dir))


def keyed_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same fact, with customer keys made from the customers' ids alone, without their dimension's totals."""
    ids = raw_customer(spark, base_dir).select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()
    return wh.fct_transactions(unified(spark, base_dir), ids.withColumn("customer_key", wh.customer_key()))


def metrics(spark: SparkSession, base_dir: str, grain: str = "all",
            years: tuple[int, int] | None = None, last_activity: bool = False) -> DataFrame:
    return wh.customer_material_metrics(unified(spark, base_dir, years), grain, last_activity)


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.customer_features(metrics(spark, base_dir, "all"))
