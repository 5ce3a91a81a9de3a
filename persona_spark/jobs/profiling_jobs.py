"""Profiling jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import column_profiles as cp
from ..operators import profiling as pf
from ..session import checkpoint_root
from ..sources.tables import PROJECT_TABLES, read_table
from . import inputs

PROFILED = ("raw_customer", "raw_sales_quantity", "raw_free_of_charge_quantity", "operation_log")


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def table_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.table_metadata(_tables(spark, base_dir, PROJECT_TABLES))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.table_profile(_tables(spark, base_dir, PROFILED))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.describe_numeric(_tables(spark, base_dir, ("raw_sales_quantity", "raw_free_of_charge_quantity", "operation_log")))


def duplicate_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.duplicate_stats(_tables(spark, base_dir, PROFILED))


def column_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.column_footprint(_tables(spark, base_dir, ("raw_customer", "operation_log")))


def narrow_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.narrow_types(_tables(spark, base_dir, ("raw_customer", "raw_sales_quantity", "operation_log")))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.dataset_overview(inputs.keyed_fact(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values and histograms of every column of the main tables."""
    return cp.column_profile(_tables(spark, base_dir, PROFILED))


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer features repeat each other: linear and rank correlation of every two."""
    checkpoint_root(spark)
    features = inputs.features(spark, base_dir).checkpoint()  # read for values, ranks and sums
    repeated = ("customer_id", "foc_ratio")  # the ratio is a copy of weighted_avg_foc_ratio
    return cp.correlations(features, "customer_id", [c for c in features.columns if c not in repeated])
