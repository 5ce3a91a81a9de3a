"""File-format and table I/O jobs: round trips, format choice, inventory and stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..plans.build import Warehouse, table_overwrite as overwrite
from ..session import work_dir
from ..sources import formats
from ..sources.tables import read_table

ROUNDTRIP_EXTENSIONS = ("csv", "txt", "tsv", "parquet", "pqt", "json", "jsonl", "ndjson", "dat")


def table_overwrite(spark: SparkSession, base_dir: str, table: str = "raw_sales_quantity_copy") -> DataFrame:
    wh_ = Warehouse(spark, work_dir(spark, "tables"))
    return overwrite(wh_, table, read_table(spark, base_dir, "raw_sales_quantity"))


def csv_roundtrip(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    log = read_table(spark, base_dir, "operation_log")
    path = work_dir(spark, "csv_roundtrip") + "/operation_log"
    formats.write_csv(log, path, **options)
    return formats.read_csv(spark, path, log.schema, **options)


def parquet_roundtrip(spark: SparkSession, base_dir: str, compression: str = "snappy") -> DataFrame:
    spans = read_table(spark, base_dir, "trace_spans")
    path = work_dir(spark, "parquet_roundtrip") + "/trace_spans"
    formats.write_parquet(spans, path, compression)
    return formats.read_parquet(spark, path)


def json_roundtrip(spark: SparkSession, base_dir: str, document: bool = False) -> DataFrame:
    cust = read_table(spark, base_dir, "raw_customer")
    path = work_dir(spark, "json_roundtrip") + "/raw_customer"
    if document:
        formats.write_json_document(cust, path)
    else:
        formats.write_json_lines(cust, path)
    return formats.read_json(spark, path, cust.schema, document=document)


def auto_format_io(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = read_table(spark, base_dir, "raw_customer")
    root = work_dir(spark, "auto_format_io")
    rows = []
    for ext in ROUNDTRIP_EXTENSIONS:
        path = f"{root}/raw_customer.{ext}"
        fmt = formats.write_auto(cust, path)
        back = formats.read_auto(spark, path, cust.schema)
        rows.append((ext, fmt, back.count(), formats.same_bag(cust, back)))
    return spark.createDataFrame(rows, "extension string, detected_format string, row_count bigint, matches boolean")


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return formats.file_inventory(spark, base_dir)


def audit_stamp(spark: SparkSession, base_dir: str, processed_at: datetime = datetime(2026, 3, 15, 0, 0, 0),
                environment: str = "prod") -> DataFrame:
    return formats.audit_stamp(read_table(spark, base_dir, "raw_sales_quantity"), processed_at, environment)
