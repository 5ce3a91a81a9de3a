"""Reading the input tables of a folder.

Each table is one Parquet file or folder ``<base_dir>/<name>.parquet``. Raw transaction tables
are read together with their file provenance, which gives every source line a stable id
without a shuffle.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_customer", "raw_sales_quantity", "raw_free_of_charge_quantity")
MONITORING_TABLES = ("metric_points", "alert_rules", "trace_spans", "operation_log")
PROJECT_TABLES = RAW_TABLES + MONITORING_TABLES

SOURCE_ROW = "source_row"
WRITE_ID = "-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(base_dir, name))


def with_source_row(df: DataFrame, root: str, one_write: bool = False) -> DataFrame:
    """Add ``source_row``: each row's file, by its path below ``root``, and its index in the file.

    Works for any file-based DataFrame. The value stays the same as long as the files do, and
    it separates rows that are equal in every column, also when partition folders hold files of
    the same name. For a table that holds a single write without partition folders (``one_write``) the write's
    random id is left out of the file names, so writing the same rows again gives the same values.
    """
    if one_write:
        # All files of a write carry its id; removing that known text is much faster than looking for an id in every row.
        name = F.col("_metadata.file_name")
        found = [re.findall(WRITE_ID, unquote(path.rsplit("/", 1)[-1])) for path in df.inputFiles()]
        ids = {tuple(f) for f in found}
        one_id = len(ids) == 1 and len(found[0]) == 1
        below = F.concat(F.lit("/"), F.replace(name, F.lit(found[0][0]), F.lit("")) if one_id else F.regexp_replace(name, WRITE_ID, ""))
    else:
        folder = root.rstrip("/").rsplit("/", 1)[-1]
        below = F.substring_index(F.col("_metadata.file_path"), f"/{folder}", -1)
    return df.withColumn(SOURCE_ROW, F.concat_ws(":", below, F.col("_metadata.row_index").cast("string")))


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its ``source_row`` provenance column."""
    return with_source_row(read_table(spark, base_dir, name), table_path(base_dir, name))
