"""Erasing customers from the warehouse, in every layer.

The raw tables are the only place to delete from: all models are rebuilt from them afterwards.
Each table is replaced by a new version, so readers see either the former rows or the rest. A
journal keeps the row counts from before the first change. A stopped run is finished by the next one
for the same customers, which repeats the steps and reports the counts of the journal.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import latest_version, new_version
from .build import RAW_SCHEMAS, Warehouse, build_models

COUNTED = [("raw", table) for table in RAW_SCHEMAS] + [("marts", table) for table in ("dim_customers", "dim_material", "fct_transactions")]
JOURNAL = "finished boolean, layer string, table_name string, rows_before bigint"


def _counts(wh_: Warehouse) -> list[tuple[str, str, int]]:
    return [(layer, table, wh_.read(table).count()) for layer, table in COUNTED]


def erase_customers(wh_: Warehouse, customer_ids: list[int]) -> DataFrame:
    """Remove all rows of the given customers from the raw layer and rebuild every model.

    One row per raw table and main mart: layer, table_name, rows_before and rows_after. Other rows
    stay as they are, with their repeats, also those without a customer. Unknown ids are no error,
    and erasing again changes nothing. Superseded versions of the tables stay on disk until the storage's
    own retention removes them; ``superseded`` lists them.
    """
    spark, ids = wh_.spark, sorted(set(customer_ids))
    journal = f"{wh_.root}/_erasures/{hashlib.sha256(repr(ids).encode()).hexdigest()}"

    def record(finished: bool, counts: list[tuple[str, str, int]]) -> None:
        spark.createDataFrame([(finished, *c) for c in counts], JOURNAL).coalesce(1).write.parquet(new_version(journal))

    last = latest_version(spark, journal)
    open_run = [] if last is None else spark.read.schema(JOURNAL).parquet(last).where("not finished").collect()
    before = [(r["layer"], r["table_name"], r["rows_before"]) for r in open_run]
    if not before:
        before = _counts(wh_)
        record(False, before)
    erased = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    for table in RAW_SCHEMAS:
        rows = wh_.read(table)
        if not rows.join(erased, "customer_id", "left_semi").isEmpty():
            wh_.write_table(table, rows.join(erased, "customer_id", "left_anti").select(*rows.columns))
    build_models(wh_)
    after = {table: n for _, table, n in _counts(wh_)}
    record(True, before)
    return spark.createDataFrame([(layer, table, n, after[table]) for layer, table, n in before],
                                 "layer string, table_name string, rows_before bigint, rows_after bigint")


def superseded(wh_: Warehouse, customer_ids: list[int]) -> DataFrame:
    """Folders of raw tables' versions that still hold rows of the given customers: table_name and path."""
    found = None
    for table, schema in RAW_SCHEMAS.items():
        if wh_.exists(table):
            rows = wh_.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{wh_.root}/{table}")
            path = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
            held = rows.where(F.col("customer_id").isin(list(customer_ids))).select(F.lit(table).alias("table_name"), path.alias("path")).distinct()
            found = held if found is None else found.unionByName(held)
    return found
