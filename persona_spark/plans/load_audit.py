"""What became of each extract line on its way into the transaction fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import period_key
from ..session import new_version
from .warehouse import VALID_YEARS

# Each extract's quantity column, and whether only positive quantities are valid in it.
QUANTITIES = {"raw_sales_quantity": ("quantity", False), "raw_free_of_charge_quantity": ("quantity_foc", True)}
LOADED, UNKNOWN = "loaded", "unknown_customer"


def rejection(quantity: str, positive_only: bool) -> Column:
    """The first reason why a line is not loaded, null for a valid one."""
    needed = ["customer_id", "year", "month", "material_code", quantity]
    reason = (F.when(reduce(Column.__or__, [F.col(c).isNull() for c in needed]), "missing_value")
              .when(~F.col("month").between(1, 12), "bad_month")
              .when(~F.col("year").between(*VALID_YEARS), "bad_year"))
    return reason.when(F.col(quantity) <= 0, "bad_quantity") if positive_only else reason


def reconcile(lines: dict[str, DataFrame], customers: DataFrame, target: str) -> DataFrame:
    """Lines and quantity per extract, month and outcome; rejected lines are written below ``target``.

    Lines are added up per customer before customers are looked up, so a customer with very many lines is one row there.
    """
    totals = []
    for table, raw in lines.items():
        quantity, positive_only = QUANTITIES[table]
        judged = raw.withColumn("outcome", rejection(quantity, positive_only))
        judged.where("outcome IS NOT NULL").write.parquet(new_version(f"{target}/{table}"))
        totals.append(judged.select(F.lit(table).alias("source_table"), "customer_id", period_key("year", "month").cast("int").alias("period_key"),
                                    "outcome", F.col(quantity).cast("bigint").alias("quantity"))
                      .groupBy("source_table", "customer_id", "period_key", "outcome")
                      .agg(F.count(F.lit(1)).alias("row_count"), F.sum("quantity").alias("total_quantity")))
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    found = reduce(DataFrame.unionByName, totals).join(known, "customer_id", "left")
    outcome = F.coalesce("outcome", F.when(F.col("known"), LOADED).otherwise(UNKNOWN))
    return (found.groupBy("source_table", "period_key", outcome.alias("outcome"))
            .agg(F.sum("row_count").alias("row_count"), F.sum("total_quantity").alias("total_quantity")))
