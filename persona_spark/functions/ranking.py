"""Exact order statistics without gathering a group into one task.

Global positions are computed the way a sort-based index is built on a cluster: the distinct
values are range-partitioned, each partition counts its rows, and a small table of partition
totals turns local running counts into global positions. Only that table (partitions x groups
rows) is shared, so memory per task stays bounded however many values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordered import range_tagged


def value_positions(counts: DataFrame, group: str, value: str, weight: str,
                    partitions: int | None = None) -> DataFrame:
    """Attach the 0-based position range ``[pos_start, pos_end)`` of each value in its group.

    ``counts`` holds one row per (group, value) with ``weight`` copies; values are ordered
    ascending within a group. Adds ``pos_start``, ``pos_end`` and the group size ``group_n``.
    """
    spark = counts.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_tagged(counts, [F.col(group), F.col(value)], n_parts)
    local = Window.partitionBy(group, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local_end", F.sum(weight).over(local))
    totals = ranged.groupBy(group, "_pid").agg(F.sum(weight).alias("_part_total"))
    # One row per (group, partition): a table bounded by partitions x groups.
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("_offset", F.coalesce(F.sum("_part_total").over(before), F.lit(0)))
               .withColumn("group_n", F.sum("_part_total").over(Window.partitionBy(group))))
    out = ranged.join(F.broadcast(offsets.select(group, "_pid", "_offset", "group_n")), [group, "_pid"])
    return (out.withColumn("pos_end", F.col("_offset") + F.col("_local_end"))
               .withColumn("pos_start", F.col("pos_end") - F.col(weight))
               .drop("_pid", "_local_end", "_offset"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    group: str = "column_name") -> DataFrame:
    """Exact quantiles of each column, linear interpolation at position ``p * (n - 1)``.

    Nulls and NaN are skipped. Returns (column_name, p, value, n); value is null for a column
    without values. Equal values are counted once per row (``groupBy`` with map-side combine),
    so heavily repeated values cost nothing extra.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(group), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select(f"_kv.{group}", "_kv.value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy(group, "value").agg(F.count(F.lit(1)).alias("_w"))
    pos = value_positions(counts, group, "value", "_w")
    spark = df.sparkSession
    targets = spark.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], f"{group} string, p double")
    sizes = pos.select(group, "group_n").distinct()
    targets = (targets.join(sizes, group, "left")
               .withColumn("_at", F.col("p") * (F.col("group_n") - 1))
               .withColumn("_lo", F.floor("_at"))
               .withColumn("_hi", F.ceil("_at")))
    keys = [group, "p"]

    def value_at(index_col: str, name: str) -> DataFrame:
        # The large side streams; only the target list (columns x probs rows) is broadcast.
        t = F.broadcast(targets.select(group, "p", index_col)).alias("t")
        v = pos.alias("v")
        cond = ((F.col(f"t.{group}") == F.col(f"v.{group}")) & (F.col("v.pos_start") <= F.col(f"t.{index_col}"))
                & (F.col(f"t.{index_col}") < F.col("v.pos_end")))
        return v.join(t, cond).select(F.col(f"t.{group}").alias(group), F.col("t.p").alias("p"),
                                      F.col("v.value").alias(name))

    both = targets.join(value_at("_lo", "_vlo"), keys, "left").join(value_at("_hi", "_vhi"), keys, "left")
    return both.select(
        group, "p",
        (F.col("_vlo") + (F.col("_at") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        F.coalesce(F.col("group_n"), F.lit(0)).alias("n"))


def global_positions(df: DataFrame, order_col: str) -> DataFrame:
    """0-based position of each row when sorted by a unique ``order_col`` (column ``position``)."""
    counts = df.select(F.lit("all").alias("_g"), order_col, F.lit(1).alias("_w"))
    pos = value_positions(counts, "_g", order_col, "_w")
    return df.join(pos.select(order_col, F.col("pos_start").alias("position"), F.col("group_n").alias("n_rows")),
                   order_col)
