"""Running aggregates within ordered groups, without gathering a group into one task.

A window partitioned by a key sends all of that key's rows to one task; when one series holds a
large share of the data, that task does that share of the work alone. These operators spread an
ordered group over many tasks the way a distributed sort does: rows are range-partitioned on
(group, order), each partition aggregates its own stretch of every group, and a small table of
per-(group, partition) totals (at most groups + partitions rows) carries each stretch's offset
forward. Positions come out exact, so "the row N places earlier" becomes an equi-join on
(group, position), whose keys are unique on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_AGGREGATES = {"sum": F.sum, "max": F.max}


def range_tagged(df: DataFrame, sort_keys: list[Column], partitions: int) -> DataFrame:
    """``df`` range-partitioned on ``sort_keys`` with its partition number in ``_pid``, checkpointed.

    Range partitioning keeps each group's rows in order across consecutive partitions. Its
    bounds come from a sample, and a sample of shuffled input depends on arrival order, so two
    evaluations could split rows differently; the checkpoint fixes one assignment that every
    later use (local sums, partition totals) reads, and it outlives a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(partitions, *sort_keys).withColumn("_pid", F.spark_partition_id()).checkpoint()


def running(df: DataFrame, group: str, order: list[Column], values: dict[str, tuple[str, Column]],
            partitions: int | None = None) -> DataFrame:
    """Add one column per entry of ``values``: the running ``sum`` or ``max`` of its expression
    over the rows of the same ``group`` up to and including the row, in ``order``.

    ``order`` must be unique within a group (ties would make any running value arbitrary).
    The result equals ``agg(expr).over(Window.partitionBy(group).orderBy(*order)
    .rowsBetween(Window.unboundedPreceding, 0))``; a null group is a group of its own.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.columns
    tmp = {name: f"_v_{name}" for name in values}
    ranged = range_tagged(df.select("*", *[expr.alias(tmp[name]) for name, (_, expr) in values.items()]),
                          [F.col(group), *order], n_parts)
    local = Window.partitionBy(group, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.select("*", *[_AGGREGATES[kind](tmp[name]).over(local).alias(f"_l_{name}")
                                  for name, (kind, _) in values.items()])
    totals = ranged.groupBy(group, "_pid").agg(*[_AGGREGATES[kind](tmp[name]).alias(f"_t_{name}")
                                                 for name, (kind, _) in values.items()])
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_og"), F.col("_pid").alias("_opid"),
                            *[_AGGREGATES[kind](f"_t_{name}").over(before).alias(f"_o_{name}")
                              for name, (kind, _) in values.items()])
    joined = ranged.join(offsets, F.col(group).eqNullSafe(F.col("_og")) & (F.col("_pid") == F.col("_opid")))
    combined = []
    for name, (kind, _) in values.items():
        part, offset = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if kind == "sum":
            value = F.when(offset.isNull(), part).when(part.isNull(), offset).otherwise(part + offset)
        else:
            value = F.greatest(part, offset)
        combined.append(value.alias(name))
    return joined.select(*[F.col(c) for c in base], *combined)


def positions(df: DataFrame, group: str, order: list[Column], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order`` (unique per group)."""
    return running(df, group, order, {name: ("sum", F.lit(1).cast("long"))}, partitions)
