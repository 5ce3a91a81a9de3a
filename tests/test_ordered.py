"""Running aggregates over range-partitioned groups equal the plain window they replace."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from persona_spark.operators import ordered


def _rows():
    rng = random.Random(7)
    rows = []
    # One group holds most rows, so it spans many range partitions; a null group and a
    # one-row group ride along, and some values are null.
    for i in range(3000):
        g = "hot" if i % 5 else rng.choice(["a", "b", None])
        v = None if i % 97 == 0 else rng.randint(-50, 50)
        rows.append((g, rng.randint(0, 400), i, v))
    rows.append(("single", 1, 10_000, 5))
    return rows


def test_running_sum_and_max_equal_window(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    order = [F.col("t"), F.col("id")]
    values = {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}
    # A window limit of 0 rows makes every group take the range-partitioned plan.
    got = ordered.running(df, "g", order, values, partitions=13)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.count() == df.count()
    small = ordered.running(df, "g", order, values)
    assert Counter(map(tuple, small.collect())) == Counter(map(tuple, want.collect()))


def test_descending_positions_equal_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id int, v int")
    order = [F.col("t").desc(), F.col("id").desc()]
    got = ordered.positions(df, "g", order, "rn", partitions=11)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
