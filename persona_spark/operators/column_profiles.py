"""What the columns of a table hold: missing and distinct values, frequent values, histograms and correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import value_positions
from .profiling import numeric_columns

PROFILE = ["table_name", "column_name", "null_count", "distinct_count", "top_values", "top_counts", "histogram"]
_TOP = "array<struct<place: int, value: string, n: bigint>>"


def value_text(df: DataFrame, column: str) -> Column:
    """A column's values as text: timestamps with six decimals, nested values as JSON, others as Spark casts them."""
    kind, value = df.schema[column].dataType, F.col(f"`{column}`")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(value)
    return value.cast("string")


def value_counts(df: DataFrame) -> DataFrame:
    """Rows per column_name and value (as text; null included). Equal values combine before the shuffle."""
    texts = df.select(*[value_text(df, c).alias(c) for c in df.columns])
    return texts.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def _bin(df: DataFrame, column: str, low, high, bins: int) -> Column:
    """The bin of a value given as text; whole numbers are divided exactly."""
    whole = isinstance(df.schema[column].dataType, T.IntegralType)
    kind = "decimal(38,0)" if whole else "double"
    value, low, high = F.col("value").cast(kind), F.lit(low).cast(kind), F.lit(high).cast(kind)
    share = F.call_function("div", (value - low) * bins, high - low) if whole else F.floor((value - low) * bins / (high - low))
    return F.when(low == high, 0).otherwise(F.least(share, F.lit(bins - 1))).cast("int")


def column_profile(tables: dict[str, DataFrame], top: int = 10, bins: int = 10) -> DataFrame:
    """One row per table and column with exact figures.

    ``top_values`` are the most frequent values as text, ties in ascending binary order, with
    ``top_counts``. ``histogram`` counts the rows of equally wide bins from the smallest to the
    largest number, for numeric columns that are not ids; NaN falls in no bin. It is null for other columns and
    without values. Every column's values are counted once; from there on only different
    values travel, and of these only ``top`` per task for the ranking.
    """
    profiles = None
    for name, df in tables.items():
        numbers = numeric_columns(df)
        ranges = df.agg(F.count(F.lit(1)), *[f(F.when(~F.isnan(F.col(f"`{c}`").cast("double")), F.col(f"`{c}`"))) for c in numbers for f in (F.min, F.max)]).first()
        bounds = {c: (ranges[1 + 2 * i], ranges[2 + 2 * i]) for i, c in enumerate(numbers) if ranges[1 + 2 * i] is not None}
        counts = value_counts(df)
        place = F.lit(None).cast("int")
        for c, (low, high) in bounds.items():
            place = F.when((F.col("column_name") == c) & (F.col("value") != "NaN"), _bin(df, c, low, high, bins)).otherwise(place)
        rows_in = [F.coalesce(F.sum(F.when(F.col("bin") == b, F.col("n"))), F.lit(0)) for b in range(bins)]
        present = F.col("value").isNotNull()
        totals = counts.withColumn("bin", place).groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count"),
            F.when(F.count("bin") > 0, F.array(*rows_in)).alias("histogram"))
        most = Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
        first = (counts.where(present).withColumn("place", F.row_number().over(most)).where(F.col("place") <= top)
                 .groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("place", "value", "n"))).alias("top")))
        columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        found = columns.join(totals, "column_name", "left").join(first, "column_name", "left").select(
            "table_name", "column_name", F.coalesce("null_count", F.lit(0)).alias("null_count"), F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
            F.coalesce("top", F.array().cast(_TOP)).alias("top"), "histogram").select(
            "table_name", "column_name", "null_count", "distinct_count", F.col("top.value").alias("top_values"), F.col("top.n").alias("top_counts"), "histogram")
        profiles = found if profiles is None else profiles.unionByName(found)
    return profiles


def frequent_values(df: DataFrame, top: int = 10, tracked: int = 10_000) -> DataFrame:
    """The most frequent values of every column in one pass with bounded memory: column_name, value, estimate.

    Each task keeps a summary of at most ``tracked`` values per column and summaries are merged, so
    no value travels on its own. An estimate is off by at most 3.5 / ``tracked`` of the rows; a
    value with a larger share than that is never missed. For columns with too many different values for ``column_profile``.
    """
    found = [F.call_function("approx_top_k", value_text(df, c), F.lit(top), F.lit(tracked)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    summary = df.agg(*found)
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("top")) for i, c in enumerate(df.columns)])
    return (summary.select(F.explode(named).alias("f")).select("f.column_name", F.explode("f.top").alias("v"))
            .where("v.item is not null").select("column_name", F.col("v.item").alias("value"), F.col("v.count").alias("estimate")))


def average_ranks(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with each value replaced by its rank in its column; equal values share their mean rank.

    ``key`` is unique per row. Ranks come from range-partitioned counts of the different values, so no task
    sorts a whole column, and a value that many rows share is ranked once.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    long = df.select(key, F.explode(pairs).alias("p")).select(key, "p.column_name", "p.value").where("value is not null")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w"))
    ranks = value_positions(counts, "column_name", "value", "_w").select(
        "column_name", "value", ((F.col("pos_start") + F.col("pos_end") + 1) / 2).alias("rank"))
    ranked = long.join(ranks, ["column_name", "value"])
    return ranked.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == c, F.col("rank"))).alias(c) for c in columns])


def _pearson(df: DataFrame, columns: list[str]) -> DataFrame:
    """Correlation of every two columns from one pass of mergeable sums; null for a constant column."""
    pairs = list(combinations(columns, 2))

    def coefficient(a: str, b: str) -> Column:
        x, y = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        share = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))

    found = df.agg(F.array(*[coefficient(a, b) for a, b in pairs]).alias("r"))
    named = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.element_at("r", i + 1).alias("r"))
                      for i, (a, b) in enumerate(pairs)])
    return found.select(F.explode(named).alias("p")).select("p.feature_a", "p.feature_b", "p.r")


def correlations(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Linear (pearson) and rank (spearman) correlation of every two numeric columns.

    One row per pair, in column order. Both are null when a column has a single value, or with fewer
    than two rows. Rows with a null in either column don't count for the linear one.
    """
    linear = _pearson(df, columns).withColumnRenamed("r", "pearson")
    ranked = _pearson(average_ranks(df, key, columns), columns).withColumnRenamed("r", "spearman")
    return linear.join(ranked, ["feature_a", "feature_b"])
