"""Table profiling: layer census, metadata, profiles, statistics, footprint and type advice.

Each profile reads a table once per kind of statistic and combines all its columns in one
aggregate; exact quantiles use the distributed position helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import sql_type_name
from ..functions.ranking import exact_quantiles

LAYER_PREFIXES = [("raw_", "raw"), ("stg_", "staging"), ("int_", "intermediate"), ("dim_", "marts"),
                  ("fct_", "marts"), ("marts_", "marts")]


def layer_of(name: str) -> str:
    for prefix, layer in LAYER_PREFIXES:
        if name.startswith(prefix):
            return layer
    return "other"


def comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted entry arrays so whole rows can be compared and de-duplicated."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f"`{f.name}`"))).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def layer_census(spark: SparkSession, expected: list[tuple[str, str]], tables: dict[str, DataFrame | None]) -> DataFrame:
    """Rows per expected table and layer, with layer totals and a grand total (rollup).

    ``tables`` maps names to frames; a missing or ``None`` table counts as not found, 0 rows.
    """
    rows = []
    for layer, name in expected:
        df = tables.get(name)
        rows.append((layer, name, df is not None, df.count() if df is not None else 0))
    base = spark.createDataFrame(rows, "layer string, table_name string, found boolean, row_count bigint")
    return (base.rollup("layer", "table_name")
            .agg(F.bool_and("found").alias("found"), F.sum("row_count").cast("bigint").alias("row_count")))


def table_metadata(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, types, layer by name prefix and a size estimate rows*cols*8/2^20 MB."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        n = df.count()
        names = [f.name for f in df.schema.fields]
        types = [sql_type_name(f.dataType) for f in df.schema.fields]
        rows.append((name, layer_of(name), n, len(names), names, types, n * len(names) * 8 / 1048576))
    return spark.createDataFrame(rows, "table_name string, layer string, row_count bigint, column_count int, "
                                       "column_names array<string>, column_types array<string>, size_estimate_mb double")


def _nulls_and_rows(df: DataFrame) -> dict:
    exprs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                                  for i, c in enumerate(df.columns)]
    return df.agg(*exprs).first().asDict()


def distinct_rows(df: DataFrame) -> int:
    """Rows counted once per set of equal rows (nulls equal); copies combine map-side."""
    return comparable(df).distinct().count()


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Variables, observations, missing cells and duplicate rows over the whole table."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        got = _nulls_and_rows(df)
        n = got["_rows"]
        missing = sum(got[f"n{i}"] for i in range(len(df.columns)))
        dup = n - distinct_rows(df)
        cells = n * len(df.columns)
        rows.append((name, len(df.columns), n, missing, missing / cells if cells else None, dup, dup / n if n else None))
    return spark.createDataFrame(rows, "table_name string, variables int, observations bigint, missing_cells bigint, "
                                       "missing_share double, duplicate_rows bigint, duplicate_share double")


def duplicate_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: null count, rows, distinct rows and duplicate percentage."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        got = _nulls_and_rows(df)
        n = got["_rows"]
        d = distinct_rows(df)
        pct = (n - d) / n * 100 if n else 0.0
        for i, c in enumerate(df.columns):
            rows.append((name, c, got[f"n{i}"], n, d, pct))
    return spark.createDataFrame(rows, "table_name string, column_name string, null_count bigint, row_count bigint, "
                                       "distinct_rows bigint, duplicate_pct double")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
            and f.name != "id" and not f.name.endswith("_id")]


def describe_numeric(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric non-id columns."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        clean = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                     F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        stats = clean.agg(*aggs).first()
        quart = {(r["column_name"], r["p"]): r["value"]
                 for r in exact_quantiles(clean, cols, [0.25, 0.5, 0.75]).collect()}
        for i, c in enumerate(cols):
            parts.append((name, c, stats[f"c{i}"], stats[f"m{i}"], stats[f"s{i}"], stats[f"lo{i}"],
                          quart.get((c, 0.25)), quart.get((c, 0.5)), quart.get((c, 0.75)), stats[f"hi{i}"]))
    return spark.createDataFrame(parts, "table_name string, column_name string, count bigint, mean double, std double, "
                                        "min double, q25 double, q50 double, q75 double, max double")


FIXED_WIDTH = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.IntegerType: 4,
               T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1, T.BooleanType: 1}


def _bytes_expr(f: T.StructField) -> Column:
    width = FIXED_WIDTH.get(type(f.dataType))
    c = F.col(f"`{f.name}`")
    if width is not None:
        return F.count(F.lit(1)) * width
    if isinstance(f.dataType, T.StringType):
        return F.coalesce(F.sum(F.octet_length(c)), F.lit(0))
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(c)))), F.lit(0))


def column_footprint(tables: dict[str, DataFrame], large_share: float = 0.10) -> DataFrame:
    """Logical bytes, share, distinct and null counts per column, largest first."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            aggs += [_bytes_expr(f).alias(f"b{i}"), F.count_distinct(c).alias(f"d{i}"), F.count_if(c.isNull()).alias(f"n{i}")]
        got = df.agg(*aggs).first()
        total = sum(got[f"b{i}"] for i in range(len(fields)))
        order = sorted(range(len(fields)), key=lambda i: (-got[f"b{i}"], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        for i, f in enumerate(fields):
            share = got[f"b{i}"] / total if total else 0.0
            rows.append((name, f.name, got[f"b{i}"], share, got[f"d{i}"], got[f"n{i}"],
                         got[f"n{i}"] / got["_rows"] if got["_rows"] else 0.0, rank[i], share > large_share))
    return spark.createDataFrame(rows, "table_name string, column_name string, bytes bigint, share double, "
                                       "distinct_count bigint, null_count bigint, null_share double, rank int, large boolean")


def narrowest_integer(lo: int, hi: int) -> str:
    """Smallest signed integer type holding [lo, hi], with strict bounds."""
    for name, bits in (("tinyint", 8), ("smallint", 16), ("int", 32)):
        if lo > -(1 << (bits - 1)) and hi < (1 << (bits - 1)) - 1:
            return name
    return "bigint"


def narrow_types(tables: dict[str, DataFrame], categorical_ratio: float = 0.5) -> DataFrame:
    """Suggest the narrowest integer type per integer column; mark low-cardinality strings."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.IntegralType):
                aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            elif isinstance(f.dataType, T.StringType):
                aggs.append(F.count_distinct(c).alias(f"d{i}"))
        got = df.agg(*aggs).first()
        for i, f in enumerate(fields):
            orig = sql_type_name(f.dataType)
            if isinstance(f.dataType, T.IntegralType):
                lo, hi = got[f"lo{i}"], got[f"hi{i}"]
                sug = orig if lo is None else narrowest_integer(lo, hi)
                rows.append((name, f.name, orig, sug, lo, hi, False))
            elif isinstance(f.dataType, T.StringType):
                n = got["_rows"]
                rows.append((name, f.name, orig, orig, None, None, bool(n and got[f"d{i}"] / n < categorical_ratio)))
            else:
                rows.append((name, f.name, orig, orig, None, None, False))
    return spark.createDataFrame(rows, "table_name string, column_name string, original_type string, "
                                       "suggested_type string, min_value bigint, max_value bigint, categorical boolean")


def nested_columns(df: DataFrame) -> DataFrame:
    """Top-level object (struct or map) and array columns of a frame's schema."""
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.MapType)):
            rows.append((f.name, "OBJECT"))
        elif isinstance(f.dataType, T.ArrayType):
            rows.append((f.name, "ARRAY"))
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")


def dataset_overview(fact: DataFrame) -> DataFrame:
    """One row: rows, distinct customers and materials, date range and the sorted material ids.

    The rows are first counted per customer and material, so distinct values are sought among those few groups.
    """
    groups = fact.groupBy("customer_id", "material_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_key").alias("first"), F.max("date_key").alias("last"))

    def date(key: Column) -> Column:
        return F.to_date(key.cast("string"), "yyyyMMdd")

    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("material_id").alias("material_count"),
        date(F.min("first")).alias("first_date"),
        date(F.max("last")).alias("last_date"),
        F.array_sort(F.collect_set("material_id")).alias("material_ids"))
