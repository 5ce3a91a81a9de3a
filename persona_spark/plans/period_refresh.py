"""A table stored month by month, of which a refresh replaces only the months that differ.

Below the table's folder lie ``data/load=<version>/period_key=<month>`` and ``months/<version>``, a
small list of the table's months: where each one lies, its number of rows and a digest of them.
A refresh writes the months that differ as a new load, then a new list. Only a complete list counts,
so readers see the old table or the new one, and a stopped refresh is simply run again. Months
that stay are neither read nor written. Run one refresh of a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import latest_version, new_version, path_exists

PERIOD = "period_key"
MONTHS_SCHEMA = "period_key int, load string, row_count bigint, digest string"
REPORT_SCHEMA = "period_key int, status string, rows_before bigint, rows_after bigint"


def period_digests(rows: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Row count and digest per period: equal for equal bags of rows, whatever their order.

    Each row is hashed as text that keeps nulls apart from values. The digest adds up two
    64-bit hashes of all rows, so repeated rows count and partial sums combine before the shuffle.
    Columns in ``ignore`` take no part.
    """
    columns = sorted(c for c in rows.columns if c not in ignore)
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"})
    sums = [F.sum(F.xxhash64(F.lit(part), "_row").cast("decimal(20,0)")).cast("string") for part in (1, 2)]
    return (rows.select(F.col(PERIOD).cast("int").alias(PERIOD), row.alias("_row")).groupBy(PERIOD)
            .agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws(":", *sums).alias("digest")))


def stored_months(spark: SparkSession, table: str) -> dict[int, tuple[str, int, str]]:
    """Load, row count and digest of each month now in the table; there is one entry per calendar month."""
    path = latest_version(spark, f"{table}/months")
    rows = spark.read.schema(MONTHS_SCHEMA).json(path).collect() if path else []
    return {r[PERIOD]: (r["load"], r["row_count"], r["digest"]) for r in rows}


def month_path(table: str, load: str, period: int) -> str:
    return f"{table}/data/load={load}/{PERIOD}={period}"


def read_months(spark: SparkSession, table: str, schema) -> DataFrame:
    """The table's rows, in the columns of ``schema``; a filter on ``period_key`` reads only those months."""
    paths = [month_path(table, load, period) for period, (load, _, _) in stored_months(spark, table).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).select(*schema.names)


def publish_months(spark: SparkSession, table: str, months: dict[int, tuple[str, int, str]]) -> None:
    """Make these months the table. All before this leaves the table as it was."""
    rows = [(period, *entry) for period, entry in sorted(months.items())]
    spark.createDataFrame(rows, MONTHS_SCHEMA).coalesce(1).write.json(new_version(f"{table}/months"))


def refresh_changed_periods(source: DataFrame, table: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Make the table equal to ``source`` by replacing only the months that differ.

    Months are compared as bags of rows in all columns but ``ignore`` (such as generated keys). One row per month
    of either side: its status ('unchanged', 'changed', 'new' or 'removed') and its rows before and after.
    Every row needs a ``period_key``. Files of replaced months stay on disk, no longer part of the table.
    """
    spark = source.sparkSession
    before = stored_months(spark, table)
    wanted = {r[PERIOD]: (r["row_count"], r["digest"]) for r in period_digests(source, ignore).collect()}
    if None in wanted:
        raise ValueError(f"{wanted[None][0]} rows have no {PERIOD}")
    differing = [p for p, entry in wanted.items() if p not in before or before[p][1:] != entry]
    after = {p: entry for p, entry in before.items() if p in wanted}
    if differing:
        load = new_version(f"{table}/data").rsplit("/", 1)[1]
        path = f"{table}/data/load={load}"
        # Rebalanced, each month lies in few files, and a month that holds most rows is still written by many tasks.
        months = source.where(F.col(PERIOD).isin(differing)).hint("rebalance", F.col(PERIOD))
        months.write.partitionBy(PERIOD).parquet(path)
        written = spark.read.schema(source.schema).parquet(path)
        after |= {r[PERIOD]: (load, r["row_count"], r["digest"]) for r in period_digests(written, ignore).collect()}
    if after != before or not path_exists(spark, f"{table}/months"):
        publish_months(spark, table, after)

    def status(period: int) -> str:
        if period not in wanted:
            return "removed"
        if period not in before:
            return "new"
        return "changed" if period in differing else "unchanged"

    return spark.createDataFrame([(p, status(p), before[p][1] if p in before else 0, after[p][1] if p in after else 0)
                                  for p in sorted(before.keys() | wanted.keys())], REPORT_SCHEMA)
