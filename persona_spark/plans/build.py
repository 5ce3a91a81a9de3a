"""Building the warehouse: raw ingest, layer builds with model checks, daily refresh, exports.

A :class:`Warehouse` is a root folder on shared storage plus a catalog database. Marts and raw
tables are Parquet tables below the root, registered in the catalog; staging and
intermediate models are views over the lazy plans, as in the layer design. Nothing is
scheduled here: the daily refresh is an ordered list of stages with a small ledger of
finished stages, so a rerun resumes after the last stage that succeeded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import warehouse as wh
from ..operators import quality as q
from ..operators.relational import preview_sample
from ..sources import formats
from ..sources.tables import with_source_row
from ..session import latest_version, new_version, path_exists

RAW_SCHEMAS = {
    "raw_customer": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("company", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("phone", T.StringType()),
        T.StructField("support_rep_id", T.LongType())]),
    "raw_sales_quantity": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("material_code", T.StringType()),
        T.StructField("quantity", T.LongType())]),
    "raw_free_of_charge_quantity": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("material_code", T.StringType()),
        T.StructField("quantity_foc", T.LongType())]),
}

LAYERS = ("staging", "intermediate", "marts")
MODELS = [("staging", "stg_customers", "view"), ("staging", "stg_sales", "view"), ("staging", "stg_foc", "view"),
          ("intermediate", "transactions_unified", "view"), ("intermediate", "customer_analytics", "view"),
          ("marts", "dim_customers", "table"), ("marts", "dim_material", "table"),
          ("marts", "fct_transactions", "table"), ("marts", "customer_summary", "table")]
EXPECTED_TABLES = [("raw", t) for t in RAW_SCHEMAS] + [(layer, name) for layer, name, _ in MODELS]


@dataclass
class Warehouse:
    """Tables under ``root``, also registered in catalog database ``database``.

    Every write of a table makes a new version, ``<root>/<table>/<version>``; reads take the newest
    complete one. So tables are found by path alone, from any process, a stopped write leaves the
    former rows in place, and warehouses with different roots never mix.
    """

    spark: SparkSession
    root: str
    database: str = "persona"
    views: dict[str, DataFrame] = field(default_factory=dict)
    staged: dict[tuple, DataFrame] = field(default_factory=dict)
    line_checks: dict[tuple, tuple] = field(default_factory=dict)

    def __post_init__(self):
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def write_table(self, table: str, df: DataFrame) -> int:
        """Create or replace a table with exactly the frame's rows; returns the rows now in it."""
        path = new_version(f"{self.root}/{table}")
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{self.database}.{table}")
        return self.spark.read.parquet(path).count()

    def create_view(self, table: str, df: DataFrame) -> None:
        self.views[table] = df
        df.createOrReplaceTempView(table)

    def path(self, table: str) -> str | None:
        return latest_version(self.spark, f"{self.root}/{table}")

    def exists(self, table: str) -> bool:
        return table in self.views or self.path(table) is not None

    def read(self, table: str) -> DataFrame:
        if table in self.views:
            return self.views[table]
        path = self.path(table)
        if path is None:
            raise ValueError(f"the warehouse has no table {table}")
        return self.spark.read.parquet(path)


# --------------------------------------------------------------------------- raw layer

def table_overwrite(wh_: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Create or replace ``table``; one row with its name and the row count written."""
    n = wh_.write_table(table, df)
    return wh_.spark.createDataFrame([(table, n)], "table_name string, row_count bigint")


def raw_ingest(wh_: Warehouse, sources: dict[str, str], expected: dict[str, int] | None = None) -> DataFrame:
    """Load each source into the raw layer, gated on its own.

    A table is rejected when missing (or unreadable with its declared schema), empty, of the
    wrong count (when one is expected) or, for customers, with a null key. A rejected table
    leaves the raw layer unchanged; loaded tables hold every source row as it was.
    """
    expected = expected or {}
    rows = []
    for table, path in sources.items():
        exp = expected.get(table)
        try:
            stored = {f.name: f.dataType for f in wh_.spark.read.parquet(path).schema}
            if any(stored.get(f.name) != f.dataType for f in RAW_SCHEMAS[table]):
                raise ValueError(f"{table} does not have its declared columns")
            df = wh_.spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
            if table == "raw_customer":
                got = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("k")).first()
                n, null_keys = got["n"], got["k"]
            else:
                n, null_keys = df.count(), None
        except Exception:
            rows.append((table, None, exp, None, "REJECTED", "missing"))
            continue
        reason = None
        if n == 0:
            reason = "empty"
        elif exp is not None and n != exp:
            reason = "row_count"
        elif null_keys:
            reason = "null_key"
        if reason is None:
            try:
                wh_.write_table(table, df)
            except Exception:
                rows.append((table, None, exp, None, "REJECTED", "missing"))
                continue
        rows.append((table, n, exp, null_keys, "REJECTED" if reason else "LOADED", reason))
    return wh_.spark.createDataFrame(rows, "table_name string, row_count bigint, expected_count bigint, "
                                           "null_keys bigint, status string, reason string")


# --------------------------------------------------------------------------- model layers

def all_distinct(df: DataFrame, column: str) -> bool:
    """Whether no value of a column occurs twice; nulls don't count.

    Ids that end with a colon and a number, as those of source lines do, are compared by one bit each: 64
    neighbouring numbers make one row to shuffle. Other values, and ids that this doesn't tell apart, are
    compared by hash: values with different hashes differ, so the values themselves are only
    compared when two hashes are equal.
    """
    first = df.select(column).first()
    if first and re.search(":[0-9]+$", str(first[0])) and _numbered_apart(df, column):
        return True

    def repeats(value) -> int:
        return df.agg((F.count(column) - F.count_distinct(value)).alias("n")).first()["n"]

    return repeats(F.when(F.col(column).isNotNull(), F.xxhash64(column))) == 0 or repeats(F.col(column)) == 0


def _numbered_apart(df: DataFrame, column: str) -> bool:
    """Whether no two ids have both the same start, by its hash, and the same number after their last colon."""
    number = F.substring_index(column, ":", -1).try_cast("bigint")
    blocks = (df.where(F.col(column).isNotNull())
              .select(F.xxhash64(F.substring_index(column, ":", 2)).alias("start"), number.alias("number"))
              .groupBy("start", F.shiftright("number", 6).alias("block"))
              .agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, cast(number & 63 as int))")).alias("bits")))
    got = blocks.agg(F.sum("n").alias("n"), F.sum(F.bit_count("bits")).alias("different")).first()
    return got["n"] == got["different"]


def _checks(df: DataFrame, not_null: list[str] = (), unique: list[str] = (), accepted: dict[str, list] | None = None) -> tuple[int, int, int]:
    """Count a model's rows and run its data checks: (rows, checks run, checks failed)."""
    exprs = [F.count_if(F.col(c).isNull()) for c in not_null]
    exprs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(vals)) for c, vals in (accepted or {}).items()]
    got = df.agg(F.count(F.lit(1)).alias("n"), *[e.alias(f"e{i}") for i, e in enumerate(exprs)]).first()
    failed = sum(1 for i in range(len(exprs)) if got[f"e{i}"]) + sum(1 for c in unique if not all_distinct(df, c))
    return got["n"], len(exprs) + len(unique), failed


def build_models(wh_: Warehouse, layer: str = "all") -> DataFrame:
    """Build staging, intermediate and marts in order from the raw layer; report each model.

    ``layer`` selects one layer (built with what it needs) or ``all``. Marts are written as
    tables; failed checks are reported and never stop the build.
    """
    if layer not in ("all",) + LAYERS:
        raise ValueError(f"layer must be 'all' or one of {LAYERS}")
    raw_c = wh_.read("raw_customer")
    raw_s, raw_f = (with_source_row(wh_.read(t), wh_.path(t), one_write=True) for t in ("raw_sales_quantity", "raw_free_of_charge_quantity"))
    models: dict[str, DataFrame] = {}
    models["stg_customers"] = wh.stg_customers(raw_c)
    models["stg_sales"] = wh.stg_sales(raw_s)
    models["stg_foc"] = wh.stg_foc(raw_f)
    # Staged once for these versions of the raw tables; all later layers, models and checks read these rows instead of the raw lines.
    versions = (wh_.path("raw_sales_quantity"), wh_.path("raw_free_of_charge_quantity"))
    if versions not in wh_.staged:
        staged = new_version(f"{wh_.root}/_staged")
        wh.transactions_unified(models["stg_sales"], models["stg_foc"]).write.parquet(staged)
        wh_.staged = {versions: wh_.spark.read.parquet(staged)}
    models["transactions_unified"] = unified = wh_.staged[versions]
    models["customer_analytics"] = wh.customer_analytics(raw_c, models["transactions_unified"])
    wanted = [m for m in MODELS if layer == "all" or m[0] == layer]
    order = {name: i for i, (_, name, _) in enumerate(MODELS)}
    built_marts = False
    rows = []
    for lay, name, mat in sorted(wanted, key=lambda m: order[m[1]]):
        if name == "customer_analytics" or (lay == "marts" and not built_marts):
            # One row per customer: checkpointed once so its checks, the dimension's score and
            # the dimension's rows do not each recompute it from the raw lines.
            if "customer_analytics_rows" not in models:
                models["customer_analytics_rows"] = models["customer_analytics"].checkpoint()
        if lay == "marts" and not built_marts:
            dim_c = wh.dim_customers(models["stg_customers"], models["customer_analytics_rows"])
            n_customers = wh_.write_table("dim_customers", dim_c)
            models["dim_customers"] = wh_.read("dim_customers")
            # One row per material, customer and code: checkpointed so the material dimension, the material list
            # and the wide summary read it instead of the lines. It has no medians, which would take longer than all its totals.
            per_code = wh.material_code_totals(models["transactions_unified"]).checkpoint()
            wh_.write_table("dim_material", wh.dim_material_of(per_code))
            models["dim_material"] = wh_.read("dim_material")
            # Keys of up to some million customers fit in every task's memory, which spares sorting all lines by customer.
            models["customer_keys"] = models["dim_customers"] if n_customers > SHARED_CUSTOMERS else F.broadcast(models["dim_customers"])
            wh_.write_table("fct_transactions", wh.fct_transactions(models["transactions_unified"], models["customer_keys"]))
            models["fct_transactions"] = wh_.read("fct_transactions")
            metrics = wh.all_time_metrics_of(per_code).checkpoint()
            wh_.write_table("customer_summary", wh.customer_summary(metrics))
            models["customer_summary"] = wh_.read("customer_summary")
            built_marts = True
        if mat == "view":
            wh_.create_view(name, models[name])
        if name in STAGED_LINES:
            if versions not in wh_.line_checks:
                wh_.line_checks = {versions: _line_checks(unified)}
            n, run, failed = wh_.line_checks[versions][name]
        else:
            n, run, failed = _model_checks(name, models["customer_analytics_rows" if name == "customer_analytics" else name], models)
        rows.append((lay, name, mat, n, run, failed))
    return wh_.spark.createDataFrame(rows, "layer string, model_name string, materialization string, row_count bigint, "
                                           "checks_run bigint, checks_failed bigint")


STAGED_LINES = ("stg_sales", "stg_foc", "transactions_unified")
SHARED_CUSTOMERS = 3_000_000


def _line_checks(unified: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Rows, checks run and checks failed of each model of staged lines, from one count over all lines.

    Ids must be there and distinct, validity must be known in the staging models, and the union's types be accepted.
    Only when ids repeat among all lines are those of each type compared on their own.
    """
    counts = {r["transaction_type"]: r for r in unified.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_id").isNull()).alias("no_id"),
        F.count_if(F.col("is_valid").isNull()).alias("no_validity")).collect()}
    distinct = all_distinct(unified, "transaction_id")
    checks = {}
    for name, kind in (("stg_sales", wh.SALES), ("stg_foc", wh.FOC)):
        n, no_id, no_validity = (counts[kind][c] for c in ("n", "no_id", "no_validity")) if kind in counts else (0, 0, 0)
        repeats = not (distinct or all_distinct(unified.where(F.col("transaction_type") == kind), "transaction_id"))
        checks[name] = (n, 3, bool(no_id) + bool(no_validity) + repeats)
    checks["transactions_unified"] = (sum(r["n"] for r in counts.values()), 3, any(r["no_id"] for r in counts.values())
                                      + any(t not in (None, wh.SALES, wh.FOC) for t in counts) + (not distinct))
    return checks


def _model_checks(name: str, df: DataFrame, models: dict[str, DataFrame]) -> tuple[int, int, int]:
    if name == "stg_customers":
        return _checks(df, not_null=["customer_id"])
    if name == "customer_analytics":
        return _checks(df, not_null=["customer_id"], unique=["customer_id"])
    if name == "dim_customers":
        return _checks(df, not_null=["customer_key", "customer_id"], unique=["customer_key", "customer_id"],
                       accepted={"segment": ["High", "Medium", "Low", "Not Active"]})
    if name == "dim_material":
        return _checks(df, not_null=["material_id"], unique=["material_id"])
    if name == "fct_transactions":
        n, run, failed = _checks(df, not_null=["transaction_key"], unique=["transaction_key"],
                                 accepted={"transaction_type": [wh.SALES, wh.FOC]})
        for col, parent, pcol in (("customer_key", "customer_keys", "customer_key"),
                                  ("material_id", "dim_material", "material_id")):
            run += 1
            failed += int(not q.orphans(df, col, models[parent], pcol).isEmpty())
        return n, run, failed
    if name == "customer_summary":
        return _checks(df, not_null=["surrogate_id", "customer_id"], unique=["surrogate_id"])
    return _checks(df)


# --------------------------------------------------------------------------- daily refresh

STAGES = ("raw", "validate", "staging", "intermediate", "marts")
LEDGER_SCHEMA = "run_date string, stage string, position int, status string, rows_out bigint, error string"


def daily_refresh(wh_: Warehouse, sources: dict[str, str], run_date: str, stop_after: str | None = None,
                  expected: dict[str, int] | None = None) -> DataFrame:
    """Ingest, validate, then build staging, intermediate and marts, in that order.

    Stages are recorded in a ledger under the warehouse root, failures with their error; a rerun for the same
    ``run_date`` starts at the first stage not recorded as a success. After a failure the
    later stages are skipped. ``stop_after`` ends the run early (to model an interruption).
    """
    ledger_path = f"{wh_.root}/_ledger/run_date={run_date}"
    done: dict[str, tuple] = {}
    if path_exists(wh_.spark, ledger_path):
        for r in wh_.spark.read.schema(LEDGER_SCHEMA).json(ledger_path).collect():
            if r["status"] == "SUCCESS":
                done[r["stage"]] = (r["status"], r["rows_out"])
    rows = []
    failed = False
    stopped = False
    for pos, stage in enumerate(STAGES, start=1):
        if stage in done:
            rows.append((stage, pos, "SUCCESS", done[stage][1]))
            continue
        if failed or stopped:
            rows.append((stage, pos, "SKIPPED", None))
            continue
        status, out, error = "SUCCESS", None, None
        try:
            if stage == "raw":
                res = raw_ingest(wh_, sources, expected).collect()
                if any(r["status"] != "LOADED" for r in res):
                    status, error = "FAILED", f"rejected: {[r['table_name'] for r in res if r['status'] != 'LOADED']}"
                out = sum(r["row_count"] or 0 for r in res if r["status"] == "LOADED")
            elif stage == "validate":
                tables = {t: wh_.read(t) for t in RAW_SCHEMAS}
                out = q.raw_validation_suite(tables).count()
            else:
                res = build_models(wh_, stage).collect()
                out = sum(r["row_count"] for r in res)
        except Exception as exc:
            status, error = "FAILED", str(exc)
        rows.append((stage, pos, status, out))
        wh_.spark.createDataFrame([(run_date, stage, pos, status, out, error)], LEDGER_SCHEMA) \
            .coalesce(1).write.mode("append").json(ledger_path)
        failed = status != "SUCCESS"
        if stop_after == stage:
            stopped = True
    return wh_.spark.createDataFrame(rows, "stage string, position int, status string, rows_out bigint")


# --------------------------------------------------------------------------- exports and loads

def fact_export(fact: DataFrame, target: str, n_sample: int = 1000, seed: int = 42) -> DataFrame:
    """Write the fact as CSV (with header) and Parquet, plus a repeatable sample of min(n, rows).

    Every export is a new version below ``target`` and replaces the earlier ones as the newest;
    ``latest_version(spark, f"{target}/csv")`` finds it. The fact is computed once, for the Parquet folder.
    """
    spark = fact.sparkSession
    paths = {kind: new_version(f"{target}/{kind}") for kind in ("parquet", "csv", "sample")}
    formats.write_parquet(fact, paths["parquet"])
    written = spark.read.parquet(paths["parquet"])
    formats.write_csv(written, paths["csv"], multiline=False, compression="gzip")
    preview_sample(written, n_sample, seed, key="transaction_key").write.parquet(paths["sample"])
    read = {"csv": formats.read_csv(spark, paths["csv"], written.schema, multiline=False), "parquet": written, "sample": spark.read.parquet(paths["sample"])}
    return spark.createDataFrame([(kind, df.count(), len(df.columns)) for kind, df in read.items()],
                                 "output string, row_count bigint, column_count int")


def incremental_load(fact: DataFrame, target: str, start_period: int = 202001, end_period: int = 202412) -> None:
    """Replace the periods of the batch in a period-partitioned table, leaving others as they are.

    Dynamic partition overwrite swaps whole ``period_key`` partitions at commit, so a rerun of
    the same batch, or a restart after a failed attempt, leaves the same table.
    """
    batch = fact.where(F.col("period_key").between(start_period, end_period))
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_key").parquet(target))


def period_totals(spark: SparkSession, target: str) -> DataFrame:
    """Rows and total quantity per period of a loaded fact table."""
    return (spark.read.parquet(target).groupBy("period_key")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("quantity").cast("bigint").alias("total_quantity"))
            .select(F.col("period_key").cast("int"), "row_count", "total_quantity"))
