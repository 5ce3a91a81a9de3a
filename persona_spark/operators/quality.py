"""Data-quality checks.

Every check of a table is an aggregate expression, and all checks of one table are evaluated
in a single ``agg`` (one scan), then turned into one result row per check. A check on a column
the table lacks fails on its own without stopping the others. Row predicates skip nulls; null
counts are the not-null check's job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import EMAIL_PATTERN, matches_whole
from ..session import new_version

# Twenty material codes the sales contract accepts, as published.
MATERIAL_CODES = ["PRD-0011", "PRD-0014", "PRD-0017", "PRD-0023", "PRD-0026", "PRD-0031", "PRD-0035",
                  "PRD-0038", "PRD-0042", "PRD-0047", "PRD-0052", "PRD-0058", "PRD-0061", "PRD-0066",
                  "PRD-0073", "PRD-0079", "PRD-0084", "PRD-0088", "PRD-0093", "PRD-0097"]
MONTHS = list(range(1, 13))
YEAR_WINDOW = (2020, 2024)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _one_agg(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """Evaluate named aggregate expressions in one pass; returns name -> value."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict()


# --------------------------------------------------------------------------- counts and columns

def check_row_count(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Exact row count against an expected count; reports the difference."""
    rows = []
    spark = next(iter(tables.values())).sparkSession
    for name, exp in expected.items():
        observed = tables[name].count()
        rows.append((name, int(exp), observed, observed - int(exp), observed == int(exp)))
    return _rows(spark, rows, "table_name string, expected bigint, observed bigint, difference bigint, success boolean")


def check_row_count_between(tables: dict[str, DataFrame], bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """Row count within inclusive bounds."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, (lo, hi) in bounds.items():
        observed = tables[name].count()
        rows.append((name, int(lo), int(hi), observed, lo <= observed <= hi))
    return _rows(spark, rows, "table_name string, min_rows bigint, max_rows bigint, observed bigint, success boolean")


def check_columns_exist(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """Exact, case-sensitive presence of required columns, and a non-empty table."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, cols in required.items():
        df = tables[name]
        empty = df.isEmpty()
        for c in cols:
            present = c in df.columns
            rows.append((name, c, present, empty, present and not empty))
    return _rows(spark, rows, "table_name string, column_name string, present boolean, table_empty boolean, success boolean")


def check_not_null(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Null count per listed column (default: every column), one scan per table."""
    spark = next(iter(tables.values())).sparkSession
    columns = columns or {n: list(df.columns) for n, df in tables.items()}
    rows = []
    for name, cols in columns.items():
        df = tables[name]
        exprs = {"_rows": F.count(F.lit(1))}
        for i, c in enumerate(cols):
            if c in df.columns:
                exprs[f"n{i}"] = F.count_if(F.col(c).isNull())
        got = _one_agg(df, exprs)
        for i, c in enumerate(cols):
            n = got.get(f"n{i}")
            rows.append((name, c, n, got["_rows"], n == 0 if n is not None else False))
    return _rows(spark, rows, "table_name string, column_name string, null_count bigint, row_count bigint, success boolean")


def check_unique(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Duplicates = non-null rows minus distinct values, for a column or a composite key.

    A single column skips nulls. A composite key skips rows whose parts are all null and
    otherwise compares parts with nulls equal, by counting distinct structs.
    """
    rows = []
    spark = checks[0][1].sparkSession
    for name, df, cols in checks:
        if len(cols) == 1:
            key = F.col(cols[0])
            keep = key.isNotNull()
        else:
            key = F.struct(*[F.col(c) for c in cols])
            keep = ~F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(False)) for c in cols], F.lit(True))
        got = _one_agg(df.where(keep), {"rows": F.count(F.lit(1)), "distinct": F.count_distinct(key)})
        dup = got["rows"] - got["distinct"]
        rows.append((name, ",".join(cols), got["rows"], got["distinct"], dup, dup == 0))
    return _rows(spark, rows, "table_name string, columns string, non_null_rows bigint, distinct_values bigint, "
                              "duplicates bigint, success boolean")


# --------------------------------------------------------------------------- value rules

def check_regex(table_name: str, df: DataFrame, column: str = "email", pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Non-null values that do not fully match ``pattern`` (no trimming, no case folding)."""
    x = F.col(column)
    got = _one_agg(df, {"checked": F.count(x), "failing": F.count_if(x.isNotNull() & ~matches_whole(x, pattern))})
    return _rows(df.sparkSession, [(table_name, column, got["checked"], got["failing"], got["failing"] == 0)],
                 "table_name string, column_name string, checked bigint, failing bigint, success boolean")


@dataclass
class Between:
    table_name: str
    column: str
    min_value: float | None
    max_value: float | None


def check_between(tables: dict[str, DataFrame], specs: list[Between]) -> DataFrame:
    """Non-null values outside inclusive bounds (a missing bound is open); one scan per table."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    by_table: dict[str, list[tuple[int, Between]]] = {}
    for i, s in enumerate(specs):
        by_table.setdefault(s.table_name, []).append((i, s))
    for name, items in by_table.items():
        df = tables[name]
        exprs = {}
        for i, s in items:
            if s.column not in df.columns:
                continue
            x = F.col(s.column)
            outside = F.lit(False)
            if s.min_value is not None:
                outside = outside | (x < s.min_value)
            if s.max_value is not None:
                outside = outside | (x > s.max_value)
            exprs[f"c{i}"] = F.count(x)
            exprs[f"f{i}"] = F.count_if(x.isNotNull() & outside)
        got = _one_agg(df, exprs)
        for i, s in items:
            c, f = got.get(f"c{i}"), got.get(f"f{i}")
            rows.append((name, s.column, None if s.min_value is None else float(s.min_value),
                         None if s.max_value is None else float(s.max_value), c, f, f == 0 if f is not None else False))
    return _rows(spark, rows, "table_name string, column_name string, min_value double, max_value double, "
                              "checked bigint, failing bigint, success boolean")


def check_in_set(tables: dict[str, DataFrame], specs: list[tuple[str, str, list]]) -> DataFrame:
    """Non-null values outside an accepted set (exact match), with distinct failing values."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, column, values in specs:
        df = tables[name]
        if column not in df.columns:
            rows.append((name, column, None, None, None, False))
            continue
        x = F.col(column)
        bad = x.isNotNull() & ~x.isin(values)
        got = _one_agg(df, {"c": F.count(x), "f": F.count_if(bad), "d": F.count_distinct(F.when(bad, x))})
        rows.append((name, column, got["c"], got["f"], got["d"], got["f"] == 0))
    return _rows(spark, rows, "table_name string, column_name string, checked bigint, failing bigint, "
                              "distinct_failing bigint, success boolean")


def check_expression(rules: list[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """A row predicate must hold on every row; rows where it is null are neither checked nor failing."""
    rows = []
    spark = rules[0][2].sparkSession
    for rule, table, df, pred in rules:
        got = _one_agg(df, {"c": F.count_if(pred.isNotNull()), "f": F.count_if(~pred)})
        rows.append((rule, table, got["c"], got["f"], got["f"] == 0))
    return _rows(spark, rows, "rule_name string, table_name string, checked bigint, failing bigint, success boolean")


# --------------------------------------------------------------------------- schema

SIMPLE_TYPES = ("INTEGER", "FLOAT", "BOOLEAN", "TIMESTAMP", "STRING")


def simple_type(dt: T.DataType) -> str:
    """The descriptor type of a Spark type: INTEGER, FLOAT, BOOLEAN, TIMESTAMP or STRING."""
    if isinstance(dt, T.IntegralType):
        return "INTEGER"
    if isinstance(dt, (T.FractionalType,)):
        return "FLOAT"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "TIMESTAMP"
    return "STRING"


def check_schema(df: DataFrame, descriptor: dict[str, str]) -> DataFrame:
    """Compare columns and types with a descriptor.

    Missing columns are errors; extra columns warnings; a different type is a warning when both
    are numeric and an error otherwise. FLOAT accepts any numeric column, INTEGER any integer.
    """
    actual = {f.name: simple_type(f.dataType) for f in df.schema.fields}
    numeric = {"INTEGER", "FLOAT"}
    rows = []
    for name, exp in descriptor.items():
        exp = exp.upper()
        if name not in actual:
            rows.append((name, "missing", "error", exp, None))
            continue
        act = actual[name]
        if exp == act or (exp == "FLOAT" and act in numeric):
            continue
        severity = "warning" if exp in numeric and act in numeric else "error"
        rows.append((name, "type", severity, exp, act))
    for name, act in actual.items():
        if name not in descriptor:
            rows.append((name, "extra", "warning", None, act))
    return _rows(df.sparkSession, rows,
                 "column_name string, issue string, severity string, expected_type string, actual_type string")


# --------------------------------------------------------------------------- completeness, time, relations

def check_completeness(tables: dict[str, DataFrame], threshold: float = 0.95) -> DataFrame:
    """Share of non-null cells (NaN, blanks and empty collections count as present)."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        exprs = {"rows": F.count(F.lit(1))}
        if df.columns:
            exprs["filled"] = sum((F.count(F.col(f"`{c}`")) for c in df.columns), F.lit(0))
        got = _one_agg(df, exprs)
        cells = got["rows"] * len(df.columns)
        filled = got.get("filled", 0) or 0
        share = filled / cells if cells else None
        rows.append((name, cells, int(filled), share, bool(share is not None and share > threshold)))
    return _rows(spark, rows, "table_name string, cells bigint, non_null_cells bigint, completeness double, success boolean")


def check_temporal(specs: list[tuple[str, DataFrame, str, Column, tuple | None, float | None]],
                   as_of) -> DataFrame:
    """Values inside a valid window, and hours from the latest value to ``as_of``.

    Each spec is (table, frame, column label, value expression, (start, end) or None,
    max_age_hours or None). Null values are skipped.
    """
    rows = []
    spark = specs[0][1].sparkSession
    for name, df, label, value, window, max_age in specs:
        exprs = {"checked": F.count(value), "latest": F.max(value)}
        if window:
            start, end = window
            exprs["out"] = F.count_if(value.isNotNull() & ((value < F.lit(start)) | (value > F.lit(end))))
        got = _one_agg(df, exprs)
        latest = got["latest"]
        hours = (as_of - latest).total_seconds() / 3600.0 if latest is not None else None
        out = got.get("out", 0) or 0
        ok = out == 0
        if max_age is not None:
            ok = ok and hours is not None and hours <= max_age
        rows.append((name, label, got["checked"], out, latest, hours, ok))
    return _rows(spark, rows, "table_name string, column_name string, checked bigint, out_of_window bigint, "
                              "latest timestamp_ntz, hours_since_latest double, success boolean")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-null key that no parent row holds (a left anti join)."""
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return (child.where(F.col(child_col).isNotNull())
            .join(keys, F.col(child_col) == F.col("_pk"), "left_anti"))


def check_relationship(rels: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Foreign keys without a parent, per relationship (child label, frame, column, parent label, ...)."""
    rows = []
    spark = rels[0][1].sparkSession
    for child_name, child, ccol, parent_name, parent, pcol in rels:
        checked = child.where(F.col(ccol).isNotNull()).count()
        o = _one_agg(orphans(child, ccol, parent, pcol), {"rows": F.count(F.lit(1)), "keys": F.count_distinct(ccol)})
        rows.append((f"{child_name}.{ccol}", f"{parent_name}.{pcol}", checked, o["rows"], o["keys"], o["rows"] == 0))
    return _rows(spark, rows, "child string, parent string, checked_rows bigint, orphan_rows bigint, "
                              "orphan_keys bigint, success boolean")


# --------------------------------------------------------------------------- raw suite

def raw_expectations(table_name: str, df: DataFrame) -> list[tuple[str, str, str, Column | None]]:
    """The declared expectations of a raw table: (check, column, category, failing-count aggregate)."""
    cols = set(df.columns)
    out = []

    def add(check, column, category, expr):
        out.append((check, column, category, expr if column in cols else None))

    if table_name == "raw_customer":
        for c in ("customer_id", "first_name", "last_name", "email"):
            out.append(("exists", c, "schema", F.lit(0 if c in cols else 1)))
        for c in ("customer_id", "first_name", "last_name"):
            add("not_null", c, "completeness", F.count_if(F.col(c).isNull()) if c in cols else None)
        for c in ("customer_id", "email"):
            add("unique", c, "uniqueness", (F.count(F.col(c)) - F.count_distinct(F.col(c))) if c in cols else None)
        add("regex", "email", "validity",
            F.count_if(F.col("email").isNotNull() & ~matches_whole(F.col("email"), EMAIL_PATTERN)) if "email" in cols else None)
    else:
        for c in ("customer_id", "year", "month", "material_code"):
            add("not_null", c, "completeness", F.count_if(F.col(c).isNull()) if c in cols else None)
        if "month" in cols:
            add("between", "month", "validity", F.count_if(F.col("month").isNotNull() & ~F.col("month").between(1, 12)))
        else:
            add("between", "month", "validity", None)
        if "year" in cols:
            add("between", "year", "validity",
                F.count_if(F.col("year").isNotNull() & ~F.col("year").between(*YEAR_WINDOW)))
        else:
            add("between", "year", "validity", None)
    return out


RESULT_SCHEMA = "table_name string, check_name string, column_name string, category string, observed bigint, success boolean"


def raw_validation_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every declared expectation of the raw tables, one aggregate per table.

    ``observed`` is the number of failing rows (for ``exists`` 0 or 1); success means 0.
    A missing column fails its own checks only.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        exps = raw_expectations(name, df)
        got = _one_agg(df, {f"e{i}": e for i, (_, _, _, e) in enumerate(exps) if e is not None})
        for i, (check, column, category, e) in enumerate(exps):
            observed = got.get(f"e{i}") if e is not None else None
            if check == "exists":
                observed = 0 if column in df.columns else 1
            rows.append((name, check, column, category, observed, observed == 0))
    return _rows(spark, rows, RESULT_SCHEMA)


def suite_totals(results: DataFrame) -> DataFrame:
    """Total, passed, failed and success rate per table and per category, with totals."""
    return (results.rollup("table_name", "category")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("success").alias("passed"),
                 F.count_if(~F.col("success")).alias("failed"))
            .withColumn("success_rate", F.col("passed") / F.col("total")))


def quality_report(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], folder: str) -> DataFrame:
    """Row count and status per table: OK, EMPTY, or ERROR with the message when it can't be read.

    The report is also saved as one JSON document (``timestamp``, and ``tables`` by name), as the
    newest version below ``folder``.
    """
    rows = []
    for name, load in sources.items():
        try:
            n = load().count()
            rows.append((name, n, "OK" if n > 0 else "EMPTY", None))
        except Exception as exc:  # an unreadable table is reported, not raised
            rows.append((name, 0, "ERROR", str(exc)))
    tables = {name: {"row_count": n, "status": status} | ({"error": error} if error else {}) for name, n, status, error in rows}
    document = json.dumps({"timestamp": datetime.now(timezone.utc).isoformat(), "tables": tables})
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(new_version(folder))
    return _rows(spark, rows, "table_name string, row_count bigint, status string, error string")
