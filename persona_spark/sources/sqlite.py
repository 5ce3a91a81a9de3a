"""A Spark data source for tables in SQLite database files.

Spark has no SQLite connector without a JDBC driver, so this is a Python ``DataSource``: the
driver reads the table's declared columns and rowid range, and each partition reads one rowid
range on an executor. The file must be on a path every executor can read; it is opened
read-only. Views and WITHOUT ROWID tables are read as one partition.

Declared types map by SQLite affinity: INTEGER -> bigint, REAL/FLOAT/DOUBLE -> double,
anything else (TEXT, VARCHAR, untyped) -> string.
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from ..session import ship_package
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

FORMAT = "persona_sqlite"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def spark_type(declared: str):
    d = (declared or "").upper()
    if "INT" in d:
        return LongType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


def declared_schema(path: str, table: str) -> StructType:
    with _connect(path) as con:
        cols = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    if not cols:
        raise ValueError(f"table {table!r} not found in {path}")
    return StructType([StructField(c[1], spark_type(c[2]), True) for c in cols])


class RowidRange(InputPartition):
    def __init__(self, lo: int | None, hi: int | None):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("numPartitions", "8"))
        self.schema = schema

    def partitions(self):
        with _connect(self.path) as con:
            kind = con.execute("SELECT type, sql FROM sqlite_master WHERE name = ?", (self.table,)).fetchone()
            if kind is None:
                raise ValueError(f"table {self.table!r} not found in {self.path}")
            rowid = kind[0] == "table" and "WITHOUT ROWID" not in (kind[1] or "").upper()
            if not rowid:
                return [RowidRange(None, None)]
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if lo is None:
            return [RowidRange(None, None)]
        n = max(1, min(self.parts, hi - lo + 1))
        step = (hi - lo + 1 + n - 1) // n
        return [RowidRange(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition: RowidRange):
        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        sql = f"SELECT {cols} FROM {_quote(self.table)}"
        args: tuple = ()
        if partition.lo is not None:
            sql += " WHERE rowid BETWEEN ? AND ?"
            args = (partition.lo, partition.hi)
        con = _connect(self.path)
        con.text_factory = lambda b: b.decode("utf-8", errors="surrogateescape")
        try:
            for row in con.execute(sql, args):
                yield tuple(row)
        finally:
            con.close()


class SQLiteDataSource(DataSource):
    """``spark.read.format("persona_sqlite").option("path", ...).option("table", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return declared_schema(self.options["path"], self.options["table"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteReader(self.options, schema)


def read_sqlite(spark: SparkSession, path: str, table: str, partitions: int = 8) -> DataFrame:
    """Every row of a SQLite table, with Spark types from the declared columns."""
    ship_package(spark)
    spark.dataSource.register(SQLiteDataSource)
    declared_schema(path, table)
    return (spark.read.format(FORMAT).option("path", path).option("table", table)
            .option("numPartitions", str(partitions)).load())
