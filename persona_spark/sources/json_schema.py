"""The schema of a JSON Lines source whose records differ: every nested path, its type and its conflicts."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

CORRUPT = "_corrupt_record"
ISO_TIME = re.compile(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?", re.ASCII)
PATHS_HELD = 50_000  # partial counts are passed on beyond this, as objects may have any number of names


def text_type(text: str) -> str:
    if ISO_TIME.fullmatch(text):
        try:
            datetime.fromisoformat(text)
            return "TIMESTAMP"
        except ValueError:  # such as month 13
            pass
    return "STRING"


def count_values(record: object, counts: Counter) -> None:
    """Add each value of a record to the counts per (path, type). Nulls don't count."""
    found = [("", record)]
    while found:
        path, value = found.pop()
        if value is None:
            continue
        if isinstance(value, dict):
            kind = "OBJECT"
            found += [(f"{path}.{name}" if path else name, child) for name, child in value.items()]
        elif isinstance(value, list):
            kind = "ARRAY"
            found += [(f"{path}[]", child) for child in value]
        elif isinstance(value, str):
            kind = text_type(value)
        else:
            kind = {bool: "BOOLEAN", int: "INTEGER", float: "FLOAT"}[type(value)]
        if path:
            counts[path, kind] += 1


def count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Values per (path, type) in one partition's lines."""
    def partial() -> pd.DataFrame:
        return pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["path", "kind", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for line in batch["value"]:
            if not line.strip():
                continue
            try:
                # Only the type of an integer matters, so its digits aren't converted.
                count_values(json.loads(line, parse_int=len, parse_constant=lambda _: None), counts)
            except (ValueError, RecursionError):
                counts[CORRUPT, "STRING"] += 1
            if len(counts) > PATHS_HELD:
                yield partial()
                counts.clear()
    yield partial()


def json_schema(spark: SparkSession, path: str) -> DataFrame:
    """One row per path with a value: its type, whether records disagree on it, and its number of values.

    Names are joined by '.', and '[]' stands for the elements of an array. Integers and floats together are
    FLOAT; any other mixture is a conflict and becomes STRING. Lines that are not JSON count at
    ``_corrupt_record``. The source is read once, and only counts per path are shuffled.
    """
    ship_package(spark)
    counts = spark.read.option("lineSep", "\n").text(path).mapInPandas(count_paths, "path string, kind string, n bigint")
    merged = counts.groupBy("path").agg(F.array_sort(F.collect_set("kind")).alias("kinds"), F.sum("n").alias("value_count"))
    numbers = F.col("kinds") == F.array(F.lit("FLOAT"), F.lit("INTEGER"))
    conflict = (F.size("kinds") > 1) & ~numbers
    inferred = F.when(conflict, "STRING").otherwise(F.col("kinds")[0])  # FLOAT sorts before INTEGER
    return merged.select("path", inferred.alias("inferred_type"), conflict.alias("conflict"), "value_count")
