"""Column profiles and correlations against plain Python over the same rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from persona_spark.operators import column_profiles as cp
from persona_spark.sources.tables import read_table


def plain_profile(values, texts, numeric):
    counts = Counter(t for t in texts if t is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    histogram = None
    numbers = [v for v in values if v is not None and v == v] if numeric else []
    if numbers:
        low, high = min(numbers), max(numbers)
        histogram = [0] * 10
        for v in numbers:
            histogram[0 if low == high else min(9, int(10 * (v - low) // (high - low)))] += 1
    return sum(v is None for v in values), len(counts), [v for v, _ in top], [n for _, n in top], histogram


def test_profile_equals_plain_counts(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([None, "", "a", "A", "é", "é", " a"]), pick.choice([None, -3, 0, 7, 2 ** 62, -2 ** 62]), pick.choice([1.5, -2.0, float("nan"), None, 8.0]),
             pick.random() < 0.5, 4, None, {"k": 1}) for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, word string, big long, part double, flag boolean, same int, `empty.one` int, tags map<string,int>")
    got = {r["column_name"]: tuple(r)[2:] for r in cp.column_profile({"t": df}).collect()}
    text = {"flag": lambda v: str(v).lower(), "part": lambda v: "NaN" if v != v else str(v), "tags": lambda v: '{"k":1}'}
    for i, name in enumerate(df.columns):
        values = [r[i] for r in rows]
        texts = [None if v is None else text.get(name, str)(v) for v in values]
        assert got[name] == plain_profile(values, texts, name in ("big", "part", "same", "empty.one")), name
    none = cp.column_profile({"t": df.limit(0)}).collect()
    assert len(none) == len(df.columns) and all(tuple(r)[2:] == (0, 0, [], [], None) for r in none)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_of_the_operation_log(spark, data_root, folder):
    log = read_table(spark, f"{data_root}/{folder}", "operation_log").select("level", "record_count", "duration_ms", "table_name")
    got = {r["column_name"]: tuple(r)[2:] for r in cp.column_profile({"log": log}).collect()}
    rows = log.collect()
    for name in log.columns:
        values = [r[name] for r in rows]
        assert got[name] == plain_profile(values, [None if v is None else str(v) for v in values], name in ("record_count", "duration_ms"))


def test_frequent_values_keep_their_error_bound(spark):
    pick = random.Random(6)
    values = [f"v{int(pick.paretovariate(0.9)) % 5000}" for _ in range(40_000)]
    df = spark.createDataFrame([(v, 1) for v in values], "word string, one int").repartition(6)
    counts = Counter(values)
    got = cp.frequent_values(df, top=5, tracked=512).collect()
    bound = 3.5 / 512 * len(values)
    words = {r["value"]: r["estimate"] for r in got if r["column_name"] == "word"}
    assert len(words) == 5 and all(abs(n - counts[v]) <= bound for v, n in words.items())
    assert all(v in words for v, n in counts.items() if n > counts.most_common(6)[5][1] + 2 * bound)
    assert [(r["value"], r["estimate"]) for r in got if r["column_name"] == "one"] == [("1", len(values))]


def test_correlations_equal_pandas(spark):
    pick = np.random.default_rng(7)
    a = pick.integers(0, 5, 400).astype(float)
    frame = pd.DataFrame({"id": range(400), "a": a, "b": a * 3 + pick.normal(0, 1, 400), "c": np.exp(a), "flat": 2.5})
    got = {(r[0], r[1]): (r[2], r[3]) for r in cp.correlations(spark.createDataFrame(frame), "id", ["a", "b", "c", "flat"]).collect()}
    assert list(sorted(got)) == [("a", "b"), ("a", "c"), ("a", "flat"), ("b", "c"), ("b", "flat"), ("c", "flat")]
    for x, y in got:
        if "flat" in (x, y):
            assert got[x, y] == (None, None)
        else:
            ranks = frame[[x, y]].rank()
            assert got[x, y] == pytest.approx((frame[x].corr(frame[y]), ranks[x].corr(ranks[y])), abs=1e-9)
    one = cp.correlations(spark.createDataFrame(frame.head(1)), "id", ["a", "b"]).collect()
    assert [tuple(r) for r in one] == [("a", "b", None, None)]
