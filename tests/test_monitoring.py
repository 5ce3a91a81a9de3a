"""Metric analytics: worked examples, copies and invalid values, and streams against batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from persona_spark.operators import metrics as mt

POINTS_SCHEMA = ("point_id bigint, name string, metric_type string, ts timestamp_ntz, value double, "
                 "tags map<string,string>, received_at timestamp_ntz")
RULES_SCHEMA = ("rule_id string, name string, metric_name string, condition string, threshold double, severity string, "
                "evaluation_period int, datapoints_to_alarm int, enabled boolean")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _points(spark, values, name="cpu", step=30, start_id=1, extra=()):
    rows = [(start_id + i, name, "gauge", T0 + dt.timedelta(seconds=step * i), None if v is None else float(v), {"host": "a"},
             T0 + dt.timedelta(seconds=step * i + 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + list(extra), POINTS_SCHEMA)


def _rule(spark, condition=">", threshold=80.0, n=2, period=300, enabled=True, rule_id="r1", metric="cpu"):
    return spark.createDataFrame([(rule_id, "rule", metric, condition, float(threshold), "high", period, n, enabled)],
                                 RULES_SCHEMA)


def test_alert_worked_example(spark):
    pts = _points(spark, [70, 85, 90, 95, 60])
    rules = _rule(spark)
    states = [r["state"] for r in mt.alert_states(pts, rules).orderBy("ts").collect()]
    assert states == [False, False, True, True, False]
    ep = mt.alert_episodes(pts, rules).collect()
    assert len(ep) == 1
    assert ep[0]["opened_at"] == T0 + dt.timedelta(seconds=60) and ep[0]["trigger_value"] == 90
    assert ep[0]["resolved_at"] == T0 + dt.timedelta(seconds=120)
    for i, expected in enumerate([False, False, True, True, False]):
        at = mt.alert_evaluate(pts, rules, T0 + dt.timedelta(seconds=30 * i)).first()
        assert at["firing"] == expected


def test_alert_rule_options(spark):
    pts = _points(spark, [90, 90, 90])
    assert not mt.alert_evaluate(pts, _rule(spark, enabled=False), T0 + dt.timedelta(seconds=60)).first()["firing"]
    # The last two points are 30 s apart, outside a 10 s period.
    assert not mt.alert_evaluate(pts, _rule(spark, period=10), T0 + dt.timedelta(seconds=60)).first()["firing"]
    for cond, thr, fire in (("<", 95, True), (">=", 90, True), ("<=", 89, False), ("==", 90, True), ("!=", 90, False)):
        assert mt.alert_evaluate(pts, _rule(spark, cond, thr), T0 + dt.timedelta(seconds=60)).first()["firing"] == fire


def test_window_stats_worked_example_with_copies_and_nan(spark):
    copy = (3, "cpu", "gauge", T0 + dt.timedelta(seconds=60), 90.0, {"host": "a"}, T0 + dt.timedelta(hours=2))
    nan = (99, "cpu", "gauge", T0 + dt.timedelta(seconds=70), float("nan"), None, T0)
    pts = _points(spark, [70, 85, 90, 95, 60], extra=[copy, nan])
    r = mt.metric_window_stats(pts, T0 + dt.timedelta(seconds=120), minutes=5).first()
    assert (r["point_count"], r["sum_value"], r["mean_value"], r["median_value"]) == (5, 400, 80, 85)
    assert r["stddev_value"] == pytest.approx(14.577380, abs=1e-6)
    one = mt.metric_window_stats(pts, T0, minutes=0).first()
    assert one["point_count"] == 1 and one["stddev_value"] == 0.0
    latest = mt.metric_latest(pts, T0 + dt.timedelta(seconds=75)).first()
    assert latest["value"] == 90 and latest["point_count"] == 3


def test_counter_and_tiers(spark):
    pts = _points(spark, [1.0, None, 2.0, float("nan"), 3.0], name="jobs").withColumn("metric_type", F.lit("counter"))
    totals = [r["running_total"] for r in mt.metric_counter(pts).orderBy("ts").collect()]
    assert totals == [1.0, 1.0, 3.0, 3.0, 6.0]
    log = spark.createDataFrame([(1, "c", "o", 999, 10), (2, "c", "o", 1000, 7), (3, "c", "o", 5000, None),
                                 (4, "c", "o", 0, 5), (5, "c", "o", None, 5)],
                                "event_id bigint, component string, operation string, duration_ms bigint, record_count bigint")
    got = {r["event_id"]: (r["tier"], r["records_per_second"]) for r in mt.operation_tiers(log).collect()}
    assert got == {1: ("fast", 10), 2: ("normal", 7), 3: ("slow", None), 4: ("fast", None), 5: (None, None)}


def test_trace_summary_counts_copies_once(spark):
    schema = ("trace_id string, span_id string, parent_span_id string, operation_name string, service_name string, "
              "start_time timestamp_ntz, end_time timestamp_ntz, duration double")
    rows = [("t", "a", None, "op", "api", T0, T0 + dt.timedelta(seconds=2), 2.0),
            ("t", "a", None, "op", "api", T0, T0 + dt.timedelta(seconds=2), 2.0),
            ("t", "b", "a", "op", "warehouse", T0, None, None),
            ("t", "c", "zz", "op", "api", T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=4), 3.0)]
    r = mt.trace_summary(spark.createDataFrame(rows, schema)).first()
    assert (r["span_count"], r["services"], r["duration"], r["unfinished_spans"], r["orphan_spans"]) == (
        3, ["api", "warehouse"], 3.0, 1, 1)


def _split_by_arrival(spark, points, folder, parts):
    """Write points as several files in arrival order, so a stream sees several batches."""
    ordered = points.orderBy("received_at", "point_id").collect()
    size = max(1, len(ordered) // parts + 1)
    paths = []
    scratch = tempfile.mkdtemp(prefix="split-")
    for i in range(0, len(ordered), size):
        out = os.path.join(scratch, f"chunk-{i // size:04d}")
        spark.createDataFrame(ordered[i:i + size], points.schema).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"part-{i // size:04d}.parquet")
        os.rename(os.path.join(out, part), path)
        paths.append(path)
    return paths
