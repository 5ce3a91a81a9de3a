"""Alerts checked at fixed times: batch and stream against a plain evaluation of every check."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from persona_spark.operators import alert_watch as aw
from persona_spark.streaming import alert_watch_stream as watch

from .test_monitoring import POINTS_SCHEMA, RULES_SCHEMA, T0

STEP = dt.timedelta(seconds=30)
MEETS = {">": lambda a, b: a > b, "<=": lambda a, b: a <= b}


def made_up_points(seed=1):
    """Two series with pauses, copies, late arrivals and values that don't count."""
    pick, rows, at = random.Random(seed), [], T0
    for i in range(700):
        at += dt.timedelta(seconds=pick.choice([0, 1, 7, 10, 30, 30, 45, 600 if i % 60 == 0 else 5]))
        value = pick.choice([None, float("nan")]) if pick.random() < 0.05 else float(pick.choice([60, 85, 90, 95, 99]))
        rows.append((i, pick.choice(["cpu", "cpu", "disk"]), "gauge", at, value, None, at + dt.timedelta(minutes=pick.choice([0, 0, 0, 20]))))
    return rows + pick.sample(rows, 20)


RULES = [("r1", "", "cpu", ">", 80.0, "high", 300, 3, True), ("r2", "", "disk", ">", 70.0, "low", 45, 1, True), ("r3", "", "cpu", ">", 0.0, "low", 60, 2, False),
         ("r4", "", "disk", "<=", 90.0, "low", 10, 1, True), ("r5", "", "none", ">", 1.0, "low", 60, 1, True), ("r6", "", "cpu", ">", 1.0, "low", 100, 5, True)]


def plain_alerts(points, rules):
    valid = sorted({(p[3], p[0], p[1], p[4]) for p in points if p[4] is not None and p[4] == p[4]})
    tick = T0 + -((T0 - valid[0][0]) // STEP) * STEP
    ticks = [tick + i * STEP for i in range((valid[-1][0] - tick) // STEP + 1)]
    found = []
    for rule_id, _, series, condition, threshold, _, period, n, enabled in rules:
        own, alert = [p for p in valid if p[2] == series], None
        for t in ticks if enabled else []:
            seen = [p for p in own if t - dt.timedelta(seconds=period) <= p[0] <= t]
            firing = len(seen) >= n and all(MEETS[condition](p[3], threshold) for p in seen[-n:])
            if firing and alert is None:
                alert = (rule_id, t, seen[-1][3])
            elif alert and not firing:
                found.append((*alert, t, "silence" if len(seen) < n else "recovery"))
                alert = None
        found += [(*alert, None, None)] if alert else []
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables as many files in which points are not in order of arrival."""
    out = str(tmp_path_factory.mktemp("watch"))
    spark.createDataFrame(made_up_points(), POINTS_SCHEMA).repartition(20, "point_id").write.parquet(f"{out}/metric_points.parquet")
    spark.createDataFrame(RULES, RULES_SCHEMA).write.parquet(f"{out}/alert_rules.parquet")
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_rule_gets_few_readings_however_many_points_arrive():
    """Only the last N readings before a check can matter; the latest time stays known, also from points that don't count."""
    step = 30 * aw.SECOND
    points = pd.DataFrame({"name": "cpu", "at": [i * 1_000 for i in range(1, 90_001)], "point_id": range(90_000), "value": 1.0, "most": 2.0})
    others = pd.DataFrame({"name": ["cpu", "disk"], "at": [91 * aw.SECOND, 95 * aw.SECOND], "point_id": [-1, -2], "value": [None, 1.0], "most": [2.0, None]})
    batches = [points.iloc[i::9] for i in range(9)] + [points.iloc[-500:], others]
    clock, kept = watch.thin_out(iter(batches), step)
    assert clock.values.tolist() == [[None, 95 * aw.SECOND, None, None]]
    assert kept["at"].tolist() == [t for check in (1, 2, 3) for t in (check * step - 1_000, check * step)]
