"""The live feed equals plain recomputation at every refresh, whatever the batches."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from persona_spark.streaming import dashboard_feed as feed

START = datetime(2024, 5, 1)
STEP, WIDTH = timedelta(seconds=30), timedelta(minutes=5)


def expected(points: pd.DataFrame, retention: timedelta, most: int) -> dict:
    """(name, refresh) -> latest, count, min, max, mean, retained, and the window's values."""
    points = points.dropna(subset="value").drop_duplicates("point_id").sort_values(["ts", "point_id"])
    last, out = points["ts"].max(), {}
    for name, series in points.groupby("name"):
        for at in {t.ceil("30s") + i * STEP for t in series["ts"] for i in range(11)}:
            values = series.loc[series["ts"].between(at - WIDTH, at), "value"]
            if at <= last and len(values):
                kept = min(most, int(series["ts"].between(at - retention, at).sum()))
                out[name, at] = (values.iloc[-1], len(values), values.min(), values.max(), round(values.mean(), 6), kept, sorted(values))
    return out


def check(got: list, wanted: dict) -> None:
    assert len(got) == len(wanted) == len({(r["name"], r["refresh_at"]) for r in got})
    for r in got:
        *exact, values = wanted[r["name"], pd.Timestamp(r["refresh_at"])]
        assert [r["latest_value"], r["point_count"], r["min_value"], r["max_value"], round(r["mean_value"], 6), r["retained_points"]] == exact, r
        assert sum(v <= r["median_value"] for v in values) >= 0.49 * len(values) <= sum(v >= r["median_value"] for v in values)


def test_points_are_summed_up_before_they_are_copied_into_windows(spark):
    """Every point lies in ten windows or more, so copying the points themselves would make ten times the rows."""
    points = spark.createDataFrame([(1, "a", START, 1.0)], "point_id long, name string, ts timestamp_ntz, value double")
    plan = feed.window_stream(points)._jdf.queryExecution().optimizedPlan().toString()
    assert "kll_sketch_agg_double" in plan[plan.rindex("Expand"):]
