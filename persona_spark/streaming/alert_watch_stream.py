"""Live alert watch: rules are checked at fixed times over a stream of points.

A check is made once the watermark has passed it, so late points within the allowed lateness
still count. A check looks at a rule's last N readings, so between two checks only the last N can matter. Many tasks
pick those out first, and the one task that follows a rule sees a few readings per check, however many points
arrive. Its state keeps the readings that later checks can still see, and a timer calls the rule when no new
reading arrives. That is how an alert ends when its series falls silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.alert_watch import FIRING, RECOVERY, SECOND, SILENCE, from_micros, micros
from ..operators.metrics import condition_holds
from ..session import ship_package

EVENTS = "rule_id string, alert long, at long, value double, ended_by string"
STATE = ("ids array<long>, at array<long>, value array<double>, met array<boolean>, checked long, n int, period long, "
         "firing boolean, alert long")
BUFFERED = 200_000  # readings that a task gathers before it drops those that no check can need
SPREAD = 3_600  # seconds of a series that stay together in one task


def changes(readings: pd.DataFrame, n: int, period: int, step: int, after: int, upto: int) -> Iterator[tuple[int, str, float]]:
    """(check time, state, latest value) of each stretch of checks in (after, upto] with one state.

    ``readings`` (at, value, met) are in order and cover the period of every check.
    """
    at, values, met = readings["at"].tolist(), readings["value"].tolist(), readings["met"].tolist()
    unmet = 0  # position after the last reading that doesn't meet the rule
    for i, (time, value) in enumerate(zip(at, values)):
        unmet = unmet if met[i] else i + 1
        first = max(-(-time // step) * step, after + step)
        last = min(-(-at[i + 1] // step) * step - step, upto) if i + 1 < len(at) else upto
        until = (at[i - n + 1] + period) // step * step if i + 1 >= n else 0
        if first <= last and first <= until:
            yield first, FIRING if unmet <= i - n + 1 else RECOVERY, value
        if max(first, until + step) <= last:
            yield max(first, until + step), SILENCE, value


def last_readings(readings: pd.DataFrame, step: int) -> pd.DataFrame:
    """The last ``most`` different readings of each series before each check, in order of time."""
    ordered = readings.drop_duplicates(["name", "at", "point_id"]).sort_values(["at", "point_id"])
    later = ordered.groupby(["name", -(-ordered["at"] // step)]).cumcount(ascending=False)
    return ordered[later < ordered["most"]]


def thin_out(batches: Iterator[pd.DataFrame], step: int) -> Iterator[pd.DataFrame]:
    """``last_readings`` of a partition, and the time of its latest point as a row without a series.

    That row moves the watermark as the point would, also when the point has no value or no rule.
    """
    kept, waiting, latest = None, [], None
    for points in batches:
        if not len(points):
            continue
        latest = points["at"].max() if latest is None else max(latest, points["at"].max())
        waiting.append(points[points["value"].notna() & points["most"].notna()])
        if sum(map(len, waiting)) >= max(BUFFERED, 0 if kept is None else len(kept)):
            kept, waiting = last_readings(pd.concat([*([] if kept is None else [kept]), *waiting]), step), []
    if latest is not None:
        yield pd.DataFrame([(None, latest, None, None)], columns=["name", "at", "point_id", "value"])
        kept = last_readings(pd.concat([*([] if kept is None else [kept]), *waiting]), step)
        yield kept[["name", "at", "point_id", "value"]]


def watch_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, every: int) -> Iterator[pd.DataFrame]:
    """Take in a rule's new readings and make all checks that the watermark has passed."""
    if key[0] is None:  # points that no rule watches
        return
    step = every * SECOND
    known = pd.DataFrame({"point_id": [], "at": [], "value": [], "met": []}).astype({"point_id": "int64", "at": "int64", "value": "float64", "met": "bool"})
    checked, n, period, firing, alert = 0, 0, 0, False, 0
    if state.exists:
        ids, at, value, met, checked, n, period, firing, alert = state.get
        known = pd.DataFrame({"point_id": list(ids), "at": list(at), "value": list(value), "met": list(met)}).astype(known.dtypes.to_dict())
    if not state.hasTimedOut:
        new = pd.concat(list(batches), ignore_index=True)
        n, period = int(new["n"].iloc[0]), int(new["period"].iloc[0])
        new = new.loc[new["at"] > checked, known.columns].astype(known.dtypes.to_dict())
        known = pd.concat([known, new]).drop_duplicates("point_id").sort_values(["at", "point_id"])
    upto = state.getCurrentWatermarkMs() * 1000 // step * step
    events = []
    if upto > checked:
        for time, found, value in changes(known, n, period, step, checked, upto):
            if (found == FIRING) != firing:
                firing = found == FIRING
                alert += firing
                events.append((key[0], alert, time, value if firing else None, None if firing else found))
        checked = upto
        known = known[known["at"] >= min(checked, checked + step - period)]
    state.update((known["point_id"].tolist(), known["at"].tolist(), known["value"].tolist(), known["met"].tolist(), checked, n, period, firing, alert))
    if firing or len(known):
        state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs() + 1, (checked + step) // 1000))
    if events:
        yield pd.DataFrame(events, columns=["rule_id", "alert", "at", "value", "ended_by"])


def watch_stream(points: DataFrame, rules: DataFrame, every: int = 30, lateness: str = "7 hours") -> DataFrame:
    """Openings and endings of alerts from a stream of points and a fixed table of rules."""
    ship_package(points.sparkSession)
    enabled = rules.where("enabled and datapoints_to_alarm >= 1").select(
        "rule_id", "metric_name", "condition", "threshold", F.col("datapoints_to_alarm").alias("n"),
        (F.col("evaluation_period").cast("long") * SECOND).alias("period"))
    most = enabled.groupBy(F.col("metric_name").alias("name")).agg(F.max("n").alias("most"))
    at = micros(F.col("ts"))
    # All points stay until the watermark is taken: null and NaN values and unwatched series also tell the time.
    # Series are spread over tasks by time, and copies of a point meet in one of them.
    spread = (points.select("name", at.alias("at"), "point_id", "value").join(F.broadcast(most), "name", "left")
              .repartition("name", F.floor(F.col("at") / (SPREAD * SECOND))))
    thinned = spread.mapInPandas(lambda batches: thin_out(batches, every * SECOND), "name string, at long, point_id long, value double")
    timed = thinned.withColumn("event_time", F.timestamp_micros("at")).withWatermark("event_time", lateness)
    watched = timed.join(F.broadcast(enabled), F.col("name") == F.col("metric_name"), "left")
    met = F.coalesce(condition_holds(F.col("value"), F.col("condition"), F.col("threshold")), F.lit(False))
    series = watched.select("rule_id", "event_time", "point_id", "at", "value", met.alias("met"), "n", "period")
    return series.groupBy("rule_id").applyInPandasWithState(
        lambda key, batches, state: watch_step(key, batches, state, every), EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_watch_stream(points: DataFrame, rules: DataFrame, sink: str, checkpoint: str, every: int = 30, lateness: str = "7 hours") -> None:
    """Process all available points and stop; running again with the same checkpoint goes on from there."""
    query = (watch_stream(points, rules, every, lateness).writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, sink: str, until: int | None) -> DataFrame:
    """One row per alert as of the check at ``until`` (microseconds): later endings count as open."""
    events = spark.read.schema(EVENTS).parquet(sink).where(F.col("at") <= F.lit(until))
    opening = F.col("ended_by").isNull()
    alerts = events.groupBy("rule_id", "alert").agg(F.min(F.when(opening, F.col("at"))).alias("opened"), F.max(F.when(opening, F.col("value"))).alias("trigger_value"),
                                                    F.max(F.when(~opening, F.col("at"))).alias("resolved"), F.max("ended_by").alias("ended_by"))
    return alerts.select("rule_id", from_micros(F.col("opened")).alias("opened_at"), "trigger_value", from_micros(F.col("resolved")).alias("resolved_at"), "ended_by")
