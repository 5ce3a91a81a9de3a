"""Live dashboard feed: every 30 seconds, each series' latest value, statistics and retained points.

Windows of five minutes slide over the stream. Each point is added once, to the stretch between two refreshes in which it
lies, and every window is put together from the stretches it covers. Their state is a few numbers and a quantile sketch for each series and
stretch or window, however many points arrive, and partial results are combined before the shuffle. Once
a window closes, a second step per series adds up how many points lie within retention. It sees one
row per refresh, not the points, and forgets counts that retention no longer needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.alert_watch import SECOND, from_micros
from ..session import ship_package

SKETCH_SIZE = 2_000  # keeps the median's rank within about 0.2 % of the window's points
STATS = ["latest_value", "point_count", "min_value", "max_value", "mean_value", "median_value"]
VALUES = "latest_value double, point_count long, min_value double, max_value double, mean_value double, median_value double"
WINDOWS = f"name string, at long, {VALUES}, fresh long, edge long"
FEED = f"name string, at long, {VALUES}, retained_points long"


def count_retained(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, retention: int, most: int) -> Iterator[pd.DataFrame]:
    """Add to a series' closed windows the number of points within retention, at most ``most``.

    The state lists, per refresh, the points since the refresh before (``fresh``) and those exactly at it
    (``edge``, which still count when retention begins there).
    """
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values("at")
    known = list(zip(*state.get)) if state.exists else []
    total, first, retained = sum(fresh for _, fresh, _ in known), 0, []
    for entry in rows[["at", "fresh", "edge"]].itertuples(index=False, name=None):
        known.append(entry)
        total += entry[1]
        start = entry[0] - retention
        # Without its oldest refresh there may still be as many points as are ever kept.
        while known[first][0] < start or total - known[first][1] >= most:
            total -= known[first][1]
            first += 1
        at, fresh, edge = known[first]
        retained.append(min(most, total - fresh + edge if at == start else total))
    known = known[first:]
    expires = (known[-1][0] + retention) // 1000 + 1
    if expires > state.getCurrentWatermarkMs():
        state.update(tuple(map(list, zip(*known))))
        state.setTimeoutTimestamp(expires)
    elif state.exists:
        state.remove()
    yield rows.assign(name=key[0], retained_points=retained)[["name", "at", *STATS, "retained_points"]]


def window_stream(points: DataFrame, every: int = 30, width: int = 300, lateness: str = "7 hours") -> DataFrame:
    """Statistics per series and refresh with a point in the ``width`` seconds before it, both ends included.

    Copies of a point count once; nulls and NaN never count. A refresh follows once points may no longer be late for it.
    """
    timed = points.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", lateness)
    # Dropping copies first also keeps the filter below from being moved ahead of the watermark.
    valid = timed.dropDuplicates(["point_id", "event_time"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    # Stretches between two refreshes take in their end: windows leave theirs out, so they start one microsecond later.
    # Points exactly at a refresh are kept apart, as the window that begins there still needs them, but not the others.
    stretch = F.window("event_time", f"{every} seconds", startTime="1 microsecond")
    edge = F.unix_micros("event_time") % (every * SECOND) == 0
    parts = valid.groupBy("name", stretch.alias("stretch"), edge.alias("edge")).agg(
        F.max_by("value", F.struct("event_time", "point_id")).alias("latest"), F.max(F.struct("event_time", "point_id")).alias("latest_point"),
        F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"), F.sum("value").alias("total"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    parts = parts.withColumn("time", F.window_time("stretch"))
    end = F.unix_micros("time")
    window = F.window("time", f"{width} seconds 1 microsecond", f"{every} seconds")
    windows = parts.withColumn("w", window).withColumn("at", F.unix_micros(F.col("w.start")) + width * SECOND)
    windows = windows.where(F.col("edge") | (end > F.unix_micros(F.col("w.start"))))
    newest = end == F.col("at")
    return (windows.groupBy("name", "w").agg(
        F.max("at").alias("at"), F.max_by("latest", "latest_point").alias("latest_value"), F.sum("n").alias("point_count"),
        F.min("least").alias("min_value"), F.max("most").alias("max_value"), (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)), F.lit(0.5)).alias("median_value"),
        F.coalesce(F.sum(F.when(newest, F.col("n"))), F.lit(0)).alias("fresh"),
        F.coalesce(F.sum(F.when(newest & F.col("edge"), F.col("n"))), F.lit(0)).alias("edge")).drop("w"))


def feed_stream(windows: DataFrame, retention_days: int = 7, max_points: int = 1000) -> DataFrame:
    """Closed windows, in the order they closed, together with each series' number of retained points."""
    ship_package(windows.sparkSession)
    timed = windows.withColumn("refresh", F.timestamp_micros("at")).withWatermark("refresh", "0 seconds")
    return timed.groupBy("name").applyInPandasWithState(
        lambda key, batches, state: count_retained(key, batches, state, retention_days * 86_400 * SECOND, max_points),
        FEED, "at array<long>, fresh array<long>, edge array<long>", "append", GroupStateTimeout.EventTimeTimeout)


def run_feed_stream(points: DataFrame, out: str, every: int = 30, lateness: str = "7 hours", retention_days: int = 7,
                    max_points: int = 1000) -> None:
    """Process all available points and stop; running again with the same folder goes on from there.

    Spark has no keyed state after a windowed aggregate in one query, so the second step is a query of its own
    that reads the windows the first one has closed.
    """
    def run(stream: DataFrame, name: str) -> None:
        (stream.writeStream.outputMode("append").format("parquet").option("path", f"{out}/{name}")
         .option("checkpointLocation", f"{out}/{name}_checkpoint").trigger(availableNow=True).start().awaitTermination())

    run(window_stream(points, every=every, lateness=lateness), "windows")
    run(feed_stream(points.sparkSession.readStream.schema(WINDOWS).parquet(f"{out}/windows"), retention_days, max_points), "feed")


def read_feed(spark: SparkSession, out: str, until: int | None) -> DataFrame:
    """The feed's refreshes up to ``until`` (microseconds)."""
    rows = spark.read.schema(FEED).parquet(f"{out}/feed").where(F.col("at") <= F.lit(until))
    return rows.select("name", from_micros(F.col("at")).alias("refresh_at"), *STATS, "retained_points")
