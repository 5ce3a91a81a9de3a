"""Metric-series, alert, trace and operation-log analytics over tables with an explicit as-of time.

A series is identified by its name alone. Redelivered points repeat the whole row, so points
are counted once per ``point_id``; NaN and null values are not readings.

One series may hold a large share of all points, so nothing here partitions a window by series
or rule: per-series totals are grouped aggregates with map-side combine, and ordered work
(running totals, the last N readings, episode edges) uses range-partitioned positions from
``ordered``, with "N readings earlier" as an equi-join on (rule, position).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_number
from ..session import checkpoint_root
from . import ordered

SEVERITY_ORDER = {"low": 1, "medium": 2, "high": 3, "critical": 4}


def unique_points(points: DataFrame) -> DataFrame:
    """One row per point_id (copies are identical, so any one is kept)."""
    return points.dropDuplicates(["point_id"])


def readings(points: DataFrame) -> DataFrame:
    """Unique points with a usable value (not null, not NaN)."""
    return unique_points(points).where(is_number("value"))


def metric_latest(points: DataFrame, as_of: datetime) -> DataFrame:
    """Latest reading per name at or before ``as_of`` (ties by larger point_id), with the count."""
    r = readings(points).where(F.col("ts") <= F.lit(as_of))
    latest = F.max_by(F.struct("ts", "value"), F.struct("ts", "point_id"))
    return r.groupBy("name").agg(latest.alias("_l"), F.count(F.lit(1)).alias("point_count")).select(
        "name", F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"), "point_count")


def metric_counter(points: DataFrame) -> DataFrame:
    """Running total per counter series in (ts, point_id) order; null or NaN adds 0."""
    p = unique_points(points).where(F.col("metric_type") == "counter").select("point_id", "name", "ts", "value")
    add = F.when(is_number("value"), F.col("value")).otherwise(F.lit(0.0))
    return ordered.running(p, "name", [F.col("ts"), F.col("point_id")], {"running_total": ("sum", add)})


def metric_history(points: DataFrame, name: str, start: datetime, end: datetime) -> DataFrame:
    """Points of one series with start <= ts <= end, whatever their value."""
    return (unique_points(points.where((F.col("name") == name) & F.col("ts").between(F.lit(start), F.lit(end))))
            .select("point_id", "ts", "value", "tags"))


def window_stats(r: DataFrame, keys: list[str]) -> DataFrame:
    """Count, min, max, mean, median, sum and sample deviation (0 for one value) per key."""
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("point_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.median("value").alias("median_value"), F.sum("value").alias("sum_value"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("stddev_value"))


def metric_window_stats(points: DataFrame, as_of: datetime, minutes: float = 5) -> DataFrame:
    """Statistics per name of readings with as_of - minutes <= ts <= as_of."""
    start = as_of - timedelta(minutes=minutes)
    r = readings(points.where(F.col("ts").between(F.lit(start), F.lit(as_of))))
    return window_stats(r, ["name"])


def tumbling_window_stats(points: DataFrame, width: str = "1 hour") -> DataFrame:
    """Statistics per name and epoch-aligned tumbling window over all readings."""
    r = readings(points).withColumn("w", F.window(F.col("ts").cast("timestamp"), width))
    out = window_stats(r, ["name", "w"])
    return out.select("name", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      *[c for c in out.columns if c not in ("name", "w")])


def condition_holds(value: Column, condition: Column, threshold: Column) -> Column:
    """value <condition> threshold for the six comparison operators."""
    return (F.when(condition == ">", value > threshold).when(condition == "<", value < threshold)
            .when(condition == ">=", value >= threshold).when(condition == "<=", value <= threshold)
            .when(condition == "==", value == threshold).when(condition == "!=", value != threshold))


def rule_points(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings of each rule's series, with the rule's parameters."""
    r = readings(points).select("point_id", "name", "ts", "value")
    return r.join(rules.withColumnRenamed("name", "rule_name"), F.col("name") == F.col("metric_name"))


def alert_evaluate(points: DataFrame, rules: DataFrame, as_of: datetime) -> DataFrame:
    """Each rule at ``as_of``: firing when the last N readings within the period all meet it.

    The last N readings all meet the rule exactly when at least N readings of the period come
    after its latest unmet one; both are grouped aggregates, so a hot rule is combined map-side.
    """
    rp = rule_points(points.where(F.col("ts") <= F.lit(as_of)), rules)
    start = F.lit(as_of) - F.make_interval(secs=F.col("evaluation_period").cast("double"))
    recent = rp.where(F.col("ts") >= start)
    met = F.coalesce(condition_holds(F.col("value"), F.col("condition"), F.col("threshold")), F.lit(False))
    at = F.struct("ts", "point_id")
    unmet = recent.groupBy("rule_id").agg(F.count(F.lit(1)).alias("recent_points"),
                                          F.max(F.when(~met, at)).alias("_last_unmet"))
    after = (recent.select("rule_id", at.alias("_at"))
             .join(unmet.select(F.col("rule_id").alias("_r"), "_last_unmet"),
                   F.col("rule_id").eqNullSafe(F.col("_r")))
             .where(F.col("_last_unmet").isNull() | (F.col("_at") > F.col("_last_unmet")))
             .groupBy("rule_id").agg(F.count(F.lit(1)).alias("_ok")))
    per_rule = unmet.join(after, "rule_id", "left")
    out = rules.select("rule_id", "enabled", "datapoints_to_alarm").join(per_rule, "rule_id", "left")
    n = F.coalesce(F.col("recent_points"), F.lit(0))
    ok = F.coalesce(F.col("_ok"), F.lit(0))
    firing = F.col("enabled") & (n >= F.col("datapoints_to_alarm")) & (ok >= F.col("datapoints_to_alarm"))
    return out.select("rule_id", n.cast("bigint").alias("recent_points"), F.coalesce(firing, F.lit(False)).alias("firing"))


def _series_order() -> list[Column]:
    return [F.col("ts"), F.col("point_id")]


def alert_states(points: DataFrame, rules: DataFrame) -> DataFrame:
    """The state of every enabled rule at each reading of its series, in (ts, point_id) order.

    At a point, the rule holds when the last N readings up to it all meet the condition and the
    oldest of them lies within the evaluation period. Each reading gets its position and the
    running count of unmet readings; the oldest of the last N is found N - 1 positions earlier.
    Returns (rule_id, point_id, ts, value, state, position).
    """
    rp = rule_points(points, rules.where("enabled"))
    met = F.coalesce(condition_holds(F.col("value"), F.col("condition"), F.col("threshold")), F.lit(False))
    rp = rp.select("rule_id", "point_id", "ts", "value", "evaluation_period", "datapoints_to_alarm",
                   (~met).cast("long").alias("_unmet"))
    ranked = ordered.running(rp, "rule_id", _series_order(), {"position": ("sum", F.lit(1).cast("long")),
                                                    "_unmet_upto": ("sum", F.col("_unmet"))})
    oldest = ranked.select(F.col("rule_id").alias("_r"), F.col("position").alias("_opos"), F.col("ts").alias("_ots"),
                           (F.col("_unmet_upto") - F.col("_unmet")).alias("_unmet_before"))
    n = F.col("datapoints_to_alarm")
    j = ranked.join(oldest, F.col("rule_id").eqNullSafe(F.col("_r"))
                    & (F.col("_opos") == F.col("position") - n + 1), "left")
    start = F.col("ts") - F.make_interval(secs=F.col("evaluation_period").cast("double"))
    state = ((n >= 1) & (F.col("position") >= n) & (F.col("_unmet_upto") == F.col("_unmet_before"))
             & (F.col("_ots") >= start))
    return j.select("rule_id", "point_id", "ts", "value", F.coalesce(state, F.lit(False)).alias("state"), "position")


def episodes_from_states(states: DataFrame) -> DataFrame:
    """Episodes: open on false -> true (with that value), resolve on the next true -> false.

    ``states`` carries each reading's ``position`` in its rule's series. The state changes
    alternate, starting with an opening, so the change after opening e is its resolution.
    """
    prev = states.select(F.col("rule_id").alias("_r"), (F.col("position") + 1).alias("_next"),
                         F.col("state").alias("_prev"))
    edges = (states.join(prev, F.col("rule_id").eqNullSafe(F.col("_r")) & (F.col("_next") == F.col("position")), "left")
             .where(F.col("state") != F.coalesce(F.col("_prev"), F.lit(False)))
             .select("rule_id", "point_id", "ts", "value", "state"))
    numbered = ordered.positions(edges, "rule_id", _series_order(), "_e")
    opens = numbered.where("state").select("rule_id", "_e", F.col("ts").alias("opened_at"),
                                           F.col("value").alias("trigger_value"))
    resolves = numbered.where(~F.col("state")).select(F.col("rule_id").alias("_r"), (F.col("_e") - 1).alias("_oe"),
                                                      F.col("ts").alias("resolved_at"))
    return opens.join(resolves, F.col("rule_id").eqNullSafe(F.col("_r")) & (F.col("_e") == F.col("_oe")), "left") \
        .select("rule_id", "opened_at", "trigger_value", "resolved_at")


def alert_episodes(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert episodes per enabled rule over its whole series."""
    return episodes_from_states(alert_states(points, rules))


def metric_retention(points: DataFrame, as_of: datetime, retention_days: int = 7, max_points: int = 1000) -> DataFrame:
    """Points from the last ``retention_days``, at most the latest ``max_points`` per name."""
    start = as_of - timedelta(days=retention_days)
    p = unique_points(points.where(F.col("ts") >= F.lit(start))).select("point_id", "name", "ts", "value")
    newest_first = ordered.positions(p, "name", [F.col("ts").desc(), F.col("point_id").desc()], "_rn")
    return newest_first.where(F.col("_rn") <= max_points).select("point_id", "name", "ts", "value")


def trace_retention(spans: DataFrame, as_of: datetime, retention_days: int = 7) -> DataFrame:
    """All spans of traces whose earliest start is within the retention period (a semi join)."""
    start = as_of - timedelta(days=retention_days)
    recent = spans.groupBy("trace_id").agg(F.min("start_time").alias("_first")).where(F.col("_first") >= F.lit(start))
    return spans.join(recent.select("trace_id"), "trace_id", "left_semi")


def metric_dashboard(points: DataFrame, rules: DataFrame, as_of: datetime, minutes: float = 5) -> DataFrame:
    """Per name: latest value, point count, trailing window statistics and open alerts."""
    upto = points.where(F.col("ts") <= F.lit(as_of))
    latest = metric_latest(points, as_of).select("name", F.col("value").alias("latest_value"),
                                                 F.col("ts").alias("latest_ts"), "point_count")
    win = metric_window_stats(points, as_of, minutes).select(
        "name", F.col("point_count").alias("window_count"), F.col("mean_value").alias("window_mean"),
        F.col("max_value").alias("window_max"))
    eps = alert_episodes(upto, rules)
    open_now = eps.where(F.col("resolved_at").isNull() | (F.col("resolved_at") > F.lit(as_of)))
    sev = F.create_map(*[x for k, v in SEVERITY_ORDER.items() for x in (F.lit(k), F.lit(v))])
    alerts = (open_now.join(rules.select("rule_id", "metric_name", "severity"), "rule_id")
              .groupBy(F.col("metric_name").alias("name"))
              .agg(F.count_distinct("rule_id").alias("open_alerts"),
                   F.max_by("severity", sev[F.col("severity")]).alias("max_open_severity")))
    return (latest.join(win, "name", "left").join(alerts, "name", "left")
            .select("name", "latest_value", "latest_ts", "point_count",
                    F.coalesce("window_count", F.lit(0)).cast("bigint").alias("window_count"), "window_mean",
                    "window_max", F.coalesce("open_alerts", F.lit(0)).cast("bigint").alias("open_alerts"),
                    "max_open_severity"))


def trace_summary(spans: DataFrame) -> DataFrame:
    """Per trace: spans, sorted distinct services, start, longest span, unfinished and orphan spans."""
    s = spans.dropDuplicates(["span_id"])
    ids = s.select("trace_id", F.col("span_id").alias("_pid"))
    orphan = (s.where(F.col("parent_span_id").isNotNull()).alias("c")
              .join(ids.alias("p"), (F.col("c.trace_id") == F.col("p.trace_id")) & (F.col("c.parent_span_id") == F.col("p._pid")),
                    "left_anti")
              .groupBy("trace_id").agg(F.count(F.lit(1)).alias("orphan_spans")))
    g = s.groupBy("trace_id").agg(
        F.count_distinct("span_id").alias("span_count"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.min("start_time").alias("start_time"),
        F.max(F.coalesce(F.when(F.col("end_time").isNotNull(), F.col("duration")), F.lit(0.0))).alias("duration"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished_spans"))
    return g.join(orphan, "trace_id", "left").select(
        "trace_id", "span_count", "services", "start_time", "duration", "unfinished_spans",
        F.coalesce("orphan_spans", F.lit(0)).cast("bigint").alias("orphan_spans"))


def records_per_second(records: Column, duration_ms: Column) -> Column:
    """records * 1000 / duration truncated toward zero; null without a positive duration."""
    return F.when((duration_ms > 0) & records.isNotNull(),
                  F.call_function("div", records.cast("decimal(20,0)") * 1000, duration_ms.cast("decimal(20,0)")))


def operation_tiers(log: DataFrame) -> DataFrame:
    """fast under 1 s, normal under 5 s, else slow; and truncated records per second."""
    d = F.col("duration_ms")
    tier = F.when(d.isNull(), F.lit(None)).when(d < 1000, "fast").when(d < 5000, "normal").otherwise("slow")
    return log.select("event_id", "component", "operation", "duration_ms", "record_count", tier.alias("tier"),
                      records_per_second(F.col("record_count"), d).alias("records_per_second"))


def operation_summary(log: DataFrame) -> DataFrame:
    """Per component: events, timed events, total and mean duration, best throughput."""
    rps = records_per_second(F.col("record_count"), F.col("duration_ms"))
    return log.groupBy("component").agg(
        F.count(F.lit(1)).alias("operation_count"), F.count("duration_ms").alias("timed_count"),
        F.sum("duration_ms").cast("bigint").alias("total_duration_ms"), F.avg("duration_ms").alias("mean_duration_ms"),
        F.max(rps).alias("best_records_per_second"))


def outcome_stats(log: DataFrame, as_of: datetime, target: str = "component") -> DataFrame:
    """Per target: totals by outcome, success rate, mean success duration, last-minute events."""
    recent = (F.col("ts") > F.lit(as_of - timedelta(seconds=60))) & (F.col("ts") <= F.lit(as_of))
    return log.groupBy(F.col(target).alias(target)).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.avg(F.when(F.col("success"), F.col("duration_ms"))).alias("mean_success_duration_ms"),
        F.count_if(recent).alias("last_minute_events")).select(
        target, "total", "successes", "failures", (F.col("successes") / F.col("total")).alias("success_rate"),
        "mean_success_duration_ms", "last_minute_events")


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at.cast("timestamp")) / 3600)


def incident_report(episodes: DataFrame, rules: DataFrame, log: DataFrame, spans: DataFrame) -> DataFrame:
    """What went on during each alert episode: failed operations, their components, and running traces.

    An episode lasts from opened_at to resolved_at, both included; an open one has no end. A trace
    counts when one of its spans overlaps the episode, an unfinished span only by its start. Episodes
    meet events by the hour, so no event is compared with episodes of other times.
    """
    checkpoint_root(episodes.sparkSession)
    numbered = episodes.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    last = F.greatest(log.select(F.max("ts")).scalar(), spans.select(F.max(F.greatest("start_time", "end_time"))).scalar(), F.col("opened_at"))
    ends = numbered.select("_id", "opened_at", F.coalesce("resolved_at", last).alias("_end"))
    hours = ends.withColumn("_hour", F.explode(F.sequence(_hour(F.col("opened_at")), _hour(F.col("_end")))))
    failed = log.where(~F.col("success")).select("ts", "component", _hour(F.col("ts")).alias("_hour"))
    operations = (hours.join(failed, "_hour").where(F.col("ts").between(F.col("opened_at"), F.col("_end"))).groupBy("_id")
                  .agg(F.count(F.lit(1)).alias("failed_operations"), F.array_sort(F.collect_set("component")).alias("failed_components")))
    running = spans.select("trace_id", "start_time", F.coalesce("end_time", "start_time").alias("_stop"))
    running = running.withColumn("_hour", F.explode(F.sequence(_hour(F.col("start_time")), _hour(F.col("_stop")))))
    traces = (hours.join(running, "_hour").where((F.col("start_time") <= F.col("_end")) & (F.col("_stop") >= F.col("opened_at")))
              .groupBy("_id").agg(F.count_distinct("trace_id").alias("affected_traces")))
    return (numbered.join(rules.select("rule_id", "metric_name", "severity"), "rule_id").join(operations, "_id", "left").join(traces, "_id", "left")
            .select("rule_id", "metric_name", "severity", "opened_at", "resolved_at", "trigger_value",
                    F.coalesce("failed_operations", F.lit(0)).cast("bigint").alias("failed_operations"),
                    F.coalesce("failed_components", F.array().cast("array<string>")).alias("failed_components"),
                    F.coalesce("affected_traces", F.lit(0)).cast("bigint").alias("affected_traces")))
