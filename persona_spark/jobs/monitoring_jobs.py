"""Monitoring jobs over metric points, alert rules, trace spans and the operation log.

The as-of time defaults to the latest metric event time in the data, so a job describes the
state of the system at the end of the recorded period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics as mt
from ..session import work_dir
from ..sources.tables import read_table
from .quality_jobs import default_as_of


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_points")


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_rules")


def metric_latest(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return mt.metric_latest(_points(spark, base_dir), as_of or default_as_of(spark, base_dir))


def metric_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.metric_counter(_points(spark, base_dir))


def metric_history(spark: SparkSession, base_dir: str, name: str = "host.cpu.used_pct",
                   start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    end = end or default_as_of(spark, base_dir)
    start = start or end - timedelta(hours=1)
    return mt.metric_history(_points(spark, base_dir), name, start, end)


def metric_window_stats(spark: SparkSession, base_dir: str, as_of: datetime | None = None, minutes: float = 5) -> DataFrame:
    return mt.metric_window_stats(_points(spark, base_dir), as_of or default_as_of(spark, base_dir), minutes)


def alert_evaluate(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return mt.alert_evaluate(_points(spark, base_dir), _rules(spark, base_dir), as_of or default_as_of(spark, base_dir))


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.alert_episodes(_points(spark, base_dir), _rules(spark, base_dir))


def incident_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed operations and running traces of every alert episode."""
    return mt.incident_report(alert_episodes(spark, base_dir), _rules(spark, base_dir),
                              read_table(spark, base_dir, "operation_log"), read_table(spark, base_dir, "trace_spans"))


def metric_retention(spark: SparkSession, base_dir: str, as_of: datetime | None = None, retention_days: int = 7,
                     max_points: int = 1000) -> DataFrame:
    """Keep recent points and traces; both are written, the kept points are returned."""
    as_of = as_of or default_as_of(spark, base_dir)
    out = work_dir(spark, "metric_retention")
    kept = mt.metric_retention(_points(spark, base_dir), as_of, retention_days, max_points)
    kept.write.mode("overwrite").parquet(f"{out}/metric_points")
    mt.trace_retention(read_table(spark, base_dir, "trace_spans"), as_of, retention_days) \
        .write.mode("overwrite").parquet(f"{out}/trace_spans")
    return spark.read.parquet(f"{out}/metric_points")


def metric_dashboard(spark: SparkSession, base_dir: str, as_of: datetime | None = None, minutes: float = 5) -> DataFrame:
    return mt.metric_dashboard(_points(spark, base_dir), _rules(spark, base_dir),
                               as_of or default_as_of(spark, base_dir), minutes)


def trace_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.trace_summary(read_table(spark, base_dir, "trace_spans"))


def operation_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.operation_tiers(read_table(spark, base_dir, "operation_log"))


def operation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.operation_summary(read_table(spark, base_dir, "operation_log"))


def outcome_stats(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    log = read_table(spark, base_dir, "operation_log")
    return mt.outcome_stats(log, as_of or default_as_of(spark, base_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# One row per point id with a usable value, and the as-of time (latest event time).
_READINGS = """
a AS (SELECT max(ts) AS as_of FROM metric_points),
p AS (SELECT DISTINCT ON (point_id) point_id, name, metric_type, ts, value FROM metric_points ORDER BY point_id),
r AS (SELECT * FROM p WHERE value IS NOT NULL AND NOT isnan(value))
"""

LATEST_READINGS_SQL = f"""
WITH {_READINGS},
c AS (SELECT r.*, row_number() OVER (PARTITION BY name ORDER BY ts DESC, point_id DESC) AS rn,
             count(*) OVER (PARTITION BY name) AS point_count
      FROM r, a WHERE r.ts <= a.as_of)
SELECT name, ts, value, point_count FROM c WHERE rn = 1
"""

COUNTER_RUNNING_TOTALS_SQL = f"""
WITH {_READINGS}
SELECT point_id, name, ts, value,
       sum(CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END)
         OVER (PARTITION BY name ORDER BY ts, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM p WHERE metric_type = 'counter'
"""

TRAILING_WINDOW_STATS_SQL = f"""
WITH {_READINGS}
SELECT name, count(*) AS point_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       CAST(median(value) AS DOUBLE) AS median_value, sum(value) AS sum_value,
       coalesce(stddev_samp(value), 0.0) AS stddev_value
FROM r, a WHERE r.ts BETWEEN a.as_of - INTERVAL 5 MINUTE AND a.as_of GROUP BY name
"""

_HOLDS = ("CASE condition WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold "
          "WHEN '>=' THEN value >= threshold WHEN '<=' THEN value <= threshold "
          "WHEN '==' THEN value = threshold WHEN '!=' THEN value <> threshold END")

RULE_STATES_AT_AS_OF_SQL = f"""
WITH {_READINGS},
rp AS (SELECT k.rule_id, k.condition, k.threshold, k.datapoints_to_alarm, r.point_id, r.ts, r.value
       FROM alert_rules k JOIN r ON r.name = k.metric_name, a
       WHERE r.ts <= a.as_of AND r.ts >= a.as_of - to_seconds(k.evaluation_period)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY ts DESC, point_id DESC) AS rn FROM rp),
agg AS (SELECT rule_id, count(*) AS recent, count(*) FILTER (WHERE rn <= datapoints_to_alarm AND {_HOLDS}) AS ok
        FROM ranked GROUP BY rule_id)
SELECT k.rule_id, CAST(coalesce(agg.recent, 0) AS BIGINT) AS recent_points,
       coalesce(k.enabled AND coalesce(agg.recent, 0) >= k.datapoints_to_alarm
                AND coalesce(agg.ok, 0) = k.datapoints_to_alarm, false) AS firing
FROM alert_rules k LEFT JOIN agg USING (rule_id)
"""

RETAINED_POINTS_SQL = f"""
WITH {_READINGS},
k AS (SELECT p.*, row_number() OVER (PARTITION BY name ORDER BY ts DESC, point_id DESC) AS rn
      FROM p, a WHERE p.ts >= a.as_of - INTERVAL 7 DAY)
SELECT point_id, name, ts, value FROM k WHERE rn <= 1000
"""

_RPS = ("CASE WHEN duration_ms > 0 AND record_count IS NOT NULL "
        "THEN CAST((record_count * 1000) // duration_ms AS BIGINT) END")

OPERATION_TIERS_SQL = f"""
SELECT event_id, component, operation, duration_ms, record_count,
       CASE WHEN duration_ms IS NULL THEN NULL WHEN duration_ms < 1000 THEN 'fast'
            WHEN duration_ms < 5000 THEN 'normal' ELSE 'slow' END AS tier,
       {_RPS} AS records_per_second
FROM operation_log
"""

COMPONENT_PERFORMANCE_SQL = f"""
SELECT component, count(*) AS operation_count, count(duration_ms) AS timed_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, avg(duration_ms) AS mean_duration_ms,
       max({_RPS}) AS best_records_per_second
FROM operation_log GROUP BY component
"""

COMPONENT_OUTCOMES_SQL = """
WITH a AS (SELECT max(ts) AS as_of FROM metric_points)
SELECT component, count(*) AS total, count(*) FILTER (WHERE success) AS successes,
       count(*) FILTER (WHERE NOT success) AS failures,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
       avg(duration_ms) FILTER (WHERE success) AS mean_success_duration_ms,
       count(*) FILTER (WHERE ts > a.as_of - INTERVAL 60 SECOND AND ts <= a.as_of) AS last_minute_events
FROM operation_log, a GROUP BY component
"""
