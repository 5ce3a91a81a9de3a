"""Alerts checked at fixed times, so that they also end when a series falls silent.

At every check a rule looks at the readings of its evaluation period. Between two readings only
time passes: what the last N readings say stays the same until the oldest of them leaves the
period. So instead of joining readings with a grid of check times, each reading gets the checks
for which it is the latest one, as one or two stretches with one state each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered
from .metrics import condition_holds, episodes_from_states, is_number, rule_points

SECOND = 1_000_000
FIRING, RECOVERY, SILENCE = "firing", "recovery", "silence"


def micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def from_micros(at: Column) -> Column:
    return F.timestamp_micros(at).cast("timestamp_ntz")


def last_check(points: DataFrame, every: int = 30) -> int | None:
    """The last full multiple of ``every`` seconds up to the latest reading, in microseconds."""
    # Copies of a point don't change the latest time, so they need not be found.
    latest = points.where(is_number("value")).agg(F.max(micros(F.col("ts")))).first()[0]
    return None if latest is None else latest // (every * SECOND) * (every * SECOND)


def check_stretches(points: DataFrame, rules: DataFrame, every: int = 30) -> DataFrame:
    """Stretches of checks with one state per enabled rule: rule_id, start, state and the latest value then.

    The state is ``firing`` when the last N readings of the period all meet the rule, ``silence``
    when the period has fewer than N, and else ``recovery``. Times are microseconds.
    """
    step, end = every * SECOND, last_check(points, every)
    series = rule_points(points, rules.where("enabled"))
    met = F.coalesce(condition_holds(F.col("value"), F.col("condition"), F.col("threshold")), F.lit(False))
    series = series.select("rule_id", "point_id", micros(F.col("ts")).alias("at"), "value", F.col("datapoints_to_alarm").alias("n"),
                           (F.col("evaluation_period").cast("long") * SECOND).alias("period"), (~met).cast("long").alias("unmet"))
    ranked = ordered.running(series, "rule_id", [F.col("at"), F.col("point_id")],
                             {"position": ("sum", F.lit(1).cast("long")), "unmet_upto": ("sum", F.col("unmet"))})
    first = F.ceil(F.col("at") / F.lit(step).cast("decimal(20,0)")).cast("long") * step
    following = ranked.select("rule_id", (F.col("position") - 1).alias("position"), first.alias("next"))
    oldest = ranked.select("rule_id", F.col("position").alias("oldest"), F.col("at").alias("oldest_at"),
                           (F.col("unmet_upto") - F.col("unmet")).alias("unmet_before"))
    spans = (ranked.withColumn("first", first).withColumn("oldest", F.col("position") - F.col("n") + 1)
             .join(following, ["rule_id", "position"], "left").join(oldest, ["rule_id", "oldest"], "left")
             .withColumn("last", F.coalesce(F.col("next") - step, F.lit(end))).where("n >= 1 and first <= last"))
    until = F.coalesce(F.floor((F.col("oldest_at") + F.col("period")) / F.lit(step).cast("decimal(20,0)")).cast("long") * step, F.lit(0))
    state = F.when(F.col("unmet_upto") == F.col("unmet_before"), FIRING).otherwise(RECOVERY)
    silent_from = F.greatest(F.col("first"), until + step)
    stretches = F.array(F.when(until >= F.col("first"), F.struct(F.col("first").alias("start"), state.alias("state"))),
                        F.when(silent_from <= F.col("last"), F.struct(silent_from.alias("start"), F.lit(SILENCE).alias("state"))))
    return spans.select("rule_id", "value", F.explode(F.filter(stretches, lambda s: s.isNotNull())).alias("s")).select(
        "rule_id", "s.start", "s.state", "value")


def alert_watch(points: DataFrame, rules: DataFrame, every: int = 30) -> DataFrame:
    """Alerts of all enabled rules, checked every ``every`` seconds up to the latest reading.

    One row per alert: rule_id, opened_at, trigger_value (the latest reading then), resolved_at and
    ended_by: ``silence`` when too few readings were left in the period, else ``recovery``. The last
    two are null while the alert is open.
    """
    stretches = check_stretches(points, rules, every)
    numbered = ordered.positions(stretches, "rule_id", [F.col("start")]).withColumn("ts", from_micros(F.col("start")))
    alerts = episodes_from_states(numbered.select("rule_id", F.lit(0).alias("point_id"), "ts", "value", (F.col("state") == FIRING).alias("state"), "position"))
    ends = numbered.where(F.col("state") != FIRING).select("rule_id", F.col("ts").alias("resolved_at"), F.col("state").alias("ended_by"))
    return alerts.join(ends, ["rule_id", "resolved_at"], "left").select("rule_id", "opened_at", "trigger_value", "resolved_at", "ended_by")
