"""Reports over several tables, with rows small enough to work out by hand (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from persona_spark.operators.metrics import incident_report
from persona_spark.plans.personas import business_kpis, sales_dashboard

T0 = dt.datetime(2026, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_incident_report(spark):
    episodes = spark.createDataFrame([("r", at(10), 9.0, at(130)), ("r", at(10), 8.0, at(10)), ("s", at(300), 7.0, None)],
                                     "rule_id string, opened_at timestamp_ntz, trigger_value double, resolved_at timestamp_ntz")
    rules = spark.createDataFrame([("r", "cpu", "low"), ("s", "disk", "high"), ("t", "x", "low")], "rule_id string, metric_name string, severity string")
    log = spark.createDataFrame([(at(10), "b", False), (at(130), "a", False), (at(131), "c", False), (at(60), "a", True), (at(400), "z", False)],
                                "ts timestamp_ntz, component string, success boolean")
    spans = spark.createDataFrame([("t1", at(0), at(500)), ("t1", at(0), at(500)), ("t2", at(5), None), ("t3", at(129), None), ("t4", at(131), at(299))],
                                  "trace_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {r["trigger_value"]: (r["metric_name"], r["failed_operations"], r["failed_components"], r["affected_traces"])
           for r in incident_report(episodes, rules, log, spans).collect()}
    assert got == {9.0: ("cpu", 2, ["a", "b"], 2), 8.0: ("cpu", 1, ["b"], 1), 7.0: ("disk", 1, ["z"], 1)}


def test_business_kpis(spark):
    rows = [(1, "2024-01-01", 10, "sales", True), (1, "2024-01-01", 5, "sales", True), (2, "2024-01-01", 0, "sales", True),
            (1, "2024-02-01", 3, "sales", True), (3, "2024-02-01", 9, "foc", True), (4, "2024-02-01", 9, "sales", False), (2, "2024-04-01", 4, "sales", True)]
    lines = spark.createDataFrame(rows, "customer_id bigint, d string, quantity bigint, transaction_type string, is_valid boolean").withColumn(
        "transaction_date", F.to_date("d"))
    history = spark.createDataFrame([(1, 202401, "Champions"), (2, 202401, "Loyalists")], "customer_id bigint, period_key int, persona string")
    assert [tuple(r) for r in business_kpis(lines, history).orderBy("period_key").collect()] == [
        (202401, 2, 0, None, 15, 7.5, 0.5), (202402, 1, 1, 0.5, 3, 3.0, None), (202403, 0, 0, 0.0, 0, None, None), (202404, 1, 0, None, 4, 4.0, None)]


def test_sales_dashboard(spark):
    customers = spark.createDataFrame([(1, "A B", "DE"), (2, "C D", None), (3, "E F", "FR"), (4, "G H", "FR")], "customer_id long, full_name string, country_std string")
    rows = [(1, 202402, "sales", 10), (1, 202303, "sales", 5), (1, 202302, "sales", 4), (1, 202203, "sales", 4), (1, 202202, "sales", 90), (1, 202403, "sales", 70),
            (1, 202401, "foc", 5), (1, 202302, "foc", 50), (2, 202402, "foc", 3), (3, 202312, "sales", -2), (3, 202401, "foc", 2), (9, 202402, "sales", 1)]
    fact = spark.createDataFrame(rows, "customer_id long, period_key int, transaction_type string, quantity long")
    history = spark.createDataFrame([(1, 202402, "Champions"), (1, 202403, "Loyalists"), (3, 202401, "Loyalists")], "customer_id long, period_key int, persona string")
    got = {r[0]: tuple(r)[3:] for r in sales_dashboard(customers, fact, history, 202402).collect()}
    assert got == {1: ("Champions", 202402, 0, 15, 8, 7 / 8, 5, 0.25), 2: ("Not Active", None, None, 0, 0, None, 3, 1.0),
                   3: ("Not Active", 202312, 2, -2, 0, None, 2, None), 4: ("Not Active", None, None, 0, 0, None, 0, None)}
