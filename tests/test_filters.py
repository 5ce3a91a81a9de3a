"""Snapshot and activity filters of the customer summary, and monthly persona transitions."""

from __future__ import annotations

import datetime as dt

from persona_spark.jobs.segmentation_jobs import persona_transition_counts

SUMMARY_SCHEMA = ("customer_id bigint, transaction_date date, mat_1_total_sold_transactions bigint, "
                  "mat_2_total_sold_transactions bigint, total_transactions bigint")
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _summary(spark):
    rows = [(1, JAN, 3, 4, 9), (1, FEB, 0, 1, 2), (2, FEB, None, 6, 6), (3, FEB, 0, 0, 4), (4, None, 2, 2, 4)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def test_transition_counts(spark):
    changes = spark.createDataFrame(
        [(1, 202401, "Loyalists", "Champions"), (2, 202401, "Loyalists", "Champions"),
         (3, 202401, "Champions", "Not Active"), (1, 202402, "Champions", "Loyalists")],
        "customer_id bigint, period_key int, old_persona string, new_persona string")
    got = {(r["period_key"], r["old_persona"], r["new_persona"]): r["customer_count"]
           for r in persona_transition_counts(changes).collect()}
    assert got == {(202401, "Loyalists", "Champions"): 2, (202401, "Champions", "Not Active"): 1,
                   (202402, "Champions", "Loyalists"): 1}
