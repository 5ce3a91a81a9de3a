"""A refresh replaces exactly the months that differ, and a stopped one harms nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from persona_spark.plans import period_refresh as pr
from persona_spark.session import work_dir

SCHEMA = "transaction_key string, customer_id long, period_key int, quantity long"
EARLIER = [("a", 1, 202001, 5), ("b", 1, 202001, 5), ("c", None, 202002, 7), ("d", 2, 202003, 1), ("e", 2, 201912, 4)]
# 202001: same rows, other keys and order; 202002: a null moved; 202003: a row repeated; 202004: new; 201912: gone.
NOW = [("y", 1, 202001, 5), ("x", 1, 202001, 5), ("c", 7, 202002, None), ("d", 2, 202003, 1), ("f", 2, 202003, 1), ("g", 3, 202004, 0)]
CHANGES = {201912: ("removed", 1, 0), 202001: ("unchanged", 2, 2), 202002: ("changed", 1, 1), 202003: ("changed", 1, 2), 202004: ("new", 0, 1)}


def report(df):
    return {r["period_key"]: (r["status"], r["rows_before"], r["rows_after"]) for r in df.collect()}


def stored(spark, table, schema):
    return sorted(map(str, pr.read_months(spark, table, schema).drop("transaction_key").collect()))


@pytest.fixture
def deliveries(spark):
    return spark.createDataFrame(EARLIER, SCHEMA), spark.createDataFrame(NOW, SCHEMA).repartition(3)


def test_only_differing_months_are_replaced(spark, deliveries):
    earlier, now = deliveries
    table = work_dir(spark, "months_test")
    assert {s for s, *_ in report(pr.refresh_changed_periods(earlier, table, ("transaction_key",))).values()} == {"new"}
    files = {p: p.stat().st_mtime_ns for p in Path(table, "data").rglob("*.parquet")}
    kept = pr.stored_months(spark, table)[202001]

    assert report(pr.refresh_changed_periods(now, table, ("transaction_key",))) == CHANGES
    assert stored(spark, table, now.schema) == sorted(map(str, now.drop("transaction_key").collect()))
    assert pr.stored_months(spark, table)[202001] == kept
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    new_files = set(Path(table, "data").rglob("*.parquet")) - set(files)
    assert {p.parent.name for p in new_files} == {"period_key=202002", "period_key=202003", "period_key=202004"}

    assert {s for s, *_ in report(pr.refresh_changed_periods(now, table, ("transaction_key",))).values()} == {"unchanged"}
    assert set(Path(table, "data").rglob("*.parquet")) == set(files) | new_files


def test_a_stopped_refresh_leaves_the_old_table_and_is_run_again(spark, deliveries, monkeypatch):
    earlier, now = deliveries
    table = work_dir(spark, "months_test")
    pr.refresh_changed_periods(earlier, table, ("transaction_key",))
    before = stored(spark, table, now.schema)

    def stop(*_):
        raise KeyboardInterrupt("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(pr, "publish_months", stop)
        with pytest.raises(KeyboardInterrupt):
            pr.refresh_changed_periods(now, table, ("transaction_key",))
    assert stored(spark, table, now.schema) == before
    assert report(pr.refresh_changed_periods(now, table, ("transaction_key",))) == CHANGES
    assert stored(spark, table, now.schema) == sorted(map(str, now.drop("transaction_key").collect()))


def test_an_emptied_source_empties_the_table(spark, deliveries):
    earlier, _ = deliveries
    table = work_dir(spark, "months_test")
    assert pr.refresh_changed_periods(earlier.limit(0), table).isEmpty()
    pr.refresh_changed_periods(earlier, table)
    assert {s for s, *_ in report(pr.refresh_changed_periods(earlier.limit(0), table)).values()} == {"removed"}
    assert pr.read_months(spark, table, earlier.schema).isEmpty()


def test_rows_without_a_month_are_refused(spark, deliveries):
    with pytest.raises(ValueError, match="1 rows have no period_key"):
        pr.refresh_changed_periods(spark.createDataFrame([("a", 1, None, 5)], SCHEMA), work_dir(spark, "months_test"))
