"""Orders along time: equal to reference SQL, and to themselves when stored in steps."""

from __future__ import annotations

import os

import pytest

from conftest import duck_for, scale_dir
from daypanel import jobs
from daypanel.functions import timetext as tt
from daypanel.operators import rolling_customers as rc
from daypanel.operators import timelines as tl
from daypanel.plans import growing
from daypanel.plans.store import Commits
from helpers import assert_same, spark_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
CASES = [
    (jobs.orders_snapshot_in_force, tl.ORDERS_SNAPSHOT_IN_FORCE_SQL),
    (jobs.customer_order_bursts, tl.CUSTOMER_ORDER_BURSTS_SQL),
    (jobs.signup_cohort_activity, tl.SIGNUP_COHORT_ACTIVITY_SQL),
]


@FOLDERS
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference(spark, job, sql, folder):
    tables = scale_dir(folder)
    assert_same(job(spark, tables), duck_for(tables), sql)


@FOLDERS
def test_history_in_steps_equals_one_run(spark, folder, scratch_dir, monkeypatch):
    tables = scale_dir(folder)
    whole = jobs.order_type_history(spark, tables, store_dir=os.path.join(scratch_dir, "whole"))
    assert_same(whole, duck_for(tables), tl.ORDER_TYPE_HISTORY_SQL)
    monkeypatch.setattr(growing, "MOST_PARTS", 2)
    steps = os.path.join(scratch_dir, "steps")
    for until in ("2023-12-01", "2024-01-10T12:00:00", "2024-02-02", None, None):
        found = jobs.order_type_history(spark, tables, until, steps)
    assert spark_rows(found) == spark_rows(whole)


def test_history_after_a_stop(spark, scratch_dir, monkeypatch):
    tables = scale_dir("odd")
    jobs.order_type_history(spark, tables, "2024-01-10", scratch_dir)
    with monkeypatch.context() as stopped:
        stopped.setattr(Commits, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.order_type_history(spark, tables, store_dir=scratch_dir)
    assert_same(jobs.order_type_history(spark, tables, store_dir=scratch_dir), duck_for(tables), tl.ORDER_TYPE_HISTORY_SQL)


@FOLDERS
def test_rolling_customers_are_near_the_exact_count(spark, folder, scratch_dir, monkeypatch):
    tables = scale_dir(folder)
    monkeypatch.setattr(growing, "MOST_PARTS", 1)
    for until in ("2023-12-01", "2024-01-10T12:00:00"):
        jobs.customer_summaries(spark, tables, until, scratch_dir)
    rows = jobs.ordering_customers_rolling(spark, tables, store_dir=scratch_dir).collect()
    found = {(row["snapshot_date"], row["order_type_id"]): row["approx_customers"] for row in rows}
    exact = duck_for(tables).execute(f"""
        WITH o AS (SELECT DISTINCT {tt.duckdb_written_day('order_creation')} AS day, order_type_id, customer_id
                   FROM order_records WHERE {tt.duckdb_written_day('order_creation')} IS NOT NULL)
        SELECT d.day, order_type_id, count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day FROM o) d JOIN o ON o.day BETWEEN d.day - 29 AND d.day
        GROUP BY GROUPING SETS ((d.day, order_type_id), (d.day))""").fetchall()
    assert len(rows) == len(found) == len(exact)
    for day, kind, count in exact:
        assert abs(found[day, kind] - count) <= 0.05 * count
    summaries = jobs.customer_summaries(spark, tables, store_dir=scratch_dir)
    some = rc.ordering_customers(summaries, "2024-01-01", "2024-01-31", [1, 2]).first()[0]
    count = duck_for(tables).execute(f"""
        SELECT count(DISTINCT customer_id) FROM order_records WHERE order_type_id IN (1, 2)
        AND {tt.duckdb_written_day('order_creation')} BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'""").fetchone()[0]
    assert abs(some - count) <= 0.05 * count
    assert rc.ordering_customers(summaries, "1990-01-01", "1990-01-02").first()[0] == 0
