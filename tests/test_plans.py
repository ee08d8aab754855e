"""Physical plans: filters and column pruning reach the scan, no Python runs
on rows, and rankings limit each group before the shuffle."""

from __future__ import annotations

import inspect

import pytest

from conftest import scale_dir
from daypanel import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF", "MapInArrow")
SIDE_EFFECTS = {
    "snapshot_store", "snapshot_store_history", "stored_tables", "orders_counters_stream", "snapshot_dedupe",
    "loaded_tables", "source_day_load",
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_only_jobs():
    return [
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and name not in SIDE_EFFECTS
        and "refresh" not in name
        and "upsert" not in name
        and "merge" not in name
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    ]


@pytest.mark.parametrize("name", read_only_jobs())
def test_no_python_on_rows(spark, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": "2024-01-15"} if "as_of" in inspect.signature(fn).parameters else {}
    plan = plan_of(fn(spark, scale_dir("sf0.01"), **kwargs))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_day_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(jobs.orders_counters(spark, scale_dir("sf0.01"), "2024-01-15"))
    assert "StringContains(order_creation,2024-01-15)" in plan
    assert "ReadSchema: struct<order_creation:string,order_type_id:int>" in plan


def test_daily_ranking_limits_groups_before_the_shuffle(spark):
    plan = plan_of(jobs.top_customers_daily(spark, scale_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_stored_day_lookup_pushes_the_time_range(spark):
    plan = plan_of(jobs.snapshot_day_lookup(spark, scale_dir("sf0.01"), "2024-01-15"))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


@pytest.mark.parametrize(
    "name", ["orders_response_ingest", "response_page_completeness", "response_contract_violations"]
)
def test_page_bodies_are_not_shuffled_by_fetch(spark, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = getattr(jobs, name)(spark, scale_dir("sf0.01"))
        plan = frame._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node and "fetch_id" in node]
    by_fetch = [node for node in exchanges if "hashpartitioning(fetch_id" in node]
    assert by_fetch
    assert not any("body" in node or "_arr" in node for node in by_fetch), by_fetch


def test_quarantine_reads_and_parses_pages_once(spark):
    plan = plan_of(jobs.response_quarantine(spark, scale_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("parseJson") == 1


def test_versions_of_an_order_are_found_with_one_shuffle(spark):
    plan = plan_of(jobs.order_version_conflicts(spark, scale_dir("sf0.01")))
    usual = [line for line in plan.splitlines() if line.startswith("   :")]  # first side of the union
    assert sum("Exchange" in line for line in usual) == 1
