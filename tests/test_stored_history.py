"""Jobs that keep the snapshot store up to date: late arrivals, history, REST fetches, loads by day.

Tables that aren't given ones are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from daypanel import jobs
from daypanel.plans.store import Commits
from daypanel.sources.schemas import CUSTOMERS_DASHBOARD, DASHBOARDS, INVENTORY_DASHBOARD, ORDERS_DASHBOARD
from daypanel.sources.tables import SourceValidationError
from helpers import spark_rows
from test_edge_rows import ORDER_ROWS
from test_snapshot_store import at, make_folder

DAY = dt.date(2024, 1, 15)


def stored(spark, tables, dash, store):
    keep = ["snapshot_date", *dash.counters, *[p for p, _ in dash.payloads]]
    return spark_rows(jobs.snapshot_store(spark, tables, dash, store).read().select(*keep))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrivals_in_steps_equal_one_run(spark, scratch_dir, scale):
    tables = scale_dir(scale)
    a, b, c = "2024-01-03T00:00:00", "2024-01-20T12:00:00", "2024-02-01T00:00:00"
    steps, whole = (os.path.join(scratch_dir, name) for name in ("steps", "whole"))
    jobs.orders_incremental_refresh(spark, tables, a, b, steps)
    last = jobs.orders_incremental_refresh(spark, tables, until=c, store_dir=steps).collect()
    jobs.orders_incremental_refresh(spark, tables, a, c, whole)
    assert stored(spark, tables, ORDERS_DASHBOARD, steps) == stored(spark, tables, ORDERS_DASHBOARD, whole)
    orders = jobs.orders(spark, tables)
    for row in last[:3]:
        before = jobs.ct.orders_counters(orders.where(F.col("received_at") <= F.lit(b)), row["snapshot_date"]).first()
        assert row["orders_totals"] - row["new_rows"] == before["orders_totals"]
    assert jobs.orders_incremental_refresh(spark, tables, until=c, store_dir=steps).count() == 0


def test_stop_before_the_commit_changes_nothing(spark, scratch_dir, monkeypatch):
    """A stop after the rows are written, but before they count, repeats and skips no arrival."""
    tables = make_folder(spark, scratch_dir, ORDER_ROWS, [(7, at(2024, 1, 15, 8))])
    store = os.path.join(scratch_dir, "store")
    before = stored(spark, tables, ORDERS_DASHBOARD, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(Commits, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.orders_incremental_refresh(spark, tables, store_dir=store)
    assert stored(spark, tables, ORDERS_DASHBOARD, store) == before
    row = jobs.orders_incremental_refresh(spark, tables, store_dir=store).where(F.col("snapshot_date") == DAY).first()
    assert (row["new_rows"], row["orders_totals"]) == (7, 7)
    kept = jobs.snapshot_store(spark, tables, ORDERS_DASHBOARD, store).rows_on(DAY).first()
    assert kept["id"] == 7 and kept["created_at"].replace(tzinfo=None) == dt.datetime(2024, 1, 15, 8)


def test_history_keeps_every_replaced_value(spark, scratch_dir):
    stored_rows = [(9, at(2024, 1, 15, 1)), (7, at(2024, 1, 15, 5)), (3, at(2024, 1, 14))]
    tables = make_folder(spark, scratch_dir, ORDER_ROWS, stored_rows)
    for name, source in (("inventory", "inventory_products"), ("customer", "customer_accounts")):
        for table in (f"{name}_snapshots", source):
            spark.read.parquet(f"{scale_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{tables}/{table}.parquet")
    store = os.path.join(scratch_dir, "store")
    first = jobs.snapshot_store_history(spark, tables, store_dir=store).collect()
    changed = {(r["snapshot_date"].day, r["counter"]): (r["replacement"], r["old_value"], r["new_value"]) for r in first}
    assert changed[15, "orders_totals"] == (1, 1, 7) and {day for day, _ in changed} <= {14, 15}
    assert all(old != new for _, old, new in changed.values())
    again = jobs.snapshot_store_history(spark, tables, store_dir=store)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))


def test_range_of_days_equals_single_days(spark, scratch_dir):
    tables, store = scale_dir("odd"), os.path.join(scratch_dir, "store")
    jobs.snapshot_store_history(spark, tables, "2024-01-10", "2024-01-16", store)
    for name, dash in DASHBOARDS.items():
        source = jobs.read_source(spark, tables, dash.source)
        for day in (dt.date(2024, 1, 10), DAY):
            wanted = spark_rows(jobs.db.as_stored(dash, jobs.db.dashboard_row(dash, source, day)))
            found = jobs.snapshot_store(spark, tables, dash, store).rows_on(day)
            assert spark_rows(found.drop("id", "created_at")) == wanted, (name, day)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_fetches_give_the_dashboards_of_their_records(spark, scratch_dir, scale):
    tables, store = scale_dir(scale), os.path.join(scratch_dir, "store")
    found = jobs.rest_dashboards_refresh(spark, tables, store_dir=store).collect()
    assert len({(r["dashboard"], r["snapshot_date"]) for r in found}) == len(found) > 0
    pages = jobs.api_responses(spark, tables)
    for row in found[:2] + found[-2:]:
        dash = DASHBOARDS[row["dashboard"]]
        own = jobs.rp.ingest(pages.where(F.col("fetch_id") == row["fetch_id"]), dash.source)
        one_day = jobs.db.as_document(dash, jobs.db.dashboard_row(dash, own, row["snapshot_date"])).first()
        assert json.loads(row["document"]) == json.loads(one_day["document"])
        assert row["source_rows"] == own.count()
        kept = jobs.snapshot_store(spark, tables, dash, store).rows_on(row["snapshot_date"]).collect()
        assert [r[dash.counters[0]] for r in kept] == [json.loads(row["document"])[dash.counters[0]]]


def test_loaded_days_hold_all_rows_and_give_the_same_dashboards(spark, scratch_dir):
    tables, load, store = scale_dir("odd"), os.path.join(scratch_dir, "load"), os.path.join(scratch_dir, "store")
    for _ in range(2):
        found = jobs.source_day_load(spark, tables, load)
    for row in found.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.count_if(F.col("written_day").isNull()).alias("undated")).collect():
        assert row["rows"] == jobs.read_source(spark, tables, row["table_name"]).count()
        assert row["undated"] == 1
    for name, dash in ((d.name, d) for d in (INVENTORY_DASHBOARD, ORDERS_DASHBOARD, CUSTOMERS_DASHBOARD)):
        row = jobs.refresh_from_load(spark, tables, name, DAY, load, store)
        assert spark_rows(row) == spark_rows(jobs.db.dashboard_row(dash, jobs.read_source(spark, tables, dash.source), DAY))
    near = jobs.dl.rows_of_day(jobs.loaded_tables(spark, tables, load), ORDERS_DASHBOARD.source, DAY)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(written_day" in plan and "= 2024-01-15" in plan


def test_load_with_a_null_writes_nothing(spark, scratch_dir):
    tables = make_folder(spark, scratch_dir, [*ORDER_ROWS, (10, None, "2023-01-01T00:00:00Z", "Shipping", 1)], [])
    for table in ("inventory_products", "customer_accounts"):
        spark.read.parquet(f"{scale_dir('sf0.001')}/{table}.parquet").write.parquet(f"{tables}/{table}.parquet")
    with pytest.raises(SourceValidationError):
        jobs.source_day_load(spark, tables, os.path.join(scratch_dir, "load"))
    assert jobs.loaded_tables(spark, tables, os.path.join(scratch_dir, "load")).commits.last() is None
