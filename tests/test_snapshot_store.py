"""Refreshing into the snapshot store: insert, update, dedupe, reruns, failures.

Every table here is made up for the test and written to a fresh scratch folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from daypanel import jobs
from daypanel.plans.store import default_store_dir
from daypanel.sources.schemas import ORDER_RECORDS_SCHEMA, ORDERS_DASHBOARD
from daypanel.sources.tables import SourceValidationError
from conftest import scale_dir
from test_edge_rows import ORDER_ROWS

DAY = dt.date(2024, 1, 15)
UTC = dt.timezone.utc


def _stored_schema():
    return ", ".join(
        f"{f.name} {f.dataType.simpleString()}"
        for f in ORDERS_DASHBOARD.snapshot_schema.fields
        if f.name != "snapshot_date"
    )


def make_folder(spark, root, orders, stored):
    """A table folder holding order_records and order_snapshots."""
    folder = os.path.join(root, "tables")
    rows = [r + (dt.datetime(2024, 1, 16, tzinfo=UTC),) if len(r) == 5 else r for r in orders]
    spark.createDataFrame(rows, ORDER_RECORDS_SCHEMA).write.parquet(
        os.path.join(folder, "order_records.parquet")
    )
    full = [s + (1, 1, 1, 1, 1, 1, "[]") for s in stored]
    spark.createDataFrame(full, _stored_schema()).write.parquet(
        os.path.join(folder, "order_snapshots.parquet")
    )
    return folder


def at(y, m, d, hh=12, mm=0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=UTC)


def run(spark, folder, root, day=DAY):
    store = os.path.join(root, "store")
    jobs.orders_dashboard_refresh(spark, folder, as_of=day, store_dir=store)
    return sorted(
        (r["snapshot_date"], r["id"], r["orders_totals"])
        for r in jobs.snapshot_store(spark, folder, ORDERS_DASHBOARD, store).read().collect()
    )


def test_insert_when_the_day_has_no_row(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(3, at(2024, 1, 14))])
    assert run(spark, folder, scratch_dir) == [
        (dt.date(2024, 1, 14), 3, 1),
        (DAY, 4, 7),
    ]


def test_update_keeps_id_and_created_at(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(7, at(2024, 1, 15, 8))])
    store = os.path.join(scratch_dir, "store")
    jobs.orders_dashboard_refresh(spark, folder, as_of=DAY, store_dir=store)
    row = jobs.snapshot_store(spark, folder, ORDERS_DASHBOARD, store).read().collect()[0]
    assert row["id"] == 7
    assert row["created_at"].replace(tzinfo=None) == dt.datetime(2024, 1, 15, 8)
    assert row["orders_totals"] == 7


def test_lowest_id_survives_and_other_days_stay(spark, scratch_dir):
    stored = [
        (9, at(2024, 1, 15, 1)),
        (7, at(2024, 1, 15, 5)),
        (8, at(2024, 1, 15, 3)),
        (1, at(2024, 1, 14, 1)),
        (2, at(2024, 1, 14, 2)),
    ]
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, stored)
    assert run(spark, folder, scratch_dir) == [
        (dt.date(2024, 1, 14), 1, 1),
        (dt.date(2024, 1, 14), 2, 1),
        (DAY, 7, 7),
    ]


def test_midnight_belongs_to_the_day_it_starts(spark, scratch_dir):
    stored = [(5, at(2024, 1, 15, 0)), (6, at(2024, 1, 16, 0))]
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, stored)
    assert run(spark, folder, scratch_dir) == [(DAY, 5, 7), (dt.date(2024, 1, 16), 6, 1)]


def test_rerun_leaves_the_same_table(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(3, at(2024, 1, 14))])
    first = run(spark, folder, scratch_dir)
    store = os.path.join(scratch_dir, "store")
    before = sorted(map(tuple, jobs.snapshot_store(spark, folder, ORDERS_DASHBOARD, store).read().collect()))
    assert run(spark, folder, scratch_dir) == first
    jobs.support_dashboard_refresh(spark, folder, as_of=DAY, store_dir=store)
    after = sorted(map(tuple, jobs.snapshot_store(spark, folder, ORDERS_DASHBOARD, store).read().collect()))
    assert before == after


def test_day_without_source_rows_writes_zeros(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(3, at(2024, 1, 14))])
    result = run(spark, folder, scratch_dir, day=dt.date(2024, 2, 1))
    assert (dt.date(2024, 2, 1), 4, 0) in result


def test_empty_source_writes_nothing(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, [], [(3, at(2024, 1, 14))])
    store = os.path.join(scratch_dir, "store")
    out = jobs.orders_dashboard_refresh(spark, folder, as_of=DAY, store_dir=store)
    assert out.count() == 0
    assert run(spark, folder, scratch_dir) == [(dt.date(2024, 1, 14), 3, 1)]


def test_null_in_a_required_column_fails_before_writing(spark, scratch_dir):
    rows = ORDER_ROWS + [(10, None, "2023-01-01T00:00:00Z", "Shipping", 1)]
    folder = make_folder(spark, scratch_dir, rows, [(3, at(2024, 1, 14))])
    store = os.path.join(scratch_dir, "store")
    with pytest.raises(SourceValidationError):
        jobs.orders_dashboard_refresh(spark, folder, as_of=DAY, store_dir=store)
    rows_now = jobs.snapshot_store(spark, folder, ORDERS_DASHBOARD, store).read().collect()
    assert [(r["id"], r["orders_totals"]) for r in rows_now] == [(3, 1)]


def test_range_merge_refreshes_every_day_once(spark, scratch_dir):
    stored = [(9, at(2024, 1, 15, 1)), (7, at(2024, 1, 15, 5)), (4, at(2024, 1, 10))]
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, stored)
    store = os.path.join(scratch_dir, "store")
    once = jobs.orders_snapshot_range_merge(spark, folder, "2024-01-14", "2024-01-16", store)
    first = sorted((r["snapshot_date"], r["id"], r["orders_totals"]) for r in once.collect())
    assert first == [
        (dt.date(2024, 1, 10), 4, 1),
        (dt.date(2024, 1, 14), 10, 1),
        (DAY, 7, 7),
        (dt.date(2024, 1, 16), 11, 0),
    ]
    twice = jobs.orders_snapshot_range_merge(spark, folder, "2024-01-14", "2024-01-16", store)
    assert sorted((r["snapshot_date"], r["id"], r["orders_totals"]) for r in twice.collect()) == first


def test_interrupted_seed_is_redone(spark, scratch_dir):
    """A store folder left without its completion marker (a seed stopped
    midway; here a made-up partial write) is seeded again on the next run."""
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(3, at(2024, 1, 14)), (4, at(2024, 1, 10))])
    store_dir = os.path.join(scratch_dir, "store")
    partial = os.path.join(store_dir, "order_snapshots", "snapshot_month=2024-01-01",
                           "snapshot_date=2024-01-10")
    spark.createDataFrame([(99,)], "id bigint").write.parquet(os.path.join(partial, "part"))
    assert run(spark, folder, scratch_dir) == [
        (dt.date(2024, 1, 10), 4, 1),
        (dt.date(2024, 1, 14), 3, 1),
        (DAY, 5, 7),
    ]


def test_null_on_any_day_fails_the_refresh(spark, scratch_dir):
    old_null = ORDER_ROWS + [(10, None, "2023-01-01T00:00:00Z", "Shipping", 1)]
    folder = make_folder(spark, scratch_dir, old_null, [(3, at(2024, 1, 14))])
    with pytest.raises(SourceValidationError):
        jobs.orders_dashboard_refresh(
            spark, folder, as_of=DAY, store_dir=os.path.join(scratch_dir, "store")
        )


def test_history_jobs_find_refreshed_rows(spark, scratch_dir):
    tables, store = scale_dir("sf0.001"), os.path.join(scratch_dir, "store")
    day = dt.date(2024, 5, 5)
    jobs.refresh_all_dashboards(spark, tables, as_of=day, store_dir=store)
    found = jobs.snapshot_day_lookup(spark, tables, as_of=day, store_dir=store).collect()
    assert len(found) == 3 and all(row["first"] for row in found)
    trend = jobs.snapshot_counter_trend(spark, tables, store_dir=store)
    assert trend.where(trend.snapshot_date == day).count() == 15


def test_default_store_folder_is_stable(spark):
    first = default_store_dir(spark, "/data/tables")
    with ThreadPoolExecutor(3) as pool:
        again = list(pool.map(lambda _: default_store_dir(spark, "/data/tables/"), range(3)))
    assert {first, *again, default_store_dir(spark.newSession(), "file:/data/tables")} == {first}


def test_table_folders_have_separate_stores_in_a_configured_folder(spark):
    session = spark.newSession()
    session.conf.set("spark.daypanel.storeDir", "/data/store")
    first, second = (default_store_dir(session, f"/data/{name}") for name in ("tables", "others"))
    assert first != second
    assert {os.path.dirname(first), os.path.dirname(second)} == {"/data/store"}


def test_new_days_of_a_range_get_rising_ids(spark, scratch_dir):
    folder = make_folder(spark, scratch_dir, ORDER_ROWS, [(3, at(2024, 1, 14))])
    stored = jobs.orders_snapshot_range_merge(
        spark, folder, "2024-01-13", "2024-01-16", store_dir=os.path.join(scratch_dir, "store")
    )
    rows = {r.snapshot_date.day: r.id for r in stored.collect()}
    assert rows == {13: 4, 14: 3, 15: 5, 16: 6}
