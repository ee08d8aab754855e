"""Queries without fixed SQL: approximate answers within their bounds, round
trips, brute-force checks and laws between queries."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from conftest import scale_dir
from daypanel import jobs
from daypanel.functions import timetext as tt
from daypanel.operators import activity as ac
from daypanel.operators import forecast as fc
from daypanel.sources.schemas import ORDER_RECORDS_SCHEMA


@pytest.fixture(scope="module")
def orders_pdf(spark):
    df = jobs.orders(spark, scale_dir("sf0.01"))
    out = df.select(
        "*",
        tt.written_day("order_creation").alias("_day"),
    ).toPandas()
    return out


def test_approx_distinct_customers_within_five_percent(spark, orders_pdf):
    exact = orders_pdf.dropna(subset=["_day"]).groupby("_day")["customer_id"].nunique()
    got = {r.snapshot_date: r.approx_customers for r in jobs.approx_daily_distinct_customers(
        spark, scale_dir("sf0.01")).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, orders_pdf):
    per = orders_pdf.dropna(subset=["_day"]).groupby(["_day", "customer_id"]).size()
    got = {r.snapshot_date: r for r in jobs.approx_orders_per_customer_quantiles(
        spark, scale_dir("sf0.01")).collect()}
    for day, counts in per.groupby(level=0):
        values = sorted(counts.tolist())
        n = len(values)
        row = got[day]
        assert row.customers == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_heavy_customers_bounds(spark, orders_pdf):
    n = len(orders_pdf)
    exact = orders_pdf.groupby("customer_id").size()
    got = {r.customer_id: r.approx_orders for r in jobs.approx_heavy_customers(
        spark, scale_dir("sf0.01")).collect()}
    for cid, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert cid in got
        if cnt < 0.009 * n:
            assert cid not in got
    for cid, approx in got.items():
        assert abs(approx - exact[cid]) <= 0.001 * n


def test_sample_is_a_repeatable_half(spark):
    tables = scale_dir("sf0.01")
    n = jobs.orders(spark, tables).count()
    a = jobs.orders_sample(spark, tables, seed=7)
    kept = a.count()
    assert abs(kept - n / 2) <= 3 * math.sqrt(n) / 2
    b = jobs.orders_sample(spark, tables, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(jobs.orders(spark, tables)).count() == 0


def test_json_export_matches_refresh_values(spark):
    tables = scale_dir("sf0.01")
    day = "2024-01-15"
    docs = {r.dashboard: json.loads(r.document) for r in jobs.dashboard_json_export(
        spark, tables, day).collect()}
    counters = jobs.orders_counters(spark, tables, day).collect()[0].asDict()
    assert {k: docs["orders"][k] for k in counters} == counters
    assert docs["customers"]["new_customers_id"][0]["created_at"] == day
    assert set(docs) == {"inventory", "orders", "customers"}


def test_counter_laws(spark):
    tables = scale_dir("sf0.01")
    day = "2024-01-15"
    o = jobs.orders_counters(spark, tables, day).collect()[0]
    assert sum(o[1:]) <= o.orders_totals
    pairs = jobs.orders_by_client(spark, tables, day).toPandas()
    assert pairs.count_per_order_type.sum() == o.orders_totals
    per = pairs.groupby("customer_id").agg(t=("total_orders", "first"), s=("count_per_order_type", "sum"))
    assert (per.t == per.s).all()
    backfill = {r.snapshot_date: tuple(r[1:]) for r in jobs.orders_daily_backfill(spark, tables).collect()}
    assert backfill[dt.date(2024, 1, 15)] == tuple(o)


def test_forecast_matches_brute_force(spark):
    """The trend line equals a numpy least-squares fit on the same window."""
    import numpy as np

    tables = scale_dir("sf0.01")
    cutoff = dt.date(2024, 2, 29)
    got = fc.order_volume_forecast(jobs.orders(spark, tables), history_end=cutoff).toPandas()
    series = jobs.orders_daily_backfill(spark, tables, to_date=cutoff).toPandas()
    recent = series[series.snapshot_date > cutoff - dt.timedelta(days=28)]
    t = np.array([(d - cutoff).days for d in recent.snapshot_date], dtype=float)
    for _, row in got.iterrows():
        slope, intercept = np.polyfit(t, recent[row.counter].astype(float).to_numpy(), 1)
        h = (row.snapshot_date - cutoff).days
        assert row.forecast == pytest.approx(max(intercept + slope * h, 0.0), rel=1e-6, abs=1e-6)
        assert row.lower <= row.forecast <= row.upper
        assert row.history_days == len(recent)
    assert sorted(got.snapshot_date.unique()) == [cutoff + dt.timedelta(days=h) for h in range(1, 8)]


def test_forecast_leaves_out_the_unfinished_day(spark):
    got = jobs.order_volume_forecast(spark, scale_dir("sf0.1")).toPandas()
    totals = got[got.counter == "orders_totals"]
    newest = jobs.orders_daily_backfill(spark, scale_dir("sf0.1")).toPandas().snapshot_date.max()
    assert totals.snapshot_date.min() == newest
    assert totals.forecast.between(3000, 3500).all()


def test_forecast_stays_close_on_held_out_week(spark):
    tables = scale_dir("sf0.1")
    cutoff = dt.date(2024, 3, 10)
    fcast = fc.order_volume_forecast(jobs.orders(spark, tables), history_end=cutoff).toPandas()
    fcast = fcast[fcast.counter == "orders_totals"].set_index("snapshot_date")
    actual = jobs.orders_daily_backfill(spark, tables).toPandas().set_index("snapshot_date")
    last = actual.loc[cutoff, "orders_totals"]
    days = list(fcast.index)
    err_model = sum(abs(fcast.loc[d, "forecast"] - actual.loc[d, "orders_totals"]) for d in days)
    err_last = sum(abs(last - actual.loc[d, "orders_totals"]) for d in days)
    assert err_model <= err_last * 1.5


def test_stream_counts_each_row_once_across_restarts(spark, scratch_dir):
    """Order rows arrive as several files in received_at order; the stream is
    stopped after each file and restarted; the result equals the batch count."""
    tables = scale_dir("sf0.01")
    orders = jobs.orders(spark, tables)
    parts = os.path.join(scratch_dir, "incoming")
    pdf = orders.toPandas().sort_values("received_at", kind="stable").reset_index(drop=True)
    chunks = [pdf.iloc[j * len(pdf) // 3:(j + 1) * len(pdf) // 3] for j in range(3)]
    sink = os.path.join(scratch_dir, "counters")
    ckpt = os.path.join(scratch_dir, "checkpoint")
    from daypanel.streaming import order_counters as oc

    for j, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, ORDER_RECORDS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(parts, f"part={j}")
        )
        q = oc.start(spark, os.path.join(parts, "part=*"), sink, ckpt)
        q.awaitTermination()
    q = oc.start(spark, os.path.join(parts, "part=*"), sink, ckpt)
    q.awaitTermination()
    streamed = sorted(map(tuple, oc.read_counters(spark, sink).collect()))
    batch = sorted(map(tuple, oc.counters_by_day(orders).select(
        "snapshot_date", *oc.COUNTER_COLUMNS).collect()))
    assert streamed == batch
    late = pd.DataFrame(batch, columns=["d"] + oc.COUNTER_COLUMNS)
    assert late.late_rows.sum() > 0


def test_preview_is_stable(spark):
    tables = scale_dir("sf0.01")
    a = [tuple(r) for r in jobs.orders_preview(spark, tables).collect()]
    b = [tuple(r) for r in ac.orders_preview(jobs.orders(spark, tables).repartition(5)).collect()]
    assert a == b and [r[0] for r in a] == list(range(1, 11))
