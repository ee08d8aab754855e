"""Dashboard counters: one day at a time, or every day of a range at once.

Each counter counts rows (never distinct ids) of the reporting day that meet
a predicate.  Inventory counters use the instant day of ``created_at``;
orders and customers use the written day of their time text.  A dashboard's
counters share one aggregate, so a day costs one scan instead of one per
counter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.operators.calendar import dated_groups, fill_calendar, text_may_fall_in

CounterSpec = list[tuple[str, Callable[[], Column]]]

INVENTORY_COUNTERS: CounterSpec = [
    ("gateway_totals", lambda: F.col("product_type_id") == 1),
    (
        "gateway_actives",
        lambda: (F.col("product_type_id") == 1) & (F.col("inventory_product_status_id") == 6),
    ),
    ("sims_total", lambda: F.col("product_type_id") == 2),
    (
        "sims_actives",
        lambda: (F.col("product_type_id") == 2) & (F.col("inventory_product_status_id") == 6),
    ),
    ("bundles_total", lambda: F.col("type") == "Bundle"),
    (
        "bundles_active",
        lambda: (F.col("type") == "Bundle") & (F.col("status") == "Connected"),
    ),
]

ORDER_COUNTERS: CounterSpec = [
    ("orders_totals", lambda: F.lit(True)),
    ("shipping_totals", lambda: F.col("order_type_id") == 1),
    ("testing_totals", lambda: F.col("order_type_id") == 2),
    ("packaging_totals", lambda: F.col("order_type_id") == 3),
    ("delivering_totals", lambda: F.col("order_type_id") == 4),
    ("provisioning_totals", lambda: F.col("order_type_id") == 5),
]

CUSTOMER_COUNTERS: CounterSpec = [
    ("customers_totals", lambda: F.lit(True)),
    ("active_totals", lambda: F.col("status") == "Active"),
    ("lead_totals", lambda: F.col("status") == "Lead"),
]


def counter_aggs(spec: CounterSpec, on_day: Column | None = None) -> list[Column]:
    """``count_if`` of each counter's predicate (and ``on_day`` if given)."""
    out = []
    for name, pred in spec:
        cond = pred() if on_day is None else (on_day & pred())
        out.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    return out


def on_written_day(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Rows whose written day is ``as_of``; a substring test runs first."""
    as_of = tt.as_date(as_of)
    return df.where(tt.contains_any_day(column, [as_of])).where(
        tt.written_day(column) == F.lit(as_of)
    )


def on_instant_day(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Rows whose UTC instant day is ``as_of``.

    Offsets move an instant at most a day, so the written text of a matching
    row shows ``as_of`` or a neighbouring date: a substring test runs first.
    """
    as_of = tt.as_date(as_of)
    near = [as_of - dt.timedelta(days=1), as_of, as_of + dt.timedelta(days=1)]
    return df.where(tt.contains_any_day(column, near)).where(
        tt.instant_day(column) == F.lit(as_of)
    )


def inventory_counters(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """The six inventory counters of one instant day (always one row)."""
    return on_instant_day(inventory, "created_at", as_of).agg(*counter_aggs(INVENTORY_COUNTERS))


def orders_counters(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """The six order counters of one written day (always one row)."""
    return on_written_day(orders, "order_creation", as_of).agg(*counter_aggs(ORDER_COUNTERS))


def customer_counters(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The three customer counters of one written day (always one row)."""
    return on_written_day(customers, "created_at", as_of).agg(*counter_aggs(CUSTOMER_COUNTERS))


def daily_counters(
    df: DataFrame,
    time_column: str,
    spec: CounterSpec,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    instant: bool = False,
) -> DataFrame:
    """Counters for every calendar day of a range, zeros on empty days.

    Days are written days, or UTC instant days with ``instant``.  Rows are
    grouped by day (partial aggregation keeps the shuffle to one row per day
    and task); the calendar is filled from the grouped result, so no source
    row is read twice.  A missing bound defaults to the earliest or latest
    day present.
    """
    names = [n for n, _ in spec]
    rows = df.where(text_may_fall_in(time_column, from_date, to_date, 1 if instant else 0))
    if instant:
        day = tt.instant_day(time_column)
    else:
        rows = tt.with_written_day(rows, time_column)
        day = F.col("snapshot_date")
    per_day = dated_groups(rows, day, [], counter_aggs(spec), from_date, to_date)
    return fill_calendar(per_day, "snapshot_date", names, from_date, to_date)


def inventory_daily_backfill(inventory: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return daily_counters(
        inventory, "created_at", INVENTORY_COUNTERS, from_date, to_date, instant=True
    )


def orders_daily_backfill(orders: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return daily_counters(orders, "order_creation", ORDER_COUNTERS, from_date, to_date)


def customer_daily_backfill(customers: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return daily_counters(customers, "created_at", CUSTOMER_COUNTERS, from_date, to_date)


# Reference SQL (DuckDB) for the one-day counters; ``:as_of`` is a DATE
# literal.  The tests compare the Spark jobs with these.
_W = tt.duckdb_written_day
ORDERS_COUNTERS_SQL = f"""
SELECT count(*) AS orders_totals,
       count(*) FILTER (WHERE order_type_id = 1) AS shipping_totals,
       count(*) FILTER (WHERE order_type_id = 2) AS testing_totals,
       count(*) FILTER (WHERE order_type_id = 3) AS packaging_totals,
       count(*) FILTER (WHERE order_type_id = 4) AS delivering_totals,
       count(*) FILTER (WHERE order_type_id = 5) AS provisioning_totals
FROM order_records WHERE {_W('order_creation')} = :as_of
"""
INVENTORY_COUNTERS_SQL = f"""
SELECT count(*) FILTER (WHERE product_type_id = 1) AS gateway_totals,
       count(*) FILTER (WHERE product_type_id = 1 AND inventory_product_status_id = 6)
           AS gateway_actives,
       count(*) FILTER (WHERE product_type_id = 2) AS sims_total,
       count(*) FILTER (WHERE product_type_id = 2 AND inventory_product_status_id = 6)
           AS sims_actives,
       count(*) FILTER (WHERE type = 'Bundle') AS bundles_total,
       count(*) FILTER (WHERE type = 'Bundle' AND status = 'Connected') AS bundles_active
FROM inventory_products WHERE {tt.duckdb_instant_day('created_at')} = :as_of
"""
CUSTOMER_COUNTERS_SQL = f"""
SELECT count(*) AS customers_totals,
       count(*) FILTER (WHERE status = 'Active') AS active_totals,
       count(*) FILTER (WHERE status = 'Lead') AS lead_totals
FROM customer_accounts WHERE {_W('created_at')} = :as_of
"""
ORDERS_DAILY_BACKFILL_SQL = f"""
WITH d AS (SELECT {_W('order_creation')} AS snapshot_date, order_type_id FROM order_records),
days AS (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
             ::DATE AS snapshot_date FROM d)
SELECT days.snapshot_date,
       count(d.snapshot_date) AS orders_totals,
       count(*) FILTER (WHERE order_type_id = 1) AS shipping_totals,
       count(*) FILTER (WHERE order_type_id = 2) AS testing_totals,
       count(*) FILTER (WHERE order_type_id = 3) AS packaging_totals,
       count(*) FILTER (WHERE order_type_id = 4) AS delivering_totals,
       count(*) FILTER (WHERE order_type_id = 5) AS provisioning_totals
FROM days LEFT JOIN d ON d.snapshot_date = days.snapshot_date
GROUP BY days.snapshot_date
"""
INVENTORY_DAILY_BACKFILL_SQL = f"""
WITH d AS (SELECT {tt.duckdb_instant_day('created_at')} AS snapshot_date, *
           FROM inventory_products),
w AS (SELECT * FROM d WHERE snapshot_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
             ::DATE AS snapshot_date FROM w)
SELECT days.snapshot_date,
       count(*) FILTER (WHERE product_type_id = 1) AS gateway_totals,
       count(*) FILTER (WHERE product_type_id = 1 AND inventory_product_status_id = 6)
           AS gateway_actives,
       count(*) FILTER (WHERE product_type_id = 2) AS sims_total,
       count(*) FILTER (WHERE product_type_id = 2 AND inventory_product_status_id = 6)
           AS sims_actives,
       count(*) FILTER (WHERE type = 'Bundle') AS bundles_total,
       count(*) FILTER (WHERE type = 'Bundle' AND status = 'Connected') AS bundles_active
FROM days LEFT JOIN w USING (snapshot_date) GROUP BY days.snapshot_date
"""
CUSTOMER_DAILY_BACKFILL_SQL = f"""
WITH d AS (SELECT {_W('created_at')} AS snapshot_date, * FROM customer_accounts),
w AS (SELECT * FROM d WHERE snapshot_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
             ::DATE AS snapshot_date FROM w)
SELECT days.snapshot_date, count(w.snapshot_date) AS customers_totals,
       count(*) FILTER (WHERE status = 'Active') AS active_totals,
       count(*) FILTER (WHERE status = 'Lead') AS lead_totals
FROM days LEFT JOIN w USING (snapshot_date) GROUP BY days.snapshot_date
"""
