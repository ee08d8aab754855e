"""Grouped dashboard breakdowns, in long form, for one day or a range of days.

The long form is the scalable output: one row per group, spread over the
cluster.  Nesting into a single payload value (``daypanel.functions.payloads``)
is the last step of a dashboard row only.

Every breakdown groups by the written day of the time text (offset ignored)
and keeps labels exactly as stored.  Heavy keys (a reseller holding a large
share of all orders) are absorbed by Spark's partial aggregation before the
shuffle, so each task sends one row per group it saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.operators.calendar import dated_groups, text_may_fall_in
from daypanel.operators.counters import on_written_day


# --- inventory -------------------------------------------------------------


def inventory_by_location(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of one written day per (location, type) label pair."""
    return (
        on_written_day(inventory, "created_at", as_of)
        .groupBy("location", "type")
        .agg(F.count(F.lit(1)).alias("count_per_location_and_type"))
    )


def location_of_type(inventory: DataFrame, as_of: dt.date, label: str) -> DataFrame:
    """``inventory_by_location`` restricted to one exact type label.

    The label test is applied before the grouping, where Parquet can use it.
    """
    return inventory_by_location(inventory.where(F.col("type") == F.lit(label)), as_of)


def sims_by_location(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    return location_of_type(inventory, as_of, "SIM")


def gateways_by_location(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    return location_of_type(inventory, as_of, "Gateway")


# --- orders ------------------------------------------------------------------


def orders_per_customer(orders: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        on_written_day(orders, "order_creation", as_of)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


def orders_per_customer_type(orders: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        on_written_day(orders, "order_creation", as_of)
        .groupBy("customer_id", "order_type")
        .agg(F.count(F.lit(1)).alias("count_per_order_type"))
    )


def with_customer_total(per_type: DataFrame, *keys: str) -> DataFrame:
    """Add ``total_orders``: the sum of ``count_per_order_type`` per customer.

    A window over the already aggregated pairs replaces the self-join of two
    aggregates, so the source is scanned once.
    """
    w = Window.partitionBy(*keys, "customer_id")
    return per_type.withColumn("total_orders", F.sum("count_per_order_type").over(w))


def orders_by_client(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer and type label: the pair's rows and the customer's total."""
    return with_customer_total(orders_per_customer_type(orders, as_of)).select(
        "customer_id", "total_orders", "order_type", "count_per_order_type"
    )


# --- customers ---------------------------------------------------------------


def customers_by_status(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per status text: rows and the sorted list of their customer ids."""
    as_of = tt.as_date(as_of)
    return (
        on_written_day(customers, "created_at", as_of)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .select("status", F.lit(as_of).alias("created_at"), "count", "customer_ids")
    )


def new_customer_ids(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per account row created on the day, with its status."""
    as_of = tt.as_date(as_of)
    return on_written_day(customers, "created_at", as_of).select(
        "status", F.lit(as_of).alias("created_at"), "customer_id"
    )


# --- ranges of days ----------------------------------------------------------


def by_written_day(
    df: DataFrame,
    column: str,
    keys: list[str],
    aggs: list[Column],
    from_date=None,
    to_date=None,
) -> DataFrame:
    """Aggregate rows per (written day, *keys) over a range of days."""
    rows = tt.with_written_day(df.where(text_may_fall_in(column, from_date, to_date)), column)
    return dated_groups(rows, F.col("snapshot_date"), keys, aggs, from_date, to_date)


def inventory_location_backfill(inventory: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return by_written_day(
        inventory,
        "created_at",
        ["location", "type"],
        [F.count(F.lit(1)).alias("count_per_location_and_type")],
        from_date,
        to_date,
    )


def orders_by_client_backfill(orders: DataFrame, from_date=None, to_date=None) -> DataFrame:
    per_type = by_written_day(
        orders,
        "order_creation",
        ["customer_id", "order_type"],
        [F.count(F.lit(1)).alias("count_per_order_type")],
        from_date,
        to_date,
    )
    return with_customer_total(per_type, "snapshot_date").select(
        "snapshot_date", "customer_id", "total_orders", "order_type", "count_per_order_type"
    )


def customers_by_status_backfill(customers: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return by_written_day(
        customers,
        "created_at",
        ["status"],
        [
            F.count(F.lit(1)).alias("count"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        ],
        from_date,
        to_date,
    )


# Reference SQL (DuckDB) for the one-day breakdowns; ``:as_of`` is a DATE
# literal.  The tests compare the Spark jobs with these.
_W = tt.duckdb_written_day
INVENTORY_BY_LOCATION_SQL = f"""
SELECT location, type, count(*) AS count_per_location_and_type
FROM inventory_products WHERE {_W('created_at')} = :as_of GROUP BY location, type
"""
SIMS_BY_LOCATION_SQL = f"""
SELECT location, type, count(*) AS count_per_location_and_type
FROM inventory_products WHERE {_W('created_at')} = :as_of AND type = 'SIM'
GROUP BY location, type
"""
GATEWAYS_BY_LOCATION_SQL = SIMS_BY_LOCATION_SQL.replace("'SIM'", "'Gateway'")
ORDERS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS total_orders
FROM order_records WHERE {_W('order_creation')} = :as_of GROUP BY customer_id
"""
ORDERS_PER_CUSTOMER_TYPE_SQL = f"""
SELECT customer_id, order_type, count(*) AS count_per_order_type
FROM order_records WHERE {_W('order_creation')} = :as_of GROUP BY customer_id, order_type
"""
ORDERS_BY_CLIENT_SQL = f"""
WITH d AS (SELECT * FROM order_records WHERE {_W('order_creation')} = :as_of),
t AS (SELECT customer_id, count(*) AS total_orders FROM d GROUP BY customer_id),
p AS (SELECT customer_id, order_type, count(*) AS count_per_order_type
      FROM d GROUP BY customer_id, order_type)
SELECT p.customer_id, t.total_orders, p.order_type, p.count_per_order_type
FROM p JOIN t USING (customer_id)
"""
CUSTOMERS_BY_STATUS_SQL = f"""
SELECT status, :as_of AS created_at, count(*) AS count,
       list(customer_id ORDER BY customer_id) AS customer_ids
FROM customer_accounts WHERE {_W('created_at')} = :as_of GROUP BY status
"""
NEW_CUSTOMER_IDS_SQL = f"""
SELECT status, :as_of AS created_at, customer_id
FROM customer_accounts WHERE {_W('created_at')} = :as_of
"""
INVENTORY_LOCATION_BACKFILL_SQL = f"""
SELECT {_W('created_at')} AS snapshot_date, location, type, count(*) AS count_per_location_and_type
FROM inventory_products WHERE {_W('created_at')} IS NOT NULL GROUP BY ALL
"""
ORDERS_BY_CLIENT_BACKFILL_SQL = f"""
WITH d AS (SELECT {_W('order_creation')} AS snapshot_date, customer_id, order_type
           FROM order_records),
p AS (SELECT snapshot_date, customer_id, order_type, count(*) AS count_per_order_type
      FROM d WHERE snapshot_date IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, customer_id,
       CAST(sum(count_per_order_type) OVER (PARTITION BY snapshot_date, customer_id) AS BIGINT)
           AS total_orders,
       order_type, count_per_order_type
FROM p
"""
CUSTOMERS_BY_STATUS_BACKFILL_SQL = f"""
SELECT {_W('created_at')} AS snapshot_date, status, count(*) AS count,
       list(customer_id ORDER BY customer_id) AS customer_ids
FROM customer_accounts WHERE {_W('created_at')} IS NOT NULL GROUP BY ALL
"""


def payload_sizes(
    inventory: DataFrame, orders: DataFrame, customers: DataFrame, from_date=None, to_date=None
) -> DataFrame:
    """Per day and payload: how many elements the dashboard would nest.

    A payload holds a whole day in one stored value, so its size grows with
    the day's data.  This counts, per written day, the (location, type)
    pairs of ``bundle_location`` and its SIM and Gateway subsets, the
    (customer, type label) pairs of ``orders_by_client``, and the statuses
    and listed ids of ``new_customers_id``, without building any payload.
    """
    count = [F.count(F.lit(1)).alias("_n")]
    locations = by_written_day(
        inventory, "created_at", ["location", "type"], count, from_date, to_date
    )
    inventory_sizes = locations.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("bundle_location"),
        F.count_if(F.col("type") == "SIM").alias("sims_location"),
        F.count_if(F.col("type") == "Gateway").alias("gateway_location"),
    )
    pairs = by_written_day(
        orders, "order_creation", ["customer_id", "order_type"], count, from_date, to_date
    )
    orders_sizes = pairs.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("orders_by_client"))
    statuses = by_written_day(customers, "created_at", ["status"], count, from_date, to_date)
    customer_sizes = statuses.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("new_customers_id"),
        F.sum("_n").cast("long").alias("new_customers_id_ids"),
    )

    def long(df: DataFrame, dashboard: str, payloads: list[str]) -> DataFrame:
        out = df.unpivot("snapshot_date", payloads, "payload", "elements")
        return out.select(
            F.lit(dashboard).alias("dashboard"),
            "snapshot_date",
            "payload",
            F.col("elements").cast("long").alias("elements"),
        )

    return (
        long(inventory_sizes, "inventory", ["bundle_location", "sims_location", "gateway_location"])
        .unionByName(long(orders_sizes, "orders", ["orders_by_client"]))
        .unionByName(
            long(customer_sizes, "customers", ["new_customers_id", "new_customers_id_ids"])
        )
    )


PAYLOAD_SIZE_BY_DAY_SQL = f"""
WITH inv AS (SELECT {_W('created_at')} AS d, location, type FROM inventory_products),
loc AS (SELECT d, location, type FROM inv WHERE d IS NOT NULL GROUP BY ALL),
ord AS (SELECT {_W('order_creation')} AS d, customer_id, order_type FROM order_records),
pairs AS (SELECT d, customer_id, order_type FROM ord WHERE d IS NOT NULL GROUP BY ALL),
cus AS (SELECT {_W('created_at')} AS d, status FROM customer_accounts),
st AS (SELECT d, status, count(*) AS n FROM cus WHERE d IS NOT NULL GROUP BY ALL)
SELECT 'inventory' AS dashboard, d AS snapshot_date, 'bundle_location' AS payload,
       count(*) AS elements FROM loc GROUP BY d
UNION ALL SELECT 'inventory', d, 'sims_location', count(*) FILTER (WHERE type = 'SIM')
FROM loc GROUP BY d
UNION ALL SELECT 'inventory', d, 'gateway_location', count(*) FILTER (WHERE type = 'Gateway')
FROM loc GROUP BY d
UNION ALL SELECT 'orders', d, 'orders_by_client', count(*) FROM pairs GROUP BY d
UNION ALL SELECT 'customers', d, 'new_customers_id', count(*) FROM st GROUP BY d
UNION ALL SELECT 'customers', d, 'new_customers_id_ids', CAST(sum(n) AS BIGINT) FROM st GROUP BY d
"""
