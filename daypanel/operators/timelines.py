"""Orders along time: bursts, sign-up cohorts, versions and the figures that staff saw.

A reseller may hold a large share of all orders, so rows are first grouped by customer
and a short span of time; only these groups are put in order per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt

# --- the stored dashboard in force ----------------------------------------------


def snapshots_in_force(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each order row with the stored dashboard that was the latest when it arrived.

    A snapshot holds from its ``created_at`` until the next later one; of several with
    the same time the lowest id counts.  Orders before the first one have nulls.  Each
    snapshot is repeated for the days on which it holds, so that orders meet only those
    of their day.  Snapshots, a few a day, are put in order in one task; orders aren't.
    """
    at = F.col("created_at")
    kept = snapshots.groupBy(at).agg(F.min(F.struct("id", "orders_totals")).alias("kept"))
    until = F.lead(at).over(Window.orderBy(at))
    holds = kept.select("kept", at.alias("snapshot_at"), until.alias("_until"))
    first, last = tt.utc_day("snapshot_at"), tt.utc_day("_until")
    by_day = holds.select("*", F.explode(F.sequence(first, F.coalesce(last, first))).alias("_day"))
    # The last snapshot stays in force: later orders look at its first day.
    newest = snapshots.agg(F.max(tt.utc_day("created_at"))).scalar()
    rows = orders.select("order_id", "received_at", F.least(tt.utc_day("received_at"), newest).alias("_order_day"))
    in_force = (
        (F.col("_order_day") == F.col("_day"))
        & (F.col("received_at") >= F.col("snapshot_at"))
        & (F.col("_until").isNull() | (F.col("received_at") < F.col("_until")))
    )
    age = F.unix_micros("received_at") - F.unix_micros("snapshot_at")
    return rows.join(by_day, in_force, "left").select(
        "order_id",
        "received_at",
        F.col("kept.id").alias("snapshot_id"),
        "snapshot_at",
        F.col("kept.orders_totals").alias("orders_totals"),
        F.floor(age / F.lit(1_000_000)).cast("long").alias("age_seconds"),
    )


# --- bursts -----------------------------------------------------------------------


def order_bursts(orders: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each customer's orders grouped into bursts that pause for more than ``gap``.

    Orders without a time of day are left out.  Two orders in the same stretch of ``gap``
    length are always in one burst, so bursts are found from one row per customer and
    stretch, however many orders it holds.
    """
    micros = gap // dt.timedelta(microseconds=1)
    rows = (
        orders.where(F.length(tt.trimmed("order_creation")) > 10)
        .select("customer_id", "order_id", "order_type_id", F.unix_micros(tt.instant("order_creation")).alias("_at"))
        .where(F.col("_at").isNotNull())
        .withColumn("_stretch", F.floor(F.col("_at") / F.lit(max(micros, 1))))
    )
    in_order = Window.partitionBy("customer_id").orderBy("_first")
    pause = F.col("_first") - F.lag("_last").over(in_order)
    bursts = (
        rows.groupBy("customer_id", "_stretch")
        .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
        .withColumn("_opens", F.when(pause.isNull() | (pause > micros), F.col("_first")))
        .withColumn("_burst", F.max("_opens").over(in_order))
        .select("customer_id", "_stretch", "_burst", "_last")
    )
    return (
        rows.join(bursts, ["customer_id", "_stretch"])
        .groupBy("customer_id", "_burst")
        .agg(
            F.max("_last").alias("_ended"),
            F.count_distinct("order_id").alias("orders"),
            F.sort_array(F.collect_set("order_type_id")).alias("order_types"),
        )
        .select(
            "customer_id",
            F.timestamp_micros("_burst").alias("started_at"),
            F.timestamp_micros("_ended").alias("ended_at"),
            "orders",
            "order_types",
        )
    )


# --- sign-up cohorts ----------------------------------------------------------------


def signup_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sign-up month, how many of its accounts order in each month from then on.

    The sign-up month has a row even without orders.  Orders written before the
    account's sign-up day don't count.
    """
    month = lambda day: F.trunc(day, "month")
    accounts = (
        tt.with_written_day(customers, "created_at", "signup_day")
        .groupBy("customer_id")
        .agg(F.min("signup_day").alias("signup_day"))
        .where(F.col("signup_day").isNotNull())
    )
    # Orders meet accounts as one row per customer and month; within a month only the last day matters.
    ordered = (
        tt.with_written_day(orders, "order_creation", "order_day")
        .groupBy("customer_id", month("order_day").alias("order_month"))
        .agg(F.max("order_day").alias("order_day"))
    )
    months = lambda day: F.year(day) * 12 + F.month(day)
    since = F.when(F.col("order_day") >= F.col("signup_day"), months("order_day") - months("signup_day"))
    seen = (
        accounts.join(ordered, "customer_id", "left")
        .withColumn("cohort_month", month("signup_day"))
        # An account counts in its cohort once (null), and in each month in which it orders.
        .select("customer_id", "cohort_month", F.explode(F.array(F.lit(None), since)).alias("months_since"))
    )
    counts = seen.groupBy("cohort_month", "months_since").agg(F.count_distinct("customer_id").alias("accounts"))
    cohorts = counts.where("months_since is null").select("cohort_month", F.col("accounts").alias("cohort_accounts"))
    active = counts.where("months_since is not null")
    none = cohorts.select("cohort_month", F.lit(0).alias("months_since"), F.lit(0).cast("long").alias("accounts"))
    return (
        active.unionByName(none)
        .groupBy("cohort_month", "months_since")
        .agg(F.max("accounts").alias("ordering_accounts"))
        .join(cohorts, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_accounts",
            "ordering_accounts",
            (F.col("ordering_accounts") / F.col("cohort_accounts")).alias("share"),
        )
    )


# --- versions of an order --------------------------------------------------------------

_STATE = ["order_type_id", "order_type", "order_creation", "customer_id"]


def order_changes(orders: DataFrame) -> DataFrame:
    """The rows that change an order: order_id, valid_from, state.

    Of rows that arrived at the same time, the one with the smallest values counts.
    """
    return merged_changes(
        orders.repartition("order_id")
        .groupBy("order_id", F.col("received_at").alias("valid_from"))
        .agg(F.min(F.struct(*_STATE)).alias("state"))
    )


def merged_changes(states: DataFrame) -> DataFrame:
    """The states that differ from the order's state before them."""
    before = F.lag("state").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return states.withColumn("_before", before).where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")


def order_versions(changes: DataFrame) -> DataFrame:
    """Numbered versions of each order, from changes that may have been found in several parts.

    A version ends when the next one starts; the current one has no end.
    """
    in_order = Window.partitionBy("order_id").orderBy("valid_from")
    return merged_changes(changes).select(
        "order_id",
        F.row_number().over(in_order).cast("long").alias("version"),
        *[F.col("state")[name].alias(name) for name in ("customer_id", "order_creation", "order_type", "order_type_id")],
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


# Reference SQL (DuckDB); the tests compare the Spark jobs with these on the same tables.
_W = tt.duckdb_written_day
_I = tt.duckdb_instant

ORDERS_SNAPSHOT_IN_FORCE_SQL = """
WITH s AS (SELECT * FROM order_snapshots
           QUALIFY row_number() OVER (PARTITION BY created_at ORDER BY id) = 1)
SELECT order_id, received_at, s.id AS snapshot_id, s.created_at AS snapshot_at, orders_totals,
       CAST(floor((epoch_us(received_at) - epoch_us(s.created_at)) / 1000000) AS BIGINT) AS age_seconds
FROM order_records o ASOF LEFT JOIN s ON o.received_at >= s.created_at
"""

CUSTOMER_ORDER_BURSTS_SQL = f"""
WITH o AS (SELECT customer_id, order_id, order_type_id, {_I('order_creation')} AS moment FROM order_records
           WHERE length({tt.DUCKDB_TRIMMED.replace('{c}', 'order_creation')}) > 10),
p AS (SELECT *, lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS before FROM o WHERE moment IS NOT NULL),
b AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR moment - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY customer_id ORDER BY moment) AS burst FROM p)
SELECT customer_id, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT order_id) AS orders,
       list_sort(list(DISTINCT order_type_id)) AS order_types
FROM b GROUP BY customer_id, burst
"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH a AS (SELECT customer_id, min({_W('created_at')}) AS day FROM customer_accounts GROUP BY ALL HAVING day IS NOT NULL),
o AS (SELECT DISTINCT customer_id, {_W('order_creation')} AS order_day FROM order_records),
n AS (SELECT CAST(date_trunc('month', day) AS DATE) AS cohort_month, count(*) AS cohort_accounts FROM a GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS cohort_month,
             CAST(date_diff('month', date_trunc('month', day), date_trunc('month', order_day)) AS INT) AS months_since,
             count(DISTINCT customer_id) AS ordering_accounts
      FROM a JOIN o USING (customer_id) WHERE order_day >= day GROUP BY ALL),
k AS (SELECT cohort_month, months_since FROM m UNION SELECT cohort_month, 0 FROM n)
SELECT cohort_month, months_since, cohort_accounts, coalesce(ordering_accounts, 0) AS ordering_accounts,
       coalesce(ordering_accounts, 0) / cohort_accounts AS share
FROM k JOIN n USING (cohort_month) LEFT JOIN m USING (cohort_month, months_since)
"""

ORDER_TYPE_HISTORY_SQL = """
WITH s AS (SELECT * FROM order_records
           QUALIFY row_number() OVER (PARTITION BY order_id, received_at
                                      ORDER BY order_type_id, order_type, order_creation, customer_id) = 1),
v AS (SELECT *, row(order_type_id, order_type, order_creation, customer_id) AS state FROM s),
c AS (SELECT * FROM v QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY received_at))
SELECT order_id, row_number() OVER w AS version, customer_id, order_creation, order_type, order_type_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY order_id ORDER BY received_at)
"""
