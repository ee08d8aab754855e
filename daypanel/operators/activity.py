"""Order and customer activity over the whole history.

Per-day series are built by grouping on the written day (or the UTC event
day) with partial aggregation, so every shuffle moves at most one row per
task and group.  Windows only run over such aggregated series (days x codes,
days x sites), never over source rows.  Approximate queries use mergeable
sketches (HyperLogLog++, Greenwald-Khanna, frequent items) so a heavy
reseller or a long history costs a fixed amount of memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions import labels as lb
from daypanel.functions import timetext as tt
from daypanel.operators.calendar import dated_groups, fill_calendar

MICROS_PER_HOUR = 3_600_000_000


def _by_written_day(orders: DataFrame, keys: list, aggs: list, day_col: str = "snapshot_date"):
    rows = tt.with_written_day(orders, "order_creation", "_written")
    day = F.col("_written")
    if day_col == "month":
        day = F.trunc(day, "month")
    return dated_groups(rows, day, keys, aggs, day_col=day_col)


def _per_day_customer(orders: DataFrame) -> DataFrame:
    return _by_written_day(orders, ["customer_id"], [F.count(F.lit(1)).alias("orders")])


# --- customers and their first orders -----------------------------------------


def lead_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Leads that ordered: sign-up day and first well-formed order instant."""
    leads = customers.groupBy("customer_id").agg(
        F.max(lb.normalized("status") == F.lit("lead")).alias("_lead"),
        F.min(tt.written_day("created_at")).alias("signup_day"),
    )
    ordered = orders.groupBy("customer_id").agg(
        F.min(tt.instant("order_creation")).alias("first_order_at"),
        F.count(F.lit(1)).alias("orders"),
    )
    return (
        leads.where(F.col("_lead"))
        .join(ordered.where(F.col("first_order_at").isNotNull()), "customer_id")
        .select("customer_id", "signup_day", "first_order_at", "orders")
    )


def signup_to_first_order_lag(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers first ordered n days after signing up, per n."""
    signup = customers.groupBy("customer_id").agg(
        F.min(tt.written_day("created_at")).alias("signup_day")
    )
    first = orders.groupBy("customer_id").agg(
        F.min(tt.written_day("order_creation")).alias("first_order_day")
    )
    return (
        signup.join(first, "customer_id")
        .where(F.col("signup_day").isNotNull() & F.col("first_order_day").isNotNull())
        .groupBy(F.datediff("first_order_day", "signup_day").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# --- arrival delays ----------------------------------------------------------------


def late_order_arrivals(orders: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows later than 24 h and 48 h, largest delay."""
    events = orders.select(tt.instant("order_creation").alias("_event"), "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("_event")
    return dated_groups(
        events.withColumn("_delay", delay),
        tt.utc_day("_event"),
        [],
        [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > 24 * MICROS_PER_HOUR).alias("late_24h"),
            F.count_if(F.col("_delay") > 48 * MICROS_PER_HOUR).alias("late_48h"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        ],
    )


# --- approximate statistics -------------------------------------------------------------


def approx_daily_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per written day."""
    return _by_written_day(
        orders,
        [],
        [F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")],
    )


def approx_orders_per_customer_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of orders per customer for each day."""
    q = F.percentile_approx("orders", [0.5, 0.9, 0.99], accuracy)
    return (
        _per_day_customer(orders)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select(
            "snapshot_date",
            "customers",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_heavy_customers(
    orders: DataFrame,
    share: float = 0.01,
    tracked: int = 10_000,
    buckets: int = 256,
) -> DataFrame:
    """Customers holding at least ``share`` of all order rows, in one pass.

    A frequent-items sketch of ``tracked`` items bounds every estimate's
    error by about 3.5 / (2 * tracked) of all rows (well under a tenth of a
    percent).  Each task's sketch is merged in two levels (into ``buckets``
    partial sketches, then one), so no single task merges a sketch per map
    task.  A customer is listed when its estimate reaches 95% of the
    threshold, which keeps every true heavy customer and no customer below
    90% of the threshold.
    """
    level1 = (
        orders.select("customer_id", (F.spark_partition_id() % buckets).alias("_bucket"))
        .groupBy("_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.expr(f"approx_top_k_accumulate(customer_id, {tracked})").alias("_sketch"),
        )
    )
    keep = int(2 / share) + 1
    merged = level1.agg(
        F.sum("_n").alias("_n"),
        F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"),
    ).select("_n", F.expr(f"approx_top_k_estimate(_sketch, {keep})").alias("_top"))
    return (
        merged.select("_n", F.explode("_top").alias("_item"))
        .select(
            F.col("_item.item").cast("long").alias("customer_id"),
            F.col("_item.count").cast("long").alias("approx_orders"),
            "_n",
        )
        .where(F.col("approx_orders") >= F.lit(0.95 * share) * F.col("_n"))
        .select("customer_id", "approx_orders")
    )


# --- daily series -------------------------------------------------------------------


def daily_order_anomalies(orders: DataFrame, window_days: int = 28, limit: float = 3.0):
    """Days whose order total is more than ``limit`` trailing deviations off.

    The window runs over the daily totals (one row per day), not over rows.
    """
    per_day = _by_written_day(orders, [], [F.count(F.lit(1)).alias("orders_totals")])
    series = fill_calendar(per_day, "snapshot_date", ["orders_totals"])
    w = Window.orderBy("snapshot_date").rowsBetween(-window_days, -1)
    full = F.count(F.lit(1)).over(w) == window_days
    mean = F.when(full, F.avg("orders_totals").over(w))
    std = F.when(full, F.stddev_samp("orders_totals").over(w))
    out = series.select(
        "snapshot_date",
        "orders_totals",
        mean.cast("double").alias("trailing_mean"),
        std.cast("double").alias("trailing_std"),
    )
    z = F.when(
        F.col("trailing_std") != 0,
        (F.col("orders_totals") - F.col("trailing_mean")) / F.col("trailing_std"),
    )
    return out.withColumn("z_score", z).withColumn(
        "anomaly", F.coalesce(F.abs(F.col("z_score")) > limit, F.lit(False))
    )


def orders_rolling_7day(orders: DataFrame) -> DataFrame:
    """Per day and known type code: the day's orders and the 7-day sum."""
    per_day = _by_written_day(orders, ["order_type_id"], [F.count(F.lit(1)).alias("day_orders")])
    series = fill_calendar(
        per_day, "snapshot_date", ["day_orders"], key=("order_type_id", [1, 2, 3, 4, 5])
    )
    w = Window.partitionBy("order_type_id").orderBy("snapshot_date").rowsBetween(-6, 0)
    return series.select(
        "snapshot_date",
        F.col("order_type_id").cast("int"),
        "day_orders",
        F.sum("day_orders").over(w).cast("long").alias("rolling_orders"),
    )


def orders_monthly_by_type(orders: DataFrame) -> DataFrame:
    return _by_written_day(
        orders,
        ["order_type_id"],
        [F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers")],
        day_col="month",
    )


def top_customers_daily(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by orders per day (ties to the smaller id).

    The rank filter becomes a per-partition group limit before the shuffle,
    so each day's window sees at most ``top`` rows per task.
    """
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("orders"), F.asc("customer_id"))
    return (
        _per_day_customer(orders)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("snapshot_date", F.col("rank").cast("int"), "customer_id", "orders")
    )


def hot_customer_share(orders: DataFrame) -> DataFrame:
    """Per day: total orders, the top customer (smallest id on ties), its share."""
    best = F.min(F.struct((-F.col("orders")).alias("neg"), F.col("customer_id"))).alias("_best")
    return (
        _per_day_customer(orders)
        .groupBy("snapshot_date")
        .agg(F.sum("orders").cast("long").alias("orders_totals"), best)
        .select(
            "snapshot_date",
            "orders_totals",
            F.col("_best.customer_id").alias("top_customer_id"),
            (-F.col("_best.neg")).cast("long").alias("top_customer_orders"),
        )
        .withColumn("top_share", F.col("top_customer_orders") / F.col("orders_totals"))
    )


# Output column per order type code of the lifetime pivot.
PIVOT_COLUMNS = {
    1: "shipping_orders",
    2: "testing_orders",
    3: "packaging_orders",
    4: "delivering_orders",
    5: "provisioning_orders",
}


def customer_order_type_pivot(orders: DataFrame) -> DataFrame:
    """One wide row per customer: lifetime orders per type code."""
    code = F.col("order_type_id")
    known = F.coalesce(code.between(1, 5), F.lit(False))
    return orders.groupBy("customer_id").agg(
        *[F.count_if(code == k).alias(name) for k, name in PIVOT_COLUMNS.items()],
        F.count_if(~known).alias("other_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )


# --- inventory --------------------------------------------------------------------------


def inventory_location_status_matrix(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("inventory_location_id", "inventory_product_status_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("inventory_product_id").alias("items"),
    )


def inventory_activation_rate(inventory: DataFrame) -> DataFrame:
    """Share of distinct items with a connected row, per site and type code."""
    per_item = inventory.groupBy(
        "inventory_location_id", "product_type_id", "inventory_product_id"
    ).agg(F.max(F.col("inventory_product_status_id") == 6).alias("_connected"))
    return (
        per_item.groupBy("inventory_location_id", "product_type_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.coalesce(F.col("_connected"), F.lit(False))).alias("connected"),
        )
        .withColumn("rate", F.col("connected") / F.col("items"))
    )


def inventory_cumulative_by_location(inventory: DataFrame) -> DataFrame:
    """Items created per site and UTC day, with the running total per site."""
    per_day = (
        inventory.withColumn("snapshot_date", tt.instant_day("created_at"))
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("inventory_location_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("day_items"))
    )
    w = (
        Window.partitionBy("inventory_location_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.withColumn("cumulative_items", F.sum("day_items").over(w).cast("long"))


# --- looking at the orders source -------------------------------------------------------


def orders_preview(orders: DataFrame, rows: int = 10) -> DataFrame:
    """A repeatable preview: the first rows by the MD5 of the order id text.

    ``orderBy().limit()`` runs as a top-k per task, then a merge of those.
    """
    order = [
        F.md5(F.col("order_id").cast("string")),
        F.col("order_id"),
        F.col("received_at"),
        F.col("order_type_id"),
        F.col("order_type"),
        F.col("order_creation"),
    ]
    top = orders.orderBy(*order).limit(rows)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def orders_sample(orders: DataFrame, seed: int = 0) -> DataFrame:
    """A seeded Bernoulli half sample, each row (and each repeat) on its own."""
    return orders.sample(withReplacement=False, fraction=0.5, seed=seed)


# Reference SQL (DuckDB) for the exact activity queries; the tests compare the
# Spark jobs with these on the same tables.
_W = tt.duckdb_written_day
_I = tt.duckdb_instant
_D = tt.duckdb_instant_day
_TRIM = tt.DUCKDB_TRIMMED

LEAD_FIRST_ORDER_SQL = f"""
WITH acc AS (
  SELECT customer_id, bool_or(lower({_TRIM.replace('{c}', 'status')}) = 'lead') AS lead,
         min({_W('created_at')}) AS signup_day
  FROM customer_accounts GROUP BY customer_id),
ord AS (
  SELECT customer_id, min({_I('order_creation')}) AS first_order_at, count(*) AS orders
  FROM order_records GROUP BY customer_id)
SELECT acc.customer_id, signup_day, first_order_at, orders
FROM acc JOIN ord USING (customer_id) WHERE lead AND first_order_at IS NOT NULL
"""

SIGNUP_TO_FIRST_ORDER_LAG_SQL = f"""
WITH s AS (SELECT customer_id, min({_W('created_at')}) AS d FROM customer_accounts
           GROUP BY customer_id),
f AS (SELECT customer_id, min({_W('order_creation')}) AS d FROM order_records
      GROUP BY customer_id)
SELECT CAST(f.d - s.d AS INT) AS lag_days, count(*) AS customers
FROM s JOIN f USING (customer_id) WHERE s.d IS NOT NULL AND f.d IS NOT NULL
GROUP BY lag_days
"""

LATE_ORDER_ARRIVALS_SQL = f"""
WITH e AS (SELECT {_D('order_creation')} AS snapshot_date,
                  epoch_us(received_at) - epoch_us({_I('order_creation')}) AS delay
           FROM order_records)
SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 24 * 3600000000) AS late_24h,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_48h,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""

_DAILY = f"""
WITH d AS (SELECT {_W('order_creation')} AS snapshot_date, customer_id, order_type_id
           FROM order_records),
w AS (SELECT * FROM d WHERE snapshot_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date),
                                        INTERVAL 1 DAY))::DATE AS snapshot_date FROM w)
"""

DAILY_ORDER_ANOMALIES_SQL = (
    _DAILY
    + """,
t AS (SELECT days.snapshot_date, count(w.snapshot_date) AS orders_totals
      FROM days LEFT JOIN w USING (snapshot_date) GROUP BY days.snapshot_date),
s AS (SELECT *,
        CASE WHEN count(*) OVER p = 28 THEN avg(orders_totals) OVER p END AS trailing_mean,
        CASE WHEN count(*) OVER p = 28 THEN stddev_samp(orders_totals) OVER p END
            AS trailing_std
      FROM t WINDOW p AS (ORDER BY snapshot_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT snapshot_date, orders_totals, trailing_mean, trailing_std,
       CASE WHEN trailing_std <> 0 THEN (orders_totals - trailing_mean) / trailing_std END
           AS z_score,
       coalesce(abs(CASE WHEN trailing_std <> 0
                THEN (orders_totals - trailing_mean) / trailing_std END) > 3, false) AS anomaly
FROM s
"""
)

ORDERS_ROLLING_7DAY_SQL = (
    _DAILY
    + """,
k AS (SELECT snapshot_date, unnest([1, 2, 3, 4, 5]) AS order_type_id FROM days),
c AS (SELECT k.snapshot_date, k.order_type_id, count(w.snapshot_date) AS day_orders
      FROM k LEFT JOIN w ON w.snapshot_date = k.snapshot_date
                         AND w.order_type_id = k.order_type_id
      GROUP BY k.snapshot_date, k.order_type_id)
SELECT snapshot_date, order_type_id, day_orders,
       CAST(sum(day_orders) OVER (PARTITION BY order_type_id ORDER BY snapshot_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_orders
FROM c
"""
)

ORDERS_MONTHLY_BY_TYPE_SQL = (
    _DAILY
    + """
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, order_type_id,
       count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM w GROUP BY ALL
"""
)

TOP_CUSTOMERS_DAILY_SQL = (
    _DAILY
    + """,
c AS (SELECT snapshot_date, customer_id, count(*) AS orders FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                     ORDER BY orders DESC, customer_id) AS INT) AS rank FROM c)
SELECT snapshot_date, rank, customer_id, orders FROM r WHERE rank <= 10
"""
)

HOT_CUSTOMER_SHARE_SQL = (
    _DAILY
    + """,
c AS (SELECT snapshot_date, customer_id, count(*) AS orders FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                ORDER BY orders DESC, customer_id) AS rn,
             sum(orders) OVER (PARTITION BY snapshot_date) AS orders_totals FROM c)
SELECT snapshot_date, CAST(orders_totals AS BIGINT) AS orders_totals,
       customer_id AS top_customer_id, orders AS top_customer_orders,
       orders / orders_totals AS top_share
FROM r WHERE rn = 1
"""
)

CUSTOMER_ORDER_TYPE_PIVOT_SQL = """
SELECT customer_id,
       count(*) FILTER (WHERE order_type_id = 1) AS shipping_orders,
       count(*) FILTER (WHERE order_type_id = 2) AS testing_orders,
       count(*) FILTER (WHERE order_type_id = 3) AS packaging_orders,
       count(*) FILTER (WHERE order_type_id = 4) AS delivering_orders,
       count(*) FILTER (WHERE order_type_id = 5) AS provisioning_orders,
       count(*) FILTER (WHERE NOT coalesce(order_type_id BETWEEN 1 AND 5, false))
           AS other_orders,
       count(*) AS total_orders
FROM order_records GROUP BY customer_id
"""

INVENTORY_LOCATION_STATUS_MATRIX_SQL = """
SELECT inventory_location_id, inventory_product_status_id, count(*) AS rows,
       count(DISTINCT inventory_product_id) AS items
FROM inventory_products GROUP BY ALL
"""

INVENTORY_ACTIVATION_RATE_SQL = """
WITH i AS (SELECT inventory_location_id, product_type_id, inventory_product_id,
                  bool_or(inventory_product_status_id = 6) AS connected
           FROM inventory_products GROUP BY ALL)
SELECT inventory_location_id, product_type_id, count(*) AS items,
       count(*) FILTER (WHERE connected) AS connected,
       count(*) FILTER (WHERE connected) / count(*) AS rate
FROM i GROUP BY ALL
"""

INVENTORY_CUMULATIVE_BY_LOCATION_SQL = f"""
WITH d AS (SELECT inventory_location_id, {_D('created_at')} AS snapshot_date, count(*) AS day_items
           FROM inventory_products WHERE {_D('created_at')} IS NOT NULL GROUP BY ALL)
SELECT inventory_location_id, snapshot_date, day_items,
       CAST(sum(day_items) OVER (PARTITION BY inventory_location_id ORDER BY snapshot_date)
            AS BIGINT) AS cumulative_items
FROM d
"""

ORDERS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5(CAST(order_id AS VARCHAR)), order_id, received_at,
            order_type_id, order_type, order_creation) AS INT) AS rank,
       order_id, customer_id, order_creation, order_type, order_type_id, received_at
FROM order_records
ORDER BY rank LIMIT 10
"""
