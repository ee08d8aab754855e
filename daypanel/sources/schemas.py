"""Fixed schemas of the three sources and of the stored dashboard rows.

Sources are never read with an inferred schema: a table whose columns differ
in name or type from these is rejected before any dashboard is computed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ORDER_RECORDS = "order_records"
INVENTORY_PRODUCTS = "inventory_products"
CUSTOMER_ACCOUNTS = "customer_accounts"

ORDER_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_creation", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("order_type_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INVENTORY_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("inventory_product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("product_type_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("inventory_location_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("inventory_product_status_id", T.IntegerType()),
        T.StructField("created_at", T.StringType()),
    ]
)

CUSTOMER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


# Raw pages of the REST sources, one row per fetched page.
API_RESPONSES = "api_responses"
API_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("range_start", T.LongType()),
        T.StructField("declared_total", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class SourceSpec:
    """A source table: its name, fixed schema, columns that may be null and
    the column holding its creation time text."""

    table: str
    schema: T.StructType
    optional: tuple[str, ...]
    time_column: str

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.optional]

    @property
    def key(self) -> str:
        return self.schema.fields[0].name


ORDERS_SOURCE = SourceSpec(ORDER_RECORDS, ORDER_RECORDS_SCHEMA, ("received_at",), "order_creation")
INVENTORY_SOURCE = SourceSpec(
    INVENTORY_PRODUCTS, INVENTORY_PRODUCTS_SCHEMA, ("created_at",), "created_at"
)
CUSTOMERS_SOURCE = SourceSpec(CUSTOMER_ACCOUNTS, CUSTOMER_ACCOUNTS_SCHEMA, (), "created_at")

SOURCES = {s.table: s for s in (INVENTORY_SOURCE, ORDERS_SOURCE, CUSTOMERS_SOURCE)}

# Element types of the nested dashboard payloads, fields in stored order.
LOCATION_ELEMENT = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("count_per_location_and_type", T.LongType()),
    ]
)
ORDERS_BY_CLIENT_ELEMENT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("count_per_order_type", T.LongType()),
    ]
)
NEW_CUSTOMERS_ELEMENT = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("customer_ids", T.ArrayType(T.LongType())),
    ]
)


@dataclass(frozen=True)
class DashboardSpec:
    """A dashboard: its name, source, snapshot table, counters and payloads."""

    name: str
    source: SourceSpec
    snapshot_table: str
    counters: tuple[str, ...]
    payloads: tuple[tuple[str, T.StructType], ...]

    @property
    def snapshot_schema(self) -> T.StructType:
        fields = [
            T.StructField("id", T.LongType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("snapshot_date", T.DateType()),
        ]
        fields += [T.StructField(c, T.LongType()) for c in self.counters]
        fields += [T.StructField(p, T.StringType()) for p, _ in self.payloads]
        return T.StructType(fields)


INVENTORY_DASHBOARD = DashboardSpec(
    "inventory",
    INVENTORY_SOURCE,
    "inventory_snapshots",
    (
        "gateway_totals",
        "gateway_actives",
        "sims_total",
        "sims_actives",
        "bundles_total",
        "bundles_active",
    ),
    (
        ("bundle_location", LOCATION_ELEMENT),
        ("sims_location", LOCATION_ELEMENT),
        ("gateway_location", LOCATION_ELEMENT),
    ),
)
ORDERS_DASHBOARD = DashboardSpec(
    "orders",
    ORDERS_SOURCE,
    "order_snapshots",
    (
        "orders_totals",
        "shipping_totals",
        "testing_totals",
        "packaging_totals",
        "delivering_totals",
        "provisioning_totals",
    ),
    (("orders_by_client", ORDERS_BY_CLIENT_ELEMENT),),
)
CUSTOMERS_DASHBOARD = DashboardSpec(
    "customers",
    CUSTOMERS_SOURCE,
    "customer_snapshots",
    ("customers_totals", "active_totals", "lead_totals"),
    (("new_customers_id", NEW_CUSTOMERS_ELEMENT),),
)

DASHBOARDS = {d.name: d for d in (INVENTORY_DASHBOARD, ORDERS_DASHBOARD, CUSTOMERS_DASHBOARD)}
