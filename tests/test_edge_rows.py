"""Hand-written edge rows: offsets, codes that disagree with labels, unknown
types, repeated ids and malformed dates.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from daypanel.operators import quality as qa
from daypanel.sources.schemas import (
    CUSTOMER_ACCOUNTS_SCHEMA,
    INVENTORY_PRODUCTS_SCHEMA,
    ORDER_RECORDS_SCHEMA,
)

DAY = "2024-01-15"

INVENTORY_ROWS = [
    (1, "first instant", "Gateway", 1, "North", 1, "Connected", 6, "2024-01-15T00:00:00+00:00"),
    (2, "active by label only", "Gateway", 1, "North", 1, "Connected", 1,
     "2024-01-15T23:59:59.999999+00:00"),
    (3, "plain", "SIM", 2, "South", 2, "Connected", 6, "2024-01-15T10:00:00+00:00"),
    (4, "lower-case label", "sim", 2, "South", 2, "Stocked", 1, "2024-01-15T10:00:00+00:00"),
    (5, "active by label only", "Bundle", 3, "North", 1, "Connected", 1,
     "2024-01-15T10:00:00+00:00"),
    (6, "bundle with gateway code", "Bundle", 1, "South", 2, "Stocked", 1,
     "2024-01-15T10:00:00+00:00"),
    (7, "breakdown only", "SIM", 2, "West", 3, "Connected", 6, "2024-01-15T23:30:00-06:00"),
    (8, "counters only", "Gateway", 1, "West", 3, "Connected", 6, "2024-01-14T23:30:00-06:00"),
    (9, "null date", "Gateway", 1, "North", 1, "Connected", 6, None),
    (10, "next day", "SIM", 2, "North", 1, "Connected", 6, "2024-01-16T00:00:00+00:00"),
]

ORDER_ROWS = [
    (1, 10, "2024-01-15T08:00:00+00:00", "Shipping", 1),
    (2, 10, "2024-01-15T09:00:00+00:00", "Shipping", 1),
    (3, 10, "2024-01-15T10:00:00", "Testing", 2),
    (4, 20, "2024-01-15", "Packaging", 3),
    (5, 20, "2024-01-15T11:00:00+00:00", "Delivering", 4),
    (6, 30, "2024-01-15T23:30:00-06:00", "Provisioning", 5),
    (7, 30, "2024-01-15T12:00:00+00:00", "Return", 9),
    (8, 40, "2024-01-14T23:59:59+00:00", "Shipping", 1),
    (9, 40, "not a date", "Shipping", 1),
]

CUSTOMER_ROWS = [
    (2, "2024-01-15T08:00:00+00:00", "Test", "Two", "Active"),
    (1, "2024-01-15T09:00:00+00:00", "Test", "One", "Active"),
    (3, "2024-01-15T10:00:00+00:00", "Test", "Three", "Lead"),
    (3, "2024-01-15T10:00:00+00:00", "Test", "Three", "Lead"),
    (4, "2024-01-15T11:00:00+00:00", "Test", "Four", "active"),
    (5, "2024-01-14T11:00:00+00:00", "Test", "Five", "Active"),
]


def inventory_frame(spark):
    return spark.createDataFrame(INVENTORY_ROWS, INVENTORY_PRODUCTS_SCHEMA)


def orders_frame(spark):
    rows = [r + (None,) for r in ORDER_ROWS]
    return spark.createDataFrame(rows, ORDER_RECORDS_SCHEMA)


def customers_frame(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, CUSTOMER_ACCOUNTS_SCHEMA)


def _doc(row_df, names):
    r = row_df.collect()[0].asDict(recursive=True)

    def plain(v):
        if isinstance(v, list):
            return [plain(x) for x in v]
        if isinstance(v, dict):
            return [plain(x) for x in v.values()]
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return v

    return {n: plain(r[n]) for n in names}


def test_versions_of_frequent_and_null_order_ids(spark):
    first, later = dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 16)
    row = ("Shipping", 1, first)
    rows = [(n, 10, None, *row) for n in range(20_000)]
    rows += [(7, 10, None, *row)] * 5_000 + [(7, n, None, "Testing", 2, later) for n in range(5_000)]
    rows += [(None, 10, None, *row)] * 2 + [(None, None, None, None, None, None)]
    rows += [(8, 10, "", *row), (9, 10, None, *row)]
    found = qa.order_version_conflicts(spark.createDataFrame(rows, ORDER_RECORDS_SCHEMA))
    assert {row["order_id"]: tuple(row)[1:4] for row in found.collect()} == {
        7: (5_001, 10_001, [1, 2]), None: (2, 3, [1]), 8: (2, 2, [1]),
    }
    assert found.where("order_id = 7").select("first_received_at", "last_received_at").first() == (first, later)
