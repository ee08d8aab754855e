"""REST page ingest, quarantine, completeness and contract counts.

The pages below are made up for the test: one source, a clean fetch, a fetch
with a text id, a float id, a JSON null and a missing key, a fetch with a
failed page and a retried page, and a body that is not JSON."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from daypanel import jobs
from daypanel.sources.schemas import  SOURCES

SPECS = list(SOURCES.values())
T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def order(i, **over):
    rec = {
        "order_id": i,
        "customer_id": 10 + i,
        "order_creation": "2024-01-15T10:00:00+00:00",
        "order_type": "Provisión",
        "order_type_id": 5,
    }
    rec.update(over)
    return rec


def page(rid, fetch, page_no, records, status=200, declared=None, body=None):
    text = body if body is not None else json.dumps(records, ensure_ascii=bool(rid % 2))
    return (rid, fetch, "orders_view", page_no, page_no * 100, declared, status, T0, text)


PAGES = [
    # fetch 1: clean, two pages, declared total right
    page(1, 1, 0, [order(1), order(2)], declared=3),
    page(2, 1, 1, [order(3, extra_key="x")], declared=3),
    # fetch 2: a text id, a float id, a null and a missing key
    page(3, 2, 0, [order(4, order_id="4"), order(5, customer_id=15.0)]),
    page(4, 2, 1, [order(6, order_type=None), {k: v for k, v in order(7).items() if k != "order_type_id"}]),
    # fetch 3: page 1 failed first, then retried; page 0 repeated
    page(5, 3, 0, [order(8)], declared=2),
    page(6, 3, 1, [], status=503, declared=2, body='{"error": "unavailable"}'),
    page(7, 3, 1, [order(9)], declared=2),
    page(8, 3, 0, [order(99)], declared=2),
    # fetch 4: not JSON
    page(9, 4, 0, [], body="not json"),
    # fetch 5: page 1 missing, only visible through the declared total
    page(10, 5, 0, [order(10)], declared=2),
]

SCHEMA = (
    "response_id bigint, fetch_id bigint, source string, page_no int, range_start bigint, "
    "declared_total bigint, status_code int, fetched_at timestamp, body string"
)


@pytest.fixture
def folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(os.path.join(path, "api_responses.parquet"))
    return path


def test_ingest_takes_only_whole_valid_fetches(spark, folder):
    rows = jobs.orders_response_ingest(spark, folder).orderBy("fetch_id", "page_no", "position")
    got = [(r.fetch_id, r.page_no, r.position, r.order_id, r.order_type) for r in rows.collect()]
    assert got == [
        (1, 0, 0, 1, "Provisión"),
        (1, 0, 1, 2, "Provisión"),
        (1, 1, 0, 3, "Provisión"),
        (3, 0, 0, 8, "Provisión"),
        (3, 1, 0, 9, "Provisión"),
    ]


def test_quarantine_lists_every_fault(spark, folder):
    got = sorted(
        (r.response_id, r.position, r.column_name, r.reason)
        for r in jobs.response_quarantine(spark, folder).collect()
    )
    assert got == [
        (3, 0, "order_id", "type"),
        (3, 1, "customer_id", "type"),
        (4, 0, "order_type", "null"),
        (4, 1, "order_type_id", "missing"),
        (6, None, None, "status"),
        (9, None, None, "bad_json"),
    ]


def test_completeness(spark, folder):
    got = {
        r.fetch_id: (r.pages, r.repeated_pages, r.failed_pages, r.missing_pages, r.records,
                     r.declared_total, r.complete)
        for r in jobs.response_page_completeness(spark, folder).collect()
    }
    assert got == {
        1: (2, 0, 0, 0, 3, 3, True),
        2: (2, 0, 0, 0, 4, None, True),
        3: (2, 2, 0, 0, 2, 2, True),
        4: (1, 0, 0, 0, 0, None, True),
        5: (1, 0, 0, 0, 1, 2, False),
    }
