"""The paged REST data source, with an in-memory fetch function standing in
for the service.  The records and faults are made up for the test."""

from __future__ import annotations

import json

import pytest
from daypanel.sources.rest_source import RestPagesDataSource

RECORDS = [
    {"order_id": i, "customer_id": 1001 if i % 3 else i, "order_creation": "2024-01-15T10:00:00Z",
     "order_type": "Shipping", "order_type_id": 1}
    for i in range(250)
]


def pages_of(records, failing=()):
    """A fetch function serving ``records`` in ranges; ranges starting at a
    position in ``failing`` answer 503."""

    def fetch(url, first, last, headers):
        assert headers == {"apikey": "test-key-made-up"}
        if first in failing:
            return 503, '{"message": "unavailable"}', None
        return 200, json.dumps(records[first:last + 1]), len(records)

    return fetch


def read(spark, fetch, **options):
    spark.dataSource.register(RestPagesDataSource.using(fetch))
    reader = spark.read.format("rest_pages").option("url", "http://service.invalid/orders_view")
    reader = reader.option("source", "orders_view").option("fetch_id", 7)
    reader = reader.option("header.apikey", "test-key-made-up")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def test_pages_are_read_in_parallel_blocks(spark):
    pages = read(spark, pages_of(RECORDS), page_size=100, pages_per_task=1)
    assert pages.rdd.getNumPartitions() == 3
    rows = sorted((r.page_no, r.range_start, r.declared_total, r.status_code) for r in pages.collect())
    assert rows == [(0, 0, 250, 200), (1, 100, 250, 200), (2, 200, 250, 200)]


def test_missing_total_is_an_error(spark):
    def fetch(url, first, last, headers):
        return 200, json.dumps(RECORDS[first : last + 1]), None

    with pytest.raises(Exception, match="names no total"):
        read(spark, fetch).count()


def test_pages_are_asked_for_in_key_order(spark):
    def fetch(url, first, last, headers):
        assert url.endswith("/orders_view?order=order_id.asc")
        return 200, json.dumps(RECORDS[first : last + 1]), len(RECORDS)

    assert read(spark, fetch, order_by="order_id").count() == 3
