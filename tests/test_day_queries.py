"""One-day counters and breakdowns against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import duck_for
from daypanel import jobs
from daypanel.operators import breakdowns as bd
from daypanel.operators import counters as ct
from helpers import assert_same, with_day

CASES = [
    (jobs.orders_counters, ct.ORDERS_COUNTERS_SQL),
    (jobs.inventory_counters, ct.INVENTORY_COUNTERS_SQL),
    (jobs.customer_counters, ct.CUSTOMER_COUNTERS_SQL),
    (jobs.inventory_by_location, bd.INVENTORY_BY_LOCATION_SQL),
    (jobs.sims_by_location, bd.SIMS_BY_LOCATION_SQL),
    (jobs.gateways_by_location, bd.GATEWAYS_BY_LOCATION_SQL),
    (jobs.orders_per_customer, bd.ORDERS_PER_CUSTOMER_SQL),
    (jobs.orders_per_customer_type, bd.ORDERS_PER_CUSTOMER_TYPE_SQL),
    (jobs.orders_by_client, bd.ORDERS_BY_CLIENT_SQL),
    (jobs.customers_by_status, bd.CUSTOMERS_BY_STATUS_SQL),
    (jobs.new_customer_ids, bd.NEW_CUSTOMER_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("day", ["2024-01-15", "2024-03-10"])
def test_matches_reference(spark, job, sql, folder, day):
    from conftest import scale_dir

    tables = scale_dir(folder)
    df = job(spark, tables, day)
    assert_same(df, duck_for(tables), with_day(sql, day))


def test_day_without_rows_gives_zeros(spark, sf001):
    row = jobs.orders_counters(spark, sf001, "1999-01-01").collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0, 0)]
    assert jobs.orders_by_client(spark, sf001, "1999-01-01").count() == 0
