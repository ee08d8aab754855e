"""Current orders from streamed REST pages: equal to reference SQL in any order of arrival."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_for, scale_dir
from daypanel import jobs
from daypanel.plans import growing
from daypanel.plans.store import Commits
from daypanel.streaming import order_pages as op
from helpers import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, folder, scratch_dir):
    tables = scale_dir(folder)
    found = jobs.orders_page_stream(spark, tables, scratch_dir)
    assert_same(found, duck_for(tables), op.ORDERS_PAGE_STREAM_SQL)
    again = jobs.orders_page_stream(spark, tables, scratch_dir)
    assert_same(again, duck_for(tables), op.ORDERS_PAGE_STREAM_SQL)


def test_pages_in_parts_with_a_stop(spark, scratch_dir, monkeypatch):
    """The newest pages arrive first; one batch stops before its commit and is replayed."""
    monkeypatch.setattr(growing, "MOST_PARTS", 2)
    source = scale_dir("odd")
    pages = jobs.api_responses(spark, source)
    folder, state = os.path.join(scratch_dir, "pages"), os.path.join(scratch_dir, "state")
    tables = growing.GrowingTables(spark, os.path.join(state, "tables"))

    def run():
        op.start(spark, f"{folder}/*", tables, os.path.join(state, "checkpoint")).awaitTermination()

    for part in (3, 2, 1, 0):
        pages.where(F.col("response_id") % 4 == part).write.parquet(os.path.join(folder, f"part-{part}"))
        if part == 2:
            with monkeypatch.context() as stopped:
                stopped.setattr(Commits, "add", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivisionError"):
                    run()
        run()
    assert_same(op.current_orders(tables), duck_for(source), op.ORDERS_PAGE_STREAM_SQL)
    faults = jobs.response_quarantine(spark, source).where("source = 'orders_view'")
    assert spark_rows(tables.read("quarantine")) == spark_rows(faults)
