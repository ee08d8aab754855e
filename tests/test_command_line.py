"""The command line runs a job over a table folder and writes its result."""

from __future__ import annotations

import os

from conftest import scale_dir
from daypanel.__main__ import job_names, main


def test_cli_writes_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counters")
    assert main(["orders_counters", "--tables", scale_dir("sf0.01"), "--as-of", "2024-01-15",
                 "--output", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row["orders_totals"] == 186


def test_cli_lists_the_dashboard_jobs():
    names = job_names()
    for name in ("refresh_all_dashboards", "orders_dashboard_refresh", "support_dashboard_refresh",
                 "inventory_dashboard_refresh", "customer_dashboard_refresh"):
        assert name in names
    assert "snapshot_store" not in names
