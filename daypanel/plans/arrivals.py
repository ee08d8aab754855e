"""Bringing stored orders dashboards up to date with the order rows that arrived late.

Order rows may arrive days after they were created.  A run finds the days to which the
rows since the last run belong and computes just those days anew, from all their rows.
The time up to which arrivals are stored is kept in the same commit as the days, so a
run that stopped is repeated as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.plans.dashboards import as_stored, dashboard_rows, dated_rows
from daypanel.plans.store import SnapshotStore
from daypanel.sources.schemas import ORDERS_DASHBOARD, ORDERS_SOURCE
from daypanel.sources.tables import SourceValidationError, null_row_flag

MARK = "orders_arrived_until"


def refresh_arrivals(orders: DataFrame, store: SnapshotStore, since=None, until=None) -> dict[dt.date, int]:
    """Store the dashboard of every day that has rows with since < received_at <= until.

    ``since`` defaults to where the last run ended (at first, to the beginning of time),
    ``until`` to the latest arrival.  Returns the number of new rows by day.  A null in a
    required column of any row raises, and nothing is written.
    """
    last = store.mark(MARK)
    start = tt.utc_micros(since) if since is not None else int(last) if last is not None else None
    arrived = F.unix_micros("received_at")
    new = arrived.isNotNull()
    if start is not None:
        new &= arrived > start
    if until is not None:
        new &= arrived <= tt.utc_micros(until)
    # One scan checks all rows and counts the new ones: a row for each day that has any.
    found = (
        tt.with_written_day(orders, "order_creation", "_day")
        .groupBy(F.when(new, F.col("_day")).alias("day"))
        .agg(
            F.count_if(null_row_flag(ORDERS_SOURCE)).alias("nulls"),
            F.count(F.lit(1)).alias("rows"),
            F.max(F.when(new, arrived)).alias("latest"),
        )
        .collect()
    )
    if sum(row["nulls"] for row in found):
        raise SourceValidationError(f"{ORDERS_SOURCE.table}: source holds nulls in required columns")
    days = {row["day"]: row["rows"] for row in found if row["day"]}
    latest = max((row["latest"] for row in found if row["latest"] is not None), default=start)
    end = tt.utc_micros(until) if until is not None else latest
    if end is None:
        return {}
    values = []
    if days:
        known = orders.where(F.col("received_at") <= tt.at_micros(end))
        rows = dated_rows(ORDERS_DASHBOARD, known, min(days), max(days))
        values = dashboard_rows(ORDERS_DASHBOARD, rows.where(F.col("snapshot_date").isin(list(days))))
        values = as_stored(ORDERS_DASHBOARD, values)
    store.merge(values, list(days), {MARK: str(end)})
    return days
