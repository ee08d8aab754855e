"""From raw REST pages to stored dashboards, for many fetches at once.

Each fetch reports on the UTC day on which it was read.  Of several accepted fetches of
a day, the latest one gives the day's dashboard row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.plans.dashboards import as_document, as_stored, dashboard_rows
from daypanel.plans.store import SnapshotStore
from daypanel.sources import rest_pages as rp
from daypanel.sources.schemas import INVENTORY_DASHBOARD, DashboardSpec


def fetches_by_day(pages: DataFrame, dash: DashboardSpec) -> DataFrame:
    """The fetch that counts for each reporting day: snapshot_date, fetch_id, source_rows."""
    return (
        rp.accepted_fetches(pages, dash.source)
        .where("records > 0")
        .groupBy(tt.utc_day("fetched_at").alias("snapshot_date"))
        .agg(F.max(F.struct("fetched_at", "fetch_id", "records")).alias("_last"))
        .select("snapshot_date", "_last.fetch_id", F.col("_last.records").alias("source_rows"))
    )


def fetched_rows(pages: DataFrame, dash: DashboardSpec, fetches: DataFrame) -> DataFrame:
    """The dashboard row of each of ``fetches``, from its own records alone."""
    column = dash.source.time_column
    records = rp.ingest(pages, dash.source, fetches).join(F.broadcast(fetches), "fetch_id")
    on = lambda day: F.coalesce(day == F.col("snapshot_date"), F.lit(False))
    instant = on(tt.instant_day(column)) if dash.name == INVENTORY_DASHBOARD.name else F.lit(False)
    return dashboard_rows(dash, records.withColumns({"_written": on(tt.written_day(column)), "_instant": instant}))


def refresh_from_pages(pages: DataFrame, dash: DashboardSpec, store: SnapshotStore) -> DataFrame:
    """Store the dashboard rows of all accepted fetches and return them as documents.

    The list of fetches, one a day at most, passes through the driver.
    """
    chosen = fetches_by_day(pages, dash).collect()
    fetches = pages.sparkSession.createDataFrame(chosen, "snapshot_date date, fetch_id long, source_rows long")
    rows = fetched_rows(pages, dash, fetches)
    store.merge(as_stored(dash, rows), [row["snapshot_date"] for row in chosen])
    return as_document(dash, rows).join(F.broadcast(fetches), "snapshot_date").select(
        "dashboard", "snapshot_date", "fetch_id", "source_rows", "document"
    )
