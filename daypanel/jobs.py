"""Runnable jobs over a table folder.

Each job takes a Spark session and the folder holding the Parquet tables
(``<folder>/<table>.parquet``), reads what it needs with the fixed schemas,
and returns a DataFrame.  Jobs that store dashboard rows also write to the
snapshot store (see ``daypanel.plans.store``), whose location is
a folder in ``spark.daypanel.storeDir`` or in the shared ``spark.checkpoint.dir``.

Day parameters default to the session's reporting day
(``spark.daypanel.asOf``, else today in UTC); range parameters default to the
earliest and latest day present.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.operators import activity as ac
from daypanel.operators import breakdowns as bd
from daypanel.operators import counters as ct
from daypanel.operators import forecast as fc
from daypanel.operators import quality as qa
from daypanel.operators import rolling_customers as rc
from daypanel.operators import snapshots as sn
from daypanel.operators import timelines as tl
from daypanel.plans import dashboards as db
from daypanel.plans import publish as pb
from daypanel.plans.arrivals import refresh_arrivals
from daypanel.plans.growing import GrowingTables
from daypanel.plans.refresh import check_source, decoded_rows, refresh, refresh_loaded, stored_row
from daypanel.plans.rest_refresh import refresh_from_pages
from daypanel.plans.store import SnapshotStore, TableSet, default_store_dir
from daypanel.session import reporting_day
from daypanel.sources.schemas import (
    API_RESPONSES,
    API_RESPONSES_SCHEMA,
    CUSTOMERS_DASHBOARD,
    CUSTOMERS_SOURCE,
    DASHBOARDS,
    INVENTORY_DASHBOARD,
    INVENTORY_SOURCE,
    ORDERS_DASHBOARD,
    ORDERS_SOURCE,
    SOURCES,
    DashboardSpec,
)
from daypanel.sources import day_load as dl
from daypanel.sources import rest_pages as rp
from daypanel.streaming import order_counters as oc
from daypanel.streaming import order_pages as op
from daypanel.sources.tables import conform, read_source, read_stored_snapshots, table_path

Day = dt.date | str | None


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order rows, with the fixed schema enforced."""
    return read_source(spark, tables_dir, ORDERS_SOURCE)


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory rows, with the fixed schema enforced."""
    return read_source(spark, tables_dir, INVENTORY_SOURCE)


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer account rows, with the fixed schema enforced."""
    return read_source(spark, tables_dir, CUSTOMERS_SOURCE)


def _source(spark: SparkSession, tables_dir: str, dash: DashboardSpec) -> DataFrame:
    return read_source(spark, tables_dir, dash.source)


# --- counters ----------------------------------------------------------------


def inventory_counters(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The six inventory counters of one UTC instant day."""
    return ct.inventory_counters(inventory(spark, tables_dir), reporting_day(spark, as_of))


def orders_counters(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The six order counters of one written day."""
    return ct.orders_counters(orders(spark, tables_dir), reporting_day(spark, as_of))


def customer_counters(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The three customer counters of one written day."""
    return ct.customer_counters(customers(spark, tables_dir), reporting_day(spark, as_of))


def inventory_daily_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Inventory counters for every day of a range, zeros on empty days."""
    return ct.inventory_daily_backfill(inventory(spark, tables_dir), from_date, to_date)


def orders_daily_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Order counters for every day of a range, zeros on empty days."""
    return ct.orders_daily_backfill(orders(spark, tables_dir), from_date, to_date)


def customer_daily_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Customer counters for every day of a range, zeros on empty days."""
    return ct.customer_daily_backfill(customers(spark, tables_dir), from_date, to_date)


# --- breakdowns --------------------------------------------------------------


def inventory_by_location(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's items per location and type label."""
    return bd.inventory_by_location(inventory(spark, tables_dir), reporting_day(spark, as_of))


def sims_by_location(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's items labelled exactly 'SIM', per location."""
    return bd.sims_by_location(inventory(spark, tables_dir), reporting_day(spark, as_of))


def gateways_by_location(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's items labelled exactly 'Gateway', per location."""
    return bd.gateways_by_location(inventory(spark, tables_dir), reporting_day(spark, as_of))


def orders_per_customer(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's orders per customer."""
    return bd.orders_per_customer(orders(spark, tables_dir), reporting_day(spark, as_of))


def orders_per_customer_type(spark: SparkSession, tables_dir: str, as_of: Day = None):
    """The day's orders per customer and type label."""
    return bd.orders_per_customer_type(orders(spark, tables_dir), reporting_day(spark, as_of))


def orders_by_client(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's orders per customer and type label, beside the customer's total."""
    return bd.orders_by_client(orders(spark, tables_dir), reporting_day(spark, as_of))


def customers_by_status(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """The day's new accounts per status text, with their sorted ids."""
    return bd.customers_by_status(customers(spark, tables_dir), reporting_day(spark, as_of))


def new_customer_ids(spark: SparkSession, tables_dir: str, as_of: Day = None) -> DataFrame:
    """One row per account row created on the day, with its status."""
    return bd.new_customer_ids(customers(spark, tables_dir), reporting_day(spark, as_of))


def inventory_location_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Items per written day, location and type label over a range."""
    return bd.inventory_location_backfill(inventory(spark, tables_dir), from_date, to_date)


def orders_by_client_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Orders per written day, customer and type label over a range."""
    return bd.orders_by_client_backfill(orders(spark, tables_dir), from_date, to_date)


def customers_by_status_backfill(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """New accounts per written day and status over a range, with ids."""
    return bd.customers_by_status_backfill(customers(spark, tables_dir), from_date, to_date)


# --- dashboards and the snapshot store ---------------------------------------


def snapshot_store(
    spark: SparkSession, tables_dir: str, dash: DashboardSpec, store_dir: str | None = None
) -> SnapshotStore:
    """The dashboard's store, seeded from the folder's stored rows on first use."""
    store = SnapshotStore(spark, store_dir or default_store_dir(spark, tables_dir), dash)
    if not store.exists():
        store.seed(read_stored_snapshots(spark, tables_dir, dash))
    return store


def _refresh(spark, tables_dir, dash, as_of, store_dir):
    day = reporting_day(spark, as_of)
    store = snapshot_store(spark, tables_dir, dash, store_dir)
    return refresh(_source(spark, tables_dir, dash), dash, store, day), store


def inventory_dashboard_refresh(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Store the day's inventory dashboard row and return it."""
    return _refresh(spark, tables_dir, INVENTORY_DASHBOARD, as_of, store_dir)[0].row


def orders_dashboard_refresh(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Store the day's orders dashboard row and return it."""
    return _refresh(spark, tables_dir, ORDERS_DASHBOARD, as_of, store_dir)[0].row


def support_dashboard_refresh(spark, tables_dir, as_of: Day = None, store_dir=None):
    """The support route: the orders refresh, same source, same store."""
    return orders_dashboard_refresh(spark, tables_dir, as_of, store_dir)


def customer_dashboard_refresh(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Store the day's customer dashboard row and return it."""
    return _refresh(spark, tables_dir, CUSTOMERS_DASHBOARD, as_of, store_dir)[0].row


def inventory_snapshot_upsert(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Merge the day's inventory row; return the whole stored table."""
    return _refresh(spark, tables_dir, INVENTORY_DASHBOARD, as_of, store_dir)[1].read()


def orders_snapshot_upsert(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Merge the day's orders row; return the whole stored table."""
    return _refresh(spark, tables_dir, ORDERS_DASHBOARD, as_of, store_dir)[1].read()


def customer_snapshot_upsert(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Merge the day's customer row; return the whole stored table."""
    return _refresh(spark, tables_dir, CUSTOMERS_DASHBOARD, as_of, store_dir)[1].read()


def refresh_all_dashboards(spark, tables_dir, as_of: Day = None, store_dir=None):
    """Refresh the three dashboards for one reporting day; report each one.

    The day is resolved once.  The three refreshes are independent Spark
    jobs and are submitted together, so the cluster runs them side by side;
    a failed validation fails the run (refreshes that passed stay written).
    """
    day = reporting_day(spark, as_of)
    dashes = (INVENTORY_DASHBOARD, ORDERS_DASHBOARD, CUSTOMERS_DASHBOARD)
    with ThreadPoolExecutor(max_workers=len(dashes)) as pool:
        futures = [pool.submit(_refresh, spark, tables_dir, d, day, store_dir) for d in dashes]
        results = [f.result()[0] for f in futures]
    report = [(r.dashboard, day, r.source_rows, r.written) for r in results]
    return spark.createDataFrame(
        report, "dashboard string, snapshot_date date, source_rows bigint, written boolean"
    )


def dashboard_json_export(spark, tables_dir, as_of: Day = None) -> DataFrame:
    """The day's three dashboard rows as JSON documents (sources with rows only)."""
    day = reporting_day(spark, as_of)
    docs = None
    for dash in DASHBOARDS.values():
        source = _source(spark, tables_dir, dash)
        has_rows = source.limit(1).count() > 0
        if not has_rows:
            continue
        doc = db.as_document(dash, db.dashboard_row(dash, source, day))
        docs = doc if docs is None else docs.unionByName(doc)
    if docs is None:
        return spark.createDataFrame([], "dashboard string, snapshot_date date, document string")
    return docs


# --- stored dashboard rows ---------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str, dash, store_dir=None) -> DataFrame:
    """A dashboard's stored rows: those of the snapshot store in ``store_dir``,
    or without one those of the table folder."""
    if store_dir:
        return snapshot_store(spark, tables_dir, dash, store_dir).read()
    return read_stored_snapshots(spark, tables_dir, dash)


def stored_tables(spark: SparkSession, tables_dir: str, store_dir=None) -> dict[str, DataFrame]:
    """The three stored dashboard tables, by dashboard name."""
    return {
        name: _stored(spark, tables_dir, dash, store_dir) for name, dash in DASHBOARDS.items()
    }


def snapshot_day_lookup(
    spark: SparkSession, tables_dir: str, as_of: Day = None, store_dir=None
) -> DataFrame:
    """Stored rows of one day per dashboard; ``first`` marks the one kept."""
    return sn.day_lookup(stored_tables(spark, tables_dir, store_dir), reporting_day(spark, as_of))


def snapshot_duplicate_days(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Days holding several stored rows: the kept id and the ids to drop."""
    return sn.duplicate_days(stored_tables(spark, tables_dir, store_dir))


def snapshot_missing_days(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Days without a stored row between each dashboard's first and last day."""
    return sn.missing_days(stored_tables(spark, tables_dir, store_dir))


def snapshot_counter_trend(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Day-over-day change of every stored counter, one kept row per day."""
    return sn.counter_trend(stored_tables(spark, tables_dir, store_dir), DASHBOARDS)


def orders_snapshot_drift(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Stored orders counters against the values recomputed from the rows."""
    stored = _stored(spark, tables_dir, ORDERS_DASHBOARD, store_dir)
    return sn.orders_drift(stored, orders(spark, tables_dir))


def inventory_payload_explode(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Stored inventory location payloads in long form."""
    stored = _stored(spark, tables_dir, INVENTORY_DASHBOARD, store_dir)
    return sn.explode_location_payloads(stored)


def orders_payload_explode(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Stored orders_by_client payloads in long form."""
    return sn.explode_orders_payload(_stored(spark, tables_dir, ORDERS_DASHBOARD, store_dir))


def customer_payload_explode(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Stored new-customer payloads in long form, one row per listed id."""
    return sn.explode_customers_payload(
        _stored(spark, tables_dir, CUSTOMERS_DASHBOARD, store_dir)
    )


def snapshot_dedupe(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Leave one row per day (the lowest id) in each stored table; list them."""
    tables = {}
    for name, dash in DASHBOARDS.items():
        store = snapshot_store(spark, tables_dir, dash, store_dir)
        store.dedupe()
        tables[name] = store.read().select("id", "created_at", "snapshot_date")
    return sn.labelled(tables, "id", "snapshot_date", "created_at")


def orders_snapshot_range_merge(
    spark: SparkSession, tables_dir: str, from_date: Day = None, to_date: Day = None, store_dir=None
) -> DataFrame:
    """Refresh the stored orders rows of every day of a range in one job.

    Missing bounds default to the earliest and latest written day of the
    records.  Returns the whole stored table afterwards.
    """
    source = orders(spark, tables_dir)
    store = snapshot_store(spark, tables_dir, ORDERS_DASHBOARD, store_dir)
    bounds = []
    if from_date is None or to_date is None:
        # The default range costs the day rule on every row; it rides along
        # with the validation pass, which reads every row anyway.
        day = tt.written_day("order_creation")
        bounds = [F.min(day).alias("lo"), F.max(day).alias("hi")]
    health = check_source(source, ORDERS_DASHBOARD, *bounds)
    if health["rows"] == 0:
        return store.read()
    from_date = from_date if from_date is not None else health["lo"]
    to_date = to_date if to_date is not None else health["hi"]
    if from_date is None or to_date is None:
        return store.read()
    lo, hi = tt.as_date(from_date), tt.as_date(to_date)
    values = db.orders_dashboard_rows(source, lo, hi)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    store.merge(db.as_stored(ORDERS_DASHBOARD, values), days)
    return store.read()


def orders_incremental_refresh(
    spark: SparkSession, tables_dir: str, since=None, until=None, store_dir=None
) -> DataFrame:
    """Bring the stored orders dashboards up to date with the rows that arrived since the last run.

    Returns the stored row of each day that has new rows, with their number.  Times are
    UTC; by default a run goes on from where the last one ended, up to the latest arrival.
    """
    store = snapshot_store(spark, tables_dir, ORDERS_DASHBOARD, store_dir)
    days = refresh_arrivals(orders(spark, tables_dir), store, since, until)
    new = F.broadcast(spark.createDataFrame(list(days.items()), "snapshot_date date, new_rows long"))
    stored = decoded_rows(store.read().join(new, "snapshot_date", "left_semi"), ORDERS_DASHBOARD)
    return new.join(stored, "snapshot_date")


def snapshot_store_history(
    spark: SparkSession, tables_dir: str, from_date: Day = None, to_date: Day = None, store_dir=None
) -> DataFrame:
    """Refresh all dashboards over a range of days; return every value that a refresh ever replaced.

    The range defaults to the earliest and latest stored day of the three dashboards.
    """
    stores = {d: snapshot_store(spark, tables_dir, d, store_dir) for d in DASHBOARDS.values()}
    stored = [day for store in stores.values() for day in store.days()]
    bounds = [from_date or min(stored, default=None), to_date or max(stored, default=None)]

    def refreshed(dash: DashboardSpec) -> DataFrame:
        if None not in bounds:
            lo, hi = map(tt.as_date, bounds)
            source = _source(spark, tables_dir, dash)
            days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
            if check_source(source, dash)["rows"]:
                rows = db.dashboard_rows(dash, db.dated_rows(dash, source, lo, hi))
                stores[dash].merge(db.as_stored(dash, db.with_empty_days(dash, rows, days)), days)
        return stores[dash].history().select(F.lit(dash.name).alias("dashboard"), "*")

    with ThreadPoolExecutor(len(stores)) as pool:
        first, *others = pool.map(refreshed, stores)
    for other in others:
        first = first.unionByName(other)
    return first


def hosted_dashboards_publish(
    spark: SparkSession,
    tables_dir: str,
    from_date: Day = None,
    to_date: Day = None,
    send: pb.Send | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Bring the hosted dashboard tables up to date for a range of days; return every request.

    The folder's stored dashboards are what the hosted tables hold; the range defaults to
    their earliest and latest day.  ``send`` sends one request and runs in Spark's tasks;
    without it, the requests are only listed.  Nothing is sent if a source holds a null in
    a required column.
    """
    hosted = {dash: read_stored_snapshots(spark, tables_dir, dash) for dash in DASHBOARDS.values()}
    day = tt.utc_day("created_at")
    bounds = [table.agg(F.min(day), F.max(day)).first() for table in hosted.values()]
    lo = from_date or min((low for low, _ in bounds if low), default=None)
    hi = to_date or max((high for _, high in bounds if high), default=None)
    requests = spark.createDataFrame([], pb.REQUEST)
    for dash, table in hosted.items():
        source = _source(spark, tables_dir, dash)
        if check_source(source, dash)["rows"] and lo and hi:
            requests = requests.unionByName(pb.requests(dash, source, table, tt.as_date(lo), tt.as_date(hi)))
    if send is None:
        return requests
    report = TableSet(spark, report_dir or os.path.join(default_store_dir(spark, tables_dir), "published"))
    report.replace({"requests": pb.sent(requests, send)})
    return report.read("requests")


# --- source tables by day ------------------------------------------------------


def loaded_tables(spark: SparkSession, tables_dir: str, load_dir: str | None = None) -> TableSet:
    """The folder of the source tables stored by day."""
    return TableSet(spark, load_dir or os.path.join(default_store_dir(spark, tables_dir), "days"))


def source_day_load(spark: SparkSession, tables_dir: str, load_dir: str | None = None) -> DataFrame:
    """Store the three sources split by written day; report the rows of each day."""
    tables = loaded_tables(spark, tables_dir, load_dir)
    dl.load({spec: read_source(spark, tables_dir, spec) for spec in SOURCES.values()}, tables)
    return dl.days_loaded(tables, list(SOURCES.values()))


def refresh_from_load(
    spark: SparkSession, tables_dir: str, dashboard: str, as_of: Day = None, load_dir=None, store_dir=None
) -> DataFrame:
    """Store one dashboard's row of a day, reading that day's part of the last load only."""
    dash, day = DASHBOARDS[dashboard], reporting_day(spark, as_of)
    tables = loaded_tables(spark, tables_dir, load_dir)
    store = snapshot_store(spark, tables_dir, dash, store_dir)
    if tables.read(dash.source.table).isEmpty():
        return stored_row(store, dash, day).limit(0)
    return refresh_loaded(dl.rows_of_day(tables, dash.source, day), dash, store, day)


# --- source quality ----------------------------------------------------------


def _sources(spark: SparkSession, tables_dir: str):
    return [(spec, read_source(spark, tables_dir, spec)) for spec in SOURCES.values()]


def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and null-holding rows per source; a table of another shape fails."""
    return qa.schema_check(_sources(spark, tables_dir))


def timestamp_form_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of the time texts per table (offsets, date only, malformed)."""
    return qa.time_form_audit(_sources(spark, tables_dir))


def day_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose written day and UTC instant day differ."""
    return qa.day_rule_disagreement(_sources(spark, tables_dir))


def label_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose label and code disagree (unknown code, variant, mismatch)."""
    tables = {spec.table: df for spec, df in _sources(spark, tables_dir)}
    keys = {spec.table: spec.key for spec in SOURCES.values()}
    return qa.label_code_mismatch(tables, keys)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of every label column, by trimmed lower-case form."""
    return qa.label_variants({spec.table: df for spec, df in _sources(spark, tables_dir)})


def unknown_order_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a type code outside 1-5, per code and label."""
    return qa.unknown_order_types(orders(spark, tables_dir))


def order_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered in more than one differing version."""
    return qa.order_version_conflicts(orders(spark, tables_dir))


def order_records_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: the latest received version."""
    return qa.order_records_dedupe(orders(spark, tables_dir))


def customer_accounts_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer rows with their number of copies."""
    return qa.customer_accounts_dedupe(customers(spark, tables_dir))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering customers without any account row."""
    return qa.orphan_orders(orders(spark, tables_dir), customers(spark, tables_dir))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that never placed an order."""
    return qa.customers_without_orders(customers(spark, tables_dir), orders(spark, tables_dir))


# --- activity ------------------------------------------------------------------


def lead_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that ordered: sign-up day and first order time."""
    return ac.lead_first_order(customers(spark, tables_dir), orders(spark, tables_dir))


def signup_to_first_order_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per number of days from sign-up to first order."""
    return ac.signup_to_first_order_lag(customers(spark, tables_dir), orders(spark, tables_dir))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: rows, rows later than 24 h and 48 h, largest delay."""
    return ac.late_order_arrivals(orders(spark, tables_dir))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per day."""
    return ac.approx_daily_distinct_customers(orders(spark, tables_dir))


def approx_orders_per_customer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of orders per customer per day."""
    return ac.approx_orders_per_customer_quantiles(orders(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least 1% of all orders, from a one-pass sketch."""
    return ac.approx_heavy_customers(orders(spark, tables_dir))


def daily_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose order total departs over 3 deviations from 4 weeks before."""
    return ac.daily_order_anomalies(orders(spark, tables_dir))


def orders_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and known type code: the day's orders and the 7-day sum."""
    return ac.orders_rolling_7day(orders(spark, tables_dir))


def orders_monthly_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and ordering customers per month and type code."""
    return ac.orders_monthly_by_type(orders(spark, tables_dir))


def top_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with most orders on each day."""
    return ac.top_customers_daily(orders(spark, tables_dir))


def hot_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the top customer and its share of the day's orders."""
    return ac.hot_customer_share(orders(spark, tables_dir))


def customer_order_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's lifetime orders split by type code in one row."""
    return ac.customer_order_type_pivot(orders(spark, tables_dir))


def inventory_location_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct items per site and status code."""
    return ac.inventory_location_status_matrix(inventory(spark, tables_dir))


def inventory_activation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of items with a connected row, per site and type code."""
    return ac.inventory_activation_rate(inventory(spark, tables_dir))


def inventory_cumulative_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per site and UTC creation day, with the running total."""
    return ac.inventory_cumulative_by_location(inventory(spark, tables_dir))


def orders_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable ten-row preview of the order rows."""
    return ac.orders_preview(orders(spark, tables_dir))


def orders_sample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A seeded half sample of the order rows."""
    return ac.orders_sample(orders(spark, tables_dir), seed)


# --- orders along time -------------------------------------------------------------


def orders_snapshot_in_force(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Each order row with the stored orders dashboard that was the latest when it arrived."""
    return tl.snapshots_in_force(
        orders(spark, tables_dir), _stored(spark, tables_dir, ORDERS_DASHBOARD, store_dir)
    )


def customer_order_bursts(
    spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Each customer's bursts of orders that follow each other within ``gap``."""
    return tl.order_bursts(orders(spark, tables_dir), gap)


def signup_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sign-up month, the share of accounts that order in each later month."""
    return tl.signup_cohort_activity(customers(spark, tables_dir), orders(spark, tables_dir))


def order_type_history(spark: SparkSession, tables_dir: str, until=None, store_dir=None) -> DataFrame:
    """Add the orders received since the last run to the stored history; return every version."""
    history = GrowingTables(spark, os.path.join(store_dir or default_store_dir(spark, tables_dir), "order_history"))
    history.add_received("changes", orders(spark, tables_dir), tl.order_changes, tl.merged_changes, until)
    return tl.order_versions(history.read("changes"))


def customer_summaries(spark: SparkSession, tables_dir: str, until=None, store_dir=None) -> DataFrame:
    """Add the orders received since the last run to the stored summaries of ordering customers; return these."""
    stored = GrowingTables(spark, os.path.join(store_dir or default_store_dir(spark, tables_dir), "day_customers"))
    stored.add_received("summaries", orders(spark, tables_dir), rc.summaries, rc.merged, until)
    return rc.merged(stored.read("summaries"))


def ordering_customers_rolling(
    spark: SparkSession, tables_dir: str, days: int = 30, until=None, store_dir=None
) -> DataFrame:
    """Approximate distinct ordering customers of the ``days`` days up to each day, per type and in all."""
    return rc.rolling_customers(customer_summaries(spark, tables_dir, until, store_dir), days)


# --- REST pages ------------------------------------------------------------------


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw REST pages, checked against their fixed schema."""
    df = spark.read.parquet(table_path(tables_dir, API_RESPONSES))
    return conform(df, API_RESPONSES_SCHEMA, API_RESPONSES)


def orders_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows of the complete, valid orders-view fetches."""
    return rp.ingest(api_responses(spark, tables_dir), ORDERS_SOURCE)


def inventory_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inventory rows of the complete, valid inventory-view fetches."""
    return rp.ingest(api_responses(spark, tables_dir), INVENTORY_SOURCE)


def customer_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows of the complete, valid customer fetches."""
    return rp.ingest(api_responses(spark, tables_dir), CUSTOMERS_SOURCE)


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault of a REST page or record, one row per fault."""
    return rp.quarantine(api_responses(spark, tables_dir), list(SOURCES.values()))


def response_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch: missing, failed and repeated pages, records, totals."""
    return rp.fetch_completeness(api_responses(spark, tables_dir))


def response_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema faults per REST source and column."""
    return rp.contract_violations(api_responses(spark, tables_dir), list(SOURCES.values()))


def rest_dashboards_refresh(spark: SparkSession, tables_dir: str, store_dir=None) -> DataFrame:
    """Store the dashboard row of every complete, valid fetch, under the day it was fetched.

    Faults of all other pages and records go to the table ``quarantine`` of the store.
    """
    pages = api_responses(spark, tables_dir)
    root = os.path.join(store_dir or default_store_dir(spark, tables_dir), "rest")
    TableSet(spark, root).replace({"quarantine": rp.quarantine(pages, list(SOURCES.values()))})
    documents = None
    for dash in DASHBOARDS.values():
        found = refresh_from_pages(pages, dash, snapshot_store(spark, tables_dir, dash, store_dir))
        documents = found if documents is None else documents.unionByName(found)
    return documents


# --- streaming -------------------------------------------------------------------


def orders_counters_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run the order-counter stream over the folder's order rows; return the counters.

    The stream reads every file matching ``<folder>/order_records*.parquet``,
    so order rows may arrive as further part files next to the first.
    Progress and counters live in ``state_dir`` (default: a folder in the
    shared checkpoint folder named after the table folder), so a second run
    resumes and counts no row twice.
    """
    state = state_dir or os.path.join(default_store_dir(spark, tables_dir), "order_counters_stream")
    query = oc.start(
        spark,
        os.path.join(tables_dir, f"{ORDERS_SOURCE.table}*.parquet"),
        os.path.join(state, "counters"),
        os.path.join(state, "checkpoint"),
    )
    query.awaitTermination()
    return oc.read_counters(spark, os.path.join(state, "counters"))


def orders_page_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over the folder's REST pages; return one current row per order.

    The stream reads every file matching ``<folder>/api_responses*.parquet``.  Faults go
    to the table ``quarantine`` beside the orders in ``state_dir``.  A second run goes on
    where the first one stopped.
    """
    state = state_dir or os.path.join(default_store_dir(spark, tables_dir), "orders_page_stream")
    tables = GrowingTables(spark, os.path.join(state, "tables"))
    pages = os.path.join(tables_dir, f"{API_RESPONSES}*.parquet")
    op.start(spark, pages, tables, os.path.join(state, "checkpoint")).awaitTermination()
    return op.current_orders(tables)


def order_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Forecast the order counters for the days after the latest written day."""
    return fc.order_volume_forecast(orders(spark, tables_dir), horizon=horizon)


def payload_size_by_day(spark, tables_dir, from_date: Day = None, to_date: Day = None):
    """Per written day, how many elements each dashboard payload would hold."""
    return bd.payload_sizes(
        inventory(spark, tables_dir),
        orders(spark, tables_dir),
        customers(spark, tables_dir),
        from_date,
        to_date,
    )


def customer_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose rows carry two or more different status texts."""
    return qa.customer_status_conflicts(customers(spark, tables_dir))
