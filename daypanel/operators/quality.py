"""Source quality checks: schema, time text forms, labels, versions, references.

These queries look at whole source tables.  Most are one scan followed by
aggregations that shrink before they shuffle; joins between sources happen
on already aggregated, per-customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions import labels as lb
from daypanel.functions import timetext as tt
from daypanel.sources.schemas import SourceSpec
from daypanel.sources.tables import null_row_flag


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_check(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """Rows and rows holding a null required value, per source table.

    The sources are expected to be conformed already (a table whose columns
    differ from the fixed schema fails when it is read).
    """
    parts = [
        df.agg(
            F.lit(spec.table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(null_row_flag(spec)).alias("null_rows"),
        )
        for spec, df in sources
    ]
    return _union(parts).withColumn("passed", F.col("null_rows") == 0)


def time_form_audit(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """Count the forms of the time texts per table and column."""
    parts = [
        df.select(
            F.lit(spec.table).alias("table_name"),
            F.lit(spec.time_column).alias("column_name"),
            tt.text_form(spec.time_column).alias("form"),
            F.coalesce(tt.is_padded(spec.time_column), F.lit(False)).alias("_padded"),
        )
        for spec, df in sources
    ]
    return (
        _union(parts)
        .groupBy("table_name", "column_name", "form")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_padded").alias("padded"))
    )


def day_rule_disagreement(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """Rows whose written day and UTC instant day differ."""
    parts = []
    for spec, df in sources:
        c = spec.time_column
        parts.append(
            df.select(
                F.lit(spec.table).alias("table_name"),
                F.col(spec.key).cast("long").alias("row_key"),
                F.col(c).alias("time_text"),
                tt.written_day(c).alias("written_day"),
                tt.instant_day(c).alias("instant_day"),
            ).where(F.col("written_day") != F.col("instant_day"))
        )
    return _union(parts)


# (table, label column, code column, listed labels) checked for disagreement.
LABEL_CODE_PAIRS = [
    ("order_records", "order_type", "order_type_id", lb.ORDER_TYPE_LABELS),
    ("inventory_products", "type", "product_type_id", lb.PRODUCT_TYPE_LABELS),
    ("inventory_products", "status", "inventory_product_status_id", lb.PRODUCT_STATUS_LABELS),
]


def label_code_mismatch(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Rows whose label and code disagree: unknown code, variant or mismatch.

    Each table is scanned once: its label/code pairs are checked side by side
    and the findings exploded into rows.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in LABEL_CODE_PAIRS):
        checks = []
        for t, label_col, code_col, labels in LABEL_CODE_PAIRS:
            if t != table:
                continue
            listed = lb.code_label(code_col, labels)
            label = F.col(label_col)
            issue = (
                F.when(listed.isNull(), F.lit("unknown_code"))
                .when(label.eqNullSafe(listed), F.lit(None))
                .when(lb.normalized(label) == lb.normalized(listed), F.lit("variant"))
                .otherwise(F.lit("mismatch"))
            )
            checks.append(
                F.struct(
                    F.lit(label_col).alias("label_column"),
                    F.col(code_col).cast("int").alias("code"),
                    label.alias("label"),
                    issue.alias("issue"),
                )
            )
        found = F.filter(F.array(*checks), lambda c: c["issue"].isNotNull())
        parts.append(
            tables[table]
            .select(
                F.lit(table).alias("table_name"),
                F.col(keys[table]).cast("long").alias("row_key"),
                F.explode(found).alias("_c"),
            )
            .select("table_name", "row_key", "_c.label_column", "_c.code", "_c.label", "_c.issue")
        )
    return _union(parts)


def unknown_order_types(orders: DataFrame) -> DataFrame:
    """Orders with a type code outside 1-5, per code and label."""
    day = tt.written_day("order_creation")
    return (
        orders.where(~F.coalesce(F.col("order_type_id").between(1, 5), F.lit(False)))
        .withColumn("_day", day)
        .groupBy("order_type_id", "order_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
        )
    )


# (table, label column) pairs profiled for spelling variants.
LABEL_COLUMNS = [
    ("inventory_products", "type"),
    ("inventory_products", "status"),
    ("inventory_products", "location"),
    ("order_records", "order_type"),
    ("customer_accounts", "status"),
]


def label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct labels per column with their normalised form and variant count.

    Each table is scanned once: its label columns are exploded into
    (column, label) pairs and counted together.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in LABEL_COLUMNS):
        cols = [c for t, c in LABEL_COLUMNS if t == table]
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in cols]
        )
        parts.append(
            tables[table]
            .select(F.explode(pairs).alias("_p"))
            .groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.label").alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "label", "rows")
        )
    w = Window.partitionBy("table_name", "column_name", "normalized")
    return (
        _union(parts)
        .withColumn("normalized", lb.normalized("label"))
        .withColumn("variants", F.count(F.lit(1)).over(w))
        .select("table_name", "column_name", "label", "normalized", "rows", "variants")
    )


def order_version_conflicts(orders: DataFrame) -> DataFrame:
    """Orders delivered in two or more differing versions.

    The rows of an order meet in one task, so the table is shuffled once.  An
    id that stands on a large share of all rows, and null, would overload that
    task: such rows are first spread by all their columns.
    """
    order_id = F.col("order_id")
    frequent = orders.agg(F.expr("approx_top_k(order_id, 100, 10000)")).first()[0]
    spread = order_id.isNull() | order_id.isin([top["item"] for top in frequent if top["item"] is not None])
    return _version_conflicts(orders.where(~spread).repartition("order_id")).unionByName(
        _version_conflicts(orders.where(spread))
    )


def _version_conflicts(orders: DataFrame) -> DataFrame:
    """Exact repeats are collapsed first, then versions are counted per order."""
    distinct_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_n").cast("long").alias("rows"),
            F.sort_array(F.collect_set("order_type_id")).alias("type_ids"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("versions") >= 2)
    )


def order_records_dedupe(orders: DataFrame) -> DataFrame:
    """One row per order: the latest received version.

    Ties on ``received_at`` go to the smallest type code, then type label,
    then creation text.  A ``min`` over a struct whose first field is the
    negated arrival time picks that row with partial aggregation, so no order
    needs a sort of its rows.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("received_at")).alias("_late"),
            F.col("order_type_id"),
            F.col("order_type"),
            F.col("order_creation"),
            F.col("customer_id"),
            F.col("received_at"),
        )
    ).alias("_row")
    return orders.groupBy("order_id").agg(pick).select(
        "order_id",
        "_row.customer_id",
        "_row.order_creation",
        "_row.order_type",
        "_row.order_type_id",
        "_row.received_at",
    )


def customer_accounts_dedupe(customers: DataFrame) -> DataFrame:
    """Distinct rows of the customer source with their number of copies."""
    return customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Ordering customers without any account row.

    Orders are aggregated per customer before the anti join, so a reseller
    with a large share of the orders arrives as one row.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    accounts = customers.select("customer_id").distinct()
    return per_customer.join(accounts, "customer_id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts whose id never appears in the orders."""
    per_account = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_rows"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )
    ordering = orders.select("customer_id").distinct()
    return per_account.join(ordering, "customer_id", "left_anti")


# Reference SQL (DuckDB) for the quality queries; the tests compare the Spark
# jobs with these on the same tables.
_W = tt.duckdb_written_day
_D = tt.duckdb_instant_day
_T = tt.DUCKDB_TRIMMED

SOURCE_SCHEMA_CHECK_SQL = """
SELECT table_name, rows, null_rows, null_rows = 0 AS passed FROM (
  SELECT 'inventory_products' AS table_name, count(*) AS rows,
         count(*) FILTER (WHERE inventory_product_id IS NULL OR name IS NULL OR type IS NULL
            OR product_type_id IS NULL OR location IS NULL OR inventory_location_id IS NULL
            OR status IS NULL OR inventory_product_status_id IS NULL) AS null_rows
  FROM inventory_products
  UNION ALL
  SELECT 'order_records', count(*),
         count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_creation IS NULL
            OR order_type IS NULL OR order_type_id IS NULL)
  FROM order_records
  UNION ALL
  SELECT 'customer_accounts', count(*),
         count(*) FILTER (WHERE customer_id IS NULL OR created_at IS NULL OR first_name IS NULL
            OR last_name IS NULL OR status IS NULL)
  FROM customer_accounts)
"""


def _form_sql(c: str) -> str:
    t = _T.replace("{c}", c)
    return (
        f"CASE WHEN {c} IS NULL THEN 'null'"
        f" WHEN {tt.duckdb_instant(c)} IS NULL THEN 'malformed'"
        f" WHEN length({t}) = 10 THEN 'date_only'"
        f" WHEN NOT regexp_matches({t}, '{tt.OFFSET_SUFFIX_PATTERN}') THEN 'no_offset'"
        f" WHEN regexp_matches({t}, '{tt.ZERO_OFFSET_PATTERN}') THEN 'utc_offset'"
        " ELSE 'other_offset' END"
    )


def _padded_sql(c: str) -> str:
    return f"coalesce({c} <> {_T.replace('{c}', c)}, false)"


TIMESTAMP_FORM_AUDIT_SQL = f"""
SELECT table_name, column_name, form, count(*) AS rows, count(*) FILTER (WHERE padded) AS padded
FROM (
  SELECT 'inventory_products' AS table_name, 'created_at' AS column_name,
         {_form_sql('created_at')} AS form, {_padded_sql('created_at')} AS padded
  FROM inventory_products
  UNION ALL
  SELECT 'order_records', 'order_creation', {_form_sql('order_creation')},
         {_padded_sql('order_creation')} FROM order_records
  UNION ALL
  SELECT 'customer_accounts', 'created_at', {_form_sql('created_at')},
         {_padded_sql('created_at')} FROM customer_accounts)
GROUP BY table_name, column_name, form
"""

DAY_RULE_DISAGREEMENT_SQL = f"""
SELECT * FROM (
  SELECT 'inventory_products' AS table_name, inventory_product_id AS row_key,
         created_at AS time_text, {_W('created_at')} AS written_day,
         {_D('created_at')} AS instant_day FROM inventory_products
  UNION ALL
  SELECT 'order_records', order_id, order_creation, {_W('order_creation')},
         {_D('order_creation')} FROM order_records
  UNION ALL
  SELECT 'customer_accounts', customer_id, created_at, {_W('created_at')},
         {_D('created_at')} FROM customer_accounts)
WHERE written_day <> instant_day
"""


def _mismatch_sql(table: str, key: str, label: str, code: str, labels: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    listed = f"(CASE {code} {cases} END)"
    norm = "lower(" + _T + ")"
    return (
        f"SELECT '{table}' AS table_name, {key} AS row_key, '{label}' AS label_column,"
        f" {code} AS code, {label} AS label,"
        f" CASE WHEN {listed} IS NULL THEN 'unknown_code'"
        f" WHEN {label} IS NOT DISTINCT FROM {listed} THEN NULL"
        f" WHEN {norm.replace('{c}', label)} = {norm.replace('{c}', listed)} THEN 'variant'"
        f" ELSE 'mismatch' END AS issue FROM {table}"
    )


LABEL_CODE_MISMATCH_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        _mismatch_sql(
            t, "order_id" if t == "order_records" else "inventory_product_id", lab, code, labels
        )
        for t, lab, code, labels in LABEL_CODE_PAIRS
    )
    + ") WHERE issue IS NOT NULL"
)

UNKNOWN_ORDER_TYPES_SQL = f"""
SELECT order_type_id, order_type, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       min({_W('order_creation')}) AS first_day, max({_W('order_creation')}) AS last_day
FROM order_records WHERE NOT coalesce(order_type_id BETWEEN 1 AND 5, false)
GROUP BY order_type_id, order_type
"""

LABEL_VARIANTS_SQL = (
    "WITH labels AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS label, count(*) AS rows"
        f" FROM {t} GROUP BY {c}"
        for t, c in LABEL_COLUMNS
    )
    + "), normal AS (SELECT *, lower("
    + _T.replace("{c}", "label")
    + ") AS normalized FROM labels)"
    " SELECT table_name, column_name, label, normalized, rows,"
    " count(*) OVER (PARTITION BY table_name, column_name, normalized) AS variants FROM normal"
)

ORDER_VERSION_CONFLICTS_SQL = """
WITH v AS (SELECT order_id, customer_id, order_creation, order_type, order_type_id,
                  received_at, count(*) AS n
           FROM order_records GROUP BY ALL)
SELECT order_id, count(*) AS versions, sum(n)::BIGINT AS rows,
       list(DISTINCT order_type_id ORDER BY order_type_id) AS type_ids,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM v GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_RECORDS_DEDUPE_SQL = """
SELECT order_id, customer_id, order_creation, order_type, order_type_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC,
         order_type_id, order_type, order_creation, customer_id) AS rn
  FROM order_records) WHERE rn = 1
"""

CUSTOMER_ACCOUNTS_DEDUPE_SQL = """
SELECT customer_id, created_at, first_name, last_name, status, count(*) AS copies
FROM customer_accounts GROUP BY ALL
"""

ORPHAN_ORDERS_SQL = """
SELECT customer_id, count(*) AS orders, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM order_records
WHERE customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, count(*) AS account_rows, list(DISTINCT status ORDER BY status) AS statuses
FROM customer_accounts
WHERE customer_id NOT IN (SELECT customer_id FROM order_records WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""


def customer_status_conflicts(customers: DataFrame) -> DataFrame:
    """Accounts whose rows carry two or more different status texts.

    The customer counters count every row, so such an account can be both a
    new 'Active' and a new 'Lead' on its sign-up day.  One row per account:
    its distinct status texts (ascending), its rows, and the earliest and
    latest written sign-up day among them.  Statuses are first reduced per
    (account, status) with partial aggregation, so repeated rows of a large
    account shuffle as one row each.
    """
    per_status = tt.with_written_day(customers, "created_at", "_day").groupBy(
        "customer_id", "status"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
    )
    return (
        per_status.groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list("status")).alias("statuses"),
            F.sum("_n").cast("long").alias("rows"),
            F.min("_first").alias("first_signup_day"),
            F.max("_last").alias("last_signup_day"),
        )
        .where(F.size("statuses") >= 2)
    )


CUSTOMER_STATUS_CONFLICTS_SQL = f"""
WITH s AS (SELECT customer_id, status, count(*) AS n, min({_W('created_at')}) AS f,
                  max({_W('created_at')}) AS l
           FROM customer_accounts GROUP BY customer_id, status)
SELECT customer_id, list(status ORDER BY status) AS statuses, CAST(sum(n) AS BIGINT) AS rows,
       min(f) AS first_signup_day, max(l) AS last_signup_day
FROM s GROUP BY customer_id HAVING count(*) >= 2
"""
