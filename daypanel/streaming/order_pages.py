"""Current orders from a stream of REST pages.

Pages count as soon as they arrive, whatever becomes of the rest of their fetch.  Each
micro-batch adds its newest object of every order, and its faults, to stored tables; the
batch's number is the mark of the same commit, so a batch that is replayed after a
restart is added once.  Which object of an order is the newest depends on its page
alone, not on when the page arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daypanel.plans.growing import GrowingTables
from daypanel.sources import rest_pages as rp
from daypanel.sources.schemas import API_RESPONSES_SCHEMA, ORDERS_SOURCE

_AGE = ["fetched_at", "response_id", "position"]


def newest(records: DataFrame) -> DataFrame:
    """One record per order: that of the latest page, and the last one within a page."""
    values = [name for name in records.columns if name != "order_id"]
    last = F.max_by(F.struct(*values), F.struct(*_AGE)).alias("_last")
    return records.groupBy("order_id").agg(last).select("order_id", "_last.*")


def start(
    spark: SparkSession,
    pages: str,
    tables: GrowingTables,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet files that ``pages`` matches.

    ``tables`` gains ``orders`` (read them with ``current_orders``) and ``quarantine``.
    With ``available_now`` the stream processes what is there and stops.
    """

    def add(batch: DataFrame, number: int) -> None:
        if tables.mark is not None and number <= tables.mark:
            return
        records = rp.valid_records(batch, ORDERS_SOURCE)
        new = {"orders": newest(records), "quarantine": rp.quarantine(batch, [ORDERS_SOURCE])}
        tables.add(new, number, {"orders": newest})

    reader = spark.readStream.schema(API_RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(pages).where(F.col("source") == rp.REST_SOURCE_NAMES[ORDERS_SOURCE.table])
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def current_orders(tables: GrowingTables) -> DataFrame:
    """One row per order with a valid object so far, and the page that it comes from."""
    return newest(tables.read("orders")).drop("position")


# Reference SQL (DuckDB): the orders after all pages.  DuckDB reports BIGINT or UBIGINT for
# JSON integers and VARCHAR for text.
ORDERS_PAGE_STREAM_SQL = """
WITH pages AS (SELECT response_id, fetched_at, CAST(body AS JSON) AS body FROM api_responses
               WHERE source = 'orders_view' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
objects AS (SELECT response_id, fetched_at, i, json_extract(body, '$[' || i || ']') AS o
            FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM pages)),
valid AS (SELECT * FROM objects
          WHERE json_type(o, '$.order_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(o, '$.customer_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(o, '$.order_type_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(o, '$.order_creation') = 'VARCHAR' AND json_type(o, '$.order_type') = 'VARCHAR')
SELECT CAST(o->'$.order_id' AS BIGINT) AS order_id, CAST(o->'$.customer_id' AS BIGINT) AS customer_id,
       o->>'$.order_creation' AS order_creation, o->>'$.order_type' AS order_type,
       CAST(o->'$.order_type_id' AS INT) AS order_type_id, fetched_at, response_id
FROM valid
QUALIFY row_number() OVER (PARTITION BY CAST(o->'$.order_id' AS BIGINT)
                           ORDER BY fetched_at DESC, response_id DESC, i DESC) = 1
"""
