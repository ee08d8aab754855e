"""Daily order counters kept current from an append-only stream of order rows.

Each row's event time is the instant its ``order_creation`` names; its event
day is the UTC date of that instant.  A row is *late* when it reaches the
platform (``received_at``) more than 48 hours after the end of its event day;
late rows are not counted but are tallied in ``late_rows``.  The lateness
test depends on the row alone, so the counters do not depend on how rows are
grouped into micro-batches.

The stream is a Structured Streaming aggregation keyed by event day, so its
state holds one row per day (tiny at any scale).  Every micro-batch emits the
days it changed with their absolute counts (update mode); ``foreachBatch``
writes those days into a Parquet table partitioned by day with dynamic
partition overwrite.  A replayed batch after a restart rewrites the same
values, and the checkpoint makes the source resume where it stopped, so no
row is counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.operators.counters import ORDER_COUNTERS
from daypanel.sources.schemas import ORDER_RECORDS_SCHEMA

LATENESS_HOURS = 48
COUNTER_COLUMNS = [n for n, _ in ORDER_COUNTERS] + ["late_rows"]


def classify(orders: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Event day and lateness flag per row; rows without an event time drop."""
    event = tt.instant("order_creation")
    day = tt.utc_day(event)
    deadline_micros = F.unix_micros(tt.day_start(day)) + F.lit(
        (24 + lateness_hours) * 3_600_000_000
    )
    return (
        orders.select(
            day.alias("snapshot_date"),
            "order_type_id",
            (F.unix_micros("received_at") > deadline_micros).alias("_late"),
        )
        .where(F.col("snapshot_date").isNotNull())
    )


def counters_by_day(orders: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Per event day: the six order counters over on-time rows, and late rows.

    Works on a batch frame and on a streaming frame alike.
    """
    rows = classify(orders, lateness_hours)
    on_time = ~F.col("_late")
    aggs = [
        F.count_if(on_time & F.coalesce(pred(), F.lit(False))).alias(name)
        for name, pred in ORDER_COUNTERS
    ]
    return rows.groupBy("snapshot_date").agg(*aggs, F.count_if(F.col("_late")).alias("late_rows"))


def _upsert_days(sink_dir: str):
    """Write a micro-batch's changed days, replacing only those days' folders
    (day folders nested under their month, so reads list few folders)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_month", "snapshot_date")
            .parquet(sink_dir)
        )

    return write


def start(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    lateness_hours: int = LATENESS_HOURS,
):
    """Start the stream over the Parquet files of ``source_dir``.

    With ``available_now`` it processes what is there and stops; otherwise
    it keeps running on a processing-time trigger.
    """
    reader = spark.readStream.schema(ORDER_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = counters_by_day(reader.parquet(source_dir), lateness_hours)
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_upsert_days(sink_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_counters(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = (
        ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
        + ", snapshot_month date, snapshot_date date"
    )
    return spark.read.schema(schema).parquet(sink_dir).select(
        "snapshot_date", *COUNTER_COLUMNS
    )
