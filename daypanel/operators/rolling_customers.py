"""Distinct ordering customers over any range of days, from stored daily summaries.

A summary is a HyperLogLog sketch of a day's customers of one order type, at most 16 KB.
Sketches merge without counting a customer twice, so summaries may be extended by rows
that they already hold.  The estimate's standard error is about 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.operators.calendar import dated_groups, in_range

SKETCH_BITS = 14
"""A sketch has two to the power of this many registers."""


def summaries(orders: DataFrame) -> DataFrame:
    """One summary per written day and order type: snapshot_date, order_type_id, customers."""
    rows = tt.with_written_day(orders, "order_creation", "_written")
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    return dated_groups(rows, F.col("_written"), ["order_type_id"], [sketch])


def merged(parts: DataFrame) -> DataFrame:
    """One summary per day and type, from several."""
    return parts.groupBy("snapshot_date", "order_type_id").agg(F.hll_union_agg("customers").alias("customers"))


def ordering_customers(summaries: DataFrame, from_date=None, to_date=None, types: list[int] | None = None) -> DataFrame:
    """One row: about how many customers ordered in a range of days, in some order types or any."""
    rows = summaries.where(in_range(F.col("snapshot_date"), from_date, to_date))
    if types is not None:
        rows = rows.where(F.col("order_type_id").isin(types))
    count = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return rows.agg(F.coalesce(count, F.lit(0)).cast("double").alias("approx_customers"))


def rolling_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """About how many customers ordered in the ``days`` days up to each day with orders.

    One row per day and order type that occurs in these days, and one with a null type
    for all types together.
    """
    every = summaries.groupBy("snapshot_date").agg(F.hll_union_agg("customers").alias("customers"))
    rows = summaries.unionByName(every.withColumn("order_type_id", F.lit(None).cast("int")))
    last = F.date_add("snapshot_date", days - 1)
    # Rows without a sketch ask for the estimate of a day and type.
    asked = (
        rows.select(F.explode(F.sequence("snapshot_date", last)).alias("snapshot_date"), "order_type_id")
        .distinct()
        .join(summaries.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
        .withColumn("customers", F.lit(None).cast("binary"))
    )
    window = Window.partitionBy("order_type_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(1 - days, 0)
    found = F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)).cast("double")
    return (
        rows.unionByName(asked)
        .withColumn("approx_customers", found)
        .where(F.col("customers").isNull())
        .select("snapshot_date", "order_type_id", "approx_customers")
    )
