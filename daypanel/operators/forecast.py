"""Short-term forecast of the daily order counters.

Method: a least-squares line through each counter's last ``window_days``
daily values, extended ``horizon`` days past the history.  Order volume
grows steadily over weeks, which a trend line follows and a seasonal mean
does not.  The band is the forecast plus or minus two residual standard
errors of the fit (never below zero).

The history is the per-day counter series recomputed from the order rows
(one row per day after partial aggregation); stored snapshot values are not
used because they may be stale.  The fit itself is one grouped aggregate
(``regr_slope``, ``regr_intercept``, ``regr_syy``, ``regr_sxy``) over that
small series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.operators.counters import ORDER_COUNTERS, orders_daily_backfill


def order_volume_forecast(
    orders: DataFrame, horizon: int = 7, window_days: int = 28, history_end=None
) -> DataFrame:
    """Forecast each order counter for the ``horizon`` days after the last full day.

    The newest written day is still filling up, so it is left out of the fit
    and is the first day forecast.  ``history_end`` names an earlier last full
    day (for back-testing).
    """
    names = [n for n, _ in ORDER_COUNTERS]
    series = orders_daily_backfill(orders)
    full = F.date_sub(F.max("snapshot_date"), 1)
    last = series.agg(F.least(full, F.lit(history_end).cast("date")).alias("_last"))
    recent = (
        series.join(
            last,
            (F.col("snapshot_date") > F.date_sub("_last", window_days))
            & (F.col("snapshot_date") <= F.col("_last")),
        )
        .withColumn("_t", F.datediff("snapshot_date", "_last").cast("double"))
        .unpivot(["snapshot_date", "_t", "_last"], names, "counter", "value")
        .withColumn("value", F.col("value").cast("double"))
    )
    fit = recent.groupBy("counter", "_last").agg(
        F.regr_slope("value", "_t").alias("_slope"),
        F.regr_intercept("value", "_t").alias("_intercept"),
        F.regr_syy("value", "_t").alias("_syy"),
        F.regr_sxy("value", "_t").alias("_sxy"),
        F.count(F.lit(1)).alias("history_days"),
    )
    slope = F.coalesce(F.col("_slope"), F.lit(0.0))
    sse = F.greatest(F.col("_syy") - slope * F.col("_sxy"), F.lit(0.0))
    stderr = F.when(F.col("history_days") > 2, F.sqrt(sse / (F.col("history_days") - 2)))
    ahead = fit.select(
        "*",
        stderr.alias("_stderr"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"),
    )
    level = F.coalesce(F.col("_intercept"), F.lit(0.0)) + F.coalesce(
        F.col("_slope"), F.lit(0.0)
    ) * F.col("_h")
    forecast = F.greatest(level, F.lit(0.0))
    spread = F.coalesce(F.col("_stderr"), F.lit(0.0)) * 2
    return ahead.select(
        F.date_add("_last", F.col("_h")).alias("snapshot_date"),
        "counter",
        forecast.alias("forecast"),
        F.greatest(forecast - spread, F.lit(0.0)).alias("lower"),
        (forecast + spread).alias("upper"),
        "history_days",
    )
