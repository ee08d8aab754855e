"""Grouping rows by day, and turning per-day aggregates into gap-free series.

The day of a row is an expression over its time text.  ``dated_groups``
evaluates it once per row: groups are formed on the computed day and the
groups without a day (or outside the requested range) are dropped by an
aggregate condition, which the optimizer cannot push below the grouping and
so cannot duplicate into a row filter.  A requested range also adds a cheap
text-prefix test before any parsing.

``fill_calendar`` works on already aggregated rows (one per day, or per day
and key): the day bounds and a day-to-values map come from one aggregate, so
the aggregated input is computed once, and every calendar day is looked up in
that map.  The map holds one entry per day present, which is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt


def in_range(day: Column, from_date=None, to_date=None) -> Column:
    cond = day.isNotNull()
    if from_date is not None:
        cond = cond & (day >= F.lit(tt.as_date(from_date)))
    if to_date is not None:
        cond = cond & (day <= F.lit(tt.as_date(to_date)))
    return F.coalesce(cond, F.lit(False))


def text_may_fall_in(column: str, from_date=None, to_date=None, slack_days: int = 0) -> Column:
    """Cheap necessary condition for a time text's day to lie in a range.

    The leading ten characters of a well-formed text are its written day, so
    a plain string comparison on them drops most rows outside the range
    before any parsing.  ``slack_days`` widens the range for instant days,
    which an offset can move by a day.
    """
    head = F.substring(tt.trimmed(column), 1, 10)
    cond = F.lit(True)
    if from_date is not None:
        lo = tt.as_date(from_date) - dt.timedelta(days=slack_days)
        cond = cond & (head >= F.lit(lo.isoformat()))
    if to_date is not None:
        hi = tt.as_date(to_date) + dt.timedelta(days=slack_days)
        cond = cond & (head <= F.lit(hi.isoformat()))
    return cond


def dated_groups(
    df: DataFrame,
    day: Column,
    keys: list[str | Column],
    aggs: list[Column],
    from_date=None,
    to_date=None,
    day_col: str = "snapshot_date",
) -> DataFrame:
    """Aggregate rows per (day, *keys), keeping groups with a day in range."""
    grouped = (
        df.withColumn(day_col, day)
        .groupBy(day_col, *keys)
        .agg(*aggs, F.count_if(in_range(F.col(day_col), from_date, to_date)).alias("_dated"))
    )
    return grouped.where(F.col("_dated") > 0).drop("_dated")


def calendar(per_day: DataFrame, day_col: str, from_date=None, to_date=None) -> DataFrame:
    """Every calendar day from ``from_date`` to ``to_date`` inclusive.

    A missing bound is the earliest or latest day of ``per_day``; with both
    bounds given, ``per_day`` is not read.
    """
    if from_date is not None and to_date is not None:
        bounds = per_day.sparkSession.range(1).select(
            F.lit(tt.as_date(from_date)).alias("lo"), F.lit(tt.as_date(to_date)).alias("hi")
        )
    else:
        lo = F.lit(tt.as_date(from_date)) if from_date is not None else F.min(day_col)
        hi = F.lit(tt.as_date(to_date)) if to_date is not None else F.max(day_col)
        bounds = per_day.agg(lo.alias("lo"), hi.alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day_col)
    )


def fill_calendar(
    per_day: DataFrame,
    day_col: str,
    value_cols: list[str],
    from_date=None,
    to_date=None,
    key: tuple[str, list] | None = None,
) -> DataFrame:
    """``per_day`` on every calendar day of the range, zeros where absent.

    With ``key = (column, values)``, each day is repeated once per listed key
    value, for series that must be complete per key.
    """
    day = F.col(day_col)
    lookup_key = F.struct(day.alias("d"), *([F.col(key[0]).alias("k")] if key else []))
    entry = F.struct(lookup_key.alias("key"), F.struct(*value_cols).alias("value"))
    lo = F.lit(tt.as_date(from_date)) if from_date is not None else F.min(day_col)
    hi = F.lit(tt.as_date(to_date)) if to_date is not None else F.max(day_col)
    summary = per_day.agg(
        lo.alias("_lo"),
        hi.alias("_hi"),
        F.map_from_entries(F.collect_list(F.when(day.isNotNull(), entry))).alias("_values"),
    )
    frame = summary.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day_col), "_values"
    )
    out_keys = [day_col]
    if key is not None:
        name, values = key
        frame = frame.select(
            day_col, F.explode(F.array(*[F.lit(v) for v in values])).alias(name), "_values"
        )
        out_keys.append(name)
    probe = F.struct(F.col(day_col).alias("d"), *([F.col(key[0]).alias("k")] if key else []))
    found = F.try_element_at("_values", probe)
    return frame.select(
        *out_keys,
        *[F.coalesce(found[c], F.lit(0)).cast("long").alias(c) for c in value_cols],
    )
