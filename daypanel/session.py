"""Session settings the jobs rely on, and the reporting day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from daypanel.functions import timetext as tt

REPORTING_DAY_CONF = "spark.daypanel.asOf"

# Settings a dashboard session should carry.  UTC keeps displayed timestamps
# aligned with the UTC day rules; AQE coalesces the small shuffles of daily
# aggregates and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def reporting_day(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The day a job reports on: ``as_of`` if given, else the session's
    ``spark.daypanel.asOf``, else today's UTC date.  Resolved once per job."""
    if as_of is not None:
        return tt.as_date(as_of)
    configured = spark.conf.get(REPORTING_DAY_CONF, None)
    if configured:
        return tt.as_date(configured)
    return tt.today_utc()
