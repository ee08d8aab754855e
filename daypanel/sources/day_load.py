"""The source tables stored by written day, so that a daily refresh reads only its day.

Each row gains the day written in its creation text and the instant that the text names.
All tables are replaced by one commit; readers see the old load until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions import timetext as tt
from daypanel.plans.store import TableSet
from daypanel.sources.schemas import INVENTORY_SOURCE, SourceSpec
from daypanel.sources.tables import SourceValidationError, null_row_flag

_INVALID = "holds a null in a required column"


def _dated(source: DataFrame, spec: SourceSpec) -> DataFrame:
    """The rows with their day and instant; a null in a required column fails the job."""
    first = spec.required[0]
    checked = F.when(null_row_flag(spec), F.raise_error(F.lit(f"{spec.table} {_INVALID}")).cast(spec.schema[first].dataType))
    rows = tt.with_written_day(source, spec.time_column, "written_day")
    return rows.withColumn("instant", tt.instant(spec.time_column)).withColumn(first, checked.otherwise(F.col(first)))


def load(sources: dict[SourceSpec, DataFrame], tables: TableSet) -> None:
    """Store all rows of the sources, split by written day; rows without one are apart."""
    try:
        tables.replace({spec.table: _dated(rows, spec) for spec, rows in sources.items()}, "written_day")
    except Exception as error:
        if _INVALID in str(error):
            raise SourceValidationError(f"a source {_INVALID}") from error
        raise


def days_loaded(tables: TableSet, specs: list[SourceSpec]) -> DataFrame:
    """Rows and the span of their instants, for each table and written day."""
    counts = None
    for spec in specs:
        found = (
            tables.read(spec.table)
            .groupBy(F.lit(spec.table).alias("table_name"), "written_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("instant").alias("first_instant"), F.max("instant").alias("last_instant"))
        )
        counts = found if counts is None else counts.unionByName(found)
    return counts


def rows_of_day(tables: TableSet, spec: SourceSpec, day: dt.date) -> DataFrame:
    """The source rows that a dashboard of the day can count, from that day's folders alone.

    An offset moves an instant by less than a day, so items counted by their instant are
    written on the day itself or next to it.
    """
    near = 1 if spec.table == INVENTORY_SOURCE.table else 0
    days = [day + dt.timedelta(days=i) for i in range(-near, near + 1)]
    return tables.read(spec.table).where(F.col("written_day").isin(days)).select(*spec.schema.names)
