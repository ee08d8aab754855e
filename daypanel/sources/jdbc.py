"""Reading a source table over JDBC, split into parallel range reads.

The dashboards' sources may live in a relational store instead of Parquet.
The read is partitioned on a numeric column (the table's key by default):
Spark issues ``partitions`` range queries in parallel, one per task, so no
single connection streams the whole table.  Bounds default to the column's
minimum and maximum, fetched with one aggregate that the JDBC source runs
in the database.  The result is
checked against the source's fixed schema exactly like a Parquet source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.sources.schemas import SourceSpec
from daypanel.sources.tables import conform


# Whole numbers that a column of each type can take in without loss, by digits.
_DIGITS = {"byte": 3, "short": 5, "integer": 10, "long": 19}


def _widened(field: T.StructField, wanted: T.DataType) -> Column:
    """The column in the wanted type if that loses nothing, else as it is."""
    have = _DIGITS.get(field.dataType.typeName())
    if isinstance(field.dataType, T.DecimalType) and field.dataType.scale == 0:
        have = field.dataType.precision + 1
    widens = have is not None and have <= _DIGITS.get(wanted.typeName(), 0)
    return F.col(field.name).cast(wanted).alias(field.name) if widens else F.col(field.name)


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    spec: SourceSpec,
    table: str | None = None,
    partition_column: str | None = None,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The source ``spec`` read from ``table`` (default: its own name) at ``url``."""
    table = table or spec.table
    column = partition_column or spec.key
    props = dict(properties or {})
    if bounds is None:
        limits = (
            spark.read.option("pushDownAggregate", "true")
            .jdbc(url, table, properties=props)
            .agg(F.min(column).cast("long"), F.max(column).cast("long"))
            .first()
        )
        bounds = (limits[0] or 0, limits[1] or 0)
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    renamed = df.select([F.col(c).alias(c.lower()) for c in df.columns])
    typed = renamed.select(
        *[
            _widened(renamed.schema[f.name], f.dataType)
            for f in spec.schema.fields
            if f.name in renamed.columns
        ]
    )
    return conform(typed, spec.schema, f"{url} {table}")
