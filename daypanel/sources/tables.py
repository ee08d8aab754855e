"""Reading the source and snapshot tables of a table folder.

A table folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Sources are checked against their fixed schema from the Parquet footers only,
so the check costs no scan; the data itself is read lazily and Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.sources.schemas import SOURCES, DashboardSpec, SourceSpec


class SchemaMismatch(ValueError):
    """A table's columns differ in name or type from its fixed schema."""


class SourceValidationError(ValueError):
    """A source failed validation; nothing was written."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    return actual.simpleString() == expected.simpleString()


def conform(df: DataFrame, schema: T.StructType, label: str) -> DataFrame:
    """Check ``df`` has exactly the columns and types of ``schema``.

    Column order may differ; the result is projected into schema order.
    Nullability is not part of the check (Parquet writers rarely keep it).
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in expected.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif not _same_type(actual[name], dtype):
            problems.append(
                f"column {name} is {actual[name].simpleString()}, expected {dtype.simpleString()}"
            )
    for name in actual:
        if name not in expected:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))
    return df.select(*schema.names)


def read_source(spark: SparkSession, tables_dir: str, spec: SourceSpec | str) -> DataFrame:
    """A source table with its fixed schema enforced."""
    if isinstance(spec, str):
        spec = SOURCES[spec]
    df = spark.read.parquet(table_path(tables_dir, spec.table))
    return conform(df, spec.schema, spec.table)


def read_stored_snapshots(spark: SparkSession, tables_dir: str, dash: DashboardSpec) -> DataFrame:
    """The stored dashboard rows of a table folder (no ``snapshot_date``)."""
    schema = T.StructType([f for f in dash.snapshot_schema.fields if f.name != "snapshot_date"])
    df = spark.read.parquet(table_path(tables_dir, dash.snapshot_table))
    return conform(df, schema, dash.snapshot_table)


def null_row_flag(spec: SourceSpec) -> F.Column:
    """True for a row holding a null in at least one required column."""
    cond = F.lit(False)
    for c in spec.required:
        cond = cond | F.col(c).isNull()
    return cond


def source_health(df: DataFrame, spec: SourceSpec, *extra: F.Column) -> DataFrame:
    """One row: ``rows`` and ``null_rows`` (rows with a null required value),
    plus any ``extra`` aggregates computed in the same pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_row_flag(spec)).alias("null_rows"),
        *extra,
    )
