"""Dashboard payloads: nesting a long-form breakdown and decoding stored text.

A payload is an array of structs in one cell, sorted by its leading fields so
that equal inputs always give byte-equal JSON.  Stored payloads are JSON
array text; decoding goes through Spark's variant type so missing fields,
nulls and non-array text are told apart without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element(fields: T.StructType) -> Column:
    """A struct of the named columns, in the element's field order."""
    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields.fields])


def nested(fields: T.StructType, where: Column | None = None) -> Column:
    """Aggregate: the sorted array of elements (``[]`` on no rows)."""
    el = element(fields)
    if where is not None:
        el = F.when(where, el)
    return F.sort_array(F.collect_list(el))


def nest(long_form: DataFrame, fields: T.StructType, name: str) -> DataFrame:
    """A one-row frame holding the whole breakdown as one sorted array."""
    return long_form.agg(nested(fields).alias(name))


def of_type(payload: Column | str, label: str) -> Column:
    """The elements of a location payload whose type is exactly ``label``."""
    arr = F.col(payload) if isinstance(payload, str) else payload
    return F.filter(arr, lambda e: e["type"] == F.lit(label))


def to_text(payload: Column | str) -> Column:
    """JSON text of a payload; dates print as yyyy-MM-dd."""
    return F.to_json(F.col(payload) if isinstance(payload, str) else payload)


def explode_text(text: Column | str) -> Column:
    """Generator: ``(pos, col)`` per element of JSON array text, as variants.

    Null text, text that is not JSON and JSON that is not an array give no
    rows.  Each element becomes a variant by itself, because one variant holds
    128 MiB at most and a large day's payload is longer.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.posexplode(F.transform(F.from_json(t, "array<string>"), F.try_parse_json))


def field(v: Column | str, name: str, dtype: str) -> Column:
    """A field of a variant object cast to ``dtype``; null when absent."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, f"$.{name}", dtype)
