"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


BLOCK = 256


def blocks(values: Column) -> Column:
    """An array in parts of up to BLOCK elements, so that steps which copy an array stay short."""

    def cut(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK))
        parts = F.transform(starts, lambda i: F.slice(values, i + 1, F.lit(BLOCK)))
        return F.when(F.size(values) > 0, parts).otherwise(F.slice(F.array(values), F.lit(1), F.lit(0)))

    return bound(values, cut)


def running(sizes: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, the sum or maximum (`join`) of zero and all before it."""

    def scan(items: Column, start: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(
            items,
            F.struct(start.alias("at"), none.alias("out")),
            lambda done, size: F.struct(
                join(done["at"], size).alias("at"), F.array_append(done["out"], done["at"]).alias("out")
            ),
            lambda done: done["out"],
        )

    def scanned(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), join))
        return F.flatten(F.zip_with(parts, scan(totals, F.lit(0)), scan))

    return bound(blocks(sizes), scanned)
