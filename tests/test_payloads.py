"""Decoding of stored dashboard payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from daypanel.functions import payloads


def test_payload_above_the_size_of_one_variant(spark):
    """1,400 elements of 100 kB: together more than the 128 MiB that one variant holds."""
    element = '{"n":%s,"note":"' + "x" * 100_000 + '"},'
    many = F.repeat(F.format_string(element, "id"), 1400)
    text = spark.range(1, 2).select(F.concat(F.lit("["), many, F.lit('{"n":2}]')).alias("text"))
    found = text.select(payloads.explode_text("text")).select("pos", payloads.field("col", "n", "long").alias("n"))
    assert tuple(found.agg(F.count("n"), F.sum("n"), F.max("pos")).first()) == (1401, 1402, 1400)


def test_text_that_is_no_array_gives_no_rows(spark):
    rows = spark.createDataFrame([(None,), ("",), ("{}",), ("7",), ("[1",), ("[]",)], "text string")
    assert rows.select(payloads.explode_text("text")).count() == 0
