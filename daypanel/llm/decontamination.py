"""Benchmark passages in training texts, found by spaced seeds.

A seed is a short window of words of which a fixed mask ignores some, so a changed
word hides a passage from some masks but not from all.  Seeds of the benchmark and
of the texts are joined on their hashes, and around each hit the words themselves
are compared.

A bitmap of fixed size, sent to every executor, holds a trace of each benchmark
seed, so only seeds that can match leave a text.  It needs the same memory for any
benchmark; a larger one only lets more false candidates through to the join.

Both joins are on keys that a passage found in many texts makes frequent.  Their small
side is a row for each seed or item, which Spark sends to all tasks if it fits; else its
adaptive joins split the frequent keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.columns import bound
from daypanel.llm.words import bitmap, in_bitmap, lower_words, spaced_hashes, word_hashes

MASKS = [(0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 2, 4, 5)]
"""Places of the words that count, in windows of up to seven words."""

SPAN = 12
"""Words that a passage must share, or all words of a shorter item."""

LEAST_EQUAL = 0.8
SHORT = 7
"""Items of fewer words must stand in a text whole."""

BITMAP_BITS = 25

HITS = "array<struct<seed:bigint,place:int,near:array<bigint>>>"
ITEM = "struct<words:array<bigint>,seeds:array<struct<seed:bigint,place:int>>>"
BEFORE, AFTER = -1, -2
"""Stand for missing words around an item and around a text, which never are equal."""


def _seeds(hashes: np.ndarray, short: Iterable[int]) -> Iterator[np.ndarray]:
    """Seeds by place, for each mask and for whole items of some short lengths."""
    for number, mask in enumerate(MASKS):
        yield spaced_hashes(hashes, mask) + np.uint64(number)
    for length in short:
        yield spaced_hashes(hashes, range(length)) + np.uint64(len(MASKS) + length)


def _item(text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Word hashes of a benchmark item and all of its seeds."""
    hashes = word_hashes(lower_words(text))
    found = list(_seeds(hashes, [len(hashes)] if 0 < len(hashes) < SHORT else []))
    if len(hashes) < SHORT:
        found = found[len(MASKS) :]
    return hashes.view(np.int64), [(seed, at) for seeds in found for at, seed in enumerate(seeds.view(np.int64).tolist())]


def _text_hits(text: str | None, wanted: np.ndarray, short: list[int]) -> list[tuple]:
    """Seeds of a text that the benchmark may have, with the words around each."""
    hashes = word_hashes(lower_words(text or ""))
    found = []
    padded = None
    for seeds in _seeds(hashes, short):
        places = np.flatnonzero(in_bitmap(wanted, seeds >> np.uint64(64 - BITMAP_BITS)))
        if len(places) and padded is None:
            edge = np.full(SPAN, AFTER, np.int64)
            padded = np.concatenate([edge, hashes.view(np.int64), edge])
        found += [
            (int(seeds[at].astype(np.int64)), int(at), padded[at : at + 2 * SPAN].tolist())
            for at in places
        ]
    return found


def find_leaks(docs: DataFrame, key: list[str], benchmark: DataFrame) -> DataFrame:
    """Rows of `docs` that hold a passage of the benchmark (columns item_id, text).

    Returns the key columns, item_id and n_equal, the most words shared within one
    span: once per distinct key and item.  A passage is shared if, aligned word by
    word, at least 80 % of a span's words are equal.  An item of under seven words is
    found only where all of them stand in a row.  Null texts and texts without words
    never match.
    """
    spark = docs.sparkSession

    @F.pandas_udf(ITEM)
    def item(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_item, texts)), columns=["words", "seeds"])

    items = (
        benchmark.where(F.col("text").isNotNull())
        .select("item_id", item.asNondeterministic()("text").alias("item"))
        .select("item_id", "item.seeds", "item.words", F.xxhash64("item.words").alias("words_key"))
        .where(F.size("words") > 0)
    )
    seeds = items.select("item_id", "words_key", F.explode("seeds").alias("own")).select("item_id", "words_key", "own.*")
    words = items.dropDuplicates(["words_key"]).select("words_key", "words")
    short = [row[0] for row in items.where(F.size("words") < SHORT).select(F.size("words")).distinct().collect()]
    traces = seeds.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("trace")).distinct()
    wanted = spark.sparkContext.broadcast(bitmap(traces.toArrow()["trace"].to_numpy(), BITMAP_BITS))

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_text_hits(text, wanted.value, short) for text in texts], dtype=object)

    # Nondeterministic, else explode() runs it twice.
    found = docs.select(*key, F.explode(hits.asNondeterministic()("text")).alias("hit"))
    need = F.least(F.size("words"), F.lit(SPAN))
    edge = F.array_repeat(F.lit(BEFORE).cast("bigint"), SPAN)
    near = F.slice(F.concat(edge, "words", edge), F.col("place") + 1, F.lit(2 * SPAN))
    equal = F.zip_with("hit.near", near, lambda a, b: (a == b).cast("int"))
    most = bound(
        F.struct(equal.alias("equal"), need.alias("need")),
        lambda row: F.array_max(
            F.transform(
                F.sequence(F.lit(1), F.lit(2 * SPAN + 1) - row["need"]),
                lambda at: F.aggregate(
                    F.slice(row["equal"], at, row["need"]), F.lit(0), lambda n, x: n + x
                ),
            )
        ),
    )
    return (
        found.join(seeds, F.col("hit.seed") == seeds["seed"])
        .join(words, "words_key")
        .groupBy(*key, "item_id", need.alias("need"))
        .agg(F.max(most).alias("n_equal"))
        .where(F.col("n_equal") >= LEAST_EQUAL * F.col("need"))
        .drop("need")
    )
