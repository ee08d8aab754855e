"""Groups of near-duplicate texts, found with SetSketch registers.

A text is its set of word shingles.  A register holds the smallest of exponentially
distributed hashes of the set on a logarithmic scale, so two sets share a register
about as often as they share a shingle, and the sketch of a union is the register-wise
maximum.  Sets with equal registers in a whole band are candidates; a likelihood
estimate from all registers and the set sizes drops hopeless ones, and the full sets
decide.

Large groups of copies need no quadratic work: texts with the same set count as one,
and within a band each set is first compared with only one centre, the set that meets
most others in all bands, as an original does among its altered copies.  What these
links join is settled.  Only sets that remain apart from their centre's group are then
compared with that group's sets, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.tables import saved
from daypanel.llm.words import bitmap, in_bitmap, shingle_set

BANDS, ROWS = 36, 6
"""At a similarity of 0.8 a pair shares no band with a chance of 2 in 100,000."""

REGISTERS = BANDS * ROWS
BLOCK_SHINGLES = 100_000
PART_PAIRS = 200
"""Pairs that share one copy of a text when full sets are compared."""

TRACE_BITS = 22
BASE = 1.001
LOWEST_ESTIMATE = 0.12
"""Candidates are dropped if their estimate lies this far below the threshold (over 4 sigma)."""

_DRAW = np.random.default_rng(20)
_FACTORS = _DRAW.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 256):
        part = shingles[start : start + 256, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    spread = -np.log1p(-np.minimum(least / 2.0**64, 1 - 1e-16)) + 1e-19
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65535).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, sizes: tuple[int, int]) -> float:
    """Most likely Jaccard similarity of two sets, given their registers and sizes."""
    part_a = sizes[0] / sum(sizes)
    part_b = 1 - part_a
    similar = np.linspace(0, min(part_a, part_b) / max(part_a, part_b), 101)[:-1]
    share = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    above = np.maximum(share(part_a - part_b * similar), 1e-12)
    below = np.maximum(share(part_b - part_a * similar), 1e-12)
    more, less = int((a > b).sum()), int((a < b).sum())
    same = np.maximum(1 - above - below, 1e-12)
    fit = more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(same)
    return float(similar[fit.argmax()])


def find_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of `docs` (columns doc_id, text).

    Texts are linked if at least `percent` % of the distinct shingles of `width`
    words that either has are in both.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to), kept (doc_id = component_id), and text_key
    and set_id, hashes of the text and of its set.  A text without words, or null, is
    linked with nothing.  Rows without a doc_id take part in links, but are kept only
    if nothing in their group has one.
    """
    sketch = _sketch_column(F.col("text"), width)
    rows = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch.alias("sketch"))
        .select("doc_id", "text_key", "sketch.*")
    )
    sets = saved(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("example"),
            F.max("n_shingles").alias("n_shingles"),
            F.max("registers").alias("registers"),
        )
    )
    groups = _linked_sets(docs, sets, width, percent)
    least = (
        sets.join(groups, "set_id", "left")
        .select("set_id", "example.doc_id", F.coalesce("group", "set_id").alias("group"))
    )
    ids = rows.where("doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    smallest = (
        least.join(ids, "set_id", "left").groupBy("group").agg(F.min("least").alias("component_id"))
    )
    by_set = least.select("set_id", "group").join(smallest, "group").select("set_id", "component_id")
    return (
        rows.join(by_set, "set_id", "left")
        .withColumn(
            "component_id",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")),
        )
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_key",
            "set_id",
        )
    )


def _sketch_column(text: Column, width: int) -> Column:
    @F.pandas_udf("n_shingles long, set_id long, registers binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for value in texts:
                shingles = shingle_set(value, width)
                key = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
                packed = registers(shingles).tobytes() if len(shingles) else None
                found.append((len(shingles), int(key), packed))
            yield pd.DataFrame(found, columns=["n_shingles", "set_id", "registers"])

    return sketch(text)


def _linked_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """set_id and group of every set that has a link."""
    parts = [F.substring("registers", 1 + 2 * ROWS * i, 2 * ROWS) for i in range(BANDS)]
    bands = sets.select(
        "set_id", F.explode(F.array(*(F.xxhash64(p, F.lit(i)) for i, p in enumerate(parts)))).alias("band")
    )
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowded = saved(bands.join(sizes, "band"))
    known = crowded.groupBy("set_id").agg(F.sum("size").alias("company"))
    centres = (
        crowded.join(known, "set_id")
        .groupBy("band")
        .agg(F.max(F.struct("company", "set_id"))["set_id"].alias("centre"))
    )
    shared = saved(crowded.select("band", "set_id").join(centres, "band"))
    stars = shared.where("set_id != centre").select(
        F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")
    )
    links = saved(_confirmed(docs, sets, stars.distinct(), width, percent))
    groups = connected(links)

    members = (
        shared.join(groups, "set_id", "left")
        .withColumn("group", F.coalesce("group", "set_id"))
        .join(
            groups.select(F.col("set_id").alias("centre"), F.col("group").alias("main")),
            "centre",
            "left",
        )
        .select("band", "set_id", "group", F.coalesce("main", "centre").alias("main"))
    )
    open_bands = members.where("group != main").select("band").distinct()
    pool = saved(
        members.join(open_bands, "band")
        .select("main", "set_id", (F.col("group") != F.col("main")).alias("apart"))
        .distinct()
    )
    more = _links_to_groups(docs, sets, pool, width, percent)
    return connected(saved(links.unionByName(more)))


def _links_to_groups(
    docs: DataFrame, sets: DataFrame, pool: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links (a, b) of the sets that stand apart from a group they share bands with.

    `pool` has each group's sets (main, set_id) and those apart from it.  They are dealt
    into blocks of bounded text, and each block of sets apart is compared with each block
    of all, so no row is made for a pair that isn't linked.
    """
    blocks = 1 + F.floor(F.sum("n_shingles") / BLOCK_SHINGLES)
    members = pool.join(sets, "set_id")
    sizes = members.groupBy("main").agg(blocks.alias("blocks"))
    members = _with_text(docs, members.join(sizes, "main"))
    member = F.struct("set_id", "registers", "text")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")
    one = members.where("apart").groupBy("main", "blocks", block).agg(F.collect_list(member).alias("one"))
    all_ = members.groupBy("main", block).agg(F.collect_list(member).alias("other"))
    # Each block of sets apart goes to where a block of all sets is, not to one task a group.
    meets = one.select("main", "one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    compared = meets.join(all_, ["main", "block"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, other = batch.slice(row, 1).to_pylist()[0].values()
                found = _similar_sets(one, other, width, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"]
                )

    return compared.select("one", "other").mapInArrow(links, "a long, b long").distinct()


def _similar_sets(one: list[dict], other: list[dict], width: int, percent: int) -> list[tuple]:
    """Pairs of ids, one from each list, whose full sets are similar enough."""
    sketches = np.frombuffer(b"".join(s["registers"] for s in other), "<u2").reshape(-1, REGISTERS)
    least = (percent / 100 - LOWEST_ESTIMATE) * REGISTERS
    full: dict[int, np.ndarray] = {}
    found = []
    for x in one:
        same = (sketches == np.frombuffer(x["registers"], "<u2")).sum(axis=1)
        near = [other[i] for i in np.flatnonzero(same >= least) if other[i]["set_id"] != x["set_id"]]
        for y in near:
            for member in (x, y):
                if member["set_id"] not in full:
                    full[member["set_id"]] = shingle_set(member["text"], width)
            if _similar(full[x["set_id"]], full[y["set_id"]], percent):
                found.append((x["set_id"], y["set_id"]))
    return found


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets that aren't empty share enough of their union."""
    places = np.minimum(b.searchsorted(a), len(b) - 1)
    common = int((b[places] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _texts_like(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, text_key and text of the rows whose text may be an `example` in `wanted`.

    A bitmap of fixed size tells most others apart before their texts are shuffled.
    """
    spark, shift = docs.sparkSession, 64 - TRACE_BITS
    traces = wanted.select(F.shiftrightunsigned("example.text_key", shift).alias("trace")).distinct()
    found = traces.toArrow()["trace"].to_numpy()
    shared = spark.sparkContext.broadcast(bitmap(found, TRACE_BITS))

    @F.pandas_udf("boolean")
    def likely(keys: pd.Series) -> pd.Series:
        traces = keys.to_numpy().view(np.uint64) >> np.uint64(shift)
        return pd.Series(in_bitmap(shared.value, traces))

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(likely("text_key"))


def _with_text(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Rows with the text of their `example`, once each even if its row is repeated."""
    wanted = saved(examples.select("example").distinct())
    texts = _texts_like(docs, wanted)
    found = (
        texts.join(
            wanted,
            F.col("example.doc_id").eqNullSafe(F.col("doc_id"))
            & (F.col("example.text_key") == F.col("text_key")),
        )
        .groupBy("example.text_key")
        .agg(F.first("text").alias("text"))
    )
    return examples.withColumn("text_key", F.col("example.text_key")).join(found, "text_key")


def _confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def hopeful(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        read = lambda packed: np.frombuffer(packed, "<u2")
        found = [
            100 * min(m, n) >= percent * max(m, n)
            and estimate(read(x), read(y), (m, n)) >= percent / 100 - LOWEST_ESTIMATE
            for x, y, m, n in zip(a, b, size_a, size_b, strict=True)
        ]
        return pd.Series(found, dtype=bool)

    @F.pandas_udf("boolean")
    def similar(texts: pd.Series) -> pd.Series:
        found = []
        for both in texts:
            found.append(_similar(*(shingle_set(text, width) for text in both), percent))
        return pd.Series(found, dtype=bool)

    side = lambda name: sets.select(
        F.col("set_id").alias(name),
        F.col("example").alias(f"example_{name}"),
        F.col("n_shingles").alias(f"n_{name}"),
        F.col("registers").alias(f"registers_{name}"),
    )
    likely = saved(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(hopeful("registers_a", "registers_b", "n_a", "n_b"))
        .select("a", "b", F.explode(F.array("example_a", "example_b")).alias("example"))
    )
    # A centre's text is needed for many pairs: they are dealt into parts, each with a copy of the text.
    uses = saved(likely.groupBy("example").agg(F.ceil(F.count("*") / PART_PAIRS).alias("parts")))
    part = F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part")
    texts = _with_text(docs, uses).select("text_key", "text", part)
    return (
        likely.select("a", "b", F.col("example.text_key").alias("text_key"))
        .join(uses.select(F.col("example.text_key").alias("text_key"), "parts"), "text_key")
        .withColumn("part", 1 + F.pmod(F.xxhash64("a", "b"), F.col("parts")))
        .join(texts, ["text_key", "part"])
        .groupBy("a", "b")
        .agg(F.collect_set("text").alias("texts"))
        .where(F.size("texts") == 2)
        .where(similar("texts"))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """set_id and group (its smallest set_id) of everything in the links (a, b).

    Each round links neighbours to the smallest set they know, first the larger ones,
    then the smaller ones, until only stars are left.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(
            links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b")
            .distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = links.select(F.col("a").alias("set_id"), F.col("b").alias("group"))
    return ends.unionByName(links.select(F.col("b").alias("set_id"), F.col("b").alias("group")).distinct())
