"""Operators that compare texts or weigh them against each other.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import scale_dir
from daypanel.llm import decontamination, mixing, near_duplicates
from daypanel.llm.words import shingle_set

DOCS = "doc_id long, text string"


def words(draw, count):
    return [f"w{draw.randint(0, 3000)}" for _ in range(count)]


def plain_groups(rows, width):
    """Smallest linked id of each row, by comparing all pairs."""
    sets = [set(shingle_set(text, width).tolist()) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [[rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None] for g in group]
    return Counter((row[0], len(s), min(i, default=None)) for row, s, i in zip(rows, sets, ids, strict=True))


@pytest.mark.parametrize("block,pairs", [(near_duplicates.BLOCK_SHINGLES, near_duplicates.PART_PAIRS), (300, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, block, pairs):
    """Also when groups take many blocks and texts are copied for few pairs each."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "PART_PAIRS", pairs)
    draw = random.Random(4)
    rows = [(-1, None), (-2, ""), (-3, "a b"), (-4, "A b"), (None, "a b"), (None, None), (7, "x"), (7, "x")]
    for start in range(0, 500, 50):
        original = words(draw, 120)
        for k in range(12):  # altered copies, from nearly equal to hardly similar
            copy = [f"n{draw.random()}" if draw.random() < k * 0.004 else w for w in original]
            rows.append((start + draw.randint(10, 5000) * 1000, " ".join(copy)))
    found = near_duplicates.find_groups(spark.createDataFrame(rows, DOCS), width=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_groups(rows, 4)
    assert near_duplicates.find_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_despite_changed_words(spark):
    draw = random.Random(6)
    items = [(i, " ".join(words(draw, 30))) for i in range(20)] + [(97, ""), (98, None), (99, "Just four words here")]
    rows = []
    for i, text in items[:20]:
        passage = text.upper().split()
        passage[3 + i % 5] = passage[17] = "changed"
        rows.append((i, " ".join(words(draw, 50) + passage + words(draw, 50))))
    rows += [(100 + i, " ".join(words(draw, 200))) for i in range(20)] + [(200, None), (201, "just four words"), (202, "x just FOUR words\there y"), (203, "just four other words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), ["doc_id"], benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)] + [(202, 99)]
    none = decontamination.find_leaks(spark.createDataFrame([], DOCS), ["doc_id"], benchmark.limit(0))
    assert none.count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(8)
    sounds = {"a": ["thwu", "oth", "wek"], "b": ["ungä", "küß", "äun"], "c": ["quén", "çaé", "éqi"]}
    text = lambda d: " ".join(draw.choices(sounds[d], k=60))
    rows = spark.createDataFrame(
        [(text(d), d) for d, n in {"a": 300, "b": 100, "c": 50}.items() for _ in range(n)] + [(None, "a"), ("", None)],
        "text string, domain string",
    )
    targets = {"a": 0.4, "b": 0.3, "c": 0.3}
    mix = mixing.fit(rows, rows, targets)
    rate = mixing.rate(mix, mixing.chances(mix, mixing.levels(F.col("text"))))
    sums = rows.groupBy("domain").agg(F.sum(rate * mixing.n_tokens(F.col("text"))).alias("n")).where("n > 0")
    sums = {row.domain: row.n for row in sums.collect()}
    for domain, share in targets.items():
        assert sums[domain] / sum(sums.values()) == pytest.approx(share, abs=0.01)
    assert rows.where(rate < 0.99).count() == 0
    assert mixing.fit(rows.limit(0), rows.limit(0), targets).steps == []
    rows = rows.where("domain <> 'c'")  # the others keep their proportions
    mix = mixing.fit(rows, rows, targets)
    rate = mixing.rate(mix, mixing.chances(mix, mixing.levels(F.col("text"))))
    sums = {r.domain: r.n for r in rows.groupBy("domain").agg(F.sum(rate * mixing.n_tokens(F.col("text"))).alias("n")).collect()}
    assert sums["a"] / sums["b"] == pytest.approx(4 / 3, abs=0.02)


def test_pipeline_stages(spark):
    tables = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "rate", "copies"]
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.6 * docs.count() < len(ids) <= docs.count()
    assert result.where("copies < 1").count() == 0


def test_stages_take_columns_with_clashing_names(spark):
    tables = scale_dir("sf0.001")
    draw = random.Random(9)
    passage = next(
        row.text for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if len(row.text.split()) > 12
    )
    original = " ".join(words(draw, 80))
    texts = [original, f"{original} more", None, "", f"{' '.join(words(draw, 60))} {passage}"]
    docs = spark.createDataFrame(
        [(i, text, "x", i, i) for i, text in enumerate(texts)],
        f"{DOCS}, text_key string, kept_id long, leak_id long",
    )
    for stage, left in (
        (corpus_pipeline.drop_near_duplicates, [0, 2, 3, 4]),
        (corpus_pipeline.drop_benchmark_leaks, [0, 1, 2, 3]),
    ):
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns
        assert sorted(row.doc_id for row in found.collect()) == left
