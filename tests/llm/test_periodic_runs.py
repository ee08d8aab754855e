"""Periodic runs against a plain search of every period.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from daypanel.llm.periodic_runs import may_repeat, repeats
from daypanel.llm.words import word_hashes


def plain_runs(words):
    """Start, length and smallest period of every run, by comparing words for each period."""
    smallest = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            first = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - first
            if length >= max(24, 3 * period):
                smallest.setdefault((first, length), period)
            at += at == first
    return sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda r: (r[0], r[2]))


def collapsed(words):
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repeating(draw):
    """Few different words, with phrases that repeat, also inside each other."""
    words = draw.choices("abcdefghij"[: draw.randint(1, 10)], k=draw.randint(0, 120))
    for _ in range(draw.randint(0, 3)):
        at, size = draw.randint(0, len(words)), draw.randint(1, 30)
        phrase = words[at : at + size]
        words[at : at + size] = (phrase * draw.randint(1, 12))[: draw.randint(1, 300)]
    return words


def test_runs_equal_plain_search(spark):
    draw = random.Random(8)
    texts = [" \t".join(repeating(draw)) for _ in range(1500)]
    texts += [None, "", " \n", "a", "ä " * 24, "ä " * 23, "x y " * 40_000 + "z", texts[0], texts[0]]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id long, text string, runs string, collapsed string")
    for row in frame.select("id", repeats(F.col("text")).alias("found")).collect():
        words = (texts[row.id] or "").split()
        if len(words) < 10_000:
            assert list(map(tuple, row.found.runs)) == plain_runs(words), texts[row.id]
            assert row.found.collapsed == collapsed(words)
        else:
            assert [tuple(run) for run in row.found.runs] == [(0, 80_000, 2)]
            assert row.found.collapsed == "x y z"
    assert frame.limit(0).select(repeats(F.col("text"))).count() == 0


def test_only_texts_that_may_repeat_are_searched():
    varied = [f"w{n}" for n in range(100)]
    shortest = [(varied[50:58] * 24)[:period] * 24 for period in range(1, 9)]
    runs = [varied[:9] + words[:24] + varied[70:] for words in shortest]
    # A text of its own may share stretches with others, and repeat fifteen words, but no more.
    single = [varied, varied, varied[:15] + ["x"] + varied[:15], [], ["a"], ["a"] * 16]
    texts = [text for pair in zip(single, runs) for text in pair] + runs[len(single) :]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    searched = may_repeat(word_hashes([word.encode() for text in texts for word in text]), owner)
    assert sorted(set(owner[searched])) == [i for i, text in enumerate(texts) if plain_runs(text)]
    assert len(set(owner[searched])) == len(runs)
    none = np.zeros(0, np.int64)
    assert not len(may_repeat(word_hashes([]), none))
