"""The tree of conversation beginnings against plain dictionaries.  All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from daypanel.llm import prefix_tree as pt

TURNS = "conv_id long, place long, role string, text string, depth long, path string"


def plain_tree(conversations):
    """The rows of the tree, from a dictionary of each conversation's turns by its id."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for start, ids in members.items():
        words = len(start[-1][1].encode().split()) if start else 0
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not below[start]
            saved[start[:depth]] += (len(ids) - 1) * words
    rows = []
    for start, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        above = min(members[start[:-1]]) if start else None
        counts = (len(ids), len(below[start]), leaves[start], saved[start])
        rows.append((min(ids), len(start), above, *counts, sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


def made_up(draw, count):
    """Conversations that often begin alike; one is repeated very often."""
    turn = lambda: (draw.choice(["user", "assistant", ""]), " ".join(draw.choices("abc", k=draw.randint(0, 2))))
    found = {}
    for _ in range(count):
        base = draw.choice(list(found.values())) if found and draw.random() < 0.7 else []
        turns = base[: draw.randint(0, 9)] + [turn() for _ in range(draw.randint(0, 3))]
        found[draw.randint(-10, 10**6)] = turns
    often = [("user", "a b"), ("assistant", "c")]
    return found | {i: often for i in range(2_000_000, 2_000_000 + count // 2)}


def rows_of(conversations):
    rows = [(i, None, None, None, 0, "x") for i in conversations]
    for i, turns in conversations.items():
        rows += [(i, n, role or None, text or None, 1, "y") for n, (role, text) in enumerate(turns)]
    return rows


def test_tree_equals_plain_one(spark):
    draw = random.Random(1)
    for count in (1, 3, 3000):
        conversations = made_up(draw, count)
        rows = rows_of(conversations)
        draw.shuffle(rows)
        found = pt.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
        assert sorted(str(tuple(row)) for row in found) == plain_tree(conversations)


def test_no_conversations_and_long_ones(spark):
    assert pt.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
    long = {1: [("user", "a")] * 700, 2: [("user", "a")] * 699 + [("user", "b")], 3: []}
    found = pt.prefix_tree(spark.createDataFrame(rows_of(long), TURNS)).collect()
    assert sorted(str(tuple(row)) for row in found) == plain_tree(long)


def test_shards_of_a_task_merge(spark):
    """Shards of few turns give the same tree as one shard."""
    conversations = made_up(random.Random(6), 400)
    turns = spark.createDataFrame(rows_of(conversations), TURNS).coalesce(1)
    found = pt.prefix_tree(turns, shard_turns=20).collect()
    assert sorted(str(tuple(row)) for row in found) == plain_tree(conversations)


def test_closing_parentheses():
    draw = random.Random(2)
    for size in (1, 2, 40, 5000):
        depth = [0]
        for _ in range(size - 1):
            depth.append(draw.randint(max(1, depth[-1] - 40), depth[-1] + 1))
        tree = pt.Parentheses(np.array(depth))
        open_places, closes = [], {}
        for place, sign in enumerate(tree.signs):
            if sign > 0:
                open_places.append(place)
            else:
                closes[open_places.pop()] = place
        assert tree.closes().tolist() == [closes[place] for place in tree.opens]
