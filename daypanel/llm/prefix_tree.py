"""The tree of all beginnings that conversations share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards.  A shard writes its tree as
balanced parentheses, one pair for each beginning, in the order of a walk through the
tree.  Minima of the nesting depth over blocks, and over blocks of blocks, lead to the
closing parenthesis and so to the end of each subtree; sums over a subtree are then
differences of cumulative arrays, and its leaves are the pairs that close at once.

Only the beginnings of a shard's first and last conversation can go on in other shards.
These spines, two for each shard, are merged by the same steps into one small tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 32
"""Parentheses, or blocks, whose least depth is kept together."""

SHARD_TURNS = 1_000_000
"""Turns after which a task starts another shard, to bound its memory."""

ID_BITS = 12
"""Conversations with all turns in common are listed in parts of up to 2**ID_BITS ids."""

NOBODY = np.iinfo(np.int64).max

TURN = pa.struct([(name, pa.int64()) for name in ("key", "words", "members", "least", "children", "leaves", "saved")] + [("ends", pa.string())])
NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("shard", pa.int64()), ("side", pa.int64()), ("spine", pa.list_(TURN))]
)
NODES_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    "ends_sha256 string, shard long, side long, spine array<struct<key:long,words:long,members:long,least:long,"
    "children:long,leaves:long,saved:long,ends:string>>"
)


class Parentheses:
    """A tree as balanced parentheses, from the depths of its nodes in walking order."""

    def __init__(self, depth: np.ndarray):
        self.depth = depth
        self.opens = 2 * np.arange(len(depth)) - depth
        self.signs = np.full(2 * len(depth), -1)
        self.signs[self.opens] = 1
        self.levels = [np.cumsum(self.signs)]
        while len(self.levels[-1]) > BLOCK:
            below = self.levels[-1]
            full = np.pad(below, (0, -len(below) % BLOCK), constant_values=NOBODY)
            self.levels.append(full.reshape(-1, BLOCK).min(axis=1))

    def closes(self) -> np.ndarray:
        """Place of each node's closing parenthesis: the next with the depth before it."""
        place, found = self.opens + 1, np.full(len(self.depth), -1)
        search = np.arange(len(place))
        for level in range(len(self.levels)):  # up, until a block holds the parenthesis
            inside = self._advance(level, search, place)
            found[search[inside]] = level
            search = search[~inside]
            place[search] //= BLOCK
        for level in range(len(self.levels) - 1, 0, -1):  # and down to it
            search = np.flatnonzero(found >= level)
            place[search] *= BLOCK
            self._advance(level - 1, search, place)
        return place

    def _advance(self, level: int, search: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Move each place on to a depth that is low enough, or to the end of its block."""
        least, inside = self.levels[level], np.zeros(len(search), bool)
        rest = np.arange(len(search))
        while len(rest):
            node = search[rest]
            known = place[node] < len(least)
            low = np.zeros(len(rest), bool)
            low[known] = least[place[node[known]]] <= self.depth[node[known]]
            inside[rest[low]] = True
            rest = rest[~low]
            place[search[rest]] += 1
            rest = rest[place[search[rest]] % BLOCK != 0]
        return inside


class Paths(NamedTuple):
    """Sorted, distinct conversations: their turns in a row, each after a root without text.

    The last arrays hold what is known of each turn's beginning apart from the others:
    conversations that end there, or counts from parts of the tree that were left out.
    """

    first: np.ndarray
    key: np.ndarray
    words: np.ndarray
    members: np.ndarray
    least: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    ends: np.ndarray


class Tree:
    """All beginnings of sorted paths, in walking order, with sums over their subtrees."""

    def __init__(self, paths: Paths):
        size = np.diff(paths.first, append=len(paths.key))
        path = np.repeat(np.arange(len(size)), size)
        depth = np.arange(len(path)) - paths.first[path]
        new = depth >= _shared(paths, size)[path]
        self.node = self._numbered(new, depth, path)
        self.depth, self.words = depth[new], paths.words[new]
        self.parent = np.where(self.depth > 0, self.node[np.flatnonzero(new) - 1], -1)
        count = len(self.depth)

        def own(values: np.ndarray) -> np.ndarray:
            out = np.zeros(count, np.int64)
            np.add.at(out, self.node, values)
            return out

        self.least = np.full(count, NOBODY)
        np.minimum.at(self.least, self.node, paths.least)
        self.ends = np.full(count, None, object)
        ended = np.flatnonzero(pd.notna(paths.ends))
        self.ends[self.node[ended]] = paths.ends[ended]
        self.own_members, self.own_leaves, self.own_saved = own(paths.members), own(paths.leaves), own(paths.saved)
        self.own_children, self.own_least = own(paths.children), self.least.copy()
        self.children = self.own_children + np.bincount(self.parent[1:], minlength=count)

        tree = Parentheses(self.depth)
        closes = tree.closes()
        after = (closes + 1 + self.depth) // 2  # opening parentheses up to there

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[after] - sums[:-1]

        self.members = total(self.own_members)
        pairs = np.zeros(2 * count + 1, np.int64)
        childless = (tree.signs[tree.opens + 1] < 0) & (self.own_children == 0)
        pairs[tree.opens[childless] + 1] = 1
        rank = np.cumsum(pairs)
        self.leaves = rank[closes] - rank[tree.opens] + total(self.own_leaves)
        self.saved = total(self.own_saved + (self.members - 1) * self.words)
        by_depth = np.argsort(self.depth, kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1)[:0:-1]:
            np.minimum.at(self.least, self.parent[level], self.least[level])

    @staticmethod
    def _numbered(new: np.ndarray, depth: np.ndarray, path: np.ndarray) -> np.ndarray:
        """Node of each turn; one shared with the path before is the last of its depth."""
        count = len(new) + 1
        order = np.lexsort((path, depth))
        number = np.where(new, depth * count + np.cumsum(new) - 1, -1)[order]
        out = np.empty(len(new), np.int64)
        out[order] = np.maximum.accumulate(number) % count
        return out

    def rows(self, nodes: np.ndarray, **more: np.ndarray | None) -> pa.RecordBatch:
        """A row for each of the nodes."""
        above = self.parent[nodes]
        columns = {
            "conv_id": self.least[nodes],
            "depth": self.depth[nodes],
            "parent_conv_id": pa.array(self.least[above], mask=above < 0),
            "n_convs": self.members[nodes],
            "n_children": self.children[nodes],
            "n_leaves": self.leaves[nodes],
            "saved_tokens": self.saved[nodes],
            "ends_sha256": pa.array(self.ends[nodes], pa.string()),
        }
        return _batch(len(nodes), columns | more)


def _batch(rows: int, columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in NODES], schema=NODES
    )


def _shared(paths: Paths, size: np.ndarray) -> np.ndarray:
    """Number of turns that each path has in common with the one before."""
    shared = np.zeros(len(size), np.int64)
    same = np.arange(1, len(size))
    while len(same):
        at = shared[same]
        same = same[(at < size[same]) & (at < size[same - 1])]
        at = shared[same]
        same = same[paths.key[paths.first[same] + at] == paths.key[paths.first[same - 1] + at]]
        shared[same] += 1
    return shared


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int, int, str]]:
    """Each distinct conversation: its turns' keys and words, members, least id, and their digest."""
    current = None
    for batch in batches:
        turns, ids = batch["path"], batch["ids"].to_pylist()
        ends = turns.offsets.to_numpy()
        keys, words = (turns.values.field(i).to_numpy() for i in (0, 1))
        for row, mark in enumerate(batch["mark"].to_pylist()):
            text = ",".join(map(str, ids[row])).encode()
            if current is not None and mark == current[0]:
                current[3] += len(ids[row])
                current[5].update(b"," + text)
                continue
            if current is not None:
                yield *current[1:5], current[5].hexdigest()
            part = slice(ends[row], ends[row + 1])
            current = [mark, keys[part], words[part], len(ids[row]), ids[row][0], hashlib.sha256(text)]
    if current is not None:
        yield *current[1:5], current[5].hexdigest()


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Paths]:
    """The conversations of a task in shards of bounded size."""
    held, turns = [], 0
    for conversation in _conversations(batches):
        held.append(conversation)
        turns += len(conversation[0]) + 1
        if turns >= most:
            yield _paths(held)
            held, turns = [], 0
    if held:
        yield _paths(held)


def _paths(conversations: list[tuple]) -> Paths:
    keys, words, members, least, ends = zip(*conversations)
    size = np.fromiter(map(len, keys), np.int64, len(keys)) + 1
    last = np.cumsum(size) - 1
    first = last - size + 1
    turn = np.ones(size.sum(), bool)
    turn[first] = False

    def placed(values, where, empty=0, kind=np.int64):
        out = np.full(len(turn), empty, kind)
        out[where] = values
        return out

    none = np.zeros(len(turn), np.int64)
    return Paths(
        first, placed(np.concatenate(keys), turn), placed(np.concatenate(words), turn),
        placed(members, last), placed(least, last, NOBODY), none, none, none, placed(ends, last, None, object),
    )


def _summaries(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Rows of the nodes inside each shard, and its two spines."""
    for number, paths in enumerate(_shards(batches, shard_turns)):
        shard = (TaskContext.get().partitionId() << 32) + number
        tree = Tree(paths)
        spines = [tree.node[: paths.first[1] if len(paths.first) > 1 else None]]
        if len(paths.first) > 1:
            spines.append(tree.node[paths.first[-1] :])
        side = np.full(len(tree.depth), -1)
        side[spines[-1]] = len(spines) - 1
        side[spines[0]] = 0
        inner = np.flatnonzero(side < 0)
        above = side[tree.parent[inner]]
        parent = pa.array(tree.least[tree.parent[inner]], mask=above >= 0)
        yield tree.rows(inner, parent_conv_id=parent, shard=np.full(len(inner), shard), side=pa.array(above, mask=above < 0))

        # What hangs from a spine is final; its sums go to the spine's nodes.
        hung = inner[above >= 0]
        for sums, parts in (
            (tree.own_members, tree.members), (tree.own_leaves, tree.leaves), (tree.own_saved, tree.saved), (tree.own_children, None),
        ):
            np.add.at(sums, tree.parent[hung], 1 if parts is None else parts[hung])
        np.minimum.at(tree.own_least, tree.parent[hung], tree.least[hung])
        path_keys = paths.key[np.unique(tree.node, return_index=True)[1]]
        values = []
        for at, spine in enumerate(spines):
            again = side[spine] != at  # turns that both have in common are told once
            fields = [path_keys[spine], tree.words[spine]]
            fields += [np.where(again, 0, tree.own_members[spine]), np.where(again, NOBODY, tree.own_least[spine])]
            fields += [np.where(again, 0, own[spine]) for own in (tree.own_children, tree.own_leaves, tree.own_saved)]
            fields.append(pa.array(np.where(again, None, tree.ends[spine]), pa.string()))
            values.append(pa.StructArray.from_arrays(list(map(pa.array, fields)), fields=list(TURN)))
        offsets = np.cumsum([0, *map(len, values)])
        spine = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(values))
        yield _batch(len(values), {"shard": [shard] * len(values), "side": list(range(len(values))), "spine": spine})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the nodes on spines, and their ids by shard, side and depth (without counts)."""
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    spines = table["spine"].combine_chunks()
    fields = [spines.values.field(i).to_numpy(zero_copy_only=False) for i in range(len(TURN))]
    paths = Paths(spines.offsets.to_numpy()[:-1].astype(np.int64), *fields)
    tree = Tree(paths)
    yield tree.rows(np.arange(len(tree.depth)))
    path = np.repeat(np.arange(len(table)), np.diff(paths.first, append=len(paths.key)))
    shard, side = (table[name].to_numpy()[path] for name in ("shard", "side"))
    columns = {"conv_id": tree.least[tree.node], "depth": tree.depth[tree.node], "shard": shard, "side": side}
    yield _batch(len(path), columns)


def prefix_tree(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    `turns` has the columns conv_id, place, role and text; a null role or text counts as
    an empty one.  A row with a null place stands for a conversation that may have no
    turns.  Equal places are ordered by their role and text.  Other columns are ignored,
    and no rows give no tree.

    Returns conv_id (the smallest member, a conversation that begins so), depth (number
    of turns; the root has none), parent_conv_id, n_convs (members), n_children, n_leaves
    (beginnings below, or this one, that never go on), saved_tokens (words that needn't be
    read again if each beginning is read once) and ends_sha256 (of the comma-joined ids of
    members that end here).  Turns are told apart by 64-bit hashes.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct("place", F.xxhash64(role, text).alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    path = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["key"], t["words"]))
    listed = (
        turns.select("conv_id", F.when(F.col("place").isNotNull(), turn).alias("turn"))
        .groupBy("conv_id")
        .agg(path.alias("path"))
        .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part"))
        .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
        .withColumn("mark", F.xxhash64("path"))
    )
    ordered = listed.repartitionByRange("path").sortWithinPartitions("path", "part")
    shards = saved(ordered.mapInArrow(lambda batches: _summaries(batches, shard_turns), NODES_SQL))
    spines = shards.where("spine is not null").select("shard", "side", "spine")
    merged = saved(
        spines.repartition(1)
        .sortWithinPartitions(F.transform("spine", lambda t: t["key"]), F.size("spine"))
        .mapInArrow(_merged, NODES_SQL)
    )
    spine_ids = merged.where("n_convs is null").select("shard", "side", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    nodes = shards.where("spine is null")
    hung = nodes.where("side is not null").join(spine_ids, ["shard", "side", "depth"]).withColumn("parent_conv_id", F.col("above"))
    columns = [f.name for f in NODES][:8]
    every = merged.where("n_convs is not null").select(columns)
    for part in (nodes.where("side is null"), hung):
        every = every.unionByName(part.select(columns))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
