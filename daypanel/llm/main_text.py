"""Main text of web pages, from a tree-structured graphical model of the page.

Each block element is either content or not.  Its tag, names and text speak for one
or the other, and so does its parent: potentials between parent and child connect
the elements to a tree.  Sum-product messages, first up from the leaves and then
down from the root, give each element's exact chance to be content.  The weights
maximise the likelihood of labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.page_tree import NAMES, TAG_GROUPS, Tree

GROUPS = list(TAG_GROUPS)
_NAMES = list(NAMES)
SIZES = [1, 25, 80, 200]
LINK_SHARES = [0.05, 0.3, 0.7]
FEATURES = len(GROUPS) + len(_NAMES) + len(SIZES) + 1 + len(LINK_SHARES) + 1


class Forest:
    """Several page trees as one graph, with their elements grouped by depth."""

    def __init__(self, trees: Sequence[Tree]):
        starts = np.cumsum([0, *(len(tree.parents) for tree in trees)])
        self.starts = starts
        self.parents = np.concatenate(
            [np.where((p := np.array(t.parents)) < 0, -1, p + s) for t, s in zip(trees, starts, strict=False)]
        )
        self.groups = np.array([GROUPS.index(g) for tree in trees for g in tree.groups])
        depth = np.zeros(len(self.parents), np.int64)
        for node, parent in enumerate(self.parents.tolist()):
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        self.features = self._features(trees)

    def _features(self, trees: Sequence[Tree]) -> np.ndarray:
        rows = np.zeros((len(self.parents), FEATURES), np.float32)
        nodes = np.arange(len(rows))
        rows[nodes, self.groups] = 1
        for node, names in enumerate(names for tree in trees for names in tree.names):
            for name in names:
                rows[node, len(GROUPS) + _NAMES.index(name)] = 1
        letters = np.array([n for tree in trees for n in tree.letters], np.float64)
        linked = np.array([n for tree in trees for n in tree.linked], np.float64)
        at = len(GROUPS) + len(_NAMES)
        rows[nodes, at + np.searchsorted(SIZES, letters, "right")] = 1
        for level in self.levels[:0:-1]:  # the share of links counts all text below
            np.add.at(letters, self.parents[level], letters[level])
            np.add.at(linked, self.parents[level], linked[level])
        share = linked / np.maximum(letters, 1)
        rows[nodes, at + len(SIZES) + 1 + np.searchsorted(LINK_SHARES, share)] = 1
        return rows


class PageModel:
    """Weights of the elements' features and of parent-child pairs by the child's tag."""

    def __init__(self) -> None:
        self.own = np.zeros(FEATURES)
        self.pair = np.zeros((len(GROUPS), 2, 2))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content per element, and of each (parent, child) pair of states."""
        belief = np.zeros((len(forest.parents), 2))
        belief[:, 1] = forest.features @ self.own
        pair = self.pair[forest.groups]
        up = np.zeros_like(belief)
        for level in forest.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(pair[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, forest.parents[level], up[level])
        below = belief.copy()
        joint = np.zeros_like(pair)
        for level in forest.levels[1:]:
            rest = belief[forest.parents[level]] - up[level]
            joint[level] = rest[:, :, None] + pair[level] + below[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint[level], axis=1)
        chance = np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])[:, 1]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        return chance, joint / joint.sum(axis=(1, 2), keepdims=True)

    def fit(self, pages: Iterable[tuple[str, str]], steps: int = 200) -> PageModel:
        """Learn from pairs of a page and its main text, one block to a line."""
        trees, labels = [], []
        for html, text in pages:
            tree, wanted = Tree(html), set(text.split("\n"))
            content = np.zeros(len(tree.parents), np.int64)
            for block in tree.blocks:
                node = block.node if block.text in wanted else -1
                while node >= 0:  # what holds content is content
                    content[node] = 1
                    node = tree.parents[node]
            trees.append(tree)
            labels.append(content)
        forest, states = Forest(trees), np.concatenate(labels)
        child = np.flatnonzero(forest.parents >= 0)
        seen = np.zeros((len(states), 2, 2))
        seen[child, states[forest.parents[child]], states[child]] = 1
        speed = 0.0, 0.0
        for _ in range(steps):
            chance, joint = self.marginals(forest)
            own = forest.features.T @ (states - chance) / len(trees) - 0.01 * self.own
            pair = np.zeros_like(self.pair)
            np.add.at(pair, forest.groups[child], (seen - joint)[child])
            speed = (0.8 * speed[0] + own, 0.8 * speed[1] + pair / len(trees) - 0.01 * self.pair)
            self.own = self.own + 0.1 * speed[0]
            self.pair = self.pair + 0.1 * speed[1]
        return self

    def texts(self, pages: Sequence[str | None]) -> list[str]:
        """Main text of each page: its content blocks in page order, one to a line."""
        trees = [Tree(page or "") for page in pages]
        if not trees:
            return []
        forest = Forest(trees)
        content = self.marginals(forest)[0] >= 0.5
        return [
            "\n".join(block.text for block in tree.blocks if content[start + block.node])
            for tree, start in zip(trees, forest.starts, strict=False)
        ]


def main_text(spark: SparkSession, model: PageModel, html: Column) -> Column:
    """Main text of a page; empty for a null, an empty page and one without content."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            found: list[str] = []
            for start in range(0, len(pages), 64):
                found += shared.value.texts(pages.iloc[start : start + 64].tolist())
            yield pd.Series(found, dtype=object)

    return extract(html)
