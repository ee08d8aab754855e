"""Allow and block rules for URLs, looked up in a trie.

The trie leads over the labels of the host from the last one to the first, then
over the segments of the path.  The most specific rule wins: first the one with
more host labels, then the one with the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that begin with `path`."""

    verdict: str
    host: str
    path: str


MAX_RULES = 2_000_000
"""Largest list that is sent to every executor (about 1 GB as a trie)."""

_PATHS, _RULES = 0, 1  # keys in a node, where the other keys are text


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dictionaries; a rule lies where its last complete segment ends."""
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *segments, rest = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault(_RULES, {}).setdefault(rest, rule)
    return root


def find_rule(trie: dict, host: str, path: str) -> UrlRule | None:
    """The most specific rule that fits, or None."""
    node, found = trie, None
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            found = _longest_path(node[_PATHS], path) or found
    return found


def _longest_path(node: dict, path: str) -> UrlRule | None:
    found = None
    segments = path.split("/")
    for depth, segment in enumerate(segments):
        fits = [rest for rest in node.get(_RULES, ()) if segment.startswith(rest)]
        if fits:
            found = node[_RULES][max(fits, key=len)]
        if depth == len(segments) - 1 or segment not in node:
            break
        node = node[segment]
    return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment.

    Both are empty for a null and for a text without `://`.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(ascii_lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge(
    spark: SparkSession, rules: Iterable[UrlRule], host: Column, path: Column, default: str = "allow"
) -> Column:
    """Struct of `rule` (host and path of the deciding rule, or null) and `verdict`.

    A URL that no rule fits, also an empty one, gets the default verdict.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in a broadcast trie")
    trie = spark.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [find_rule(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": [rule and rule.host + rule.path for rule in found],
                    "verdict": [rule.verdict if rule else default for rule in found],
                }
            )

    return decide(host, path)
