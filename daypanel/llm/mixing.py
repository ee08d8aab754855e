"""Rates at which to read documents so that a mix of domains meets target weights.

A document may belong to several domains in part.  A naive Bayes classifier over
character statistics, learned from labelled documents, gives the chance of each
domain.  The expected tokens of a domain are the documents' tokens times their rates
times these chances.  Projected gradient steps find rates, never below zero, whose
domain totals come closest to the targets.

A step needs only the sums over all documents, by equal (rounded) chances, and is
itself one small aggregation.  Everything is SQL functions; only totals reach the
driver.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.columns import bound
from daypanel.llm.tables import saved

MARKS = ["th", "w", "k", "ung", "qu", "ä", "ü", "ß", "é", "ç", "ñ", "ó"]
"""Letters and groups of letters whose frequency tells languages and kinds of text apart."""

LEVELS = 6
CHANCE_STEPS = 16
GRADIENT_STEPS = 40
CLOSE = 0.002


class Mix(NamedTuple):
    """What the rates follow from: the domains, the classifier and the gradient steps."""

    domains: list[str]
    priors: list[float]
    likelihoods: list[list[list[float]]]
    steps: list[list[float]]


def n_tokens(text: Column) -> Column:
    """Tokens of a text, taken as its runs of characters other than white space; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def levels(text: Column) -> Column:
    """How frequent each mark is in a text, as a level from 0 to 5; all 0 for a null."""
    size = F.greatest(F.octet_length(text), F.lit(1))
    shares = F.array(
        *((size - F.octet_length(F.replace(text, F.lit(m)))) / (size * len(m.encode())) for m in MARKS)
    )
    level = lambda share: F.least(F.lit(LEVELS - 1), 1 + F.floor(F.log(1 + 400 * share)))
    return F.transform(shares, lambda s: F.when(s > 0, level(s)).otherwise(0).cast("int"))


def chances(mix: Mix, found: Column) -> Column:
    """Chance of each domain for a document's levels, in steps of 1/16."""
    return bound(bound(found, lambda f: _scores(mix, f)), _shares)


def _scores(mix: Mix, found: Column) -> Column:
    return F.array(
        *(
            reduce(
                lambda a, b: a + b,
                (
                    F.get(F.array(*map(F.lit, table[domain])), F.get(found, F.lit(i)))
                    for i, table in enumerate(mix.likelihoods)
                ),
                F.lit(prior),
            )
            for domain, prior in enumerate(mix.priors)
        )
    )


def _shares(scores: Column) -> Column:
    powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return bound(
        bound(powers, lambda p: F.struct(p.alias("p"), F.aggregate(p, F.lit(0.0), lambda a, b: a + b).alias("sum"))),
        lambda row: F.transform(
            row["p"], lambda x: F.round(x / row["sum"] * CHANCE_STEPS) / CHANCE_STEPS
        ),
    )


def rate(mix: Mix, chance: Column) -> Column:
    """Rate of a document with these chances: the gradient steps, each kept at zero or above."""

    def walked(chance: Column) -> Column:
        out = F.lit(1.0)
        for step in mix.steps:
            move = sum(F.get(chance, F.lit(i)) * s for i, s in enumerate(step))
            out = F.greatest(F.lit(0.0), out - move)
        return out

    return bound(chance, walked)


def fit(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> Mix:
    """Rates for `docs` (column text) that bring the domains to the target weights.

    `labelled` has the columns text and domain; rows of other domains and nulls teach
    nothing.  The mix is as small as it can be with every domain keeping its tokens, so
    that no text is lost.  A domain of which the documents have nothing is left out, and
    the others keep their proportions.  Without documents or labels all rates are 1.
    """
    domains = sorted(targets)
    rows = (
        labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
        .select("domain", F.posexplode(levels(F.col("text"))).alias("mark", "level"))
        .groupBy("domain", "mark", "level")
        .count()
        .collect()
    )
    seen = {(row.domain, row.mark, row.level): row["count"] for row in rows}
    totals = [sum(seen.get((d, 0, level), 0) for level in range(LEVELS)) for d in domains]
    mix = Mix(
        domains,
        [math.log((n + 1) / (sum(totals) + len(domains))) for n in totals],
        [
            [
                [math.log((seen.get((d, i, level), 0) + 0.5) / (n + 0.5 * LEVELS)) for level in range(LEVELS)]
                for d, n in zip(domains, totals, strict=True)
            ]
            for i in range(len(MARKS))
        ],
        [],
    )
    cells = saved(
        docs.select(n_tokens(F.col("text")).alias("n"), chances(mix, levels(F.col("text"))).alias("chance"))
        .groupBy("chance")
        .agg(F.sum("n").alias("n"))
    )

    def expected() -> list[float]:
        sums = (F.sum(F.col("n") * rate(mix, F.col("chance")) * F.get("chance", F.lit(i))) for i in range(len(domains)))
        return [x or 0.0 for x in cells.agg(*sums).first()]

    natural = expected()
    present = [i for i, n in enumerate(natural) if n > 0]
    if not rows or not present:
        return mix
    total = max(natural[i] / targets[domains[i]] for i in present)
    wanted = {i: total * targets[domains[i]] for i in present}
    for _ in range(GRADIENT_STEPS):
        now = expected()
        if all(abs(now[i] - w) < CLOSE * w for i, w in wanted.items()):
            break
        mix.steps.append([(x - wanted[i]) / natural[i] if i in wanted else 0.0 for i, x in enumerate(now)])
    return mix
