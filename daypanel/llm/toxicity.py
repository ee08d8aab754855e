"""Toxicity grades from a cumulative-link ordinal regression on sparse word features.

A text's score is one weighted sum of its telling words.  Ordered thresholds cut the
score into grades, so all grades share the weights: P(grade >= k) is the logistic
function of score - threshold k.  The sum of these chances is the expected severity.

Words are telling if labelled toxic texts hold them far too often for chance.  Where
the labels only say toxic or not, toxic texts are graded by how many such words they
hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.tables import sampled

GRADES = 3
LABELLED_TEXTS = 10_000
"""About as many labelled texts are learned from, chosen by a hash of their id."""

LEAST_EVIDENCE = 16.0
"""Log-likelihood ratio from which a word is telling: 1 in 9 million by chance."""

TELLING_WORDS = 300
_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str | None) -> list[str]:
    """Words in lower case, and their beginnings of 4 to 7 letters, marked with a hyphen.

    Beginnings find the forms and compounds of a word that the labelled texts lack.
    """
    words = _WORD.findall((text or "").lower())
    return words + [f"{word[:n]}-" for word in words for n in range(4, min(8, len(word)))]


class ToxicityModel(NamedTuple):
    """Weights of the telling words, the thresholds between grades, and the least toxic score."""

    weights: dict[str, float]
    thresholds: list[float]
    limit: float

    def judge(self, text: str | None) -> tuple[float, bool]:
        """Expected grade and whether the text counts as toxic."""
        counts = Counter(word for word in features_of(text) if word in self.weights)
        score = sum(self.weights[word] * np.log1p(n) for word, n in counts.items())
        chances = 1 / (1 + np.exp(np.array(self.thresholds) - score))  # of grade k or above
        return float(chances.sum()), bool(score >= self.limit)


def sample_labels(labels: DataFrame, texts: int = LABELLED_TEXTS) -> DataFrame:
    """One row (doc_id, toxic) for each of about `texts` labelled documents, or for all."""
    known = labels.where("doc_id is not null and toxic is not null")
    return sampled(known, "doc_id", texts).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from the columns text and toxic (0 or 1); equal texts count once.

    Takes a sample of bounded size, as from `sample_labels`.
    """

    @F.pandas_udf("array<string>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(features_of(text))) for text in texts], dtype=object)

    labelled = labelled.where("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicityModel({}, [10.0] * GRADES, np.inf)
    rate = toxic / n
    share = F.col("hits") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    telling = (
        labelled.select("toxic", F.explode(distinct_features("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
        .where(share > rate)
        .withColumn("evidence", F.col("n") * (share * F.log(share / rate) + clean))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(TELLING_WORDS)
    )
    words = _without_variants({row.word: row.hits / row.n for row in telling.collect()})
    places = {word: i for i, word in enumerate(words)}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        rows = ([places[word] for word in features_of(text) if word in places] for text in texts)
        return pd.Series(list(rows), dtype=object)

    rows = labelled.select("toxic", found("text").alias("places")).toPandas()
    counts = np.zeros((len(rows), len(words)), np.float32)
    for row, seen in zip(counts, rows["places"], strict=True):
        np.add.at(row, np.asarray(seen, np.int64), 1)
    features = np.log1p(counts)
    amount, is_toxic = features.sum(axis=1), rows["toxic"].to_numpy() > 0
    told = amount[is_toxic & (amount > 0)]
    cuts = np.quantile(told, [1 / 3, 2 / 3]) if len(told) else [1, 1]
    grades = np.where(is_toxic, 1 + np.searchsorted(cuts, amount), 0)
    weights, thresholds = fit_ordinal(features, grades)
    limit = best_limit(features @ weights, is_toxic)
    return ToxicityModel(dict(zip(words, weights.tolist(), strict=True)), thresholds.tolist(), limit)


def best_limit(scores: np.ndarray, is_toxic: np.ndarray) -> float:
    """The positive limit with the best F1 for texts that score at least as much."""
    values = np.unique(scores[scores > 0])[::-1]
    if not len(values):
        return np.inf
    hits = np.array([(is_toxic & (scores >= v)).sum() for v in values])
    found = np.array([(scores >= v).sum() for v in values])
    best = int((2 * hits / (found + is_toxic.sum())).argmax())
    below = values[best + 1] if best + 1 < len(values) else 0.0
    return float(values[best] + below) / 2


def _without_variants(shares: dict[str, float]) -> list[str]:
    """The features, sorted, without those that tell no more than a beginning of theirs."""
    kept: dict[str, float] = {}
    for word in sorted(shares, key=lambda word: (len(word.rstrip("-")), word)):
        beginnings = [kept[start] for n in range(4, len(word)) if (start := f"{word[:n]}-") in kept]
        if shares[word] > max(beginnings, default=0) + 0.05:
            kept[word] = shares[word]
    return sorted(kept)


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds of a cumulative-link model, with a ridge."""
    weights = np.zeros(rows.shape[1])
    cuts = np.arange(GRADES) * 1.0 + 1
    mean = spread = np.zeros(len(weights) + GRADES)
    for step in range(1, steps + 1):  # steps scaled by the gradients' recent size
        above = 1 / (1 + np.exp(cuts - (rows @ weights)[:, None]))  # P(grade >= k)
        edge = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        chance = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-9)
        slope = edge * (1 - edge)
        up, down = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_cut = np.array(
            [(down * (grades == k)).sum() - (up * (grades == k + 1)).sum() for k in range(GRADES)]
        )
        slope_w = rows.T @ (up - down) / len(rows) - 2e-5 * weights
        slope = np.concatenate([slope_w, by_cut / len(rows)])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights = weights + move[: len(weights)]
        cuts = np.maximum.accumulate(cuts + move[len(weights) :] + np.arange(GRADES) * 1e-9)
    return weights, cuts


def severity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Struct of `severity` (expected grade, from 0 to 3) and `toxic` (the verdict).

    A null and an empty text have no telling words and count as clean.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.judge(text) for text in texts]
            yield pd.DataFrame(found, columns=["severity", "toxic"])

    return judge.asNondeterministic()(text)
