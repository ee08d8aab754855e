"""Language of a text, told in two steps: first the family, then the language in it.

Related languages share most of their letter sequences, so what tells English from
French hardly helps to tell English from German.  One set of linear support vector
machines finds the family, each machine separating one family from the others.  Within
a family there is a machine for each pair of languages, and these vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "pt", "it", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn", "ur", "pa"],
    "sinitic": ["zh", "yue"],
    "semitic": ["ar", "he", "fa"],
}
"""Language codes by family; a code that isn't listed is a family of its own."""

FEATURES = 1 << 12
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letter_features(text: str | None) -> np.ndarray | None:
    """Hashed counts of two and three letters in a row; None without any letter."""
    plain = _NO_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, plain)):
        return None
    codes = np.frombuffer(f" {plain} ".encode("utf-32-le"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    places = (np.concatenate([pairs, triples]) * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(places, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_machines(rows: np.ndarray, classes: list[str]) -> tuple[list[str], np.ndarray]:
    """One linear machine with squared hinge loss for each class against the others."""
    names = sorted(set(classes))
    sides = np.where(np.array(classes)[:, None] == np.array(names), 1.0, -1.0).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = np.zeros((rows.shape[1], len(names)), np.float32)
    ahead = weights
    for step in range(150):  # accelerated gradient steps
        short = np.maximum(0, 1 - sides * (rows @ ahead))
        slope = -2 * rows.T @ (sides * short) / len(rows) + 1e-4 * ahead
        new = ahead - 0.25 * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return names, weights


class LanguageModel:
    """The machines of all families, fitted on feature rows with their languages."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        families = [family.get(language, language) for language in languages]
        self._families = fit_machines(rows, families)
        self._within = {}
        for name in self._families[0]:
            own = [i for i, other in enumerate(families) if other == name]
            members = sorted({languages[i] for i in own})
            pairs = [[i for i in own if languages[i] in pair] for pair in combinations(members, 2)]
            self._within[name] = members, [fit_machines(rows[p], [languages[i] for i in p]) for p in pairs]

    def predict(self, features: np.ndarray | None) -> tuple[str, float]:
        """The language and a score from 0 to 1."""
        if features is None:
            return UNKNOWN, 0.0
        family, sure = _best(self._families, features)
        language, sure_within = _vote(*self._within[family], features)
        return language, sure * sure_within


def _best(machines: tuple[list[str], np.ndarray], features: np.ndarray) -> tuple[str, float]:
    names, weights = machines
    if len(names) == 1:
        return names[0], 1.0
    margins = features @ weights[:-1] + weights[-1]
    best = int(margins.argmax())
    return names[best], float(1 / (1 + np.exp(-3 * margins[best])))


def _vote(languages: list[str], machines: list[tuple[list[str], np.ndarray]], features: np.ndarray) -> tuple[str, float]:
    """The language that wins most pairs, and its mean score in its pairs; of equals, the surest."""
    if len(languages) == 1:
        return languages[0], 1.0
    wins, scores = Counter(), Counter()
    for machine in machines:
        winner, sure = _best(machine, features)
        wins[winner] += 1
        for language in machine[0]:
            scores[language] += sure if language == winner else 1 - sure
    best = max(languages, key=lambda language: (wins[language], scores[language]))
    return best, scores[best] / (len(languages) - 1)


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the columns text and lang.

    Uses about `per_language` texts of each language, chosen by a hash of the text,
    or all that there are; rows without a language or any letter teach nothing.  If
    there are no others, there is no model, and every text is `und`.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(
        *(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n)))
    )
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        found = map(letter_features, texts)
        return pd.Series([None if row is None else row.tobytes() for row in found], dtype=object)

    sample = (
        known.where(spread < share[F.col("lang")])
        .select("lang", features("text").alias("row"))
        .where("row is not null")
        .toPandas()
    )
    if sample.empty:
        return None
    rows = np.vstack([np.frombuffer(row, np.float32) for row in sample["row"]])
    return LanguageModel(rows, list(sample["lang"]))


def language(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """Struct of `lang_pred` and `score`; `und` with score 0 without any letter or model."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.value.predict(letter_features(text)) for text in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
