"""Grade how toxic a text is, with an ordinal regression over sparse word features.

Grades run from 0 (clean) upwards. A document's features are the words and word
beginnings it holds, as far as they are typical of toxic documents. One set of
weights gives its score; rising thresholds turn the score into the chance of
each grade or more (a cumulative-link model), and the sum of these chances is
the expected severity.

The model learns from a bounded sample of labelled documents: at most
``per_class`` toxic and as many clean ones. It is then applied to whole texts.
Null and empty text has no features and comes out clean. Repeated rows get
equal results. Without toxic examples every text is clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

_WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
# Word scores that a task keeps before it starts anew.
KEPT_WORDS = 400_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a trailing ``*``."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class SeverityModel:
    """Weights of the features and the rising thresholds between the grades."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """The chance of every grade from 1 on, or more, for each score."""
        limits = np.array(self.thresholds, dtype=float)
        return 1 / (1 + np.exp(np.clip(limits[None] - np.asarray(score)[:, None], -50, 50)))


def fit_grades(rows: list[list[int]], grades: list[int], n_features: int, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent (Adam) on the cumulative-link likelihood.

    ``rows`` lists the feature numbers of each document. All thresholds share the weights.
    """
    y = np.array(grades)
    top = int(y.max(initial=0))
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([np.array(r, dtype=np.int64) for r in rows]) if len(of) else np.zeros(0, np.int64)
    x = np.zeros(n_features + top)  # the weights, the first threshold and the logarithms of the gaps to the next ones
    x[n_features] = 2.0
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    logistic = lambda v: 1 / (1 + np.exp(-np.clip(v, -50, 50)))
    for step in range(1, steps + 1):
        gaps = np.exp(x[n_features + 1 :])
        limits = np.concatenate([[-np.inf], x[n_features] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(of, weights=x[feature], minlength=len(rows))
        low, high = logistic(score - limits[y]), logistic(score - limits[y + 1])
        low, high = np.where(y == 0, 1.0, low), np.where(y == top, 0.0, high)
        chance = np.maximum(low - high, 1e-12)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        grad = np.zeros_like(x)
        d_score = -(d_low - d_high) / len(rows)
        grad[:n_features] = np.bincount(feature, weights=d_score[of], minlength=n_features) + penalty * x[:n_features]
        d_limit = np.bincount(y, weights=d_low, minlength=top + 1)[1:] - np.bincount(y, weights=d_high, minlength=top + 1)[:-1]
        d_limit = d_limit / len(rows)
        grad[n_features] = d_limit.sum()
        grad[n_features + 1 :] = gaps * (d_limit[::-1].cumsum()[::-1][1:])
        mean += 0.1 * (grad - mean)
        spread += 0.001 * (grad * grad - spread)
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    limits = x[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_features + 1 :]))])
    return x[:n_features], limits


def typical_features(sample: DataFrame, least: int = 5, sure: float = 4.0, most: int = 20_000) -> list[str]:
    """Features that toxic documents hold more often than clean ones, by a test of two shares.

    ``sample`` has ``text`` and ``toxic``. A feature must be in ``least`` toxic
    documents and ``sure`` standard errors above its share in clean ones.
    """

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({f for w in words(t) for f in features(w)}) for t in batch["text"]]
            yield pd.DataFrame({"feature": found, "toxic": batch["toxic"]}).explode("feature").dropna()

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return []
    counts = sample.select("text", "toxic").mapInPandas(held, "feature string, toxic int").groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    share = (F.col("a") + F.col("b") + 1) / (toxic + clean + 2)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / max(clean, 1)))
    above = (F.col("a") / toxic - F.col("b") / max(clean, 1)) / error
    chosen = counts.where((F.col("a") >= min(least, toxic)) & (above >= sure)).select("feature", above.alias("above"))
    return [r["feature"] for r in chosen.orderBy(F.desc("above"), "feature").limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, grades: int = 2, per_class: int = 4000) -> SeverityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of ``docs`` (``doc_id, text``).

    The labels only tell toxic from clean. Toxic examples are graded from 1 to
    ``grades`` by how many typical features they hold, in groups of equal size.
    Labels without a document, or null, are left out; of several labels for a
    document the toxic one counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    # Every task keeps the first of each class by hash, so no task sees a whole class.
    first = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    chosen = first(0).unionByName(first(1)).select(F.col("doc_id").alias("of"), "toxic")
    # At most 2 * per_class rows of two numbers are broadcast, so the texts of other documents aren't moved.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).drop("of")
    sample = sample.where(F.col("text").isNotNull()).dropDuplicates(["doc_id"])
    sample = sample.select("doc_id", "text", "toxic").persist()
    names = typical_features(sample)
    if not names:
        sample.unpersist()
        return SeverityModel()
    number = {f: i for i, f in enumerate(names)}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({number[f] for w in words(t) for f in features(w) if f in number}) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": found})

    table = sample.mapInPandas(rows, "doc_id long, toxic int, features array<int>").orderBy("doc_id").toPandas()
    sample.unpersist()
    held = [list(f) for f in table["features"]]
    amount = np.array([len(f) for f in held])
    toxic = table["toxic"].to_numpy() == 1
    cuts = np.quantile(amount[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    grade = np.where(toxic, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    _, grade = np.unique(np.concatenate([[0], grade]), return_inverse=True)
    weights, thresholds = fit_grades(held, grade[1:].tolist(), len(names))
    return SeverityModel({f: float(weights[i]) for f, i in number.items() if weights[i]}, thresholds.tolist())


class _Scores(dict):
    """The sum of a word's feature weights, kept once worked out."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[tuple[str, float], ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = tuple((f, self.weights[f]) for f in features(word) if f in self.weights)
        return found


def grade(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_chance`` and ``toxic`` (more likely than not); same names are replaced."""

    @F.pandas_udf("severity double, toxic_chance double, toxic boolean")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Scores(model.weights)
        for texts in batches:
            score = [sum(dict(p for w in words(t) if (s := known[w]) for p in s).values()) for t in texts]
            if model.thresholds:
                chances = model.at_least(np.array(score, dtype=float))
            else:
                chances = np.zeros((len(score), 1))
            yield pd.DataFrame(
                {"severity": chances.sum(1), "toxic_chance": chances[:, 0], "toxic": chances[:, 0] >= 0.5}
            )

    added = ["severity", "toxic_chance", "toxic"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    rows = docs.select(*kept, graded(F.col(text)).alias("_graded"))
    return rows.select(*kept, *[F.col(f"_graded.{c}").alias(c) for c in added])
