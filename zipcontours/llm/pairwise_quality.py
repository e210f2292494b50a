"""Document quality learned from preferences: a Bradley-Terry model over text measures.

A good document is preferred to a bad one. The model gives each document a worth, linear in its
features, such that P(a preferred to b) = sigmoid(worth(a) - worth(b)); it is fitted by logistic
loss on the features' differences over preference pairs. The cut between good and bad is a quantile
of the worths of the sample, and ``score`` maps the worths to 0..1 so that the cut lies at
``CUT_SCORE``. Features come from whole texts.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.llm.sampling import lowest_hashes

#: Labelled documents of either class that a fit uses at most, and preference pairs drawn from them.
MAX_SAMPLE = 10_000
MAX_PAIRS = 200_000
CUT_SCORE = 0.3


#: Kinds of characters whose shares of the text are features.
KINDS = [k.encode() for k in (string.ascii_uppercase, string.digits, ".,;:", "!?", "#*$%&<>", "|", "'\"()[]{}-_/\\=+~^@`",
                              string.whitespace, "\n")]


#: Length of the array that ``text_features`` returns.
N_FEATURES = 4 + len(KINDS)


def text_features(text: str) -> list[float]:
    """Measures of a whole text: its words, how many differ, how long they are, and its characters."""
    raw = text.encode()
    words = raw.split()
    n, distinct, size = max(len(words), 1), len(set(words)), max(len(raw), 1)
    return [math.log1p(n), distinct / n, math.log1p(distinct), size / n,
            *((len(raw) - len(raw.translate(None, kind))) / size for kind in KINDS)]


def features(text: Column) -> Column:
    """``text_features`` of a text column as an array of doubles; NULL counts as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(t.as_py() or "") for t in texts), pa.list_(pa.float64()))

    return of(text)


@dataclass(frozen=True)
class WorthModel:
    """Weights per feature, and per squared feature, after centring and scaling."""

    centre: list[float]
    scale: list[float]
    weights: list[float]
    cut: float

    def score(self, feats: Column) -> Column:
        """0 to 1, rising with the worth; the cut between bad and good lies at ``CUT_SCORE``."""
        k = len(self.centre)
        z = F.transform(feats, lambda x, i: F.greatest(F.lit(-6.0), F.least(F.lit(6.0), (
            x - F.get(F.lit(self.centre), i)) / F.get(F.lit(self.scale), i))))
        terms = F.transform(z, lambda x, i: x * F.get(F.lit(self.weights[:k]), i)
                            + x * x * F.get(F.lit(self.weights[k:]), i))
        worth = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
        return 1 / (1 + F.exp(F.lit(self.cut - float(np.log(CUT_SCORE / (1 - CUT_SCORE)))) - worth))


def _expanded(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((x - centre) / scale, -6, 6)
    return np.hstack([z, z * z])


def fit_worth(good: np.ndarray, bad: np.ndarray, pairs: int = MAX_PAIRS, penalty: float = 1e-3) -> WorthModel:
    """Fit the worths to pairs of a good and a bad row, drawn evenly, by Newton's method.

    Without rows of either class every worth is 0 and every document passes.
    """
    width = good.shape[1]
    if not len(good) or not len(bad):
        return WorthModel([0.0] * width, [1.0] * width, [0.0] * (2 * width), -1.0)
    both = np.vstack([good, bad])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-9
    g, b = _expanded(good, centre, scale), _expanded(bad, centre, scale)
    rng = np.random.default_rng(0)
    n = min(pairs, 20 * max(len(g), len(b)))
    diff = g[rng.permutation(np.resize(np.arange(len(g)), n))] - b[rng.permutation(np.resize(np.arange(len(b)), n))]
    w = np.zeros(diff.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ p / n - penalty * w
        curvature = (diff * (p * (1 - p))[:, None]).T @ diff / n + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return WorthModel(centre.tolist(), scale.tolist(), w.tolist(), _quantile_cut(g @ w, b @ w))


def _quantile_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The quantile of all worths that tells the classes apart best. The classes weigh the same, and
    a good document rejected counts as much as four bad ones kept."""
    weights = np.concatenate([np.full(len(good), 0.5 / len(good)), np.full(len(bad), 0.5 / len(bad))])
    worth = np.concatenate([good, bad])
    order = np.argsort(worth)
    levels = np.cumsum(weights[order])
    cuts = worth[order][np.searchsorted(levels, np.linspace(0.002, 0.998, 499), side="left").clip(0, len(worth) - 1)]
    right = [4 * (good >= c).mean() + (bad < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(right, max(right)))
    return float((cuts[best[0]] + cuts[best[-1]]) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> WorthModel:
    """Fit on at most ``max_sample`` good and as many bad documents of ``labels`` (``doc_id``,
    ``quality``), taken by a hash of their id. Only their features leave the executors."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    sizes = dict(known.groupBy("_quality").count().collect())
    sample = [lowest_hashes(known.where(F.col("_quality") == q), sizes.get(q, 0), max_sample) for q in (0, 1)]
    # At most 2 x max_sample ids: small enough to send to every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
            .select("_quality", features(F.col("text")).alias("x")).collect())
    x = np.array([r["x"] for r in rows]).reshape(len(rows), N_FEATURES)
    y = np.array([r["_quality"] for r in rows], dtype=int)
    return fit_worth(x[y == 1], x[y == 0])


def quality_scored(docs: DataFrame, model: WorthModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, empty texts too) and ``predicted`` (1 from ``CUT_SCORE`` on)."""
    return (docs.withColumn("_x", features(F.col("text"))).withColumn("score", model.score(F.col("_x"))).drop("_x")
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))
