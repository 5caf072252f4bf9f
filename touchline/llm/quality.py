"""Quality classifier learned from trusted good documents and unlabelled web text alone.

Documents labelled as bad are never used. The share of good documents in the unlabelled text, the
class prior, is estimated; then the risk of a classifier follows from the good and the unlabelled
documents, and its part for bad ones is kept from turning negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.features import gathered, sampled, with_scores, writing_features

#: Most trusted documents, and most unlabelled ones, that a model is fitted on.
SAMPLE = 6_000
STEPS = 300
HIDDEN = 16
PRIOR_ROUNDS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer on standardised writing features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    prior: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        first, offset, second, shift = self.weights
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        return np.tanh(x @ first + offset) @ second + shift[0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.margin(writing_features(texts)))


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled, from the scores of both.

    Above any threshold lie at most all good documents, so the ratio of the unlabelled share to the
    trusted share there bounds the prior from above, but for chance. Over the thresholds the median
    of these bounds is taken: it is tight once bad documents score low.
    """
    cuts = np.quantile(trusted, np.linspace(0.05, 0.75, 36))
    bounds = [(unlabelled >= c).mean() / (trusted >= c).mean() for c in cuts]
    return float(np.clip(np.median(bounds), 0.05, 0.98))


def _fitted(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> QualityModel:
    """Minimise the non-negative risk for a prior, or tell trusted from unlabelled without one."""
    everything = np.concatenate([trusted, unlabelled])
    mean, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-3
    rng = np.random.Generator(np.random.PCG64(7))
    weights = [rng.normal(0, 0.1, (trusted.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    x = np.clip((everything - mean) / scale, -6, 6).astype(np.float32)
    n, m = len(trusted), len(unlabelled)
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        p = _sigmoid(hidden @ weights[2] + weights[3][0])
        # Sigmoid loss: 1 - p for a document taken as good, p for one taken as bad.
        slope = p * (1 - p)
        if prior is None:
            gradient = np.concatenate([-slope[:n] / n, slope[n:] / m])
        elif p[n:].mean() - prior * p[:n].mean() >= 0:
            gradient = np.concatenate([-2 * prior * slope[:n] / n, slope[n:] / m])
        else:
            gradient = np.concatenate([prior * slope[:n] / n, -slope[n:] / m])
        gradient = gradient.astype(np.float32)
        back = np.outer(gradient, weights[2]) * (1 - hidden**2)
        for k, g in enumerate((x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ gradient + 1e-4 * weights[2], np.array([gradient.sum()]))):
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            weights[k] = weights[k] - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, tuple(weights), prior or 0.0)


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on at most about ``sample`` documents of each kind; None if either has none."""
    good, _ = gathered(sampled(trusted, sample), [], writing_features)
    web, _ = gathered(sampled(unlabelled, sample), [], writing_features)
    if not len(good) or not len(web):
        return None
    prior, estimates = None, []
    for _ in range(PRIOR_ROUNDS if min(len(good), len(web)) > 1 else 0):
        # A model for the last estimate ranks bad documents lower, which tightens the next one.
        half = _fitted(good[::2], web[::2], prior)
        prior = class_prior(half.margin(good[1::2]), half.margin(web[1::2]))
        estimates.append(prior)
    prior = float(np.mean(estimates[1:])) if estimates else 0.5
    return _fitted(good, web, prior)


def held_out() -> Column:
    """Rows whose labels no model may see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1, higher for better) and ``predicted`` to every document.

    The trusted documents are those that ``labels.quality`` marks 1, held-out ones excepted. Null
    and empty texts are scored like others, as texts without words. Without trusted documents all
    scores are 0.5. Repeated rows get equal scores. ``docs`` keeps its other columns.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    trusted = labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct().filter(~held_out())
    model = fit_quality(docs.select("doc_id", "text").join(sampled(trusted, SAMPLE), "doc_id", "left_semi"), docs.select("doc_id", "text"))
    scored = with_scores(docs, model.score if model else lambda texts: np.full(len(texts), 0.5))
    return scored.withColumn("held_out", held_out()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
