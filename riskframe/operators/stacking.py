"""Model stacking: align base-model scores per loan and fit a logistic
meta-learner on the raw probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import sigmoid


def align(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per loan, one score column per model (latest scored_at, then the
    greatest score_id), and ``complete`` when no model is missing."""
    latest = scores.groupBy("loan_id", "model").agg(F.max(F.struct("scored_at", "score_id", "score")).alias("_l"))
    wide = latest.groupBy("loan_id").pivot("model", list(models)).agg(F.first("_l.score"))
    complete = F.lit(True)
    for m in models:
        complete = complete & F.col(m).isNotNull()
    return wide.select("loan_id", *models, complete.alias("complete"))


def fit_stack(rows: DataFrame, bases: Sequence[str], label: str = "y", c: float = 1.0, max_steps: int = 100) -> dict[str, float]:
    """Weight per base model, and ``intercept``, minimising the summed log loss plus |w|^2 / (2 ``c``).

    Newton's method: each step is one aggregate over ``rows`` of the slope and
    the curvature, a few numbers for the driver. Steps are halved for as long as
    they don't lower the loss. ``rows`` need both outcomes.
    """
    terms = [*bases, "intercept"]
    x = {**{b: F.col(b) for b in bases}, "intercept": F.lit(1.0)}
    penalty = np.diag([1.0 / c] * len(bases) + [0.0])

    def measured(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((F.lit(float(v)) * x[t] for t, v in zip(terms, w)), F.lit(0.0))
        p, y = sigmoid(z), F.col(label).cast("double")
        loss = F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))
        upper = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
        row = rows.agg(F.sum(loss), *[F.sum((p - y) * x[t]) for t in terms], *[F.sum(p * (1 - p) * x[terms[i]] * x[terms[j]]) for i, j in upper]).first()
        curve = np.zeros((len(terms), len(terms)))
        for (i, j), v in zip(upper, row[1 + len(terms):]):
            curve[i, j] = curve[j, i] = v
        return row[0] + w @ penalty @ w / 2, np.array(row[1 : 1 + len(terms)]) + penalty @ w, curve + penalty

    w = np.zeros(len(terms))
    loss, slope, curve = measured(w)
    for _ in range(max_steps):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        while np.abs(step).max() > 1e-12:
            later = measured(w - step)
            if later[0] <= loss + 1e-12 * abs(loss):
                break
            step /= 2
        else:
            break
        w, (loss, slope, curve) = w - step, later
        if np.abs(step).max() < 1e-10:
            break
    return dict(zip(terms, w.tolist()))


def stack_score(weights: dict[str, float], bases: Sequence[str]) -> Column:
    """The stacked probability from a loan's base scores."""
    return sigmoid(sum((F.lit(weights[b]) * F.col(b) for b in bases), F.lit(weights["intercept"])))
