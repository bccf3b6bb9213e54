"""One-feature logistic regression without intercept, fitted by distributed sums.

The points are reduced to distinct ``(x, y)`` pairs with their multiplicity, checkpointed and
cached. Every step is one single-stage job in which each task sums its partition with NumPy
(``operators.partials``): the driver only receives the few scalars that define the step
(gradient, loss, curvature), one vector per partition, and never sees a point.

* ``gradient_descent`` follows the fixed recurrence of full-batch gradient descent with step
  ``step / sqrt(t)``, stopping early on a small relative change.
* ``minimise_log_loss`` finds the weight of least mean log-loss with safeguarded Newton steps
  (the loss is convex in the one weight), typically in under ten passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .partials import partition_sums


@dataclass(frozen=True)
class Step:
    step: int
    weight: float
    loss: float | None = None


def weighted_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Distinct ``(x, y)`` with multiplicity ``n``, cached for the iterations that follow."""
    grouped = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    return materialize(grouped)


def _moments(points: DataFrame, w: float) -> tuple[float, float, float, int]:
    """Mean gradient, mean log-loss and mean curvature at ``w``, and the number of points.

    One single-stage job: every task sums its cached partition with NumPy.
    """

    def sums(a: dict[str, np.ndarray]) -> np.ndarray:
        x, y, n = a["x"], a["y"], a["n"]
        z = w * x
        with np.errstate(over="ignore"):
            p = 1.0 / (1.0 + np.exp(-z))
        softplus = np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))
        return np.array([
            np.sum(n * (p - y) * x), np.sum(n * (softplus - y * z)), np.sum(n * p * (1.0 - p) * x * x), np.sum(n),
        ])

    g, loss, h, total = partition_sums(points, ["x", "y", "n"], sums, 4)
    if total == 0:
        raise ValueError("no training points")
    return g / total, loss / total, h / total, int(total)


def gradient_descent(
    points: DataFrame,
    max_steps: int = 170,
    step_size: float = 1.0,
    tolerance: float = 1e-3,
    with_loss: bool = False,
) -> list[Step]:
    """Run ``w <- w - step/sqrt(t) * mean((sigmoid(w x) - y) x)`` from ``w = 0``.

    After a step ``t >= 2`` the run stops when ``|change| < tolerance * max(|w|, 1)``.
    Returns one ``Step`` per step taken; with ``with_loss`` each carries the mean log-loss at
    its new weight (computed together with the next gradient, so it costs one extra pass).
    """
    w = 0.0
    trace: list[Step] = []
    for t in range(1, max_steps + 1):
        grad, loss, _, _ = _moments(points, w)
        if trace and with_loss:
            trace[-1] = Step(trace[-1].step, trace[-1].weight, loss)
        new_w = w - step_size / math.sqrt(t) * grad
        trace.append(Step(t, new_w))
        converged = t >= 2 and abs(new_w - w) < tolerance * max(abs(new_w), 1.0)
        w = new_w
        if converged:
            break
    if with_loss and trace:
        _, loss, _, _ = _moments(points, w)
        trace[-1] = Step(trace[-1].step, trace[-1].weight, loss)
    return trace


def minimise_log_loss(points: DataFrame, rel_tol: float = 1e-10, max_iter: int = 100) -> Step:
    """Weight of least mean log-loss, by Newton steps kept inside a shrinking bracket."""
    lo, hi = -math.inf, math.inf
    w = 0.0
    for it in range(1, max_iter + 1):
        g, loss, h, _ = _moments(points, w)
        if g > 0:
            hi = min(hi, w)
        elif g < 0:
            lo = max(lo, w)
        else:
            return Step(it, w, loss)
        nxt = w - g / h if h > 0 else math.nan
        if not (lo < nxt < hi) or math.isnan(nxt):
            if math.isinf(lo) or math.isinf(hi):
                nxt = w + (1.0 if g < 0 else -1.0) * max(1.0, 2 * abs(w))
            else:
                nxt = (lo + hi) / 2
        if abs(nxt - w) <= rel_tol * max(abs(w), 1.0):
            _, loss, _, _ = _moments(points, nxt)
            return Step(it, nxt, loss)
        w = nxt
    _, loss, _, _ = _moments(points, w)
    return Step(max_iter, w, loss)


def predict(x: Column, weight: float | Column) -> Column:
    """1.0 when ``sigmoid(w x) > 0.5`` strictly, that is ``w x > 0``; NaN gives 0.0."""
    w = weight if isinstance(weight, Column) else F.lit(float(weight))
    margin = w * x
    return F.when(margin.isNull() | F.isnan(margin), F.lit(0.0)).when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))
