"""Euclidean k-means: fitting with ``pyspark.ml``, fixed-start Lloyd rounds, assignment, cost.

Centres are model parameters (k rows of d numbers) and are the only thing that reaches the
driver. Assignment is a projection: the squared distance to every centre is a built-in array
expression, and the nearest centre is the minimum of ``(distance, index)`` structs, which
breaks ties towards the lowest index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .partials import partition_sums

Centres = list[list[float]]


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed centre."""
    terms = [F.pow(F.get(features, i) - F.lit(float(c)), 2) for i, c in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(features: Column, centres: Centres) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre; ties go to the lowest index."""
    options = [
        F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def assign(df: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """``df`` with ``cluster`` (int) and ``d2`` (squared distance to that centre)."""
    best = nearest(F.col(features), centres)
    return df.withColumn("_best", best).select(
        "*", F.col("_best.cluster").alias("cluster"), F.col("_best.d2").alias("d2")
    ).drop("_best")


def check_width(df: DataFrame, width: int, features: str = "features") -> None:
    """Raise if any feature array does not hold exactly ``width`` values."""
    bad = df.where(F.size(features) != width).limit(1).count()
    if bad:
        raise ValueError(f"feature arrays must all hold {width} values")


def order_centres(centres: Centres) -> Centres:
    """Centres in lexicographic order, which fixes their numbering."""
    return sorted([list(map(float, c)) for c in centres])


def fit(
    df: DataFrame,
    k: int = 2,
    max_iter: int = 30,
    tol: float = 1e-4,
    seed: int = 1,
    init_steps: int = 2,
    features: str = "features",
) -> tuple[Centres, float]:
    """Fit k-means|| initialised k-means with ``pyspark.ml``; centres in lexicographic order.

    Returns the centres and the training cost (sum of squared distances).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = df.select(array_to_vector(F.col(features)).alias("v"))
    model = KMeans(
        k=k, maxIter=max_iter, tol=tol, seed=seed, initSteps=init_steps, featuresCol="v",
        initMode="k-means||", distanceMeasure="euclidean",
    ).fit(vectors)
    centres = order_centres([c.tolist() for c in model.clusterCenters()])
    return centres, float(model.summary.trainingCost)


def best_of_runs(
    df: DataFrame, k: int = 2, runs: int = 3, max_iter: int = 30, tol: float = 1e-4, seed: int = 1,
    features: str = "features",
) -> tuple[Centres, float, int]:
    """Fit ``runs`` times from different seeds and keep the fit of lowest cost.

    Returns centres, cost and the seed that produced them.
    """
    cached = materialize(df.select(features))
    try:
        best: tuple[Centres, float, int] | None = None
        for r in range(runs):
            centres, cost = fit(cached, k, max_iter, tol, seed + r, features=features)
            if best is None or cost < best[1]:
                best = (centres, cost, seed + r)
        assert best is not None
        return best
    finally:
        cached.unpersist()


def cluster_stats(df: DataFrame, centres: Centres, features: str = "features") -> dict[int, tuple[int, list[float]]]:
    """Per cluster: number of rows assigned and the coordinate sums (one aggregate)."""
    width = len(centres[0])
    assigned = assign(df, centres, features)
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.sum(F.get(F.col(features), i)).alias(f"s{i}") for i in range(width)],
    ).collect()
    return {r["cluster"]: (r["size"], [r[f"s{i}"] for i in range(width)]) for r in rows}


def _round_sums(centres: Centres):
    c = np.asarray(centres, dtype=float)
    k, d = c.shape

    def sums(a: dict[str, np.ndarray]) -> np.ndarray:
        x = a["features"]
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        nearest_idx = np.argmin(d2, axis=1)
        out = np.zeros(k * (d + 1))
        counts = np.bincount(nearest_idx, minlength=k)
        out[:k] = counts
        for j in range(d):
            out[k + j * k: k + (j + 1) * k] = np.bincount(nearest_idx, weights=x[:, j], minlength=k)
        return out

    return sums, k, d


def lloyd(
    df: DataFrame, start: Centres, max_rounds: int = 30, tol: float = 1e-4, features: str = "features"
) -> tuple[Centres, dict[int, int], int]:
    """Lloyd rounds from fixed ``start`` centres.

    Each round assigns every row to its nearest centre (ties to the lowest index) and moves
    each centre to the mean of its rows; a centre without rows stays. Stops after
    ``max_rounds`` or after a round in which no centre moved more than ``tol``. A round is one
    single-stage job over the cached rows (``operators.partials``).
    Returns the centres, the sizes of the last round's assignment and the rounds run.
    """
    cached = materialize(df.select(F.col(features).alias("features")))
    try:
        centres = [list(map(float, c)) for c in start]
        sizes: dict[int, int] = {}
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            fn, k, d = _round_sums(centres)
            total = partition_sums(cached, ["features"], fn, k * (d + 1))
            counts = total[:k]
            sizes = {i: int(counts[i]) for i in range(k)}
            moved = 0.0
            new = []
            for i, c in enumerate(centres):
                if counts[i]:
                    m = [float(total[k + j * k + i] / counts[i]) for j in range(d)]
                    moved = max(moved, math.dist(m, c))
                    new.append(m)
                else:
                    new.append(c)
            centres = new
            if moved <= tol:
                break
        return centres, sizes, rounds
    finally:
        cached.unpersist()


def costs(df: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """Per cluster: ``size`` and ``cost`` (sum of squared distances to its centre)."""
    return (
        assign(df, centres, features)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("cost"))
    )
