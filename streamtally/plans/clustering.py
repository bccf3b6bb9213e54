"""K-means over comma-separated spend rows: parsing, fitting, costing and assignment.

A row is split at commas; every field is trimmed JVM-style and empty fields are dropped, so
``1,,2`` gives two fields. A row is good when all remaining fields are decimal numbers and there
are exactly eight. In the training file every line containing ``Channel`` is a header and is
dropped; the scoring file gets no header filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import cluster_line
from ..functions.numbers import is_decimal
from ..functions.text import clean_fields as clean
from ..operators import kmeans as km
from ..session import materialize
from ..sources.tables import numbered_lines

WIDTH = 8
HEADER_MARKER = "Channel"
# Centres used by ``assign_to_centres`` when none are given: the three sample spend rows
# (channel, region, then six yearly amounts) that illustrate the input layout.
SAMPLE_CENTRES = [
    [2.0, 3.0, 12669.0, 9656.0, 7561.0, 214.0, 2674.0, 1338.0],
    [2.0, 3.0, 7057.0, 9810.0, 9568.0, 1762.0, 3293.0, 1776.0],
    [2.0, 3.0, 6353.0, 8808.0, 7684.0, 2405.0, 3516.0, 7844.0],
]


def drop_headers(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line containing ``marker`` (case-sensitive); a null line stays."""
    return lines.where(~F.coalesce(F.col("value").contains(marker), F.lit(False)))


def parse_rows(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """``line_no, value, features, reason`` (``reason`` null for a good row)."""
    fields = clean(F.col("value"))
    numeric = F.forall(fields, is_decimal)
    reason = F.when(~numeric, F.lit("number")).when(F.size(fields) != width, F.lit("width"))
    features = F.transform(fields, lambda f: f.try_cast("double"))
    return lines.select("line_no", "value", features.alias("features"), reason.alias("reason"))


def training_rows(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Good training rows ``line_no, features``."""
    return parse_rows(drop_headers(lines), width).where(F.col("reason").isNull()).select("line_no", "features")


def scoring_rows(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Good scoring rows ``line_no, features`` (no header filter)."""
    return parse_rows(lines, width).where(F.col("reason").isNull()).select("line_no", "features")


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_lines(spark, folder, "spend_train")


def _score(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_lines(spark, folder, "spend_score")


def centres_frame(spark: SparkSession, centres: km.Centres) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(v) for v in c], len(centres)) for i, c in enumerate(centres)],
        "cluster int, center array<double>, num_clusters int",
    )


def centres_of(spark: SparkSession, vectors: DataFrame, k: int = 2, seed: int = 1) -> DataFrame:
    """``cluster, center`` of a k-means fit on ``features`` arrays, in lexicographic order."""
    rows = materialize(vectors.select("features"))
    try:
        width = rows.select(F.max(F.size("features")).alias("w")).first()["w"]
        if width is None:
            return spark.createDataFrame([], "cluster int, center array<double>")
        km.check_width(rows, width)
        centres = km.fit(rows, k=k, max_iter=30, tol=1e-4, seed=seed)[0]
    finally:
        rows.unpersist()
    return spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, center array<double>")


def fitted_centres(spark: SparkSession, folder: str, k: int = 2, seed: int = 1) -> km.Centres:
    """Centres fitted on ``folder``'s training file."""
    rows = materialize(training_rows(_train(spark, folder)))
    try:
        if rows.isEmpty():
            raise ValueError("the training file has no good rows")
        centres = km.fit(rows, k=k, max_iter=30, tol=1e-4, seed=seed)[0]
    finally:
        rows.unpersist()
    return centres


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def spend_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Good training rows as eight-number feature arrays; headers and empty fields dropped."""
    return training_rows(_train(spark, folder))


def clean_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring line split at commas into trimmed, non-empty text fields."""
    fields = clean(F.col("value"))
    return _score(spark, folder).select("line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def spend_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of both spend files that cannot become an eight-number row, with the reason."""
    train = parse_rows(drop_headers(_train(spark, folder))).withColumn("file", F.lit("spend_train"))
    test = parse_rows(_score(spark, folder)).withColumn("file", F.lit("spend_score"))
    bad = train.unionByName(test).where(F.col("reason").isNotNull())
    return bad.select("file", "line_no", "value", "reason")


def kmeans_centres(spark: SparkSession, folder: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Two k-means centres of the training rows, numbered in lexicographic order."""
    return centres_frame(spark, fitted_centres(spark, folder, k, seed))


def kmeans_cost(spark: SparkSession, folder: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Per fitted centre: rows nearest to it and their sum of squared distances."""
    centres = fitted_centres(spark, folder, k, seed)
    return km.costs(training_rows(_train(spark, folder)), centres).select(
        F.col("cluster").cast("int").alias("cluster"), "size", "cost"
    )


def _fixed_start_fit(rows: DataFrame, max_rounds: int = 30, tol: float = 1e-4) -> tuple[km.Centres, dict[int, int], int]:
    """Centres, cluster sizes and rounds of a repeatable fit; no centres without rows."""
    ends = rows.agg(
        F.min_by("features", "line_no").alias("first"), F.max_by("features", "line_no").alias("last")
    ).first()
    if ends["first"] is None:
        return [], {}, 0
    return km.lloyd(rows, [ends["first"], ends["last"]], max_rounds, tol)


def outliers(rows: DataFrame, centres: km.Centres, deviations: float = 3.0) -> DataFrame:
    """Rows ``line_no, features`` unusually far from their nearest centre.

    ``limit`` is, per cluster, the mean distance plus ``deviations`` standard deviations. Rounding can put it
    below distances that are all equal, so such a cluster is passed over.
    """
    placed = km.assign(rows, centres).select("line_no", "cluster", F.sqrt("d2").alias("distance"))
    limits = placed.groupBy("cluster").agg(
        (F.avg("distance") + deviations * F.stddev_pop("distance")).alias("limit"),
        F.min("distance").alias("least"), F.max("distance").alias("most"),
    ).where("least < most")
    far = placed.join(limits, "cluster").where("distance > limit")
    return far.select("line_no", F.col("cluster").cast("int").alias("cluster"), "distance", "limit")


def spend_outliers(spark: SparkSession, folder: str, deviations: float = 3.0) -> DataFrame:
    """Training rows that fit no cluster well, judged by the centres of ``kmeans_fixed_start``."""
    rows = training_rows(_train(spark, folder))
    centres, _, _ = _fixed_start_fit(rows)
    if not centres:
        return spark.createDataFrame([], "line_no bigint, cluster int, distance double, limit double")
    return outliers(rows, centres, deviations)


def kmeans_fixed_start(spark: SparkSession, folder: str, max_rounds: int = 30, tol: float = 1e-4) -> DataFrame:
    """Lloyd rounds from the rows with the smallest and the largest line number."""
    centres, sizes, rounds = _fixed_start_fit(training_rows(_train(spark, folder)), max_rounds, tol)
    return spark.createDataFrame(
        [(i, c, int(sizes.get(i, 0)), rounds) for i, c in enumerate(centres)],
        "cluster int, center array<double>, size bigint, rounds int",
    )


def kmeans_best_of_runs(spark: SparkSession, folder: str, k: int = 2, runs: int = 3, seed: int = 1) -> DataFrame:
    """Fits from ``runs`` random starts; the centres of the cheapest, with its cost and seed."""
    rows = training_rows(_train(spark, folder))
    centres, cost, best_seed = km.best_of_runs(rows, k=k, runs=runs, seed=seed)
    return spark.createDataFrame(
        [(i, c, float(cost), best_seed) for i, c in enumerate(centres)],
        "cluster int, center array<double>, cost double, seed int",
    )


def kmeans_cost_by_k(spark: SparkSession, folder: str, ks: Sequence[int] = range(2, 9), seed: int = 1) -> DataFrame:
    """Training cost of a k-means fit for each k, to choose k."""
    rows = materialize(training_rows(_train(spark, folder)))
    try:
        out = [(int(k), float(km.fit(rows, k=k, seed=seed)[1])) for k in ks]
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "k int, cost double")


def assigned_rows(rows: DataFrame, centres: km.Centres) -> DataFrame:
    """``line_no, features, cluster, line`` for good rows and fixed centres."""
    return km.assign(rows, centres).select(
        "line_no", "features", F.col("cluster").cast("int").alias("cluster"),
        cluster_line(F.col("features"), F.col("cluster")).alias("line"),
    )


def kmeans_scored_rows(spark: SparkSession, folder: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Scoring rows assigned to the nearest centre fitted on the training rows."""
    centres = fitted_centres(spark, folder, k, seed)
    return assigned_rows(scoring_rows(_score(spark, folder)), centres)


def assign_to_centres(spark: SparkSession, folder: str, centres: km.Centres | None = None) -> DataFrame:
    """Scoring rows assigned to the nearest of given centres, with the Euclidean distance."""
    centres = [list(map(float, c)) for c in (centres or SAMPLE_CENTRES)]
    rows = km.assign(scoring_rows(_score(spark, folder)), centres)
    return rows.select("line_no", F.col("cluster").cast("int").alias("cluster"), F.sqrt("d2").alias("distance"))


def write_outputs(spark: SparkSession, folder: str, out: str, k: int = 2, seed: int = 1) -> None:
    """Fit, assign and write everything a run produces under ``out``.

    ``centres`` (the small centres table), ``quarantine`` (bad lines of both files with their
    reason) and ``assignments`` (one ``The data [...] belongs to cluster k`` line per good
    scoring row, in line order).
    """
    centres = fitted_centres(spark, folder, k, seed)
    centres_frame(spark, centres).coalesce(1).write.mode("errorifexists").parquet(f"{out}/centres")
    spend_row_quarantine(spark, folder).write.mode("errorifexists").parquet(f"{out}/quarantine")
    rows = assigned_rows(scoring_rows(_score(spark, folder)), centres)
    rows.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "errorifexists").text(f"{out}/assignments")
