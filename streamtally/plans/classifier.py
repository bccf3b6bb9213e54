"""The one-feature logistic classifier: parse training and scoring files, fit, score.

Training lines are ``x,label`` (feature first). A line is good when it has at least two
fields, the first is a finite decimal number and the second a number equal to 0 or 1; the
first failing check names the reason a line is quarantined. Scoring lines hold one number;
empty lines are skipped, and anything else that is not a number is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.formatting import prediction_line
from ..functions.numbers import is_finite, parse_decimal, parse_number
from ..functions.text import jvm_trim
from ..functions.tokens import split_tokens
from ..operators import logistic as lr
from ..operators.order import numbered
from ..operators.running import running_total
from ..session import materialize
from ..sources.tables import numbered_lines

# Weight used by ``label_with_weight`` when none is given.
DEFAULT_WEIGHT = 1.3667


# ---------------------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------------------


def parse_training(lines: DataFrame) -> DataFrame:
    """``line_no, value, x, y, reason`` for every training line (``reason`` null when good).

    Empty fields at the end of a line don't count.
    """
    fields = split_tokens(F.col("value"), ",")
    x = parse_decimal(jvm_trim(F.get(fields, 0)))
    y = parse_number(jvm_trim(F.get(fields, 1)))
    reason = (
        F.when(F.col("value") == "", F.lit("blank"))
        .when(F.size(fields) < 2, F.lit("fields"))
        .when(~F.coalesce(is_finite(x), F.lit(False)), F.lit("feature"))
        .when(~F.coalesce(y.isin(0.0, 1.0), F.lit(False)), F.lit("label"))
    )
    return lines.select("line_no", "value", x.alias("x"), y.alias("y"), reason.alias("reason"))


def good_training(lines: DataFrame) -> DataFrame:
    return parse_training(lines).where(F.col("reason").isNull()).select("line_no", "x", "y")


def parse_scoring(lines: DataFrame) -> DataFrame:
    """``line_no, value, x, ok`` for every non-empty scoring line."""
    x = parse_number(jvm_trim(F.col("value")))
    return lines.where(F.col("value") != "").select(
        "line_no", "value", x.alias("x"), x.isNotNull().alias("ok")
    )


def good_scoring(lines: DataFrame) -> DataFrame:
    return parse_scoring(lines).where("ok").select("line_no", "x")


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_lines(spark, folder, "train_points")


def _scoring(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_lines(spark, folder, "score_points")


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Good training lines as ``label`` and a one-element ``features`` array."""
    good = good_training(_training(spark, folder))
    return good.select("line_no", F.col("y").alias("label"), F.array("x").alias("features"))


def training_point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines that cannot be used, with the first failing check as the reason."""
    parsed = parse_training(_training(spark, folder))
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def scalar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Good scoring lines as one-element feature arrays; empty lines skipped."""
    return good_scoring(_scoring(spark, folder)).select("line_no", F.array("x").alias("features"))


def scoring_point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty scoring lines that are not one number."""
    return parse_scoring(_scoring(spark, folder)).where(~F.col("ok")).select("line_no", "value")


def fit_weight(spark: SparkSession, points: DataFrame, max_steps: int = 170) -> DataFrame:
    """``iterations, weight`` of the gradient-descent fit on points ``x, y``."""
    weighted = lr.weighted_points(points)
    try:
        last = lr.gradient_descent(weighted, max_steps=max_steps)[-1]
    finally:
        weighted.unpersist()
    return spark.createDataFrame([(last.step, float(last.weight))], "iterations int, weight double")


def fitted_trace(spark: SparkSession, folder: str, max_steps: int = 170, with_loss: bool = False) -> list[lr.Step]:
    points = lr.weighted_points(good_training(_training(spark, folder)))
    try:
        return lr.gradient_descent(points, max_steps=max_steps, with_loss=with_loss)
    finally:
        points.unpersist()


def fitted_weight(spark: SparkSession, folder: str, max_steps: int = 170) -> tuple[int, float]:
    """Steps and weight of the fit on ``folder``'s training file."""
    last = fitted_trace(spark, folder, max_steps)[-1]
    return last.step, float(last.weight)


def logistic_weight_fit(spark: SparkSession, folder: str, max_steps: int = 170) -> DataFrame:
    """Full-batch gradient descent on the good training lines: steps taken and final weight."""
    steps, weight = fitted_weight(spark, folder, max_steps)
    return spark.createDataFrame([(steps, weight)], WEIGHT_SCHEMA)


def logistic_training_trace(spark: SparkSession, folder: str, max_steps: int = 170) -> DataFrame:
    """Weight and mean log-loss after every gradient step."""
    trace = fitted_trace(spark, folder, max_steps, with_loss=True)
    return spark.createDataFrame(
        [(s.step, float(s.weight), float(s.loss)) for s in trace], "step int, weight double, loss double"
    )


def logistic_optimum(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of least mean log-loss, found with Newton steps."""
    points = lr.weighted_points(good_training(_training(spark, folder)))
    try:
        best = lr.minimise_log_loss(points)
    finally:
        points.unpersist()
    return spark.createDataFrame([(float(best.weight), float(best.loss))], "weight double, loss double")


def score(points: DataFrame, weight: float) -> DataFrame:
    """``line_no, features, prediction, line`` for good scoring points ``line_no, x``."""
    prediction = lr.predict(F.col("x"), weight)
    features = F.array("x")
    return points.select(
        "line_no", features.alias("features"), prediction.alias("prediction"),
        prediction_line(features, prediction).alias("line"),
    )


def logistic_scored_points(spark: SparkSession, folder: str, max_steps: int = 170) -> DataFrame:
    """Scoring lines labelled with the weight fitted on the training file."""
    _, weight = fitted_weight(spark, folder, max_steps)
    return score(good_scoring(_scoring(spark, folder)), weight)


def quality(points: DataFrame, weight: float) -> DataFrame:
    """One row: outcome counts and area under the ROC curve of ``weight`` on points ``x, y``.

    The area is the share of pairs of a point with ``y = 1`` and one with ``y = 0`` that ``weight`` puts in
    this order; a tie counts half. Points are summed by ``x``, and a running total of the zeros in order of
    ``x`` gives each one's pairs, so no pair is formed and no task holds all values.
    """
    # The order depends on the weight's sign alone; products could overflow or vanish.
    margin = F.col("x") * F.lit(float((weight > 0) - (weight < 0)))
    sums = points.groupBy(margin.alias("margin")).agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("ones"), F.count(F.when(F.col("y") == 0, 1)).alias("zeros"))
    ordered = running_total(numbered(sums, [F.col("margin")], "place"), "place", "zeros", "zeros_to_here", block_seconds=1 << 20)
    halves = F.col("ones").cast("decimal(19, 0)") * (2 * F.col("zeros_to_here") - F.col("zeros")).cast("decimal(18, 0)")
    total = lambda column, where: F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast("bigint")
    above = F.col("margin") > 0
    counts = ordered.agg(
        total("ones", above).alias("true_pos"), total("zeros", above).alias("false_pos"),
        total("zeros", ~above).alias("true_neg"), total("ones", ~above).alias("false_neg"), F.sum(halves).cast("double").alias("halves"),
    )
    pairs = (F.col("true_pos") + F.col("false_neg")).cast("double") * (F.col("false_pos") + F.col("true_neg"))
    return counts.withColumn("auc", F.when(pairs > 0, F.col("halves") / (2 * pairs))).drop("halves")


def logistic_quality(spark: SparkSession, folder: str, max_steps: int = 170) -> DataFrame:
    """How well the classifier fitted on the training file labels that file's good lines."""
    _, weight = fitted_weight(spark, folder, max_steps)
    return quality(good_training(_training(spark, folder)), weight)


def cross_validation(points: DataFrame, folds: int = 5) -> DataFrame:
    """Per fold of points ``line_no, x, y``: how well the best weight of the other folds labels it.

    The points of a fold are those with the same ``line_no`` modulo ``folds``. A weight is best if it has the
    least mean log-loss. There is one only if some points pull it up and others down; else
    ``weight``, ``correct`` and ``log_loss`` are null.
    """
    fold = F.pmod("line_no", F.lit(folds)).cast("int").alias("fold")
    grouped = materialize(points.groupBy(fold, "x", "y").agg(F.count(F.lit(1)).alias("n")))
    try:
        pull = F.when(F.col("y") == 1, F.col("x")).otherwise(-F.col("x"))
        pulls = grouped.groupBy("fold").agg(F.max(pull > 0).alias("up"), F.max(pull < 0).alias("down")).collect()
        weights = []
        for i in range(folds):
            others = [p for p in pulls if p.fold != i]
            single = any(p.up for p in others) and any(p.down for p in others)
            weights.append(float(lr.minimise_log_loss(grouped.where(F.col("fold") != i)).weight) if single else None)
    finally:
        grouped.unpersist()
    weight = F.get(F.array(*[F.lit(w).cast("double") for w in weights]), F.col("fold"))
    margin = F.col("weight") * F.col("x")
    against = F.when(F.col("y") == 1, -margin).otherwise(margin)
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    right = (margin > 0) == (F.col("y") == 1)
    return grouped.withColumn("weight", weight).groupBy("fold", "weight").agg(
        F.sum("n").alias("lines"), F.sum(F.when(right, F.col("n")).when(~right, 0)).alias("correct"),
        (F.sum(loss * F.col("n")) / F.sum("n")).alias("log_loss"),
    ).select("fold", "lines", "weight", "correct", "log_loss")


def logistic_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the classifier labels lines that it was not trained on, in five folds of the training file."""
    return cross_validation(good_training(_training(spark, folder)))


def label_with_weight(spark: SparkSession, folder: str, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Scoring lines labelled with a given weight, without training."""
    good = good_scoring(_scoring(spark, folder))
    return good.select("line_no", "x", lr.predict(F.col("x"), weight).alias("prediction"))


WEIGHT_SCHEMA = T.StructType([T.StructField("iterations", T.IntegerType()), T.StructField("weight", T.DoubleType())])


def write_outputs(spark: SparkSession, folder: str, out: str, max_steps: int = 170) -> None:
    """Fit, score and write everything a run produces under ``out``.

    ``model`` (steps and weight), ``training_quarantine`` and ``scoring_quarantine`` (tables of
    unusable lines with their reason), and ``predictions`` (one ``[x]--label`` text line per
    scored line, in line order).
    """
    steps, weight = fitted_weight(spark, folder, max_steps)
    spark.createDataFrame([(steps, weight)], WEIGHT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{out}/model")
    training_point_quarantine(spark, folder).write.mode("errorifexists").parquet(f"{out}/training_quarantine")
    scoring_point_quarantine(spark, folder).withColumn("reason", F.lit("number")).write.mode("errorifexists").parquet(
        f"{out}/scoring_quarantine")
    scored = score(good_scoring(_scoring(spark, folder)), weight)
    scored.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "errorifexists").text(f"{out}/predictions")
