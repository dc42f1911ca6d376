"""Evaluation metrics for direction predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.labels import DIRECTION
from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, total
from tickloom.schemas import CANDLE_KEY


def brier(probability: Column) -> Column:
    """Return the Brier score aggregate: the mean squared error of `probability` against the label."""
    return F.avg((probability - F.col(DIRECTION)) ** 2)


def join_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each non-null `prob_up` to its `target_up` on symbol and time, not by row position."""
    scored = scores.filter(F.isnotnull("prob_up")).select(*CANDLE_KEY, "prob_up")
    return scored.join(labels.select(*CANDLE_KEY, DIRECTION), [*CANDLE_KEY])


def metrics_by_symbol(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-symbol confusion counts at threshold 0.5, accuracy, Brier score and exact ROC AUC.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    It is derived from a cumulative count of negatives by score, so pairs are never materialized.
    """
    positives = F.col("ups")
    negatives = F.col("downs")
    prob_up = F.col("prob_up")
    counts_by_score = (
        join_labels(scores, labels)
        .groupBy("symbol", "prob_up")
        .agg(F.sum(DIRECTION).alias("ups"), F.sum(1 - F.col(DIRECTION)).alias("downs"))
    )
    row_count = F.sum(positives + negatives)
    predicted_up = prob_up > 0.5
    concordant_pairs = F.sum(positives * (F.col("downs_so_far") - negatives / 2))
    return (
        Series(
            counts_by_score,
            ["symbol"],
            ["prob_up"],
            find_split_points(scores, ["symbol"], ["prob_up"]),
        )
        .running(downs_so_far=total(negatives))
        .groupBy("symbol")
        .agg(
            row_count.alias("test_rows"),
            F.sum(positives).alias("actual_ups"),
            F.sum(F.when(predicted_up, positives).otherwise(0)).alias("true_ups"),
            F.sum(F.when(predicted_up, negatives).otherwise(0)).alias("false_ups"),
            (
                F.sum(F.when(predicted_up, positives).otherwise(negatives)) / row_count
            ).alias("accuracy"),
            (
                F.sum(positives * (1 - prob_up) ** 2 + negatives * prob_up**2)
                / row_count
            ).alias("brier"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def calibration(scored: DataFrame, bands: int = 20) -> DataFrame:
    """Compute the predicted and observed positive rates and the Brier score per `prob_up` bin."""
    prob_up = F.col("prob_up")
    return (
        scored.filter(prob_up.isNotNull())
        .groupBy(F.least(F.floor(prob_up * bands), F.lit(bands - 1)).alias("band"))
        .agg(
            F.count("*").alias("samples"),
            F.avg(prob_up).alias("predicted_share"),
            F.avg(DIRECTION).alias("actual_share"),
            brier(prob_up).alias("brier"),
        )
        .select(
            (F.col("band") / bands).alias("prob_from"),
            ((F.col("band") + 1) / bands).alias("prob_to"),
            "samples",
            "predicted_share",
            "actual_share",
            "brier",
        )
    )
