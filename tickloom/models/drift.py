"""Measure daily feature drift relative to a model's training set.

The metric is the exact two-sample Kolmogorov-Smirnov (KS) statistic. Between two consecutive values
of a day only the training CDF can increase, so the largest difference occurs at or just below one
of those values. Each value therefore only needs its rank in the training set. One sorted series per
feature gives the ranks for all days at once, which avoids replicating the training set per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.models.samples import ROLLING_FEATURES
from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, FrameExtent, maximum, total
from tickloom.sources.scratch import materialize

# Round values before comparing them so that floating-point noise is not reported as drift.
DECIMALS = 9


def daily_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str] = ROLLING_FEATURES
) -> DataFrame:
    """Compute the KS `distance` from `train_df` for each `feature` and UTC `day` in `test_df`.

    The distance is the maximum difference between the two empirical CDFs, from 0 to 1.
    `out_of_range` counts the day's values outside the training range, where a random forest cannot
    extrapolate. The result is empty if there are no training samples.
    """
    inputs = (train_df, F.lit(None).cast("date")), (test_df, utc_date("time"))
    train_values, test_values = (
        _values(samples, day, features) for samples, day in inputs
    )
    counts = materialize(
        train_values.union(test_values).groupBy("feature", "day", "value").count()
    )

    group_keys = ["feature", "day"]
    count = F.col("count")
    split_points = find_split_points(
        counts.filter(F.isnotnull("day")), group_keys, ["value"]
    )
    ranked = Series(
        _with_training_ranks(counts), group_keys, ["value"], split_points
    ).running(up_to=total(count), test_rows=total(count, FrameExtent.ALL))
    train_rows = F.col("train_rows")
    test_rows = F.col("test_rows")
    cum_count = F.col("up_to")
    d_plus = cum_count / test_rows - F.col("train_up_to") / train_rows
    d_minus = F.col("train_below") / train_rows - (cum_count - count) / test_rows
    is_out_of_range = (F.col("train_up_to") == 0) | (F.col("train_below") == train_rows)
    return ranked.groupBy(*group_keys, train_rows, test_rows).agg(
        F.max(F.greatest(d_plus, d_minus)).alias("distance"),
        F.sum(F.when(is_out_of_range, count).otherwise(0)).alias("out_of_range"),
    )


def is_significant_drift(alpha: float = 0.001) -> Column:
    """Check if a `daily_drift` distance exceeds the KS critical value at significance level `alpha`.

    A day with few samples can have a large distance by chance. The test assumes independent
    samples, but rolling features overlap, so callers should also require a minimum effect size.
    """
    size_factor = 1 / F.col("train_rows") + 1 / F.col("test_rows")
    return F.col("distance") > F.sqrt(F.ln(F.lit(2 / alpha)) / 2 * size_factor)


def _values(samples: DataFrame, day: Column, features: Sequence[str]) -> DataFrame:
    rounded = (F.round(name, DECIMALS).alias(name) for name in features)
    return samples.select(day.alias("day"), *rounded).unpivot(
        "day", None, "feature", "value"
    )


def _with_training_ranks(counts: DataFrame) -> DataFrame:
    """Return each test value with the training counts below it, at or below it, and in total."""
    is_test = F.isnotnull("day")
    value = F.col("value")
    train_count = F.when(~is_test, F.col("count"))
    series = Series(
        counts.withColumn("is_later", is_test), ["feature"], ["value", "is_later"]
    )
    ranked = series.running(
        train_up_to=total(F.zeroifnull(train_count)),
        train_rows=total(train_count, FrameExtent.ALL),
        nearest=maximum(F.when(~is_test, F.struct(value, "count"))),
    )
    tie_count = F.when(
        F.col("nearest.value") == value, F.col("nearest.count")
    ).otherwise(0)
    test_df = ranked.filter(is_test & F.isnotnull("train_rows"))
    return test_df.withColumn("train_below", F.col("train_up_to") - tie_count).drop(
        "nearest", "is_later"
    )
