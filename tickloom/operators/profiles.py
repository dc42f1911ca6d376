"""Per-column summary statistics: count, mean, sample standard deviation, min, max and quartiles.

Null, NaN and infinite values are excluded independently for each column. A column with no
remaining values still gets a row, with a count of 0 and nulls for the other statistics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import nullify_non_finite
from tickloom.plans.selection import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_STATISTICS = ("n", "mean", "std", "min", *QUARTILES, "max")


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute statistics per `by` group and column, with exact, linearly interpolated quartiles.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    finite_df = nullify_non_finite(df.select(*by, *columns), columns)
    keys = [*by, "column_name"]
    unpivoted_df = finite_df.unpivot(list(by), list(columns), "column_name", "value")
    quartiles = exact_quantiles(
        unpivoted_df, keys, "value", QUARTILES, df.count() * len(columns)
    )
    return (
        _summarise(finite_df, columns, by)
        .join(quartiles, keys, "left")
        .select(*keys, *_STATISTICS)
    )


def profile_approx(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute `profile` in a single pass, with a quartile rank error of at most `1 / accuracy`."""

    def approx_quartiles(name: str) -> list[Column]:
        percentiles = F.percentile_approx(name, list(QUARTILES.values()), accuracy)
        return [F.get(percentiles, i).alias(label) for i, label in enumerate(QUARTILES)]

    summary = _summarise(nullify_non_finite(df, columns), columns, by, approx_quartiles)
    return summary.select(*by, "column_name", *_STATISTICS)


def _summarise(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    extra_aggregates: Callable[[str], list[Column]] = lambda name: [],
) -> DataFrame:
    """Aggregate all columns in one pass, then explode the result into one row per column."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
            *extra_aggregates(name),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("all"))
        .select(*by, F.inline("all"))
    )
