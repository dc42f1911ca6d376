"""Aggregates over a trailing time window, at a cost independent of the window length.

Spark re-evaluates a sliding range frame for each row, which is quadratic for a hot key. When time
is split into fixed periods of the window length, every window is the tail of one period followed
by the head of the next. Both parts are running aggregates. Nothing is subtracted, so a very large
value causes no floating-point error once it has left the window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import add_seconds, period_number
from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import MergeableAggregate, Series, FrameExtent


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_seconds: int,
    aggregates: dict[str, MergeableAggregate],
    stored: DataFrame | None = None,
    shared_aggregates: dict[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add each aggregate over the current row and the rows less than `window_seconds` before it.

    The first `order_by` column is the timestamp; the rest are tiebreakers. `stored` is a table with
    the same key and ordering columns, probed for hot keys instead of an expensive `df`.
    `shared_aggregates` are computed first, over a superset of the window's rows that is the same
    for every row in the window, and `aggregates` may reference them by name.
    """
    time_col, *tiebreakers = order_by
    is_entry = F.col("_is_own")

    def explode_events(rows_df: DataFrame) -> DataFrame:
        """Emit two events per row: one when it enters the window and one when it expires."""
        return (
            rows_df.withColumn("_is_own", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn(
                "_time",
                F.when(is_entry, F.col(time_col)).otherwise(
                    add_seconds(time_col, window_seconds)
                ),
            )
            .withColumn("_period", period_number("_time", window_seconds))
        )

    partial_aggs = {}
    for name, agg in aggregates.items():
        partial_aggs[f"_head_{name}"] = agg._replace(
            value=F.when(is_entry, agg.value), span=FrameExtent.SO_FAR
        )
        partial_aggs[f"_tail_{name}"] = agg._replace(
            value=F.when(~is_entry, agg.value), span=FrameExtent.AFTER
        )
    period_keys = [*keys, "_period"]
    event_order = ["_time", "_is_own", *tiebreakers]
    split_points = find_split_points(
        explode_events(df if stored is None else stored), period_keys, event_order
    )
    series = Series(explode_events(df), period_keys, event_order, split_points)
    if shared_aggregates:
        period_aggs = {
            name: agg._replace(span=FrameExtent.ALL)
            for name, agg in shared_aggregates.items()
        }
        series = Series(
            series.running(**period_aggs), period_keys, event_order, split_points
        )
    result_cols = (
        agg.combine(F.col(f"_tail_{name}"), F.col(f"_head_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return (
        series.running(**partial_aggs)
        .filter(is_entry)
        .select(*df.columns, *result_cols)
    )
