"""As-of join: match each row to the latest quote at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, maximum
from tickloom.sources.scratch import materialize

_ORDER_COLUMNS = ["_time", "_turn"]


def join_as_of(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    row_time: str,
    quote_time: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add a `quote` struct with the latest quote for each row's key, regardless of age, or null.

    The struct contains `quote_time` followed by the other non-key columns of `quotes`, which also
    break ties in that order, descending. Both sides are unioned into one sorted series and quotes
    are forward-filled, so no row is ever paired with more than one candidate.

    If `df` is expensive to compute, pass a table with the same key and time columns as `stored`.
    It is scanned instead of `df` to find the time range and hot keys.
    """
    stored = df if stored is None else stored
    value_columns = [name for name in quotes.columns if name not in (*keys, quote_time)]
    # Only one quote per key and timestamp can match, and only one of those before the first row.
    min_row_time = stored.agg(F.min(row_time)).scalar()
    candidate_quotes = materialize(
        quotes.withColumn("_time", F.greatest(quote_time, min_row_time))
        .groupBy(*keys, "_time")
        .agg(F.max(F.struct(quote_time, *value_columns)).alias("_offer"))
    ).withColumn("_turn", F.lit(-1))

    def union_with_quotes(left_df: DataFrame) -> DataFrame:
        # On equal timestamps the quote sorts first. Rows are then ordered by input partition ID,
        # which does not affect the result but lets many duplicates be split across blocks.
        left_df = left_df.withColumns(
            {"_time": F.col(row_time), "_turn": F.spark_partition_id()}
        )
        return left_df.unionByName(candidate_quotes, allowMissingColumns=True)

    series = Series(
        union_with_quotes(df),
        keys,
        _ORDER_COLUMNS,
        find_split_points(union_with_quotes(stored), keys, _ORDER_COLUMNS),
    )
    filled_df = series.running(quote=maximum("_offer"))
    return filled_df.filter(F.isnull("_offer")).select(*df.columns, "quote")
