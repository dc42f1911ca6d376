"""Returns, moving averages and volatility over each symbol's closes.

Candles without a finite, positive close are skipped entirely. Lags and windows count rows, not
hours, and a value is null until enough earlier rows exist. Only the label columns look ahead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import (
    finite_or_null,
    floor_div,
    is_valid_price,
    relative_change,
)
from tickloom.plans.cuts import SplitPoints, find_split_points
from tickloom.plans.series import Series, row_count
from tickloom.schemas import CANDLE_KEY

# Window size for the feature table's moving average and volatility: one day of hourly candles.
LOOKBACK = 24

# In orders of magnitude: how far an exponential weight may decay within one chunk of rows, and
# the point at which a double underflows to 0.
_CHUNK_DECADES = 40
_UNDERFLOW_DECADES = 324


def rolling_returns(
    candles: DataFrame, lags: Sequence[int] = (1, LOOKBACK)
) -> DataFrame:
    """Compute `return_<k>` and `log_return_<k>` against the close `k` rows earlier, for each lag."""

    def with_returns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {}
        for lag in lags:
            ratio = F.col("close") / F.lag("close", lag).over(window)
            columns |= {f"return_{lag}": ratio - 1, f"log_return_{lag}": F.ln(ratio)}
        return rows.withColumns(columns)

    return _closes(candles).neighbours(with_returns, before=max(lags))


def moving_average(candles: DataFrame, length: int = LOOKBACK) -> DataFrame:
    """Compute `average_<length>`, the mean of the last `length` closes."""
    return _closes(candles).neighbours(
        lambda rows, window: _with_average(rows, window, length), before=length - 1
    )


def rolling_volatility(candles: DataFrame, length: int = LOOKBACK) -> DataFrame:
    """Compute `volatility_<length>`, the sample standard deviation of the last `length` returns."""
    with_volatility = _closes(candles).neighbours(
        lambda rows, window: _with_volatility(
            _with_return(rows, window), window, length
        ),
        before=length,
    )
    return with_volatility.drop("close", "return_1")


def exponential_average(candles: DataFrame, span: int = LOOKBACK) -> DataFrame:
    """Compute `ema_<span>` with smoothing factor `2 / (span + 1)`, seeded with the first close.

    The recurrence is a weighted sum of all earlier closes, so it is computed as a running sum in
    chunks short enough to keep the weights from underflowing. Each chunk's total is carried into
    later chunks until its weight there underflows to 0.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = F.lit(1 - alpha)
    chunk_size = math.ceil(_CHUNK_DECADES / -math.log10(1 - alpha))
    max_chunk_offset = math.ceil(_UNDERFLOW_DECADES / _CHUNK_DECADES)

    row_number = F.col("place")
    index_in_chunk = F.col("step")
    chunk_offset = F.col("ahead")
    chunk_window = Window.partitionBy("symbol", "chunk")
    running_window = chunk_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    term = F.col("close") * F.when(row_number == 1, 1.0).otherwise(alpha)
    partial_sums = (
        _closes(candles)
        .running(place=row_count())
        .withColumns(
            {
                "chunk": floor_div(row_number - 1, chunk_size),
                "step": (row_number - 1) % chunk_size,
            }
        )
        .withColumn("weight", F.pow(decay, chunk_size - 1 - index_in_chunk))
        .withColumn(
            "own", F.sum(term * F.col("weight")).over(running_window) / F.col("weight")
        )
    )

    target_offsets = F.sequence(
        F.lit(0),
        F.when(index_in_chunk == chunk_size - 1, max_chunk_offset).otherwise(0),
    )
    carry_out = F.when(
        chunk_offset > 0, F.col("own") * F.pow(decay, (chunk_offset - 1) * chunk_size)
    )
    carry_in = F.sum(carry_out.otherwise(0.0)).over(chunk_window) * F.pow(
        decay, index_in_chunk + 1
    )
    return (
        partial_sums.withColumn("ahead", F.explode(target_offsets))
        .withColumn("chunk", F.col("chunk") + chunk_offset)
        .withColumn(f"ema_{span}", F.col("own") + carry_in)
        .filter(chunk_offset == 0)
        .select(*CANDLE_KEY, "close", f"ema_{span}")
    )


def feature_table(
    candles: DataFrame, keep: Sequence[str] = (), cuts: SplitPoints | None = None
) -> DataFrame:
    """Compute the return, moving average, volatility and label for each candle.

    `label_time` and `next_return` are the next candle's time and return. Columns named in
    `keep` are passed through.
    """

    def with_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
        rows = _with_average(_with_return(rows, window), window, LOOKBACK)
        return _with_volatility(rows, window, LOOKBACK).withColumns(
            {
                "target_up": (F.lead("close").over(window) > F.col("close")).cast(
                    "int"
                ),
                "label_time": F.lead("time").over(window),
                "next_return": relative_change(F.lead("close").over(window), "close"),
            }
        )

    series = _closes(
        candles, finite_or_null("volume").alias("volume"), *keep, cuts=cuts
    )
    return series.neighbours(with_features, before=LOOKBACK, after=1)


def get_latest_rows(candles: DataFrame, count: int) -> DataFrame:
    """Return each symbol's last `count` rows, ranked by `age` from 1. Spark limits them map-side."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("time"))
    )
    return candles.withColumn("age", recency_rank).filter(F.col("age") <= count)


def table_tail(stored_features: DataFrame, since: Column) -> DataFrame:
    """Return the feature rows that candles from `since` onward can change or need as lookback.

    Lookback-only rows are flagged `is_context`. A symbol's last row before `since` is not flagged,
    because it gains a label.
    """
    lookback_rows = get_latest_rows(
        stored_features.filter(F.col("time") < since), LOOKBACK + 1
    )
    affected_rows = stored_features.filter(F.col("time") >= since).withColumn(
        "is_context", F.lit(False)
    )
    return affected_rows.unionByName(
        lookback_rows.withColumn("is_context", F.col("age") > 1).drop("age")
    )


def with_look_back(
    recent: DataFrame, older: DataFrame, new_candles: DataFrame, since: Column
) -> DataFrame:
    """Return the `recent` rows of symbols with new candles, plus `older` rows if lookback is short."""
    symbols = new_candles.select("symbol").distinct()
    lookback_counts = recent.filter(F.col("time") < since).groupBy("symbol").count()
    needs_history = symbols.join(
        lookback_counts.filter(F.col("count") > LOOKBACK), "symbol", "left_anti"
    )
    matched_rows = recent.join(symbols, "symbol", "left_semi")
    return (
        matched_rows
        if needs_history.isEmpty()
        else matched_rows.unionByName(older.join(needs_history, "symbol", "left_semi"))
    )


def recompute_tail(tail: DataFrame, new_candles: DataFrame) -> DataFrame:
    """Upsert new candles into a `table_tail` by symbol and time, and recompute its features."""
    columns = [*CANDLE_KEY, "close", "volume", "is_context"]
    new_candles = new_candles.filter(is_valid_price("close")).withColumn(
        "is_context", F.lit(False)
    )
    retained_rows = tail.join(new_candles, [*CANDLE_KEY], "left_anti")
    candles = retained_rows.select(*columns).unionByName(new_candles.select(*columns))
    candle_keys = tail.select(*CANDLE_KEY).union(new_candles.select(*CANDLE_KEY))
    features = feature_table(
        candles,
        keep=["is_context"],
        cuts=find_split_points(candle_keys, ["symbol"], ["time"]),
    )
    return features.filter(~F.col("is_context"))


def _closes(
    candles: DataFrame, *extra_columns: Column | str, cuts: SplitPoints | None = None
) -> Series:
    rows = candles.filter(is_valid_price("close")).select(
        *CANDLE_KEY, "close", *extra_columns
    )
    return Series(
        rows,
        ["symbol"],
        ["time"],
        cuts or find_split_points(candles, ["symbol"], ["time"]),
    )


def _with_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
    return rows.withColumn(
        "return_1", relative_change("close", F.lag("close").over(window))
    )


def _with_average(rows: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    average = F.avg("close").over(window.rowsBetween(1 - length, Window.currentRow))
    has_full_window = F.row_number().over(window) >= length
    return rows.withColumn(f"average_{length}", F.when(has_full_window, average))


def _with_volatility(rows: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    volatility = F.stddev_samp("return_1").over(
        window.rowsBetween(1 - length, Window.currentRow)
    )
    has_full_window = F.row_number().over(window) > length
    return rows.withColumn(f"volatility_{length}", F.when(has_full_window, volatility))
