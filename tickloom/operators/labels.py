"""Next-candle labels and the training examples built from them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import all_finite, finite_or_null
from tickloom.functions.times import HOUR, period_number
from tickloom.operators.trades import trade_candles
from tickloom.plans.cuts import SplitPoints, find_split_points
from tickloom.plans.series import Series
from tickloom.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS

NEXT_CLOSE = "target_next_close"
DIRECTION = "target_up"


def label_candles(
    candles: DataFrame, split_points: SplitPoints | None = None
) -> DataFrame:
    """Add the close and `label_time` of the symbol's next row, even across missing hours.

    `target_up` is 1 if that close is strictly higher, so a tie is 0.
    """
    return Series(candles, ["symbol"], ["time"], split_points).neighbours(
        _with_labels, after=1
    )


def examples(candles: DataFrame) -> DataFrame:
    """Return the labelled candles whose OHLCV values and next close are all finite.

    Labels are computed before filtering, so an incomplete candle still labels the previous one.
    """
    return label_candles(candles.select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS)).filter(
        _is_valid_example()
    )


def regression_dataset(labelled: DataFrame) -> DataFrame:
    """Select the key, OHLCV values and next close of each example."""
    return labelled.select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS, NEXT_CLOSE)


def classification_dataset(labelled: DataFrame) -> DataFrame:
    """Select the key, OHLCV values and direction. Omit the next close to avoid target leakage."""
    return labelled.select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS, DIRECTION)


def trade_examples(deliveries: DataFrame) -> DataFrame:
    """Build labelled hourly candles directly from the feed, with each label's `hours_ahead`."""
    labelled = label_candles(
        trade_candles(deliveries), find_split_points(deliveries, ["symbol"], ["ts"])
    )
    hours_ahead = period_number("label_time", HOUR) - period_number("time", HOUR)
    return labelled.filter(F.isnotnull("label_time")).select(
        *CANDLE_KEY,
        *CANDLE_VALUE_COLUMNS,
        NEXT_CLOSE,
        hours_ahead.alias("hours_ahead"),
        DIRECTION
    )


def baseline_accuracy(candles: DataFrame) -> DataFrame:
    """Compute per-symbol accuracy of the always-up and persistence (repeat last move) baselines."""

    def with_persistence_prediction(rows: DataFrame, window: WindowSpec) -> DataFrame:
        last_move_up = F.lag(finite_or_null("close")).over(window) < F.col("close")
        return _with_labels(rows, window).withColumn(
            "guess", F.when(last_move_up, 1).otherwise(0)
        )

    return (
        Series(candles, ["symbol"], ["time"])
        .neighbours(with_persistence_prediction, before=1, after=1)
        .filter(_is_valid_example())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col(NEXT_CLOSE) == F.col("close")).alias("ties"),
            F.avg(DIRECTION).alias("always_up_accuracy"),
            F.avg((F.col("guess") == F.col(DIRECTION)).cast("int")).alias(
                "repeat_accuracy"
            ),
        )
    )


def _with_labels(rows: DataFrame, window: WindowSpec) -> DataFrame:
    lead_columns = {
        NEXT_CLOSE: F.lead("close").over(window),
        "label_time": F.lead("time").over(window),
    }
    next_move_up = finite_or_null(NEXT_CLOSE) > finite_or_null("close")
    return rows.withColumns(lead_columns).withColumn(
        DIRECTION, F.when(next_move_up, 1).otherwise(0)
    )


def _is_valid_example() -> Column:
    return all_finite([*CANDLE_VALUE_COLUMNS, NEXT_CLOSE])
