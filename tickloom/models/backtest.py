"""Backtest a trading strategy based on direction signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, maximum, product
from tickloom.schemas import CANDLE_KEY
from tickloom.sources.scratch import materialize


def equity_curves(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute each symbol's equity curve, assuming initial equity of 1 and no transaction costs.

    When `prob_up` exceeds the threshold, the strategy is long (`position` 1) until the next close
    and earns `next_return`. `hold_equity` is the buy-and-hold baseline, and `peak_equity` is the
    running maximum of `equity`, used to measure drawdown.
    """
    position = (
        (F.col("prob_up") > threshold).eqNullSafe(True).cast("int").alias("position")
    )
    signals = materialize(
        scored.select(*CANDLE_KEY, "prob_up", position, "next_return")
    )
    split_points = find_split_points(signals, ["symbol"], ["time"])
    next_return = F.col("next_return")
    compounded = Series(signals, ["symbol"], ["time"], split_points).running(
        equity=product(1 + F.col("position") * next_return),
        hold_equity=product(1 + next_return),
    )
    peak = maximum(F.greatest("equity", F.lit(1.0)))
    with_peaks = Series(compounded, ["symbol"], ["time"], split_points).running(
        peak_equity=peak
    )
    return with_peaks.select(*signals.columns, "equity", "peak_equity", "hold_equity")
