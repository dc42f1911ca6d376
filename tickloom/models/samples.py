"""Build training samples from raw candle values or rolling features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import all_finite, is_valid_price, relative_change
from tickloom.operators.features import LOOKBACK, feature_table, get_latest_rows
from tickloom.operators.labels import DIRECTION, NEXT_CLOSE, examples
from tickloom.plans.cuts import SplitPoints
from tickloom.schemas import CANDLE_KEY
from tickloom.sources.scratch import materialize

# The feed contains only a subset of trades, so models for its candles exclude volume.
CLOSE_FEATURES = ("return_1", "average_gap", "volatility_24")
ROLLING_FEATURES = (*CLOSE_FEATURES, "volume")


def candle_samples(candles: DataFrame) -> DataFrame:
    """Return the examples without the next close, materialized for multi-pass training."""
    return materialize(examples(candles).drop(NEXT_CLOSE))


def feature_samples(
    candles: DataFrame, features: Sequence[str] = ROLLING_FEATURES
) -> DataFrame:
    """Return labelled rows where all `features` are finite, materialized for multi-pass training.

    `features` may include raw candle columns.
    """
    price_cols = [name for name in features if name in ("open", "high", "low")]
    features_df = with_average_gap(feature_table(candles, price_cols))
    required_cols = [*features, DIRECTION]
    valid_df = features_df.filter(all_finite(required_cols))
    return materialize(
        valid_df.select(*CANDLE_KEY, "label_time", "next_return", *required_cols)
    )


def get_latest_features(candles: DataFrame) -> DataFrame:
    """Return the rolling features of the latest candle for each symbol with enough history."""
    recent = get_latest_rows(candles.filter(is_valid_price("close")), LOOKBACK + 1)
    # Only a few rows remain per symbol, so there are no hot keys to split.
    features_df = with_average_gap(
        feature_table(recent, ["age"], SplitPoints(["symbol"]))
    )
    is_usable = (F.col("age") == 1) & all_finite(ROLLING_FEATURES)
    return features_df.filter(is_usable).select(*CANDLE_KEY, "close", *ROLLING_FEATURES)


def with_average_gap(features_df: DataFrame) -> DataFrame:
    """Add the close's relative gap to its moving average, which is comparable across symbols."""
    return features_df.withColumn("average_gap", relative_change("close", "average_24"))
