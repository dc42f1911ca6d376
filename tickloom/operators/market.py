"""Cross-symbol market analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_valid_price, relative_change
from tickloom.functions.times import HOUR, add_seconds, utc_date
from tickloom.plans.cuts import find_split_points
from tickloom.plans.series import Series, FrameExtent, row_count, total
from tickloom.schemas import CANDLE_KEY


def market_beta(candles: DataFrame) -> DataFrame:
    """Compute beta and correlation of each symbol's hourly returns against the all-symbol mean.

    Returns are computed only between candles exactly one hour apart, so they are all
    comparable. Correlation is null for a constant series.
    """
    closes = candles.filter(is_valid_price("close")).select(*CANDLE_KEY, "close")
    previous_closes = closes.select(
        "symbol",
        add_seconds("time", HOUR).alias("time"),
        F.col("close").alias("previous"),
    )
    returns = closes.join(previous_closes, [*CANDLE_KEY]).select(
        *CANDLE_KEY, relative_change("close", "previous").alias("own")
    )
    returns_by_time = Series(
        returns, ["time"], ["symbol"], find_split_points(candles, ["time"], ["symbol"])
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = F.when(has_variance("own"), F.covar_pop("own", "market"))
    beta = F.try_divide(F.coalesce(covariance, F.lit(0.0)), F.var_pop("market"))
    correlation = F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market"))
    return (
        returns_by_time.running(
            all_returns=total("own", FrameExtent.ALL),
            symbols=row_count(FrameExtent.ALL),
        )
        .withColumn("market", F.col("all_returns") / F.col("symbols"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("hours"),
            F.when(has_variance("market"), beta).alias("beta"),
            F.when(has_variance("market"), correlation).alias("correlation"),
        )
    )


def top_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` gainers and losers per UTC day, measured from first open to last close."""
    open_to_close = relative_change(F.max_by("close", "time"), F.min_by("open", "time"))
    day_return = F.col("day_return")
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.abs(day_return).desc(), "symbol"
    )
    return (
        candles.filter(is_valid_price("open") & is_valid_price("close"))
        .groupBy("symbol", utc_date("time").alias("day"))
        .agg(open_to_close.alias("day_return"))
        .filter(day_return != 0)
        .withColumn("side", F.when(day_return > 0, "gain").otherwise("loss"))
        .select(
            "day",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "symbol",
            day_return,
        )
        .filter(F.col("place") <= top_n)
    )
