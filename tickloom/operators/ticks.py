"""Clean, resample and audit the history of polled prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import (
    is_finite,
    is_valid_price,
    nullify_non_finite,
    relative_change,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    floor_time,
    period_number,
    seconds_between,
    compute_time_range,
    utc_date,
)
from tickloom.plans.asof import join_as_of
from tickloom.plans.cuts import find_split_points
from tickloom.plans.ranges import find_consecutive_runs, with_previous_max_end
from tickloom.plans.selection import exact_quantiles
from tickloom.plans.series import Series, lowest, row_count, total
from tickloom.plans.trailing import with_trailing_aggregates
from tickloom.schemas import QUOTE_COLUMNS, TICK_COLUMNS

_BASIS_POINTS = 10_000


def priced(ticks: DataFrame) -> DataFrame:
    """Filter to ticks with a finite, positive price."""
    return ticks.filter(is_valid_price("price"))


def compact(ticks: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on (symbol, timestamp), keeping the first tick fetched and adding `copies` and `day`.

    Ties are broken by lowest price, then lowest quotes, with nulls last. Any `extra_columns` are
    retained and used as the final tie-breakers.
    """
    sort_keys = []
    for name in ("fetched_at", "price", *QUOTE_COLUMNS, *extra_columns):
        sort_keys += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    return (
        nullify_non_finite(priced(ticks), QUOTE_COLUMNS)
        .groupBy("symbol", "timestamp")
        .agg(F.min(F.struct(*sort_keys)).alias("kept"), F.count("*").alias("copies"))
        .select("symbol", "timestamp", "kept.*", "copies")
        .select(
            *TICK_COLUMNS, *extra_columns, "copies", utc_date("timestamp").alias("day")
        )
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by exchange time and its tick count (batch or streaming)."""
    latest_tick = F.max(F.struct("timestamp", "fetched_at", "price")).alias("newest")
    per_symbol = (
        priced(ticks).groupBy("symbol").agg(latest_tick, F.count("*").alias("ticks"))
    )
    return per_symbol.select("symbol", "newest.*", "ticks")


def build_bars(ticks: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Resample ticks into OHLC bars per symbol, bucketed by exchange time.

    `volume_24h` is already a rolling total, so each bar takes the last value instead of a sum.
    """
    price_by_time = F.struct("timestamp", "fetched_at", "price")
    volume_by_time = F.when(
        is_finite("volume_24h"), F.struct("timestamp", "fetched_at", "volume_24h")
    )
    return (
        priced(ticks)
        .groupBy("symbol", floor_time("timestamp", granularity).alias("time"))
        .agg(
            F.min(price_by_time)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(price_by_time)["price"].alias("close"),
            F.count("*").alias("ticks"),
            F.max(volume_by_time)["volume_24h"].alias("volume_24h"),
        )
    )


def coverage(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's hourly coverage and longest gap over the table's full time range."""
    hour = period_number("fetched_at", HOUR)
    period = ticks.agg(
        F.struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    ).scalar()
    runs = find_consecutive_runs(ticks, ["symbol"], hour)
    first, last = F.col("first"), F.col("last")
    per_symbol = (
        with_previous_max_end(
            runs, ["symbol"], find_split_points(ticks, ["symbol"], [hour])
        )
        .groupBy("symbol")
        .agg(
            F.sum(last - first + 1).alias("covered_hours"),
            F.max(first - F.col("reached") - 1).alias("inner_gap"),
            F.min(first).alias("first"),
            F.max(last).alias("last"),
        )
        .withColumn("period", period)
    )
    start = F.col("period.first")
    end = F.col("period.last")
    return per_symbol.select(
        "symbol",
        (end - start + 1).alias("period_hours"),
        "covered_hours",
        (F.col("covered_hours") / (end - start + 1)).alias("coverage"),
        F.greatest("inner_gap", first - start, end - last).alias("longest_gap_hours"),
    )


def staleness_stats(ticks: DataFrame) -> DataFrame:
    """Summarise tick age at fetch time, in seconds, per symbol and day.

    An age of exactly 0 means the exchange provided no timestamp. These ticks are counted but
    excluded from the quantiles.
    """
    keys = ["symbol", "day"]
    tick_ages = ticks.select(
        "symbol",
        utc_date("fetched_at").alias("day"),
        F.nullif(seconds_between("timestamp", "fetched_at"), F.lit(0)).alias("age"),
    )
    counts = tick_ages.groupBy(*keys).agg(
        F.count("*").alias("ticks"),
        F.count_if(F.isnull("age")).alias("no_exchange_time"),
        F.count_if(F.col("age") < 0).alias("ahead"),
    )
    quantiles = {"median_age": 0.5, "p95_age": 0.95, "max_age": 1.0}
    return counts.join(exact_quantiles(tick_ages, keys, "age", quantiles), keys, "left")


def quote_spreads(ticks: DataFrame) -> DataFrame:
    """Compute bid-ask spreads in basis points and count invalid quotes per symbol and day."""
    bid, ask = F.col("bid"), F.col("ask")
    has_quotes = (is_valid_price(bid) & is_valid_price(ask)).eqNullSafe(True)
    spread = F.when(
        has_quotes & (bid <= ask), _BASIS_POINTS * (ask - bid) / ((ask + bid) / 2)
    )
    return ticks.groupBy("symbol", utc_date("timestamp").alias("day")).agg(
        F.count(spread).alias("quoted"),
        F.count_if(has_quotes & (bid > ask)).alias("crossed"),
        F.count_if(~has_quotes).alias("unquoted"),
        F.avg(spread).alias("mean_spread_bps"),
        F.max(spread).alias("max_spread_bps"),
    )


def price_spikes(
    ticks: DataFrame, window_radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find distinct ticks over `factor` times above or below the rolling median (±`window_radius` rows)."""

    def with_rolling_median(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_prices = F.collect_list("price").over(
            window.rowsBetween(-window_radius, window_radius)
        )
        df = df.withColumn("nearby", F.sort_array(window_prices))
        return df.withColumn("local_median", _median(F.col("nearby"))).drop("nearby")

    distinct_ticks = priced(ticks).select("symbol", "timestamp", "price").distinct()
    price = F.col("price")
    median = F.col("local_median")
    order_by = ["timestamp", "price"]
    return (
        Series(
            distinct_ticks,
            ["symbol"],
            order_by,
            find_split_points(ticks, ["symbol"], order_by),
        )
        .neighbours(with_rolling_median, before=window_radius, after=window_radius)
        .filter((price > median * factor) | (price < median / factor))
        .withColumn("ratio", price / median)
    )


def find_ticks_outside_candles(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Find distinct ticks priced below the low or above the high of their hourly candle."""
    price = F.col("price")
    low = F.col("low")
    high = F.col("high")
    hour = floor_time("timestamp", HOUR)
    in_period = F.col("time").between(*compute_time_range(ticks, hour))
    valid_candles = candles.filter(
        in_period & is_finite(low) & is_finite(high) & (low <= high)
    )
    side = F.when(price < low, "below").when(price > high, "above")
    # No downstream step depends on the join's partitioning, so AQE can split a skewed hour.
    return (
        priced(ticks)
        .groupBy("symbol", "timestamp", "price")
        .agg(F.count("*").alias("copies"))
        .withColumn("time", hour)
        .join(valid_candles, ["symbol", "time"])
        .select("symbol", "timestamp", price, "copies", low, high, side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def rolling_features(ticks: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count, mean, volatility and return for each deduplicated tick."""
    split_points = find_split_points(ticks, ["symbol"], ["timestamp"])
    deduplicated_df = (
        priced(ticks)
        .groupBy("symbol", "timestamp")
        .agg(F.min(F.struct("fetched_at", "price"))["price"].alias("price"))
    )
    lagged_df = Series(
        deduplicated_df, ["symbol"], ["timestamp"], split_points
    ).neighbours(
        lambda df, window: df.withColumn("previous", F.lag("price").over(window)),
        before=1,
    )
    # Centre the returns first: sums of squares lose precision when the variance is small relative
    # to the mean. The nearby return of smallest magnitude is used because spikes cannot distort it.
    tick_return = relative_change("price", "previous")
    shared_aggs = {
        "centre": lowest(
            F.when(tick_return.isNotNull(), F.array(F.abs(tick_return), tick_return))
        )
    }
    centred_return = tick_return - F.col("centre")[1]
    aggs = {
        "readings_24h": row_count(),
        "price_sum": total("price"),
        "step_sum": total(centred_return),
        "step_squares": total(centred_return * centred_return),
        # The `previous` value of the window's oldest tick is the last price at least 24 hours old.
        "oldest": lowest(F.struct("timestamp", "previous")),
    }
    readings_24h = F.col("readings_24h")
    return_sum = F.col("step_sum")
    num_returns = readings_24h - F.isnull("oldest.previous").cast("int")
    squared_deviations = F.greatest(
        F.col("step_squares") - return_sum * return_sum / num_returns, F.lit(0)
    )
    return with_trailing_aggregates(
        lagged_df, ["symbol"], ["timestamp"], DAY, aggs, ticks, shared_aggs
    ).select(
        "symbol",
        "timestamp",
        "price",
        readings_24h,
        (F.col("price_sum") / readings_24h).alias("average_24h"),
        F.when(num_returns > 1, F.sqrt(squared_deviations / (num_returns - 1))).alias(
            "volatility_24h"
        ),
        relative_change("price", "oldest.previous").alias("return_24h"),
    )


def with_last_candle(
    ticks: DataFrame, candles: DataFrame, granularity: int = HOUR
) -> DataFrame:
    """As-of join each tick to the latest closed candle and add the return since that close."""
    tick_columns = ["symbol", "timestamp", "fetched_at", "price"]
    closes = candles.filter(is_valid_price("close")).select(
        "symbol", add_seconds("time", granularity).alias("closed_at"), "close"
    )
    valid_ticks = priced(ticks).select(*tick_columns)
    return join_as_of(
        valid_ticks, closes, ["symbol"], "timestamp", "closed_at", stored=ticks
    ).select(
        *tick_columns,
        add_seconds("quote.closed_at", -granularity).alias("candle_time"),
        F.col("quote.close").alias("candle_close"),
        relative_change("price", "quote.close").alias("return_since"),
    )


def _median(sorted_values: Column) -> Column:
    size = F.array_size(sorted_values)
    lower, upper = (F.get(sorted_values, F.shiftright(n, 1)) for n in (size - 1, size))
    return lower / 2 + upper / 2
