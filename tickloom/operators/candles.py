"""Inspect, validate, gap-fill and resample a candle history."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import any_of, explode_range
from tickloom.functions.numbers import (
    all_finite,
    finite_or_null,
    floor_div,
    is_finite,
    nullify_non_finite,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    floor_time,
    period_number,
    period_start,
    seconds_between,
)
from tickloom.operators.backfill import PagingSettings, create_runs
from tickloom.plans.cuts import find_split_points
from tickloom.plans.ranges import find_number_gaps
from tickloom.plans.recurrence import State, apply_rule
from tickloom.plans.series import Series, row_count
from tickloom.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, PRICE_COLUMNS


def get_earliest_candles(candles: DataFrame, count: int = 5) -> DataFrame:
    """Return each symbol's oldest candles, ranked by `place`. Spark applies the limit map-side."""
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("time"))
    ranked = candles.select(
        "symbol", row_number.alias("place"), "time", *CANDLE_VALUE_COLUMNS
    )
    return nullify_non_finite(
        ranked.filter(F.col("place") <= count), CANDLE_VALUE_COLUMNS
    )


def close_segments(candles: DataFrame, seconds: int = 30 * DAY) -> DataFrame:
    """Collect each symbol's finite `closes`, oldest first, into one array per period of `seconds`."""
    points = F.collect_list(F.when(is_finite("close"), F.struct("time", "close")))
    return candles.groupBy(
        "symbol", floor_time("time", seconds).alias("period_start")
    ).agg(
        F.count("*").alias("candles"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sort_array(points)["close"].alias("closes"),
    )


def close_series(candles: DataFrame) -> DataFrame:
    """Collect each symbol's finite `closes`, oldest first, into a single array.

    Periods are sorted in parallel and then only concatenated per symbol, at eight bytes per close.
    Use `close_segments` for a history that is too long for one row.
    """
    segments = F.sort_array(F.collect_list(F.struct("period_start", "closes")))
    return (
        close_segments(candles)
        .groupBy("symbol")
        .agg(
            F.sum("candles").alias("candles"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.flatten(segments["closes"]).alias("closes"),
        )
    )


def find_rule_violations(candles: DataFrame) -> DataFrame:
    """Return one row per hourly candle and violated `rule`. Comparisons ignore missing values."""
    invalid_candles = candles.filter(any_of(_validation_rules().values()))
    return invalid_candles.select(
        *CANDLE_KEY, F.explode(violated_rule_names()).alias("rule")
    )


def violated_rule_names() -> Column:
    """Return an array of the rule names that an hourly candle violates; empty if it is valid."""
    return F.array_compact(
        F.array(
            *(
                F.when(is_violated, rule)
                for rule, is_violated in _validation_rules().items()
            )
        )
    )


def _validation_rules() -> dict[str, Column]:
    open_price, high, low, close, volume = values = [
        finite_or_null(name) for name in CANDLE_VALUE_COLUMNS
    ]
    return {
        "missing_value": any_of(map(F.isnull, values)),
        "non_positive_price": F.least(open_price, high, low, close) <= 0,
        "low_above_high": low > high,
        "outside_range": (F.least(open_price, close) < low)
        | (F.greatest(open_price, close) > high),
        "negative_volume": volume < 0,
        "off_hour": F.col("time") != floor_time("time", HOUR),
    }


def missing_hours(candles: DataFrame) -> DataFrame:
    """Find the ranges of missing UTC hours between each symbol's first and last candle."""
    return find_number_gaps(candles, ["symbol"], period_number("time", HOUR)).select(
        "symbol",
        period_start(F.col("first_missing"), HOUR).alias("first_missing"),
        period_start(F.col("last_missing"), HOUR).alias("last_missing"),
        F.col("missing").alias("missing_hours"),
    )


@dataclass(frozen=True)
class _GapCoverRule:
    """Covers gaps with pages, newest first. The state is the hours remaining in the current page."""

    size: int

    def states(self) -> Iterator[State]:
        return ((remaining,) for remaining in range(self.size))

    def consume(self, state: State, amount: int) -> tuple[State, int]:
        (remaining,) = state
        return (amount + (remaining - amount) % self.size,), remaining

    def advance(self, state: State, distance: int) -> State:
        return (max(state[0] - distance, 0),)


def plan_gap_repair(
    candles: DataFrame, page_candles: int = PagingSettings.page_candles
) -> DataFrame:
    """Plan the fewest requests that cover each symbol's missing hours, numbered newest first.

    A page ends at the newest hour that is still uncovered, and is trimmed to its oldest missing
    hour. It may span several gaps, and a long gap takes several pages.
    """
    # Negate the hour numbers so that the newest gap sorts first.
    hours_back = -period_number("time", HOUR)
    split_points = find_split_points(candles, ["symbol"], [hours_back])
    gaps = find_number_gaps(candles, ["symbol"], hours_back, split_points).select(
        "symbol",
        F.col("first_missing").alias("position"),
        F.col("missing").alias("amount"),
    )
    covered_gaps = apply_rule(
        gaps, ["symbol"], _GapCoverRule(page_candles), split_points
    )

    # The rule's result is the hours remaining in the current page at the start of a gap, which
    # determines that page's start position. The gap's other pages follow contiguously.
    gap_start = F.col("position")
    gap_end = F.col("position") + F.col("amount")
    first_page_start = gap_start - F.pmod(-F.col("result"), F.lit(page_candles))
    page_start_pos = first_page_start + F.col("step") * page_candles
    overlap_end = F.least(gap_end, page_start_pos + page_candles)
    pages = (
        explode_range(
            covered_gaps,
            floor_div(gap_end - 1 - first_page_start, page_candles) + 1,
            "step",
        )
        .groupBy("symbol", page_start_pos.alias("begins"))
        .agg(
            F.max(overlap_end).alias("ends"),
            F.sum(overlap_end - F.greatest(gap_start, page_start_pos)).alias(
                "missing_hours"
            ),
        )
    )
    numbered_pages = Series(pages, ["symbol"], ["begins"], split_points).running(
        place=row_count()
    )
    return numbered_pages.select(
        "symbol",
        (F.col("place") - 1).cast("int").alias("page"),
        period_start(1 - F.col("ends"), HOUR).alias("page_start"),
        period_start(-F.col("begins"), HOUR).alias("page_end"),
        "missing_hours",
    )


def plan_repair_runs(candles: DataFrame) -> DataFrame:
    """Plan single-request backfill runs that together refetch every missing hour.

    They are fetched and merged like any other run. A run's lookback is in whole days, so the page
    size is rounded down to whole days. Its `as_of` is the end of its last missing hour.
    """
    days_per_page = PagingSettings().page_seconds // DAY
    pages = plan_gap_repair(candles, page_candles=days_per_page * DAY // HOUR)
    as_of = add_seconds("page_end", HOUR)
    return create_runs(
        pages, as_of, days_back=F.ceil(seconds_between("page_start", as_of) / DAY)
    )


def fill_gaps(candles: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Forward-fill the complete, aligned candles onto a regular time grid.

    A missing period gets a flat candle at the previous close with zero volume, flagged `filled`.
    """
    valid_candles = candles.filter(
        all_finite(CANDLE_VALUE_COLUMNS)
        & (F.col("time") == floor_time("time", granularity))
    )
    period = period_number("time", granularity)
    split_points = find_split_points(candles, ["symbol"], ["time"])
    spans = Series(valid_candles, ["symbol"], ["time"], split_points).neighbours(
        lambda rows, window: rows.withColumn(
            "periods", F.lead(period).over(window) - period
        ),
        after=1,
    )
    is_filled = F.col("step") > 0
    return explode_range(spans, F.coalesce("periods", F.lit(1)), "step").select(
        "symbol",
        add_seconds("time", F.col("step") * granularity).alias("time"),
        *(
            F.when(is_filled, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in PRICE_COLUMNS
        ),
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def roll_up(
    candles: DataFrame, granularities: Sequence[int] = (6 * HOUR, DAY)
) -> DataFrame:
    """Resample the complete candles to each coarser granularity, given in seconds."""
    return (
        candles.filter(all_finite(CANDLE_VALUE_COLUMNS))
        .withColumn("granularity", F.explode(F.lit(list(granularities))))
        .groupBy(
            "symbol",
            "granularity",
            floor_time("time", F.col("granularity")).alias("bucket"),
        )
        .agg(
            F.min_by("open", "time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "time").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("candles"),
        )
        .withColumnRenamed("bucket", "time")
    )
