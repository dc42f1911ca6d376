"""Paginated candle backfills: plan the requests and parse the responses into candles.

A run pages backwards from its `as_of`; page 0 is the newest. It stops at the first failed or
empty page and ignores anything older, so a failed fetch never leaves a gap in the history.
These rules are applied to the landed responses, so pages may be fetched sequentially or in
parallel.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import explode_range, union_all
from tickloom.functions.documents import (
    array_elements,
    is_empty_array,
    number_rows,
    is_json_array,
)
from tickloom.functions.numbers import all_finite, floor_div
from tickloom.functions.times import DAY, HOUR, add_seconds, utc_date
from tickloom.operators.attempts import (
    MAX_ATTEMPTS,
    successful_attempt_number,
    is_successful_attempt,
)
from tickloom.plans.cuts import SplitPoints, find_split_points
from tickloom.plans.series import Series, row_count, total
from tickloom.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS
from tickloom.sources.scratch import materialize

PAGE_KEY = ["run_id", "page"]
_ATTEMPT_KEY = [*PAGE_KEY, "attempt"]
# Maximum number of a symbol's pages that are grouped together for decoding.
_PAGES_PER_BUNDLE = 64

# The fields of a raw candle, in the order the exchange sends them.
RAW_CANDLE_FIELDS = ("epoch", "low", "high", "open", "close", "volume")
_MAX_EPOCH_SECONDS = 253_402_300_799


@dataclass(frozen=True)
class PagingSettings:
    """Pagination settings: seconds per candle, candles per request and default lookback in days."""

    granularity: int = HOUR
    page_candles: int = 300
    days_back: int = 365

    def __post_init__(self) -> None:
        if self.granularity < 1 or self.page_candles < 1:
            raise ValueError("granularity and page_candles must be at least 1")

    @property
    def page_seconds(self) -> int:
        """The time span of one request, in seconds."""
        return self.granularity * self.page_candles

    def seconds_back(self) -> Column:
        """Return a run's lookback in seconds."""
        return F.coalesce("days_back", F.lit(self.days_back)).cast("bigint") * DAY

    def planned_pages(self) -> Column:
        """Return the number of pages needed to cover a run's time range."""
        page_count = floor_div(
            self.seconds_back() + (self.page_seconds - 1), self.page_seconds
        )
        return F.greatest(page_count, F.lit(0)).cast("int")

    def request(self) -> list[Column | str]:
        """Return the request columns for a run's `page`."""
        end_offset = F.col("page").cast("bigint") * self.page_seconds
        start_offset = F.least(end_offset + self.page_seconds, self.seconds_back())
        return [
            "run_id",
            "symbol",
            F.col("page").cast("int").alias("page"),
            add_seconds("as_of", -start_offset).alias("page_start"),
            add_seconds("as_of", -end_offset).alias("page_end"),
            F.lit(self.granularity).alias("granularity"),
        ]


def create_runs(symbols: DataFrame, as_of: Column, days_back: Column) -> DataFrame:
    """Create a run for each row's `symbol`. Its ID hashes its parameters, so no counter is needed."""
    runs = symbols.select(
        "symbol", as_of.alias("as_of"), days_back.cast("int").alias("days_back")
    )
    return runs.select(F.xxhash64(*runs.columns).alias("run_id"), "*")


def plan_pages(runs: DataFrame, paging: PagingSettings = PagingSettings()) -> DataFrame:
    """Plan each run's request windows. Adjacent ones share a boundary; the oldest may be shorter."""
    return explode_range(runs, paging.planned_pages(), "page").select(*paging.request())


def resolve_page_states(responses: DataFrame) -> DataFrame:
    """Return the first successful `attempt` and the `state` of each requested page.

    The state is filled, empty, not_array or no_answer. Response bodies are dropped, so deciding
    which pages to use shuffles only a few bytes per page.
    """
    successful_attempt = F.col("answer")
    page_results = (
        responses.withColumn("answer", successful_attempt_number())
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(successful_attempt).alias("attempt"),
            F.min_by(is_json_array("body"), successful_attempt).alias("is_array"),
            F.min_by(is_empty_array("body"), successful_attempt).alias("is_empty"),
        )
    )
    state = (
        F.when(F.col("attempt").isNull(), "no_answer")
        .when(F.col("is_empty"), "empty")
        .when(F.col("is_array"), "filled")
        .otherwise("not_array")
    )
    return page_results.select(*PAGE_KEY, "attempt", state.alias("state"))


def get_active_runs(
    runs: DataFrame, responses: DataFrame, paging: PagingSettings = PagingSettings()
) -> DataFrame:
    """Return the runs that are still active after these responses, each with its `next_page`.

    The responses must have been fetched in page order. If `runs` is a previous result of this
    function, only the new responses are needed, which avoids reading any body twice.
    """
    run_progress = (
        resolve_page_states(responses)
        .groupBy("run_id")
        .agg(
            (F.max("page") + 1).alias("following"),
            F.bool_or(F.col("state") != "filled").alias("ended"),
        )
    )
    fallback_page = F.col("next_page") if "next_page" in runs.columns else F.lit(0)
    return (
        runs.join(run_progress, "run_id", "left")
        .withColumn("next_page", F.coalesce("following", fallback_page))
        .filter(
            ~F.col("ended").eqNullSafe(True)
            & (F.col("next_page") < paging.planned_pages())
        )
        .drop("following", "ended")
    )


def plan_next_pages(
    active_runs: DataFrame, limit: int, paging: PagingSettings = PagingSettings()
) -> DataFrame:
    """Plan requests for up to `limit` more pages of each run from `get_active_runs`."""
    next_page = F.col("next_page")
    page_offsets = explode_range(
        active_runs, F.least(paging.planned_pages() - next_page, F.lit(limit)), "step"
    )
    return page_offsets.withColumn("page", next_page + F.col("step")).select(
        *paging.request()
    )


def decode_elements(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Explode each page's `body` into rows with a `pos` and either a candle or a reject `reason`.

    A valid element has six numbers, quoted or not, of which the first is a whole epoch second.
    Values are copied unchanged; `candles.find_rule_violations` validates them later. `with_text`
    adds the element's JSON `text`, which requires a second parse.
    """
    parsed_arrays = [number_rows("body").alias("cells")]
    if with_text:
        parsed_arrays.append(array_elements("body").alias("text"))
    elements = pages.select(
        "*", F.posexplode(F.arrays_zip(*parsed_arrays)).alias("pos", "element")
    )
    if with_text:
        elements = elements.withColumn("text", F.to_json("element.text"))

    values = F.col("element.cells")
    epoch = F.col("epoch")
    is_valid_epoch = epoch.between(0, _MAX_EPOCH_SECONDS) & (epoch == F.rint(epoch))
    reason = (
        F.when(~F.array_size(values).eqNullSafe(len(RAW_CANDLE_FIELDS)), "bad_shape")
        .when(~is_valid_epoch.eqNullSafe(True), "bad_time")
        .when(~all_finite(CANDLE_VALUE_COLUMNS).eqNullSafe(True), "bad_value")
    )
    return (
        elements.withColumns(
            {name: F.get(values, index) for index, name in enumerate(RAW_CANDLE_FIELDS)}
        )
        .withColumn("reason", reason)
        .withColumn(
            "time",
            F.when(F.isnull("reason"), F.timestamp_seconds(epoch.cast("bigint"))),
        )
        .drop("body", "element", "epoch")
    )


@dataclass(frozen=True)
class Backfill:
    """Backfill runs and their landed responses."""

    runs: DataFrame
    responses: DataFrame
    paging: PagingSettings = PagingSettings()

    def used_pages(self) -> DataFrame:
        """Return each run's consecutive filled pages, starting from page 0."""
        return self._answers.filter("is_used").select(
            *PAGE_KEY, "attempt", "symbol", "as_of"
        )

    def page_outcomes(self, candle_aggregates: DataFrame) -> DataFrame:
        """Return each landed page's `attempts`, `outcome` and number of `candles` contributed.

        The outcome is used, no_candles, not_array or no_answer.
        """
        candle_counts = candle_aggregates.groupBy(
            "run_id", F.col("last_page").alias("page")
        ).agg(F.count("time").alias("candles"))
        state = F.col("state")
        outcome = F.when(state == "filled", "used").when(state == "empty", "no_candles")
        return self._answers.join(candle_counts, PAGE_KEY, "left").select(
            *PAGE_KEY,
            "symbol",
            F.coalesce("attempt", F.lit(MAX_ATTEMPTS)).alias("attempts"),
            outcome.otherwise(state).alias("outcome"),
            F.coalesce("candles", F.lit(0)).alias("candles"),
        )

    def elements(self, with_text: bool = False) -> DataFrame:
        """Return the decoded elements of all used pages."""
        pages = self._with_bodies(self.used_pages()).dropDuplicates(_ATTEMPT_KEY)
        return decode_elements(pages, with_text)

    def rejects(self) -> DataFrame:
        """Return the used pages' malformed elements with their position, `reason` and JSON `text`."""
        malformed = self.elements(with_text=True).filter(F.isnotnull("reason"))
        return malformed.select(*PAGE_KEY, "pos", "symbol", "reason", "text")

    def tallies(self) -> DataFrame:
        """Aggregate elements by run and `time`, grouping malformed ones under a null time.

        Deduplication keeps the last element in paging order: the one from the oldest page, then
        the highest position. Both the candles and the summary derive from this DataFrame.
        """
        paging_order = F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("pos")
        return (
            self.elements()
            .groupBy("run_id", "symbol", "as_of", "time")
            .agg(
                *(
                    F.max_by(name, paging_order).alias(name)
                    for name in CANDLE_VALUE_COLUMNS
                ),
                F.max("page").alias("last_page"),
                F.count("reason").alias("bad_rows"),
            )
        )

    def candles(self, candle_aggregates: DataFrame | None = None) -> DataFrame:
        """Return one candle per run and time, with the run's `symbol` and `as_of`."""
        candle_aggregates = (
            self.tallies() if candle_aggregates is None else candle_aggregates
        )
        return candle_aggregates.filter(F.isnotnull("time")).drop(
            "last_page", "bad_rows"
        )

    def closed_candles(self) -> DataFrame:
        """Return the candles that had closed by their run's `as_of` and can no longer change."""
        return self.candles().filter(self._is_closed())

    def newest_candles(self) -> DataFrame:
        """Return the latest run's closed candle per symbol and time, by `as_of` and then run ID."""
        # Ranking the pages reduces precedence to one number, so Spark need not sort their candles.
        pages = Series(self.used_pages(), ["symbol"], ["as_of", *PAGE_KEY])
        precedence = F.shiftleft("place", 32) + F.col("pos")
        # Successive runs overlap, so colocating their pages removes most duplicates map-side.
        bodies = (
            self._with_bodies(pages.running(place=row_count()))
            .withColumn("bundle", floor_div(F.col("place"), _PAGES_PER_BUNDLE))
            .repartition("symbol", "bundle")
            .dropDuplicates(["symbol", "bundle", "place"])
        )
        return (
            decode_elements(bodies)
            .filter(self._is_closed())
            .groupBy(*CANDLE_KEY)
            .agg(
                *(
                    F.max_by(name, precedence).alias(name)
                    for name in (*CANDLE_VALUE_COLUMNS, "run_id")
                )
            )
        )

    def progress(self) -> DataFrame:
        """Return each used page's dates, element count and the run's cumulative distinct candles."""
        counts = self._in_page_order(_page_counts(self.elements()))
        pages = counts.running(total_candles=total("new_candles")).join(
            self.runs, "run_id"
        )
        return pages.select(
            *self.paging.request(), "page_rows", "total_candles"
        ).select(
            "run_id",
            "symbol",
            "page",
            utc_date("page_start").alias("start_date"),
            utc_date("page_end").alias("end_date"),
            "page_rows",
            "total_candles",
        )

    def summary(self, candle_aggregates: DataFrame | None = None) -> DataFrame:
        """Summarize each run's page counts, `outcome` and candle statistics.

        The outcome is complete, no_candles (it reached an empty page) or fetch_failed.
        """
        # Union the three inputs and aggregate once to avoid two joins.
        summary_inputs = (
            self.runs.select(
                "run_id", "symbol", self.paging.planned_pages().alias("planned")
            ),
            self._answers.filter(F.col("state") == "empty").select("run_id", "page"),
            (self.tallies() if candle_aggregates is None else candle_aggregates).drop(
                "symbol"
            ),
        )
        used_pages = F.coalesce(F.max("last_page") + 1, F.lit(0))
        outcome = (
            F.when(used_pages == F.max("planned"), "complete")
            .when(used_pages == F.min("page"), "no_candles")
            .otherwise("fetch_failed")
        )
        return (
            union_all(summary_inputs)
            .groupBy("run_id")
            .agg(
                F.max("symbol").alias("symbol"),
                F.max("planned").alias("planned_pages"),
                used_pages.alias("used_pages"),
                outcome.alias("outcome"),
                F.count("time").alias("candles"),
                F.coalesce(F.sum("bad_rows"), F.lit(0)).alias("bad_rows"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
        )

    def pages_to_resume(self) -> DataFrame:
        """Return the planned pages that stopped runs still need, each with a `reason`.

        Pages that already hold an array are not refetched, and none is requested past an empty one.
        """
        state = F.coalesce("state", F.lit("not_requested"))
        runs = self.runs.join(self._first_empty_pages(), "run_id", "left")
        return (
            explode_range(
                runs, F.least(self.paging.planned_pages(), "first_empty"), "page"
            )
            .join(self._answers.select(*PAGE_KEY, "state"), PAGE_KEY, "left")
            .filter(state != "filled")
            .select(*self.paging.request(), state.alias("reason"))
        )

    def resumed(self, new_responses: DataFrame) -> "Backfill":
        """Return a copy in which a restart's responses replace earlier ones for the same page."""
        refetched_pages = new_responses.select(*PAGE_KEY).distinct()
        retained_responses = self.responses.join(refetched_pages, PAGE_KEY, "left_anti")
        return replace(self, responses=retained_responses.unionByName(new_responses))

    @cached_property
    def _cuts(self) -> SplitPoints:
        return find_split_points(self.responses, ["run_id"], ["page"])

    def _in_page_order(self, pages: DataFrame) -> Series:
        return Series(pages, ["run_id"], ["page"], self._cuts)

    def _with_bodies(self, pages: DataFrame) -> DataFrame:
        """Join each page to its attempt's `body`. Duplicate responses produce duplicate rows."""
        bodies = self.responses.filter(is_successful_attempt()).select(
            *_ATTEMPT_KEY, "body"
        )
        return bodies.join(pages, _ATTEMPT_KEY)

    def _is_closed(self) -> Column:
        return add_seconds("time", self.paging.granularity) <= F.col("as_of")

    @cached_property
    def _answers(self) -> DataFrame:
        """The states of the planned pages, materialized so that each body is validated once."""
        is_planned = (F.col("page") >= 0) & (
            F.col("page") < self.paging.planned_pages()
        )
        page_states = (
            resolve_page_states(self.responses)
            .join(self.runs, "run_id")
            .filter(is_planned)
        )
        is_filled = F.col("state") == "filled"
        with_filled_count = self._in_page_order(page_states).running(
            filled=total(is_filled.cast("int"))
        )
        is_used = (F.col("filled") - 1 == F.col("page")).alias("is_used")
        columns = [*PAGE_KEY, "attempt", "state", "symbol", "as_of", is_used]
        return materialize(with_filled_count.select(*columns))

    def _first_empty_pages(self) -> DataFrame:
        empty_pages = self._answers.filter(F.col("state") == "empty")
        return empty_pages.groupBy("run_id").agg(F.min("page").alias("first_empty"))


def find_revisions(candles: DataFrame) -> DataFrame:
    """Find candles whose values differ between runs, with their close and volume ranges."""
    versions = candles.groupBy(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS).agg(
        F.count("*").alias("sightings"),
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
    )
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("versions") > 1)
    )


def _page_counts(elements: DataFrame) -> DataFrame:
    """Count each page's `page_rows` and its `new_candles` (absent from newer pages) in one pass."""
    grouped_counts = (
        elements.withColumn("own_page", F.col("page"))
        .groupingSets(
            [("run_id", "own_page"), ("run_id", "time")], "run_id", "own_page", "time"
        )
        .agg(F.count("*").alias("rows"), F.min("page").alias("page"))
    )
    return grouped_counts.groupBy(*PAGE_KEY).agg(
        F.sum(F.when(F.isnotnull("own_page"), F.col("rows"))).alias("page_rows"),
        F.count("time").alias("new_candles"),
    )
