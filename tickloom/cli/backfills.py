"""Commands that fetch candles and maintain the candle history."""

from argparse import Namespace
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.cli import options
from tickloom.cli.options import (
    CANDLE_OPTIONS,
    HISTORY,
    OUTPUT,
    Command,
    Option,
    read_candles,
)
from tickloom.functions.times import timestamp_literal
from tickloom.jobs import backfill, history_files, signals
from tickloom.jobs.candle_history import CandleSources, publish_candles
from tickloom.jobs.reports import Report
from tickloom.operators.backfill import (
    Backfill,
    PagingSettings,
    create_runs,
    plan_pages,
)
from tickloom.operators.candles import plan_repair_runs
from tickloom.sources.formats import PARQUET
from tickloom.sources.http import RateLimitConfig
from tickloom.sources.tables import read_table


def start_runs(spark: SparkSession, args: Namespace) -> Report:
    """Record a backfill run for each symbol, ending at the current time."""
    symbols = options.read_symbols(spark, args)
    now = timestamp_literal(options.now_in_micros())
    return backfill.record_runs(
        create_runs(symbols, now, F.lit(args.days_back)), args.runs
    )


def start_repair(spark: SparkSession, args: Namespace) -> Report:
    """Record backfill runs for the hours missing from a candle history."""
    return backfill.record_runs(plan_repair_runs(read_candles(spark, args)), args.runs)


def fetch(spark: SparkSession, args: Namespace) -> Report:
    """Fetch the runs' candle pages (only missing ones when resuming) and save the raw responses."""
    if args.resume_from:
        pages = _load_backfill_from_paths(
            spark, args, args.resume_from
        ).pages_to_resume()
    else:
        pages = plan_pages(
            PARQUET.read(spark, args.runs, schemas.BACKFILL_RUNS), _build_paging(args)
        )
    source = options.build_source(args, backfill.PAGE_PARAMETERS)
    rate_limit = options.build_pacing(args, RateLimitConfig())
    results_df = backfill.fetch_pages(pages, source, args.landing, rate_limit)
    num_requested, num_fetched = results_df.agg(
        F.count("*"), F.count_if("fetched")
    ).first()
    failure = "no page was fetched" if num_requested and not num_fetched else None
    return Report("fetch", {"pages": num_requested, "fetched": num_fetched}, failure)


def run_backfills(spark: SparkSession, args: Namespace) -> Report:
    """Fetch each run up to its first empty or failed page, and write its candles."""
    runs = PARQUET.read(spark, args.runs, schemas.BACKFILL_RUNS)
    source = options.build_source(args, backfill.PAGE_PARAMETERS)
    rate_limit = options.build_pacing(args, RateLimitConfig())
    return backfill.run_backfills(
        runs, source, args.output, _build_paging(args), rate_limit
    ).report


def write_runs(spark: SparkSession, args: Namespace) -> Report:
    """Write each run's candles as sorted JSON lines, with a report per run."""
    return backfill.write_runs(_load_backfill(spark, args), args.output)


def quarantine(spark: SparkSession, args: Namespace) -> Report:
    """Quarantine the malformed elements of candle pages."""
    return backfill.quarantine_elements(_load_backfill(spark, args), args.quarantine)


def store_history(spark: SparkSession, args: Namespace) -> Report:
    """Initialize a stored candle history from existing candles."""
    return backfill.store_history(read_candles(spark, args), args.history)


def upsert_history(spark: SparkSession, args: Namespace) -> Report:
    """Upsert the runs' closed candles into the stored history."""
    return backfill.upsert_history(_load_backfill(spark, args), args.history)


def rewrite_history(spark: SparkSession, args: Namespace) -> Report:
    """Overwrite each symbol's stored history with its latest run."""
    loaded_backfill = _load_backfill(spark, args)
    return backfill.rewrite_history(
        loaded_backfill, args.history, args.output, not args.skip_partial
    )


def publish(spark: SparkSession, args: Namespace) -> Report:
    """Fetch the runs and publish a validated history of fetched, stored and archived candles."""
    sources = CandleSources(
        *(read_table(spark, args.data, name) for name in CandleSources._fields)
    )
    http_source = options.build_source(args, backfill.PAGE_PARAMETERS)
    paging = PagingSettings(days_back=args.days_back)
    rate_limit = options.build_pacing(args, RateLimitConfig())
    return publish_candles(sources, http_source, args.output, paging, rate_limit)


def refresh_signals(spark: SparkSession, args: Namespace) -> Report:
    """Merge the runs into the history, retrain, and publish the current signals."""
    return signals.refresh_signals(
        _load_backfill(spark, args), args.history, args.output
    )


def load_candles(spark: SparkSession, args: Namespace) -> Report:
    """Load candle files into a Parquet table, quarantining malformed lines."""
    return history_files.load_candle_files(
        spark, args.files, args.output, args.quarantine, args.tag
    )


def export(spark: SparkSession, args: Namespace) -> Report:
    """Write candles as JSON lines, oldest first."""
    return history_files.export_candles(read_candles(spark, args), args.output)


def _build_paging(args: Namespace) -> PagingSettings:
    return PagingSettings(granularity=args.granularity, days_back=args.days_back)


def _load_backfill(spark: SparkSession, args: Namespace) -> Backfill:
    return _load_backfill_from_paths(spark, args, [args.responses, *args.resumed])


def _load_backfill_from_paths(
    spark: SparkSession, args: Namespace, response_paths: Sequence[str]
) -> Backfill:
    runs = PARQUET.read(spark, args.runs, schemas.BACKFILL_RUNS)
    initial_df, *resumed_dfs = (
        PARQUET.read(spark, path, schemas.PAGE_RESPONSES) for path in response_paths
    )
    return reduce(
        Backfill.resumed, resumed_dfs, Backfill(runs, initial_df, _build_paging(args))
    )


_RUNS = Option("--runs", "backfill runs (Parquet)")
_DAYS_BACK = Option(
    "--days-back", "for runs that name none", type=int, default=PagingSettings.days_back
)
_GRANULARITY = Option(
    "--granularity", "seconds per candle", type=int, default=PagingSettings.granularity
)
_RESUME_FROM = Option(
    "--resume-from", "responses landed so far, in order", nargs="*", default=[]
)
_RESUMED = Option(
    "--resumed", "responses of later restarts, in order", nargs="*", default=[]
)
_SKIP_PARTIAL = Option(
    "--skip-partial", "ignore runs that lost a page", action="store_true", default=False
)
_PLAN_OPTIONS = (_RUNS, _DAYS_BACK, _GRANULARITY)
_BACKFILL_OPTIONS = (*_PLAN_OPTIONS, options.RESPONSES, _RESUMED)

COMMANDS = (
    Command("start-runs", start_runs, [options.SYMBOLS, _DAYS_BACK, _RUNS]),
    Command("start-repair", start_repair, [*CANDLE_OPTIONS, _RUNS]),
    Command(
        "fetch",
        fetch,
        [*_PLAN_OPTIONS, _RESUME_FROM, *options.ENDPOINT_OPTIONS, options.LANDING],
    ),
    Command(
        "run-backfills",
        run_backfills,
        [*_PLAN_OPTIONS, *options.ENDPOINT_OPTIONS, OUTPUT],
    ),
    Command("backfill", write_runs, [*_BACKFILL_OPTIONS, OUTPUT]),
    Command("quarantine", quarantine, [*_BACKFILL_OPTIONS, options.QUARANTINE]),
    Command("store-history", store_history, [*CANDLE_OPTIONS, HISTORY]),
    Command("upsert-history", upsert_history, [*_BACKFILL_OPTIONS, HISTORY]),
    Command(
        "rewrite-history",
        rewrite_history,
        [*_BACKFILL_OPTIONS, HISTORY, OUTPUT, _SKIP_PARTIAL],
    ),
    Command(
        "publish-candles",
        publish,
        [options.DATA, _DAYS_BACK, *options.ENDPOINT_OPTIONS, OUTPUT],
    ),
    Command("refresh-signals", refresh_signals, [*_BACKFILL_OPTIONS, HISTORY, OUTPUT]),
    Command("load-candles", load_candles, options.LOAD_OPTIONS),
    Command("export", export, [*CANDLE_OPTIONS, OUTPUT]),
)
