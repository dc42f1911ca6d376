"""Shared command-line options and helpers for reading common inputs."""

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs.backfill import candle_history
from tickloom.jobs.reports import Report
from tickloom.sources.formats import JSON_LINES, PARQUET
from tickloom.sources.http import HttpSource, RateLimitConfig
from tickloom.sources.tables import create_local_df


class Option:
    """The arguments of one `add_argument` call. A flag without a default is required."""

    def __init__(self, name: str, description: str, **settings: object):
        self.name = name
        self.settings = {"help": description, **settings}
        if name.startswith("--"):
            self.settings["required"] = "default" not in settings


@dataclass(frozen=True)
class Command:
    """A subcommand. The docstring of `run` is its help text."""

    name: str
    run: Callable[[SparkSession, Namespace], Report]
    options: Sequence[Option]

    def configure(self, parser: ArgumentParser) -> None:
        """Add this command's options to `parser` and register `run` as its handler."""
        parser.set_defaults(run=self.run)
        for option in self.options:
            parser.add_argument(option.name, **option.settings)


DATA = Option("--data", "folder with the input tables")
HISTORY = Option("--history", "folder of the stored history")
LANDING = Option("--landing", "folder in which responses or stream input land")
MODELS = Option("--models", "folder of saved models")
OUTPUT = Option("--output", "folder for the job's results")
QUARANTINE = Option("--quarantine", "folder for what could not be used")
RESPONSES = Option("--responses", "landed responses (Parquet)")
SYMBOLS = Option("--symbols", "markets such as ABC-USD", nargs="+")
TAG = Option(
    "--tag", "name of this input; running it again then adds nothing", default=None
)

CANDLE_OPTIONS = (
    Option("--candles", "candles, unique by symbol and time"),
    Option(
        "--format",
        "their format",
        choices=("parquet", "json", "history"),
        default="parquet",
    ),
)
ENDPOINT_OPTIONS = (
    Option("--url", "address of the endpoint, with {symbol} where the market goes"),
    Option(
        "--connect-timeout", "seconds", type=float, default=HttpSource.connect_timeout
    ),
    Option("--read-timeout", "seconds", type=float, default=HttpSource.read_timeout),
    Option(
        "--pause",
        "seconds between requests",
        type=float,
        default=RateLimitConfig.request_pause,
    ),
    Option("--retry-pause", "seconds before another attempt", type=float, default=None),
)
LOAD_OPTIONS = (Option("--files", "JSON-lines file or folder"), OUTPUT, QUARANTINE, TAG)


def read_candles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the candle table specified by the `CANDLE_OPTIONS` arguments."""
    if args.format == "history":
        return candle_history(spark, args.candles).read().drop("run_id")
    file_format = JSON_LINES if args.format == "json" else PARQUET
    return file_format.read(spark, args.candles, schemas.CANDLES)


def read_symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the distinct symbols from the `SYMBOLS` option as a DataFrame."""
    return create_local_df(
        spark, [(symbol,) for symbol in set(args.symbols)], "symbol string"
    )


def build_source(args: Namespace, parameters: Sequence[str] = ()) -> HttpSource:
    """Build the HTTP source from the `ENDPOINT_OPTIONS` arguments."""
    return HttpSource(args.url, parameters, args.connect_timeout, args.read_timeout)


def build_pacing(args: Namespace, default: RateLimitConfig) -> RateLimitConfig:
    """Override the request and retry delays in `default` with the `ENDPOINT_OPTIONS` arguments."""
    retry_pause = default.retry_pause if args.retry_pause is None else args.retry_pause
    return replace(default, request_pause=args.pause, retry_pause=retry_pause)


def now_in_micros() -> int:
    """Return the current epoch microseconds. Only commands call this; jobs take time as input."""
    return time.time_ns() // 1000
