"""Commands that run the streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tickloom.cli.options import (
    CANDLE_OPTIONS,
    LANDING,
    MODELS,
    OUTPUT,
    Command,
    Option,
    read_candles,
)
from tickloom.jobs.reports import Report
from tickloom.operators.admission import RateLimit
from tickloom.streaming.admission import AdmissionControlJob
from tickloom.streaming.candles import CandleFeaturesJob, CandleScoringJob
from tickloom.streaming.feed import ClosedCandles, EndedSessions, OpenGaps, TradeLanding
from tickloom.streaming.polls import FetchHealthJob, LatestPricesJob, TickIngestJob
from tickloom.streaming.signals import FeedSignals

_JOBS = {
    "ticks": TickIngestJob,
    "fetch-health": FetchHealthJob,
    "latest-prices": LatestPricesJob,
    "trades": TradeLanding,
    "candles": ClosedCandles,
    "sessions": EndedSessions,
    "gaps": OpenGaps,
    "features": CandleFeaturesJob,
    "admissions": AdmissionControlJob,
}


def stream(spark: SparkSession, args: Namespace) -> Report:
    """Run a streaming job on all input that has arrived since its last run."""
    return _JOBS[args.job](spark, args.output).run(
        args.landing, args.files_per_batch, args.every
    )


def stream_ticks(spark: SparkSession, args: Namespace) -> Report:
    """Ingest new ticker responses, retaining each poll's deduplication state for a limited time."""
    job = TickIngestJob(spark, args.output, args.horizon)
    return job.run(args.landing, args.files_per_batch, args.every)


def stream_admissions(spark: SparkSession, args: Namespace) -> Report:
    """Allow or reject new requests under a configurable per-user rate limit."""
    job = AdmissionControlJob(
        spark, args.output, RateLimit(args.max_requests, args.window_seconds)
    )
    return job.run(args.landing, args.files_per_batch, args.every)


def stream_scores(spark: SparkSession, args: Namespace) -> Report:
    """Score the newly landed candles with the newest model that `refresh-signals` saved."""
    job = CandleScoringJob(spark, args.output, args.models)
    return job.run(args.landing, args.files_per_batch, args.every)


def stream_signals(spark: SparkSession, args: Namespace) -> Report:
    """Emit a signal for each trade feed candle as it closes, using prior candles as lookback."""
    job = FeedSignals(spark, args.output, args.models)
    job.continue_from(read_candles(spark, args))
    return job.run(args.landing, args.files_per_batch, args.every)


_STREAM_OPTIONS = (
    LANDING,
    OUTPUT,
    Option("--files-per-batch", "limit on a micro-batch", type=int, default=None),
    Option("--every", "keep running at an interval such as '30 seconds'", default=None),
)
_HORIZON = Option("--horizon", "how late a response may land, such as '7 days'")
_RATE_LIMIT_OPTIONS = (
    Option("--max-requests", "requests per user in a window", type=int),
    Option("--window-seconds", "length of the sliding window", type=int),
)

COMMANDS = (
    Command(
        "stream",
        stream,
        [Option("job", "which job to run", choices=_JOBS), *_STREAM_OPTIONS],
    ),
    Command("stream-ticks", stream_ticks, [_HORIZON, *_STREAM_OPTIONS]),
    Command(
        "stream-admissions", stream_admissions, [*_RATE_LIMIT_OPTIONS, *_STREAM_OPTIONS]
    ),
    Command("stream-scores", stream_scores, [MODELS, *_STREAM_OPTIONS]),
    Command(
        "stream-signals", stream_signals, [*CANDLE_OPTIONS, MODELS, *_STREAM_OPTIONS]
    ),
)
