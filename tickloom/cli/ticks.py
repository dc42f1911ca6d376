"""Commands that poll prices and maintain the tick history."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.cli import options
from tickloom.cli.options import Command, Option
from tickloom.jobs import history_files, ingest
from tickloom.jobs.price_history import PriceSources, publish_prices
from tickloom.jobs.reports import Report
from tickloom.operators.attempts import first_successful_attempts
from tickloom.operators.polls import POLL_KEY
from tickloom.sources.formats import JSON_LINES, PARQUET
from tickloom.sources.tables import read_table


def track(spark: SparkSession, args: Namespace) -> Report:
    """Poll each symbol's ticker once and append the valid ticks to the history."""
    return ingest.ingest_ticks(_run_poll(spark, args), args.history, args.lost)


def poll(spark: SparkSession, args: Namespace) -> Report:
    """Poll each symbol's ticker once and save the raw responses without ingesting them."""
    results_df = first_successful_attempts(_run_poll(spark, args), POLL_KEY)
    num_polls, num_successful = results_df.agg(
        F.count("*"), F.count("answered_at")
    ).first()
    failure = None if num_successful else "no poll was answered"
    return Report("poll", {"polls": num_polls, "answered": num_successful}, failure)


def ingest_ticks(spark: SparkSession, args: Namespace) -> Report:
    """Append valid ticks from raw ticker responses to a JSON-lines history."""
    responses = PARQUET.read(spark, args.responses, schemas.POLL_RESPONSES)
    return ingest.ingest_ticks(responses, args.history, args.lost, args.tag)


def ingest_spot(spark: SparkSession, args: Namespace) -> Report:
    """Append valid prices from raw spot responses to a JSON-lines history."""
    responses = PARQUET.read(spark, args.responses, schemas.POLL_RESPONSES)
    return ingest.ingest_spot_prices(responses, args.history, args.lost, args.tag)


def compact_ticks(spark: SparkSession, args: Namespace) -> Report:
    """Compact a tick history into a deduplicated table partitioned by day."""
    return ingest.compact_ticks(
        JSON_LINES.read(spark, args.history, schemas.TICKS), args.output
    )


def load_ticks(spark: SparkSession, args: Namespace) -> Report:
    """Load tick files of either format into a Parquet table, quarantining malformed lines."""
    return history_files.load_tick_files(
        spark, args.files, args.output, args.quarantine, args.tag
    )


def publish(spark: SparkSession, args: Namespace) -> Report:
    """Publish a cleaned price history from the spot, file, history and ticker tables."""
    tables = (read_table(spark, args.data, name) for name in PriceSources._fields)
    return publish_prices(PriceSources(*tables), args.output)


def _run_poll(spark: SparkSession, args: Namespace) -> DataFrame:
    requests = ingest.build_poll_requests(
        options.read_symbols(spark, args), options.now_in_micros()
    )
    rate_limit = options.build_pacing(args, ingest.POLL_PACING)
    return ingest.poll_prices(
        requests, options.build_source(args), args.landing, rate_limit
    )


_POLL_OPTIONS = (options.SYMBOLS, *options.ENDPOINT_OPTIONS, options.LANDING)
_STORAGE_OPTIONS = (
    options.HISTORY,
    Option("--lost", "folder for the polls that gave no reading"),
)

COMMANDS = (
    Command("track", track, [*_POLL_OPTIONS, *_STORAGE_OPTIONS]),
    Command("poll", poll, _POLL_OPTIONS),
    Command(
        "ingest-ticks",
        ingest_ticks,
        [options.RESPONSES, *_STORAGE_OPTIONS, options.TAG],
    ),
    Command(
        "ingest-spot", ingest_spot, [options.RESPONSES, *_STORAGE_OPTIONS, options.TAG]
    ),
    Command("compact-ticks", compact_ticks, [options.HISTORY, options.OUTPUT]),
    Command("load-ticks", load_ticks, options.LOAD_OPTIONS),
    Command("publish-prices", publish, [options.DATA, options.OUTPUT]),
)
