"""Commands for features, models and predefined queries."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickloom.cli.options import (
    CANDLE_OPTIONS,
    DATA,
    MODELS,
    OUTPUT,
    Command,
    Option,
    read_candles,
)
from tickloom.functions.times import parse_instant
from tickloom.jobs import drift, features, signals, training
from tickloom.jobs.reports import Report
from tickloom.models.samples import feature_samples
from tickloom.queries.catalog import get_all_queries
from tickloom.sources.formats import PARQUET


def query(spark: SparkSession, args: Namespace) -> Report:
    """Run a predefined query and show its first rows or save the full result."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.save:
        PARQUET.write(result_df, args.save)
    else:
        result_df.show()
    return Report(args.name, {"folder": args.save})


def build_features(spark: SparkSession, args: Namespace) -> Report:
    """Build the feature table from the full candle history."""
    return features.build_features(read_candles(spark, args), args.output)


def update_features(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally update the feature table with new candles."""
    return features.update_features(read_candles(spark, args), args.output)


def train(spark: SparkSession, args: Namespace) -> Report:
    """Label and split a candle history, train the direction model and save its test scores."""
    return training.run_direction_study(read_candles(spark, args), args.output)


def train_feed_model(spark: SparkSession, args: Namespace) -> Report:
    """Train and save the random forest that `stream-signals` uses to score feed candles."""
    return training.train_feed_model(read_candles(spark, args), args.models)


def tune(spark: SparkSession, args: Namespace) -> Report:
    """Tune the random forest's depth and leaf size, saving all trials and the best model."""
    trials_df = training.tune_model(
        feature_samples(read_candles(spark, args)), args.output
    )
    best_trial = trials_df.filter("best").first()
    return (
        Report("tune", best_trial.asDict())
        if best_trial
        else Report("tune", failure="too few samples")
    )


def retrain(spark: SparkSession, args: Namespace) -> Report:
    """Train a new random forest version and promote it if it outperforms the current one."""
    samples = feature_samples(read_candles(spark, args))
    return training.ModelRegistry(spark, args.models).retrain(samples)


def check_drift(spark: SparkSession, args: Namespace) -> Report:
    """Measure daily feature drift and fail if the latest day requires retraining."""
    samples = feature_samples(read_candles(spark, args))
    cutoff_date = args.trained_until
    cutoff = parse_instant(F.lit(f"{cutoff_date}T00:00:00Z")) if cutoff_date else None
    return drift.check_drift(samples, args.output, cutoff, args.max_distance)


def serve_signals(spark: SparkSession, args: Namespace) -> Report:
    """Publish current signals from the model most recently promoted by `retrain`."""
    registry = training.ModelRegistry(spark, args.models)
    return signals.serve_signals(read_candles(spark, args), registry, args.output)


_QUERY_OPTIONS = (
    Option(
        "name", ", ".join(get_all_queries()), choices=get_all_queries(), metavar="NAME"
    ),
    DATA,
    Option("--save", "new folder for the whole result as Parquet", default=None),
)
_DRIFT_OPTIONS = (
    Option(
        "--trained-until",
        "first UTC day not learned",
        type=date.fromisoformat,
        default=None,
    ),
    Option(
        "--max-distance",
        "tolerated drift, 0 to 1",
        type=float,
        default=drift.MAX_DISTANCE,
    ),
)

COMMANDS = (
    Command("build-features", build_features, [*CANDLE_OPTIONS, OUTPUT]),
    Command("update-features", update_features, [*CANDLE_OPTIONS, OUTPUT]),
    Command("train", train, [*CANDLE_OPTIONS, OUTPUT]),
    Command("train-feed-model", train_feed_model, [*CANDLE_OPTIONS, MODELS]),
    Command("tune", tune, [*CANDLE_OPTIONS, OUTPUT]),
    Command("retrain", retrain, [*CANDLE_OPTIONS, MODELS]),
    Command("check-drift", check_drift, [*CANDLE_OPTIONS, OUTPUT, *_DRIFT_OPTIONS]),
    Command("serve-signals", serve_signals, [*CANDLE_OPTIONS, MODELS, OUTPUT]),
    Command("query", query, _QUERY_OPTIONS),
)
