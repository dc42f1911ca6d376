"""Publish a single validated price history from all current and legacy source formats."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import union_all
from tickloom.functions.numbers import is_valid_price
from tickloom.jobs.reports import Report, report
from tickloom.operators import lines, polls, ticks
from tickloom.schemas import QUARANTINED_RECORDS, TICK_COLUMNS, TICKS
from tickloom.sources.formats import JSON_LINES, to_json_line
from tickloom.sources.scratch import materialize
from tickloom.sources.stores import SnapshotTable

PRICE_HISTORY_SCHEMA = f"{TICKS}, source string, copies bigint"


class PriceSources(NamedTuple):
    """Job inputs: raw spot responses, legacy tick file lines, stored ticks and raw ticker responses."""

    spot_responses: DataFrame
    tick_lines: DataFrame
    tick_history: DataFrame
    ticker_responses: DataFrame


def published_prices_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the price history table that `publish_prices` writes under `output_path`."""
    return SnapshotTable(spark, f"{output_path}/prices", PRICE_HISTORY_SCHEMA)


def price_quarantine_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the table of records rejected by `publish_prices`, as JSON with source and reason."""
    return SnapshotTable(
        spark, f"{output_path}/quarantine", QUARANTINED_RECORDS, JSON_LINES
    )


def publish_prices(sources: PriceSources, output_path: str) -> Report:
    """Overwrite the history with the earliest reading per symbol and timestamp across all sources.

    Failed polls, malformed lines, invalid prices, records with an unknown symbol, and price spikes
    are quarantined. If no readings remain, the job fails and the existing history is preserved.
    """
    spark = sources.tick_history.sparkSession
    reason = F.col("reason")
    join_keys = ["symbol", "timestamp"]
    records = materialize(_union_sources(sources))
    readings = materialize(
        ticks.compact(records.filter(reason.isNull()), ["source"]).drop("day")
    )
    spikes = materialize(ticks.price_spikes(readings).select(*join_keys))

    spike_records = readings.join(spikes, join_keys).select(
        "source", F.lit("spike"), to_json_line(*TICK_COLUMNS)
    )
    invalid_records = records.filter(reason.isNotNull()).select(
        "source", reason, "record"
    )
    quarantine = price_quarantine_table(spark, output_path)
    quarantine.replace(invalid_records.union(spike_records))
    quarantine_counts = dict(quarantine.read().groupBy(reason).count().collect())

    history = readings.join(spikes, join_keys, "left_anti")
    published_count = readings.count() - quarantine_counts.get("spike", 0)
    if not published_count:
        return report(
            "publish prices",
            "there is no reading to publish",
            set_aside=quarantine_counts,
        )
    folder = published_prices_table(spark, output_path).replace(history)
    return report(
        "publish prices",
        folder=folder,
        readings=published_count,
        set_aside=quarantine_counts,
    )


def _union_sources(sources: PriceSources) -> DataFrame:
    """Union all sources into the tick schema; invalid rows get a `reason` and a JSON `record`."""
    poll_record = to_json_line(*polls.POLL_KEY, "started_at")
    spot_df = polls.spot_polls(sources.spot_responses).withColumns(
        {
            "record": poll_record,
            "timestamp": F.col("fetched_at"),
            "symbol": F.col("market"),
        }
    )
    parsed = materialize(
        lines.parse_tick_lines(sources.tick_lines).filter("verdict <> 'blank'")
    )
    line_error = F.when(lines.is_malformed_line(), F.col("verdict")).when(
        F.isnull("symbol"), "no_symbol"
    )
    price_error = F.when(~is_valid_price("price").eqNullSafe(True), "bad_price")
    dfs_by_source = {
        "spot": spot_df,
        "file": lines.fill_symbols_from_file(parsed).withColumns(
            {"reason": line_error, "record": to_json_line("file_id", "line_no", "line")}
        ),
        "history": sources.tick_history.withColumns(
            {"reason": price_error, "record": to_json_line(*TICK_COLUMNS)}
        ),
        "ticker": polls.ticker_polls(sources.ticker_responses).withColumn(
            "record", poll_record
        ),
    }
    combined_df = union_all(
        df.withColumn("source", F.lit(name)) for name, df in dfs_by_source.items()
    )
    record = F.when(F.isnotnull("reason"), F.col("record")).alias("record")
    return combined_df.select(*TICK_COLUMNS, "source", "reason", record)
