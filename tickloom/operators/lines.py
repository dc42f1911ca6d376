"""Parse lines of JSON history files into typed records. A malformed line never affects others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import string_value, with_json_object
from tickloom.functions.numbers import parse_number
from tickloom.functions.times import parse_instant
from tickloom.schemas import CANDLE_VALUE_COLUMNS, QUOTE_COLUMNS, TICK_COLUMNS
from tickloom.sources.scratch import materialize

VERDICTS = ("good", "blank", "corrupt", "invalid")


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into tick columns and add a validation `verdict`.

    A valid line has a positive price and a valid timestamp. The oldest files contain only
    `timestamp` and `price`, so their other fields are null.
    """
    record = F.col("record")
    record_schema = ", ".join(f"{name} string" for name in TICK_COLUMNS)
    parsed_df = (
        with_json_object(lines, "line", record_schema, "record")
        .withColumn("fetched_at", parse_instant(record["fetched_at"]))
        .withColumns(
            {
                "timestamp": F.coalesce(
                    parse_instant(record["timestamp"]), "fetched_at"
                ),
                "symbol": record["symbol"],
                **{
                    name: parse_number(record[name])
                    for name in ("price", *QUOTE_COLUMNS)
                },
            }
        )
    )
    return _with_verdict(
        parsed_df, (F.col("price") > 0) & F.col("timestamp").isNotNull()
    )


def parse_candle_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into candle columns and add a validation `verdict`.

    A valid line has a valid time and a symbol. Non-numeric candle values become null.
    """
    record = F.col("record")
    record_schema = ", ".join(
        [
            "symbol variant",
            *(f"{name} string" for name in ("time", *CANDLE_VALUE_COLUMNS)),
        ]
    )
    parsed_df = with_json_object(lines, "line", record_schema, "record").withColumns(
        {
            "time": parse_instant(record["time"]),
            "symbol": string_value(record["symbol"]),
            **{name: parse_number(record[name]) for name in CANDLE_VALUE_COLUMNS},
        }
    )
    return _with_verdict(
        parsed_df, F.col("time").isNotNull() & F.col("symbol").isNotNull()
    )


def is_valid_line() -> Column:
    """Return a predicate matching lines that parsed into a valid record."""
    return F.col("verdict") == "good"


def is_malformed_line() -> Column:
    """Return a predicate matching corrupt (not a JSON object) or invalid (failed validation) lines."""
    return F.col("verdict").isin("corrupt", "invalid")


def fill_symbols_from_file(parsed_df: DataFrame) -> DataFrame:
    """Fill null symbols per `file_id` when the file's valid lines have exactly one distinct symbol."""
    file_symbol = F.when(F.min("symbol") == F.max("symbol"), F.min("symbol")).alias(
        "file_symbol"
    )
    # Materialize this side first so AQE can split the join when a huge file causes skew.
    file_symbols = materialize(
        parsed_df.filter(is_valid_line()).groupBy("file_id").agg(file_symbol)
    )
    joined_df = parsed_df.join(file_symbols, "file_id", "left")
    return joined_df.withColumn("symbol", F.coalesce("symbol", "file_symbol")).drop(
        "file_symbol"
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return line counts by verdict, the CRLF count and the first malformed `line_no` per `file_id`."""
    return parsed_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ),
        F.count_if(F.col("line").endswith("\r")).alias("crlf"),
        F.min(F.when(is_malformed_line(), F.col("line_no"))).alias("first_bad_line"),
    )


def _with_verdict(parsed_df: DataFrame, is_valid: Column) -> DataFrame:
    verdict = (
        F.when(is_valid, "good")
        .when(F.col("record").isNotNull(), "invalid")
        .when(F.col("line").rlike(r"\A[ \t\r]*+\z"), "blank")
        .otherwise("corrupt")
    )
    return parsed_df.withColumn("verdict", verdict).drop("record")
