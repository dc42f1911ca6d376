"""Classify HTTP attempts by outcome and summarize retries."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.documents import is_json
from tickloom.functions.times import seconds_between

# A request is attempted at most three times, and only status 200 counts as a success.
MAX_ATTEMPTS = 3
STATUS_OK = 200
STATUS_THROTTLED = 429


def is_successful_attempt() -> Column:
    """Check for status 200 within the attempt limit. A usable response also needs a JSON body."""
    return (F.col("status") == STATUS_OK) & F.col("attempt").between(1, MAX_ATTEMPTS)


def successful_attempt_number() -> Column:
    """Return the attempt number for a successful JSON response, else null. Use the lowest one."""
    return F.when(is_successful_attempt() & is_json("body"), F.col("attempt"))


def first_successful_attempts(
    responses: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return each request's first successful attempt and wait in seconds, or nulls if all failed."""
    return (
        responses.withColumn("answer", successful_attempt_number())
        .groupBy(*request_key)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.min("answer").alias("answer_attempt"),
            F.min_by("fetched_at", "answer").alias("answered_at"),
        )
        .withColumn("wait_seconds", seconds_between("started_at", "answered_at"))
    )


def failure_reason(is_json_body: Column) -> Column:
    """Classify a failed attempt as transport_error, http_<status> or not_json; null on success."""
    status = F.col("status")
    return (
        F.when(status.isNull(), "transport_error")
        .when(status != STATUS_OK, F.concat(F.lit("http_"), status))
        .when(~is_json_body, "not_json")
    )


def attempt_outcomes(responses: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return each distinct attempt's `outcome`: ok, not_json, http_<status> or transport_error."""
    outcome = F.coalesce(failure_reason(is_json("body")), F.lit("ok"))
    return responses.select(
        *request_key, "attempt", outcome.alias("outcome")
    ).distinct()


def retry_report(outcomes: Mapping[str, DataFrame]) -> DataFrame:
    """Count `attempt_outcomes` by endpoint and attempt number, with each outcome's share."""
    endpoint_dfs = (
        df.select(F.lit(endpoint).alias("endpoint"), "attempt", "outcome")
        for endpoint, df in outcomes.items()
    )
    attempt_window = Window.partitionBy("endpoint", "attempt")
    return (
        reduce(DataFrame.unionByName, endpoint_dfs)
        .groupBy("endpoint", "attempt", "outcome")
        .agg(F.count("*").alias("attempts"))
        .withColumn("share", F.col("attempts") / F.sum("attempts").over(attempt_window))
    )


def status_counts() -> list[Column]:
    """Return aggregates that count attempts in total and in each of four status categories."""
    status = F.col("status")
    return [
        F.count("*").alias("attempts"),
        F.count_if(status == STATUS_OK).alias("answered"),
        F.count_if(status == STATUS_THROTTLED).alias("throttled"),
        F.count_if(status.isNull()).alias("transport_errors"),
        F.count_if(~status.isin(STATUS_OK, STATUS_THROTTLED)).alias("other_errors"),
    ]
