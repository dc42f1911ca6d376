"""Queries that apply rate limiting to API requests."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import admission
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import read_table
from tickloom.streaming.admission import AdmissionControlJob
from tickloom.streaming.replay import replay


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each request allowed or rejected under a limit of 3 per user in any 5-second window."""
    return admission.rate_limit(read_table(spark, data_dir, "api_requests"))


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rate limit to a stream, across restarts; out-of-order requests are marked late."""
    job = AdmissionControlJob(spark, create_scratch_folder(spark, "stream"))
    return replay(read_table(spark, data_dir, "api_requests"), job)
