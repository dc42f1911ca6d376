"""Fault-tolerant storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in the shared checkpoint directory, removed on application exit.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return Folder(spark, base_dir).create_temporary(f"tickloom-{purpose}")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch folder and read it back, computing it only once."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def staged(spark: SparkSession, frame: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Stage a DataFrame from any session as Parquet and read it with `spark`. Cleans up on exit."""
    folder = ManagedFolder(spark, parent, frame.write.parquet)
    try:
        yield spark.read.schema(frame.schema).parquet(str(folder))
    finally:
        folder.remove()
