"""Base class for streaming jobs: landing folder source, checkpointing and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.jobs.reports import Report, report
from tickloom.session import using_settings
from tickloom.sources.formats import PARQUET
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import staged

_STREAMING_SETTINGS = {
    # RocksDB keeps state on executor disk instead of the JVM heap, and changelog checkpointing
    # uploads only the changes on each commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under the `output` directory.

    A job can be stopped at any time: the next run resumes without losing or duplicating rows.
    """

    input_schema: str
    # Column by which input rows must arrive in order, or None if the job accepts any order.
    arrival_order: str | None = None
    # Spark config overrides that apply only to this job's streaming query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        # Metrics accumulated across the micro-batches of the current run.
        self.figures: Counter[str] = Counter()

    def run(
        self,
        landing_path: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> Report:
        """Process new files and return a report. If `every` is set, keep running; see `start`."""
        self.figures = Counter(dict.fromkeys(self.figures, 0))
        query = self.start(self.read(landing_path, files_per_batch), every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if late_row_count := _count_dropped_by_watermark(query):
            self.figures.update(too_late=late_row_count)
        return report(
            f"stream {type(self).__name__}", folder=self.output, **self.figures
        )

    def read(self, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the Parquet files under `landing_path`, oldest first if batch size is limited."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_path, recursiveFileLookup=True)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream from any source that matches `input_schema`.

        By default, the query processes all available data and stops, which suits scheduled runs.
        If `every` is an interval such as "30 seconds", it triggers at that interval until stopped.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with using_settings(self.spark, {**_STREAMING_SETTINGS, **self.settings}):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _to_files(
        self, stream_df: DataFrame, table_name: str, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Append a stream to a Parquet table. The sink's commit log makes writes exactly-once."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.output}/{table_name}"
        )
        return writer.partitionBy(*partition_by)

    def _from_files(self, table_name: str, schema: str) -> DataFrame:
        return PARQUET.read(self.spark, f"{self.output}/{table_name}", schema)

    def _by_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Call `write_batch` on each micro-batch with a batch tag that is stable across replays."""
        return stream_df.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(df, f"{batch_id:010d}")
        )

    def _by_staged_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Like `_by_batch`, but pass a materialized copy bound to the job's own SparkSession.

        The copy can be read repeatedly without recomputing the stateful operator. Its joins also
        get skew handling from adaptive query execution, which Spark disables in stateful streams.
        """

        def write_staged_batch(batch_df: DataFrame, batch_tag: str) -> None:
            with staged(self.spark, batch_df, self.output) as staged_df:
                write_batch(staged_df, batch_tag)

        return self._by_batch(stream_df, write_staged_batch)

    def _upserting(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> DataStreamWriter:
        """Upsert a streaming aggregation into `table`. Replaying a batch is idempotent."""
        writer = self._by_staged_batch(
            aggregated_df, lambda updates_df, _: table.upsert(updates_df)
        )
        return writer.outputMode("update")


def _count_dropped_by_watermark(query: StreamingQuery) -> int:
    """Count late rows dropped in the batches in `recentProgress` (the last 100 by default)."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)
