"""Scan a large table against another table broadcast in size-bounded batches.

For example, a set of queries must be compared with every block of an index. Shuffling the index
once per group of queries would scale quadratically. Instead, the queries are broadcast one batch
(wave) at a time, and each batch adds one scan. The query plan does not grow with the batch count.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import store
from tickloom.sources.scratch import create_scratch_folder

# Target size of a broadcast batch in bytes. A batch can exceed it by at most one chunk.
WAVE_BYTES_SETTING = "spark.tickloom.waveBytes"
WAVE_BYTES = 1 << 25
_CHUNKS_PER_WAVE = 8

Scan = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class BroadcastBatch:
    """A subset of a table's rows, broadcast to every executor."""

    def __init__(self, chunks: Broadcast):
        self._parcels = chunks

    def scan(self, blocks: DataFrame, scan_fn: Scan, schema: str) -> DataFrame:
        """Apply `scan_fn` to the broadcast rows and each partition of `blocks` without a shuffle."""
        chunks = self._parcels

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_tables(
                pa.ipc.open_stream(chunk).read_all() for chunk in chunks.value
            )
            return scan_fn(rows.combine_chunks(), batches)

        return blocks.mapInArrow(scan_partition, schema)


def waves(df: DataFrame) -> Iterator[BroadcastBatch]:
    """Split `df` into disjoint broadcast batches, each valid only until the next is requested."""
    spark = df.sparkSession
    wave_bytes = int(spark.conf.get(WAVE_BYTES_SETTING, str(WAVE_BYTES)))

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _parcels(batch, wave_bytes // _CHUNKS_PER_WAVE):
                yield pa.record_batch({"size": [len(chunk)], "parcel": [chunk]})

    serialized = df.mapInArrow(serialize, "size long, parcel binary")
    chunks = store(serialized.withColumn("number", F.monotonically_increasing_id()))
    chunk_sizes = sorted(chunks.select("number", "size").collect())
    offsets = accumulate((size for _, size in chunk_sizes), initial=0)
    for _, group in groupby(
        zip(chunk_sizes, offsets), key=lambda pair: pair[1] // wave_bytes
    ):
        chunk_ids = [row.number for row, _ in group]
        batch_df = chunks.filter(
            F.col("number").between(chunk_ids[0], chunk_ids[-1])
        ).select("parcel")
        broadcast = spark.sparkContext.broadcast(
            batch_df.toArrow()["parcel"].to_pylist()
        )
        try:
            yield BroadcastBatch(broadcast)
        finally:
            broadcast.destroy()


def materialize_results(
    spark: SparkSession, results: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Append each result in turn to a shared scratch folder and read them back as one DataFrame."""
    folder = create_scratch_folder(spark, "waves")
    for result in results:
        result.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def scan_with_broadcast_batches(
    blocks: DataFrame, df: DataFrame, scan_fn: Scan, schema: str
) -> DataFrame:
    """Union the `scan_fn` output for every broadcast batch of `df` and partition of `blocks`."""
    results = (batch.scan(blocks, scan_fn, schema) for batch in waves(df))
    return materialize_results(blocks.sparkSession, results, schema)


def _parcels(batch: pa.RecordBatch, max_bytes: int) -> Iterator[bytes]:
    """Serialize `batch` into Arrow IPC chunks of up to about `max_bytes`, or one oversized row."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        yield from _parcels(batch[: len(batch) // 2], max_bytes)
        yield from _parcels(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield sink.getvalue().to_pybytes()
