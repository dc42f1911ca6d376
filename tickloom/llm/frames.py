"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.session import using_settings
from tickloom.sources.files import Folder
from tickloom.sources.scratch import materialize

# Spark's default allows 64 MB Arrow batches, and the JVM and Python each hold several copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 21

_MIN_TASK_BYTES = 1 << 21
_MAX_REPARTITION_TASKS = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`.

    A single file of a few megabytes is repartitioned so that expensive text processing does not
    run in one task. Also sets a small Arrow batch size limit unless the session already has one.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_partitions = (
        Folder(spark, path).size() // _MIN_TASK_BYTES
        if len(df.inputFiles()) == 1
        else 0
    )
    return (
        df.repartition(num_partitions)
        if 1 < num_partitions <= _MAX_REPARTITION_TASKS
        else df
    )


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if lambdas in `func` reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_computed(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row."""
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in frame.drop(*columns).columns
    ]
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return frame.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def store(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files and read it back.

    This truncates the lineage, so losing an executor never recomputes upstream stages.
    """
    with using_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, with the aggregated `lookup_df`.

    Adaptive query execution only splits a skewed partition if both sides read directly from a
    shuffle. An aggregate feeding the join would prevent that, so `lookup_df` is materialized first.
    Spark then also knows its actual size, and only broadcasts it below the session's threshold.
    """
    return df.join(store(lookup_df), list(on), how)


def bounded_sample(frame: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample one row for each of the `max_rows` keys with the lowest hashes. Only keys are sorted."""
    sampled_keys = frame.select(key).orderBy(F.xxhash64(key), key).limit(max_rows)
    return frame.join(F.broadcast(sampled_keys), key, "left_semi").dropDuplicates([key])


def slice_by_size(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield slices of about `max_size` text bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_size, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def rebatch_by_size(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Regroup texts into batches of about `target_bytes`, regardless of the input batch sizes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in slice_by_size(batch, max(target_bytes // 4, 1)):
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_arrays(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
