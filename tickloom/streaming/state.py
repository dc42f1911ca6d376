"""Helpers for state that streaming jobs persist between micro-batches.

Per-key state is kept in Spark's state store. Its operators have no map-side combine, so
`prefilter_earliest_rows` reduces rows before the shuffle to keep a hot key from overloading a task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.formats import PARQUET
from tickloom.sources.stores import VersionedStore
from tickloom.sources.tables import create_local_df


def prefilter_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, count: int = 1
) -> DataFrame:
    """Keep the first `count` rows per key by `order_col` in each Arrow batch, without a shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = [
                pc.dictionary_encode(batch[key], "encode").indices.to_numpy()
                for key in keys
            ]
            sort_indices = np.lexsort([batch[order_col].to_numpy(), *key_codes])
            sorted_keys = np.stack(key_codes)[:, sort_indices]
            keep_mask = np.ones(len(batch), bool)
            keep_mask[count:] = (sorted_keys[:, count:] != sorted_keys[:, :-count]).any(
                axis=0
            )
            yield batch.take(sort_indices[keep_mask])

    return df.mapInArrow(filter_batches, df.schema.toNullable())


class MicroBatchState:
    """Persists a few rows per symbol, such as open candles, from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._versions = VersionedStore(spark, path)

    def last_tag(self) -> str | None:
        """Return the tag of the last batch written, the only one that a restart can replay."""
        latest = self._versions.latest()
        return latest.tag if latest else None

    def read(self) -> DataFrame:
        """Return the latest state, or an empty DataFrame if none has been written."""
        if latest := self._versions.latest():
            return PARQUET.read(self._spark, latest.folder, self._schema)
        return create_local_df(self._spark, [], self._schema)

    def replace(self, state_df: DataFrame, batch_tag: str) -> None:
        """Replace the state with `state_df`, unless the latest version already has `batch_tag`."""
        state_df = state_df.select(*StructType.fromDDL(self._schema).names)
        self._versions.add(lambda path: PARQUET.write(state_df, path), batch_tag)
        for old_version in self._versions.all()[:-1]:
            self._versions.retire(old_version)
