"""Mitigate skew by splitting a hot key's rows into blocks that separate tasks can process.

A window partitioned by symbol sorts each symbol in a single task. `find_split_points` randomly
samples a table, as range partitioning does, and picks split points for every key that exceeds the
per-task row limit. Split points only affect how work is distributed, never the results. They can
therefore be computed on a stored table and reused for an expensive DataFrame derived from it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, join_null_safe
from tickloom.session import get_shuffle_partitions

# Maximum rows of one key per task. Defaults to half the average input rows per shuffle partition.
TASK_ROWS_SETTING = "spark.tickloom.series.taskRows"
MIN_TASK_ROWS = 100_000

# Caps all block metadata that is collected or broadcast: one entry per split point or per block.
MAX_SPLIT_POINTS = 65_536
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 16

# Internal columns: the row's block index, and whether its key is split into multiple blocks.
BLOCK, IS_CUT = "_block", "_is_cut"


@dataclass(frozen=True)
class SplitPoints:
    """Split points for the hot keys of a table with `table_rows` rows.

    `per_key` maps each hot key to an ascending `_cuts` array of at most `longest` split points, and
    is None if there are no hot keys. A split point is a value of the first `width` sort columns.
    """

    keys: Sequence[str]
    width: int = 0
    table_rows: int = 0
    per_key: DataFrame | None = None
    longest: int = 0

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split. The methods below require this to be true."""
        return self.per_key is not None

    def with_blocks(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add `IS_CUT` and `BLOCK`, the number of the key's split points at or before the row."""
        block = F.col(BLOCK)
        position = _position(order_by[: self.width])
        joined_df = join_null_safe(df, F.broadcast(self.per_key), self.keys, "left")
        joined_df = joined_df.withColumns(
            {IS_CUT: F.isnotnull("_cuts"), BLOCK: F.lit(0)}
        )
        # Binary search, unrolled so that it stays within whole-stage codegen.
        for bit in reversed(range(self.longest.bit_length())):
            is_at_or_after_split = F.get("_cuts", block + (2**bit - 1)) <= position
            joined_df = joined_df.withColumn(
                BLOCK, block + F.when(is_at_or_after_split, 2**bit).otherwise(0)
            )
        return joined_df.drop("_cuts")

    def blocks(self) -> DataFrame:
        """Return one row per hot key and `BLOCK`, including empty blocks."""
        block_indices = F.sequence(F.lit(0), F.array_size("_cuts"))
        return self.per_key.select(*self.keys, F.explode(block_indices).alias(BLOCK))

    def attach(
        self, df: DataFrame, per_block_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Broadcast join `per_block_df` (at most one row per block) to `df` on the keys and `BLOCK`."""
        return join_null_safe(df, F.broadcast(per_block_df), [*self.keys, BLOCK], how)


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    num_rows: int | None = None,
) -> SplitPoints:
    """Find split points along the `order_by` columns for keys with too many rows for one task.

    This counts `df`, which Parquet serves from footer metadata; for a derived DataFrame, pass
    `num_rows`. Unless the input is small, it then scans the key and sort columns once.
    """
    spark = df.sparkSession
    num_rows = df.count() if num_rows is None else num_rows
    max_task_rows = _max_task_rows(spark, num_rows)
    if num_rows > max_task_rows:
        rows_per_block = max(
            max_task_rows / _BLOCKS_PER_TASK, 2 * num_rows / MAX_SPLIT_POINTS, 1
        )
        splits_df = _sample_split_points(
            df.select(*keys, _position(order_by).alias("_position")),
            keys,
            rows_per_block,
        )
        # Sampling is random, so collect once to give every branch of a plan the same split points.
        splits_table = splits_df.toArrow()
        if splits_table.num_rows:
            per_key = spark.createDataFrame(splits_table, splits_df.schema)
            return SplitPoints(
                keys,
                len(order_by),
                num_rows,
                per_key,
                max(map(len, splits_table["_cuts"])),
            )
    return SplitPoints(keys, len(order_by), num_rows)


def _sample_split_points(
    positions: DataFrame, keys: Sequence[str], rows_per_block: float
) -> DataFrame:
    """Sample `_cuts` about `rows_per_block` rows apart for keys exceeding `_BLOCKS_PER_TASK` blocks."""
    samples_per_block = int(min(_SAMPLES_PER_BLOCK, rows_per_block))
    block_ends = F.filter("_probes", lambda _, i: (i + 1) % samples_per_block == 0)
    return (
        positions.sample(fraction=samples_per_block / rows_per_block, seed=0)
        .limit(MAX_SPLIT_POINTS * samples_per_block)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_probes"))
        .filter(F.array_size("_probes") > samples_per_block * _BLOCKS_PER_TASK)
        .select(*keys, F.array_distinct(block_ends).alias("_cuts"))
    )


def _max_task_rows(spark: SparkSession, num_rows: int) -> float:
    """Return the row count above which a key is split, for an input of `num_rows` rows."""
    setting = spark.conf.get(TASK_ROWS_SETTING, None)
    return (
        int(setting)
        if setting
        else max(MIN_TASK_ROWS, num_rows / get_shuffle_partitions(spark) / 2)
    )


def _position(order_by: Sequence[ColumnOrName]) -> Column:
    """Combine the sort columns into one comparable value that is independent of their names."""
    if len(order_by) == 1:
        return as_column(order_by[0])
    return F.struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(order_by))
    )
