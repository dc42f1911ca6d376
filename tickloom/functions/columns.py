"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

_RANGE_CHUNK_SIZE = 4096


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    reparse a document for every field tested. Wrapping the columns in a generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def shuffle_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so that multiple branches of a plan reuse the same shuffle.

    Spark reuses an exchange only if its child plans are identical. Non-key columns therefore pass
    through a generator, which blocks branch-specific predicate pushdown and column pruning.
    """
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.repartition(*keys)
        .select(*keys, F.inline(F.array(non_key_struct)))
        .select(*df.columns)
    )


def explode_range(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row `count` times with a zero-based index in `name`; drop it if `count` <= 0.

    Indices are generated in chunks to avoid building one huge array for a long range.
    """
    last_index = F.col("_last")
    chunk_start = F.col("_chunk")
    return (
        df.withColumn("_last", count.cast("bigint") - 1)
        .filter(last_index >= 0)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_RANGE_CHUNK_SIZE))),
        )
        .withColumn(
            name,
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _RANGE_CHUNK_SIZE - 1, last_index),
                )
            ),
        )
        .drop("_last", "_chunk")
    )
