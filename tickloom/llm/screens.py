"""Bloom filters built from native Spark functions, used to prune rows before a shuffle join.

The filter is broadcast and holds at most 2 ** 20 64-bit words, regardless of the number of keys.
Rows that pass it still go through a regular join, so the plan and results are the same at any
scale. More keys only raise the false positive rate: about 1 in 1,000 at two million keys, and
1 in 20 at ten million.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.frames import store

_WORD_BITS = 20


class BloomFilter:
    """Bloom filter over the `key` columns of a DataFrame, with no false negatives."""

    def __init__(self, build_df: DataFrame, *key: ColumnOrName):
        word_index, mask = _bloom_word_and_mask(*key)
        self._words = store(
            build_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )

    def passing(self, df: DataFrame, *key: ColumnOrName) -> DataFrame:
        """Return rows whose key may be in the filter. Key types must match the build side."""
        return df.join(*self._test(*key), "left_semi")

    def failing(self, df: DataFrame, *key: ColumnOrName) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(*self._test(*key), "left_anti")

    def marked(self, df: DataFrame, flag_name: str, *key: ColumnOrName) -> DataFrame:
        """Return all rows with a boolean column indicating whether the key may be in the filter."""
        filter_df, condition = self._test(*key)
        flag = filter_df.bits.isNotNull().alias(flag_name)
        return df.join(filter_df, condition, "left").select(df["*"], flag)

    def _test(self, *key: ColumnOrName) -> tuple[DataFrame, Column]:
        filter_df, (word_index, mask) = F.broadcast(
            self._words.toDF("word", "bits")
        ), _bloom_word_and_mask(*key)
        return filter_df, (filter_df.word == word_index) & (
            filter_df.bits.bitwiseAND(mask) == mask
        )


def bloom_filtered_join(
    probe_df: DataFrame, build_df: DataFrame, *on: str
) -> DataFrame:
    """Inner join with a materialized `build_df`, shuffling only the probe rows that may match."""
    return (
        BloomFilter(build_df, *on)
        .passing(probe_df, *on)
        .join(build_df.hint("merge"), list(on))
    )


def _bloom_word_and_mask(*key: ColumnOrName) -> tuple[Column, Column]:
    """Return the key's word index in the filter and its three-bit mask within that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS), first.bitwiseOR(
        second
    ).bitwiseOR(third)
