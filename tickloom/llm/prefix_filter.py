"""Split large candidate groups by their rarest elements, without separating any matching pair.

Pages built from the same template are similar enough to be candidates but not to match, so an
all-pairs comparison would take quadratic time and find nothing. This is the prefix and positional
filter of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008),
used to form groups rather than pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import join_lookup, store
from tickloom.llm.linking import connected_components


def split_groups_by_prefix(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Assign a finer `group` to each `id` whose `value` may match another set in its `group`.

    Each set is ordered by ascending element frequency. Two sets share nothing before their first
    common element, so the suffixes starting there bound their overlap. For a similarity threshold
    t, the suffix must hold at least 2t / (1 + t) of the smaller set and t of the larger one. Sets
    are therefore joined only on elements that fall within the corresponding prefix of both.
    """
    join_keys = ["group", "element"]
    size = F.col("size")
    suffix_length = F.col("left")
    set_size = F.size("value").cast("long").alias("size")
    elements_df = sets_df.select(
        "group", "id", set_size, F.explode("value").alias("element")
    )
    shared_counts_df = (
        elements_df.groupBy(*join_keys).count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "element")
    prefix_df = store(
        join_lookup(elements_df, shared_counts_df, join_keys)
        .withColumn("left", F.dense_rank().over(frequency_window).cast("long"))
        .filter(100 * suffix_length >= min_percent * size)
    )
    representatives_df = (
        prefix_df.filter((100 + min_percent) * suffix_length >= 2 * min_percent * size)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("b"), F.min(size).alias("smallest"))
    )
    edges_df = (
        join_lookup(prefix_df, representatives_df, join_keys)
        .filter(size >= F.col("smallest"))
        .select("id", "b")
    )
    return connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "component", "group"
    )
