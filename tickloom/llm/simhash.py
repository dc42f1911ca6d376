"""SimHash fingerprints of weighted shingles, with multi-index hashing for Hamming search."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import bind, store
from tickloom.llm.screens import bloom_filtered_join

# One 64-bit accumulator sums the weights for three bits at once, in lanes at these bit offsets.
_LANES, _LANE_MASK = (0, 21, 42), 2**21 - 1


@dataclass(frozen=True)
class SimHash:
    """Similarity measure and index parameters for finding similar word sequences.

    A shingle is `shingle_words` consecutive words, or the whole text if shorter. It is weighted by
    character length, since long words are more informative. Similarity is the weight of the shared
    shingles divided by the larger of the two texts' total weights. With the default shingle size,
    changing one word changes two shingles.

    A fingerprint has `blocks` blocks of `block_bits` bits. Two fingerprints are a candidate pair if
    any block differs in at most `reach` bits, which is guaranteed within `radius` and likely well
    beyond it. With the defaults, 1 in 150 unrelated pairs becomes a candidate, and recall is 99% at
    a similarity of 0.85.
    """

    shingle_words: int = 2
    blocks: int = 10
    block_bits: int = 18
    reach: int = 2

    def __post_init__(self) -> None:
        if self.block_bits % len(_LANES) or self.block_bits > 30:
            raise ValueError("a block has a multiple of 3 bits, and at most 30")

    @property
    def bits(self) -> int:
        """The fingerprint length in bits."""
        return self.blocks * self.block_bits

    @property
    def radius(self) -> int:
        """The largest Hamming distance at which a pair is guaranteed to be a candidate."""
        return self.blocks * (self.reach + 1) - 1

    def shingles(self, words: Column) -> Column:
        """Return the distinct shingles of an array of words."""

        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(words, start + i) for i in range(self.shingle_words))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.lit(0), F.size(words) - self.shingle_words)
        )
        return F.array_distinct(F.transform(starts, build_shingle))

    def similarity(self, ours: Column, theirs: Column) -> Column:
        """Compute the exact similarity of two arrays of `shingles`."""
        return _weight(F.array_intersect(ours, theirs)) / F.greatest(
            _weight(ours), _weight(theirs)
        )

    def fingerprint(self, shingles: Column) -> Column:
        """Compute the fingerprint blocks, setting each bit by weighted majority of shingle hashes."""
        zero = F.lit(0).cast("long")
        lane_low_bits = sum(1 << lane for lane in _LANES)

        def compute_three_bits(
            features: Column, total: Column, shift: Column
        ) -> Column:
            def add_weight(acc: Column, feature: Column) -> Column:
                bits = F.call_function("shiftright", feature.hash, shift).bitwiseAND(
                    lane_low_bits
                )
                return F.try_add(acc, F.try_multiply(bits, feature.weight))

            def to_majority_bits(acc: Column) -> Column:
                sums = (
                    F.shiftright(acc, lane).bitwiseAND(_LANE_MASK) for lane in _LANES
                )
                return sum(
                    F.when(2 * n > total, 1 << i).otherwise(0)
                    for i, n in enumerate(sums)
                )

            return F.aggregate(features, zero, add_weight, to_majority_bits)

        def compute_block(total: Column, block_index: Column) -> Column:
            def to_feature(shingle: Column) -> Column:
                shingle_hash = F.xxhash64(block_index, shingle).alias("hash")
                return F.struct(
                    shingle_hash, F.length(shingle).cast("long").alias("weight")
                )

            def pack_bits(features: Column) -> Column:
                shifts = F.lit(list(range(self.block_bits // len(_LANES))))
                initial = F.lit(0)
                return F.aggregate(
                    shifts,
                    initial,
                    lambda acc, s: 8 * acc + compute_three_bits(features, total, s),
                )

            return bind(F.transform(shingles, to_feature), pack_bits)

        block_indices = F.lit(list(range(self.blocks)))
        weight = _weight(shingles)
        return bind(
            weight,
            lambda total: F.transform(block_indices, lambda i: compute_block(total, i)),
        )


def find_similar_fingerprints(
    query_df: DataFrame, indexed_df: DataFrame, simhash: SimHash
) -> DataFrame:
    """Pair each query `fingerprint` with candidate `indexed` fingerprints of the same `size`.

    The result includes every pair within the radius, each with its Hamming `distance`. This uses
    multi-index hashing (Norouzi, Punjani and Fleet, 2012), with the bit flips split between the two
    sides. Each side expands to a few rows per block, whereas one side alone would need hundreds.
    """

    def explode_block_keys(df: DataFrame, max_flips: int) -> DataFrame:
        bits = [1 << position for position in range(simhash.block_bits)]
        masks = [
            sum(flipped)
            for count in range(max_flips + 1)
            for flipped in combinations(bits, count)
        ]
        blocks = F.posexplode("fingerprint").alias("block", "value")
        return (
            df.select("size", "fingerprint")
            .distinct()
            .select("*", blocks)
            .withColumn("mask", F.explode(F.lit(masks)))
            .withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
            .drop("mask")
        )

    keys_df = explode_block_keys(indexed_df, simhash.reach - simhash.reach // 2)
    keys_df = store(keys_df.withColumnRenamed("fingerprint", "indexed"))
    matches_df = bloom_filtered_join(
        explode_block_keys(query_df, simhash.reach // 2),
        keys_df,
        "size",
        "block",
        "value",
    )
    block_distances = F.zip_with(
        "fingerprint", "indexed", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    pairs_df = matches_df.select("size", "fingerprint", "indexed").distinct()
    return pairs_df.withColumn("distance", _array_sum(block_distances))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _weight(shingles: Column) -> Column:
    return _array_sum(F.transform(shingles, F.length))
