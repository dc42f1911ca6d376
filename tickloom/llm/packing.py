"""Pack documents into as few training sequences as possible, splitting only oversized ones.

This is a distributed version of Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
Each partition's packing is checked against a lower bound and refined if it exceeds that bound.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import union_all
from tickloom.llm.bins import best_fit_decreasing, lower_bound
from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.frames import rebatch_by_size, store, text_or_empty
from tickloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.transducers import TOKEN_ID

_BATCH_BYTES = 1 << 22
# `is_loose` marks a piece for repacking: its sequence is not full and its partition uses more
# sequences than the lower bound.
_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, is_loose boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Tokens per sequence, pieces per partition, and the maximum number of reshuffle rounds."""

    capacity: int = 2048
    partition_pieces: int = 50_000
    exchanges: int = 3

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 1 <= self.partition_pieces <= 2**22:
            raise ValueError(
                "capacity must be positive, and partition_pieces from 1 to 2 ** 22"
            )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = PackingConfig.capacity,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the result if it exceeds `capacity`.

    Each output row has a `doc_id`, a `piece` index, the `start` and `length` of the piece within
    the document's tokens, and `token_ids` as little-endian unsigned 32-bit integers. A null or
    empty text yields one piece containing only `end_id`. Null and duplicate document ids pass
    through. Other columns are ignored.
    """

    @F.arrow_udf("array<binary>")
    def encode_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches, _BATCH_BYTES):
            yield _split_token_ids(tokenizer.encoder().encode(texts), end_id, capacity)

    pieces = F.posexplode_outer(encode_and_split(text_or_empty("text"))).alias(
        "piece", "token_ids"
    )
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each row's `sequence_id` and `offset` in that sequence, replacing any existing columns.

    Rows are distributed evenly over partitions of bounded size regardless of their values, so
    duplicate rows are each packed once. Only row ids and lengths are shuffled for packing. Each
    partition runs best-fit decreasing and is done if its sequence count meets its lower bound. The
    other partitions keep their full sequences, reshuffle the rest among themselves, and repack.
    Sequences are reshuffled whole and a new packing is only accepted if it is smaller, so a round
    never increases the sequence count.

    Both columns are null for rows whose `length` is null or not between 1 and the capacity.
    """
    passthrough_cols = (
        f"`{name}`" for name in pieces.drop("sequence_id", "offset").columns
    )
    payload = F.struct(*passthrough_cols).alias("own")
    indexed = store(
        pieces.select(F.monotonically_increasing_id().alias("row"), payload)
    )
    lengths = indexed.select("row", F.col("own.length").cast("long").alias("length"))
    placements = _assign_sequences(
        lengths.filter(F.col("length").between(1, config.capacity)), config
    )
    return indexed.join(placements.hint("merge"), "row", "left").select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's `token_ids`, with the `doc_ids` and `lengths` of its pieces in order.

    The lengths are needed to build an attention mask that prevents cross-document attention.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("p"))
    )
    token_ids = F.aggregate("p.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
    )


def sequence_count_lower_bound(
    pieces: DataFrame, capacity: int = PackingConfig.capacity
) -> int:
    """Return a lower bound on the sequence count. Collects one row per distinct length."""
    counts = np.zeros(capacity + 1, np.int64)
    by_length = (
        pieces.filter(F.col("length").between(1, capacity)).groupBy("length").count()
    )
    for length, count in by_length.collect():
        counts[length] = count
    return lower_bound(counts)


def _assign_sequences(items: DataFrame, config: PackingConfig) -> DataFrame:
    """Return the `sequence_id` and `offset` of every `row`, starting from one sequence per row."""
    pending = items.withColumn("sequence_id", F.col("row"))
    finalized = []
    n_pending = items.count()
    for round_index in range(config.exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / config.partition_pieces))
        partition_key = F.pmod(F.xxhash64("sequence_id"), F.lit(n_partitions)).alias(
            "partition"
        )
        groups = pending.select("row", "length", "sequence_id", partition_key).groupBy(
            "partition"
        )
        placements = store(
            groups.applyInArrow(
                _make_repacker(config.capacity, round_index), _PLACEMENT_SCHEMA
            )
        )
        pending = placements.filter("is_loose")
        finalized.append(placements.filter(~F.col("is_loose")))
        # Reshuffling cannot help when there is only one partition.
        if n_partitions == 1 or not (n_pending := pending.count()):
            break
    return union_all([*finalized, pending]).select("row", "sequence_id", "offset")


def _make_repacker(capacity: int, round_index: int) -> Callable[[pa.Table], pa.Table]:
    def repack(items: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same result.
        items = items.sort_by("row")
        lengths = items["length"].to_numpy()
        current_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max)
        order = np.argsort(bins, kind="stable")
        bins, lengths = bins[order], lengths[order]
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        min_bins = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        return pa.table(
            {
                "row": items["row"].take(order),
                "length": lengths,
                "sequence_id": round_index << 56
                | items["partition"][0].as_py() << 24
                | bins,
                "offset": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(bin_loads)[bins],
                "is_loose": (bin_loads[bins] < capacity) & (len(bin_loads) > min_bins),
            }
        )

    return repack


def _split_token_ids(
    token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.ListArray:
    """Append `end_id` to each list and split it into binary pieces of at most `capacity` tokens."""
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(
        TOKEN_ID
    )
    piece_counts = np.diff(offsets) // capacity + 1
    doc_starts = np.repeat(offsets[:-1] + np.arange(len(token_ids)), piece_counts)
    piece_starts = doc_starts + capacity * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    pieces = to_binary_array(
        np.append(piece_starts, len(tokens)) * TOKEN_ID.itemsize, tokens
    )
    return to_list_array(lengths_to_offsets(piece_counts), pieces)
