"""Test packing against exhaustive search and a reference best fit. Non-sample rows are synthetic."""

import struct
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.bins import best_fit_decreasing, lower_bound
from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.packing import (
    PackingConfig,
    split_into_pieces,
    sequence_count_lower_bound,
    pack_pieces,
    assemble_sequences,
)
from tickloom.sources.tables import create_local_df


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_pieces(tokenizer_path, texts, capacity):
    encodings = tokenizers.Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts]
    )
    serialized_docs = (
        struct.pack(f"<{len(enc.ids) + 1}I", *enc.ids, 0) for enc in encodings
    )
    piece_bytes = 4 * capacity
    return [
        [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
        for ids in serialized_docs
    ]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*bin_loads[:i], load + first, *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, loads)
        for loads in candidates
        if loads[-1] <= capacity
    )


def compute_lower_bound(lengths, capacity):
    return lower_bound(np.bincount(lengths, minlength=capacity + 1))


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_lengths_df(spark, lengths):
    return create_local_df(spark, [(length,) for length in lengths], "length long")


def test_best_fit_decreasing_matches_reference():
    lengths = np.random.default_rng(1).integers(1, 101, 1500)
    bin_loads = np.bincount(best_fit_decreasing(lengths, 100), lengths)
    assert sorted(bin_loads) == reference_best_fit(lengths, 100)


def test_lower_bound_is_valid_and_almost_always_tight():
    rng, n_tight = Random(2), 0
    for _ in range(300):
        capacity = rng.choice([1, 2, 9, 12, 30])
        lengths = rng.choices(range(1, capacity + 1), k=rng.randint(1, 7))
        bound = compute_lower_bound(lengths, capacity)
        optimum = optimal_bin_count(lengths, capacity)
        assert sum(lengths) / capacity <= bound <= optimum
        n_tight += bound == optimum
    assert n_tight >= 295


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([60] * 4 + [45] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert compute_lower_bound(lengths, 100) == bins > -(-sum(lengths) // 100)


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    lengths = Random(3).choices(range(20, 70), k=3000)
    pieces_df = make_lengths_df(spark, lengths)
    counts = []
    for exchanges in (0, 3):
        packed_rows = pack_pieces(
            pieces_df, PackingConfig(128, partition_pieces=60, exchanges=exchanges)
        ).collect()
        assert sorted(row.length for row in packed_rows) == sorted(lengths)
        counts.append(count_sequences(packed_rows, 128))
    assert sequence_count_lower_bound(pieces_df, 128) <= counts[1] < counts[0]


def test_spreads_duplicates_across_partitions_and_leaves_invalid_rows_unassigned(spark):
    pieces_df = with_conflicting_columns(
        make_lengths_df(spark, [4] * 2000 + [None, 0, 9])
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(8, partition_pieces=200))
    assert preserves_conflicting_columns(packed_df)
    assert {
        row.length for row in packed_df.filter("sequence_id is null").collect()
    } == {None, 0, 9}
    assigned_rows = packed_df.filter("offset is not null").collect()
    assert len(assigned_rows) == 2000 and count_sequences(assigned_rows, 8) <= 1005
    assert len({row.sequence_id >> 24 for row in assigned_rows}) == 10


def test_documents_round_trip_through_packed_sequences(spark, path):
    texts = [*EDGE_CASE_TEXTS, prose(3000, 1), "a " * 63, "a " * 64]
    docs_df = with_conflicting_columns(documents(spark, texts))
    packed_df = pack_pieces(
        split_into_pieces(docs_df.union(docs_df), TokenizerFile.read(path), 0, 64),
        PackingConfig(64),
    )
    unpacked = []
    for row in assemble_sequences(packed_df).collect():
        end_offsets = np.cumsum(row.lengths) * 4
        row_pieces = (
            bytes(row.token_ids[end - 4 * n : end])
            for n, end in zip(row.lengths, end_offsets)
        )
        unpacked += zip(row.doc_ids, row_pieces)
    expected = enumerate(reference_pieces(path, texts, 64))
    assert sorted(unpacked) == sorted(
        [(doc_id, piece) for doc_id, pieces in expected for piece in pieces] * 2
    )


def test_empty_table_produces_no_sequences(spark, path):
    pieces_df = split_into_pieces(documents(spark, []), TokenizerFile.read(path), 0)
    assert (
        pack_pieces(pieces_df).collect() == []
        and sequence_count_lower_bound(pieces_df) == 0
    )


def test_sample_documents_match_reference(spark, sample_dir, path):
    docs = read_sample_rows(sample_dir, "documents")
    packed_df = queries.packed_documents(spark, sample_dir)
    expected_pieces = reference_pieces(path, [row["text"] for row in docs], 2048)
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (row["doc_id"], i, 2048 * i, len(piece) // 4, zlib.crc32(piece))
        for row, pieces in zip(docs, expected_pieces)
        for i, piece in enumerate(pieces)
    )
    reference_count = len(reference_best_fit([row.length for row in rows], 2048))
    assert (
        sequence_count_lower_bound(packed_df)
        <= count_sequences(rows, 2048)
        <= reference_count
    )
