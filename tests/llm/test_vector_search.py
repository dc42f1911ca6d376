"""Test exact top-k vector search against brute force."""

import math

import numpy as np
import pytest

from tests.builders import rows
from tests.comparison import assert_same_table
from tests.llm.corpus import run_sql, with_conflicting_columns
from tickloom.llm import queries, queries_sql
from tickloom.llm.approximations import ApproximationFile, BoundScan
from tickloom.llm.vector_search import build_index, top_k
from tickloom.llm.waves import WAVE_BYTES_SETTING
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("kind", [np.int64, np.float64])
def test_quantized_scan_bounds_scores_and_retains_top_k_with_ties(bits, kind):
    rng = np.random.default_rng(bits)
    vectors = (rng.normal(size=(300, 6)) * 3).astype(kind)[rng.integers(300, size=900)]
    ids = rng.permutation(900)
    scan = BoundScan(vectors[:40], 7)
    for block in np.split(np.arange(900), [3, 400]):
        scan.read(ApproximationFile.build(ids[block], vectors[block], bits))
    scores = (vectors[:40, None] * vectors[np.argsort(ids)]).sum(axis=2)
    query_indices, candidate_ids, lower, upper = scan.found
    assert (lower <= scores[query_indices, candidate_ids]).all() and (
        scores[query_indices, candidate_ids] <= upper
    ).all()
    for query_index, query_scores in enumerate(scores):
        assert set(np.argsort(-query_scores, kind="stable")[:7]) <= set(
            candidate_ids[query_indices == query_index]
        )


def test_scan_prunes_most_candidates_before_exact_scoring():
    vectors = np.random.default_rng(0).normal(size=(8000, 32))
    scan = BoundScan(np.vstack([vectors[:50], np.zeros(32)]), 10)
    scan.read(ApproximationFile.build(np.arange(8000), vectors, 8))
    assert np.bincount(scan.found.queries).max() < 160


def test_excludes_only_vectors_whose_scores_overflow(spark):
    data = [
        (1, [3 * 10**9, 1]),
        (2, [3 * 10**9, 2]),
        (3, [3 * 10**9, 3]),
        (4, [2**63 - 1, 0]),
    ]
    df = create_local_df(spark, data, "vec_id long, embedding array<long>")
    expected = [
        (1, 1, 3, 9 * 10**18 + 3),
        (2, 1, 3, 9 * 10**18 + 6),
        (3, 1, 2, 9 * 10**18 + 6),
    ]
    assert rows(top_k(build_index(df.union(df)), df, 1)) == expected


def test_top_k_across_blocks_and_batches_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).integers(-(2**28), 2**28, (600, 8))
    vectors[::3] = vectors[0]
    df = create_local_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<long>"
    )
    index = build_index(df, block_values=400)
    expected = [
        (query_id, rank, neighbor_id, -negated_score)
        for query_id in range(30)
        for rank, (negated_score, neighbor_id) in enumerate(
            sorted(
                (-s, i)
                for i, s in enumerate(vectors @ vectors[query_id])
                if i != query_id
            )[:5],
            1,
        )
    ]
    with using_settings(spark, {WAVE_BYTES_SETTING: "4000"}):
        assert rows(top_k(index, df.filter("vec_id < 30"), 5)) == expected


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [1.0, math.inf]),
    ]
    data = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), *invalid_rows]
    df = with_conflicting_columns(
        create_local_df(spark, data, "vec_id long, embedding array<float>")
    )
    queries_df = df.union(df).filter("vec_id <> 2")
    assert rows(top_k(build_index(df), queries_df, 20)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert top_k(build_index(df.limit(0)), df, 3).collect() == []
    assert top_k(build_index(df), df.limit(0), 3).collect() == []


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, sample_dir, "embeddings")
    assert_same_table(queries.nearest_embeddings(spark, sample_dir).toArrow(), expected)
