"""Test ranked search against brute-force BM25. All texts except the sample data are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
)
from tickloom.llm import queries, queries_sql
from tickloom.llm.lexical_search import Bm25, LexicalIndex, add_documents, search
from tickloom.llm.ragged import lengths_to_offsets
from tickloom.llm.range_maxima import (
    MAX_DOCUMENTS,
    TopKResults,
    PostingLists,
    search_shard,
)
from tickloom.llm.waves import WAVE_BYTES_SETTING, waves
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df

WORDS = generate_words(300, "search")


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k=10, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    results = []
    for item_id, text in items:
        terms, candidates = extract_terms(text), []
        weights = [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms
        ]
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * n_docs // n_terms
            impacts = (
                tf[t] and 10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm)
                for t in terms
            )
            candidates.append((-sum(map(int.__mul__, weights, impacts)), doc_id))
        top_k = enumerate(sorted(candidates)[:k], 1)
        results += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return Counter(results)


def generate_zipf_text(rng, words):
    return " ".join(
        rng.choices(WORDS, [1 / (rank + 1) for rank in range(len(WORDS))], k=words)
    )


def found(spark, index, items, *args, **kwargs):
    queries_df = with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )
    return Counter(map(tuple, search(index, queries_df, *args, **kwargs).collect()))


def test_score_bounds_prune_most_documents_without_changing_top_k():
    rng = np.random.default_rng(1)
    lengths = [MAX_DOCUMENTS, 3000, 700, 90, 9, 1]
    postings = [
        np.sort(rng.choice(MAX_DOCUMENTS, length, replace=False)) for length in lengths
    ]
    impacts = [rng.integers(1, 10**6, length) for length in lengths]
    weights = np.array([1, 300, 1800, 3800, 6000, 8000])
    scores = np.zeros(MAX_DOCUMENTS, np.int64)
    for doc_indices, term_impacts, weight in zip(postings, impacts, weights):
        scores[doc_indices] += weight * term_impacts
    posting_lists = PostingLists(
        lengths_to_offsets(lengths), np.concatenate(postings), np.concatenate(impacts)
    )
    top_k = TopKResults(1, 10)
    search_shard(
        posting_lists,
        np.arange(MAX_DOCUMENTS),
        top_k,
        np.zeros(6, int),
        np.arange(6),
        weights,
    )
    assert top_k.ids[0].tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
    assert top_k.scored < MAX_DOCUMENTS / 20


def test_matches_brute_force_across_shards_and_waves_with_duplicates(spark):
    rng = Random(2)
    duplicate_text = generate_zipf_text(rng, 30)
    texts = [
        generate_zipf_text(rng, rng.randint(1, 60)) if i % 3 else duplicate_text
        for i in range(9000)
    ]
    docs = list(zip(rng.sample(range(-9000, 9000), 9000), texts))
    items = list(
        enumerate(
            [
                duplicate_text,
                *(generate_zipf_text(rng, n_words) for n_words in range(1, 25)),
            ]
        )
    )
    index = add_documents(
        create_local_df(spark, docs, "doc_id long, text string").coalesce(2)
    )
    assert index.shards.count() >= 3
    with using_settings(spark, {WAVE_BYTES_SETTING: "8000"}):
        assert found(spark, index, items) == brute_force_bm25(docs, items)


def test_handles_edge_case_texts_duplicate_rows_and_custom_bm25_params(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "...", generate_zipf_text(Random(3), 200_000)]),
        *[(4, "two")] * 2,
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "TWO two école"),
        (3, WORDS[0]),
        (99, "unknown"),
    ]
    docs_df = create_local_df(spark, [*docs, (None, "two")], "doc_id long, text string")
    index = add_documents(with_conflicting_columns(docs_df))
    assert found(spark, index, items) == brute_force_bm25(docs, items)
    custom_results = found(spark, index, items, 2, bm25=Bm25(0, 100))
    assert custom_results == brute_force_bm25(docs, items, 2, 0, 100)


def test_persisted_index_supports_incremental_appends(spark, tmp_path):
    docs = [(0, "a b"), (1, "b c c"), (2, "c d")]
    items = [(0, "b c")]
    path = str(tmp_path)
    for batch in (docs[:2], docs[2:]):
        add_documents(create_local_df(spark, batch, "doc_id long, text string"), path)
    assert found(spark, LexicalIndex.load(spark, path), items) == brute_force_bm25(
        docs, items
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(0, "a")]), ([None], [(0, "a")]), (["a"], [])]
)
def test_returns_no_results_without_terms_or_queries(spark, texts, items):
    assert not found(spark, add_documents(documents(spark, texts)), items)


def test_waves_are_size_bounded_and_contain_each_row_once(spark):
    def emit_batches(table, _):
        yield from table.to_batches()

    single_partition_df = spark.range(1, numPartitions=1)
    df = spark.range(6000, numPartitions=3)
    with using_settings(spark, {WAVE_BYTES_SETTING: "20000"}):
        rows_by_wave = [
            wave.scan(single_partition_df, emit_batches, "id long").collect()
            for wave in waves(df)
        ]
    assert sorted(row.id for rows in rows_by_wave for row in rows) == list(range(6000))
    assert max(map(len, rows_by_wave)) * 8 <= 22_500


def test_sample_benchmark_matches_sql(spark, sample_dir):
    expected = run_sql(
        queries_sql.BENCHMARK_MATCHES, sample_dir, "documents", "benchmark"
    )
    assert_same_table(queries.benchmark_matches(spark, sample_dir).toArrow(), expected)
