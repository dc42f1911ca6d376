"""Test near-duplicate clustering against all-pairs comparison. All texts are synthetic."""

from itertools import combinations
from random import Random
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_words,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tickloom.llm import near_duplicates, queries, queries_sql
from tickloom.llm.linking import LinkTest, connected_components, find_spanning_edges
from tickloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tickloom.llm.prefix_filter import split_groups_by_prefix
from tickloom.llm.sketches import MinHash
from tickloom.sources.tables import create_local_df


def reference_component_labels(n_nodes, edges):
    labels = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def brute_force_classes(texts):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(bool(words), len(words) - 4))}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    labels = reference_component_labels(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def edited(words, n_edits, seed):
    edit_positions = Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def count_jobs(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(300, 0.04), (380, 0.02), (400, 1e-9)]
)
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, tolerance):
    minhash, errors = MinHash(), []
    for seed in range(200):
        words, n_unique = generate_words(404, seed), (400 - shared) // 2
        pair = (
            " ".join(part).encode()
            for part in (words[n_unique:], words[: 404 - n_unique])
        )
        signatures = np.stack(
            [minhash.signature(minhash.shingles(text)) for text in pair]
        )
        odd_bits = int(
            np.bitwise_count(np.bitwise_xor(*minhash.odd_sketches(signatures))).sum()
        )
        assert odd_bits <= minhash.max_odd_bits
        assert (
            np.equal(*minhash.band_keys(signatures)).sum() >= minhash.min_shared_bands
        )
        errors.append(minhash.estimate_similarity(odd_bits) - shared / 400)
    assert np.sqrt(np.mean(np.square(errors))) < tolerance


def test_clusters_match_brute_force(spark):
    base = generate_words(100, "base")
    chain = generate_words(400, "chain")
    long_text = prose(200_000, 0)
    texts = [
        *(
            None,
            None,
            "",
            " \t",
            "One two",
            "one\vTWO",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "h i j k l m",
            "h i j k l m n",
            long_text,
            f"{long_text} end",
        ),
        *[prose(30, "copied")] * 200,
        *(edited(base, 1 + seed % 5, seed) for seed in range(250)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{prose(60, 'boilerplate')} {prose(seed, seed)}" for seed in range(8, 60)),
    ]
    Random(0).shuffle(texts)
    assert rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_classes(texts)


def test_splitting_oversized_groups_preserves_clusters(spark, monkeypatch):
    def make_small_block_link_test(of_pair, of_block, block_rows):
        return LinkTest(of_pair, of_block, block_rows=32)

    monkeypatch.setattr(near_duplicates, "LinkTest", make_small_block_link_test)
    texts = [
        f"{prose(80, 'template')} {prose(9 + seed % 25, seed)}" for seed in range(200)
    ]
    texts += [f"{text} end" for text in texts[::7]]
    assert rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_classes(texts)


def test_prefix_filter_groups_only_near_duplicates_when_template_is_below_threshold(
    spark,
):
    pages = [
        [*range(-85, 0), *range(100 * page, 100 * page + 15)] for page in range(300)
    ]
    data = [
        (0, page_id, page)
        for page_id, page in enumerate([*pages, pages[7][1:], pages[9][2:]])
    ]
    sets_df = create_local_df(spark, data, "group long, id long, value array<long>")
    split_df = split_groups_by_prefix(sets_df, min_percent=75)
    groups_df = split_df.groupBy("group").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert rows(groups_df, "ids") == [([7, 300],), ([9, 301],)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    data = [(None, "a"), (3, "a"), (3, "a"), (4, "A"), (5, None), (6, None)]
    docs_df = with_conflicting_columns(
        create_local_df(spark, data, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (3, "a"),
        (5, None),
        (6, None),
    ]
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_detects_duplicates_before_and_after_line_removal(spark):
    story, other, tail = (prose(100, name) for name in ("story", "other", "tail"))
    before_and_after = {
        1: (story, story),
        2: (f"{story}\nsecond", "second"),
        3: (f"{prose(90, 3)}\nsecond", "second"),
        # The first document in this cluster was already dropped, so the next one is kept.
        5: (f"{other}\nfifth", "fifth"),
        6: (f"{other}\nsixth", "sixth"),
        # These two are near-duplicates only after line removal.
        7: (f"{prose(90, 7)}\n{tail}", tail),
        8: (f"{prose(90, 8)}\n{tail} end", f"{tail} end"),
        # None of these can be confirmed as a duplicate with lines removed.
        9: (story, "quite another text"),
        10: (f"{story}\n", ""),
        11: (story, None),
        None: (story, story),
    }
    uncut_rows, doc_rows = (
        [(doc_id, versions[i]) for doc_id, versions in before_and_after.items()] * 2
        for i in (0, 1)
    )
    uncut_df, docs_df = (
        with_conflicting_columns(
            create_local_df(spark, data, "doc_id long, text string")
        )
        for data in ([*uncut_rows, (4, other)], [*doc_rows, (12, "new")])
    )
    deduped_df = drop_near_duplicates(docs_df, uncut=uncut_df)
    assert rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (5,),
        (7,),
        (9,),
        (10,),
        (11,),
        (12,),
    ]
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df
    )


def test_merged_clusters_match_brute_force_within_each_version(spark):
    chain = generate_words(700, "chain")
    rng = Random(3)
    # Adjacent passages are linked, unless one appears only before line removal and the other only after.
    passages = [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    pairs = []
    for seed, passage in enumerate(rng.sample(passages + passages[::4], 75)):
        prefix, suffix = prose(80, seed), f"end{seed}"
        variants = [
            (passage, passage),
            (f"{prefix}\n{passage}", passage),
            (f"{passage}\n{suffix}", suffix),
        ]
        pairs.append(rng.choice(variants))
    before, after = zip(*pairs)
    edges = [
        (row[0], row[2])
        for texts in (before, after)
        for row in brute_force_classes(texts)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, after), uncut=documents(spark, before)
    )
    assert rows(deduped_df, "doc_id") == sorted(
        set(zip(reference_component_labels(len(pairs), edges)))
    )


def test_uncut_corpus_adds_few_spark_jobs(spark):
    base = generate_words(100, "base")
    docs_df = documents(spark, [edited(base, 1, seed) for seed in range(20)])
    baseline_jobs = count_jobs(spark, lambda: drop_near_duplicates(docs_df).collect())
    assert (
        count_jobs(
            spark, lambda: drop_near_duplicates(docs_df, uncut=docs_df).collect()
        )
        < 1.5 * baseline_jobs
    )


def test_spanning_edges_are_sparse_and_preserve_connectivity_across_blocks(spark):
    numbers = Random(1).choices(range(400), k=200) + [1000] * 400

    def make_block_matcher(values):
        flat_values = values.flatten().to_numpy()
        return lambda i: abs(flat_values - flat_values[i]) <= 2

    link_test = LinkTest(
        lambda a, b: F.abs(a[0] - b[0]) <= 2, make_block_matcher, block_rows=100
    )
    values_df = create_local_df(
        spark, list(enumerate(zip(numbers))), "id long, value array<long>"
    )
    members_df = values_df.selectExpr(
        "0 AS group", "id", "1 AS size", "value[0] AS centrality"
    )
    edges = find_spanning_edges(members_df, values_df, link_test).collect()
    all_edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(numbers), 2)
        if abs(a - b) <= 2
    ]
    assert reference_component_labels(600, edges) == reference_component_labels(
        600, all_edges
    )
    assert len(edges) < len(all_edges) / 40


def test_each_long_chain_forms_one_component(spark):
    edges_df = spark.range(200).filter("id <> 99").selectExpr("id AS a", "id + 1 AS b")
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("id"), F.count("*"))
    )
    assert sorted(tuple(row[1:]) for row in sizes_df.collect()) == [
        (0, 100),
        (100, 101),
    ]


@pytest.mark.parametrize("block_links", [0, 20, 1000])
def test_components_are_independent_of_contraction_threshold(spark, block_links):
    rng = Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges_df = create_local_df(spark, edges, "a int, b int")
    expected = reference_component_labels(300, edges)
    labels = dict(rows(connected_components(edges_df, block_links)))
    assert labels.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert all(expected[label] == expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})


def test_small_graphs_need_no_extra_contraction_rounds(spark):
    def count_chain_jobs(length):
        chain_df = spark.range(length).selectExpr("id AS a", "id + 1 AS b")
        return count_jobs(spark, lambda: connected_components(chain_df).collect())

    assert count_chain_jobs(500) < 1.5 * count_chain_jobs(1)


def test_sample_documents_match_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir, "documents")
    assert_same_table(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )
