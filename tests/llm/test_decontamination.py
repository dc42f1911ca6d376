"""Test contamination detection against a brute-force search on synthetic documents and items."""

import re
from random import Random

import pytest

from tests.builders import rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries, screens
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tickloom.llm.frames import read_corpus_table
from tickloom.llm.simhash import SimHash, find_similar_fingerprints
from tickloom.sources.tables import create_local_df


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_best_similarity(text, item):
    def make_shingles(words, width):
        return {
            " ".join(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
        }

    def weight(shingles):
        return sum(map(len, shingles))

    doc_words, item_words = (re.findall(r"\w+", s.lower()) for s in (text, item))
    if not make_shingles(doc_words, 5) & make_shingles(item_words, 5):
        return 0
    starts = range(max(1, len(doc_words) - len(item_words) + 1))
    item_shingles = make_shingles(item_words, 2)
    windows = (
        make_shingles(doc_words[start : start + len(item_words)], 2) for start in starts
    )
    return max(
        weight(window & item_shingles) / max(weight(window), weight(item_shingles))
        for window in windows
    )


@pytest.mark.parametrize("reach", [0, 1, 2])
def test_index_finds_all_fingerprints_within_radius_with_few_false_positives(
    spark, reach
):
    random = Random(reach)
    simhash = SimHash(reach=reach)
    indexed = [random.getrandbits(180) for _ in range(60)]
    radius = simhash.radius
    # Worst case: every block but one differs by `reach + 1` bits, just too many to match.
    worst_case_mask = sum(2 ** (reach + 1) - 1 << 18 * block for block in range(10)) ^ 1
    flip_masks = [
        worst_case_mask,
        *(sum(1 << bit for bit in random.sample(range(180), radius)) for _ in range(8)),
    ]
    probes = [fingerprint ^ mask for fingerprint in indexed for mask in flip_masks]

    def to_blocks(fingerprint):
        return [fingerprint >> 18 * block & 2**18 - 1 for block in range(10)]

    schema = "size int, fingerprint array<int>"
    sides = (probes, indexed)
    dfs = (
        create_local_df(
            spark, [(1, to_blocks(fingerprint)) for fingerprint in side], schema
        )
        for side in sides
    )
    candidates = rows(find_similar_fingerprints(*dfs, simhash))
    pairs = [
        (1, to_blocks(a), to_blocks(b), (a ^ b).bit_count())
        for a in probes
        for b in indexed
    ]
    expected = sorted(pair for pair in pairs if pair[-1] <= radius)
    assert [pair for pair in candidates if pair[-1] <= radius] == expected
    assert (
        len(expected) == len(probes)
        and len(candidates) - len(expected) < len(pairs) / 100
    )


@pytest.mark.parametrize(
    "screen_bits", [1, screens._WORD_BITS], ids=["full screens", "usual"]
)
def test_contamination_matches_brute_force_search(spark, monkeypatch, screen_bits):
    monkeypatch.setattr(screens, "_WORD_BITS", screen_bits)
    random = Random(0)
    items = [prose(size, size) for size in (5, 6, 14, 37, 60, 90)]
    texts = []
    for seed in range(150):
        words = random.choice(items).split()
        for _ in range(seed % 3):
            position = random.randrange(len(words))
            words[position : position + random.randint(0, 2)] = [
                "changed"
            ] * random.randint(0, 2)
        padding = [prose(random.choice([0, 1, 40]), (seed, side)) for side in range(2)]
        texts.append(f'{padding[0]} "{", ".join(words).title()}"\n{padding[1]}')
    expected = [
        (doc_id, item_id, pytest.approx(similarity))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := reference_best_similarity(text, item)) >= 0.75
    ]
    matches = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert (
        rows(matches, "doc_id", "item_id", "similarity") == expected
        and 100 < len(expected) < 140
    )


@pytest.mark.parametrize("sizes", [(1, 2, 3, 4, 5, 20), (3,)])
def test_finds_items_shorter_than_a_shingle_at_any_position(spark, sizes):
    items = [prose(size, ("item", size)) for size in sizes]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for words_before, words_after in [
            (0, 0),
            (0, 1),
            (1, 0),
            (0, 30),
            (30, 0),
            (30, 30),
        ]:
            expected.append((len(texts), item_id, 1.0, words_before))
            texts.append(
                f"{prose(words_before, 'before')} {item.upper()}! {prose(words_after, 'after')}"
            )
        texts.append(f"{prose(9, 'before')} {item.replace(' ', ' not ')}s")
    assert (
        rows(find_contamination(documents(spark, texts), benchmark(spark, items)))
        == expected
    )


def test_finds_overlapping_nested_and_adjacent_items(spark):
    words = prose(300, "passage").split()
    spans = [(0, 40), (20, 60), (25, 45), (40, 140), (140, 170), (170, 177), (150, 300)]
    items = benchmark(spark, [" ".join(words[start:end]) for start, end in spans])
    matches = find_contamination(documents(spark, [" ".join(words)]), items)
    assert rows(matches) == [
        (0, item_id, 1.0, start) for item_id, (start, _) in enumerate(spans)
    ]


def test_finds_sample_items_with_one_word_substituted_inserted_or_deleted(
    spark, sample_dir
):
    random = Random(1)
    items = read_sample_rows(sample_dir, "benchmark")
    texts = []
    for n_removed, n_added in [(1, 1), (0, 1), (1, 0)]:
        for item in items:
            words = item["text"].split()
            position = random.randrange(len(words))
            words[position : position + n_removed] = ["edited"] * n_added
            texts.append(
                " ".join([prose(30, len(texts)), *words, prose(30, -len(texts))])
            )
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    matches = rows(
        find_contamination(documents(spark, texts), benchmark_df), "doc_id", "item_id"
    )
    assert all(
        items[doc_id % len(items)]["item_id"] == item_id for doc_id, item_id in matches
    )
    assert len(matches) >= 0.98 * len(texts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = screens.BloomFilter(spark.range(0, 200_000, 2), "id")
    ids_df = spark.range(200_000)
    assert bloom_filter.failing(ids_df, "id").filter("id % 2 = 0").isEmpty()
    assert bloom_filter.passing(ids_df, "id").count() < 100_020


def test_edge_case_rows(spark):
    item = prose(20, "item")
    other_item = prose(30, "other")
    items = with_conflicting_columns(
        benchmark(spark, [None, "", "?", "yes no", item, item, other_item])
    )
    texts = [
        None,
        "",
        "!",
        "Yes? No.",
        "yes no or maybe so",
        f"{prose(200_000, 0)} {other_item} {item}",
    ]
    flags = rows(flag_contaminated(documents(spark, texts), items))
    assert len(flags) == 6
    expected_contaminated = [
        (3, True, 1, 3, 1.0),
        (4, True, 1, 3, 1.0),
        (5, True, 2, 4, 1.0),
    ]
    assert [row for row in flags if row[1]] == expected_contaminated

    data = [(None, item), (1, item), (1, item), (2, None), (2, None)]
    docs = with_conflicting_columns(
        create_local_df(spark, data, "doc_id long, text string")
    )
    clean_docs = drop_contaminated(docs, items)
    assert rows(clean_docs, "doc_id") == [(2,), (2,)] and preserves_conflicting_columns(
        clean_docs
    )


def test_empty_tables(spark):
    assert drop_contaminated(documents(spark, ["a"]), benchmark(spark, [])).count() == 1
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, ["a"])).collect() == []
    )


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = [item["text"] for item in read_sample_rows(sample_dir, "benchmark")]
    docs = read_sample_rows(sample_dir, "documents")
    expected = sorted(
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    )
    flags = queries.contaminated_documents(spark, sample_dir)
    assert rows(flags, "doc_id", "contaminated") == expected and any(
        dict(expected).values()
    )
