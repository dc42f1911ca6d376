"""Test line deduplication against a pure-Python reference. All texts are synthetic."""

import re
from itertools import accumulate, combinations_with_replacement, pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.frames import read_corpus_table, with_computed
from tickloom.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tickloom.sources.tables import create_local_df


def lines(count, seed):
    return [prose(6, (seed, i)) for i in range(count)]


def collect_spans(docs_df, span_fn=ChunkingConfig().spans):
    lines_df = with_computed(docs_df, lines=F.split("text", "\n"))
    return sorted(lines_df.select("doc_id", "lines", span_fn(F.col("lines"))).collect())


def deduplicate_texts(spark, texts):
    return [text for _, text in rows(remove_repeated_chunks(documents(spark, texts)))]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_text_and_respect_min_lines(spark, min_lines):
    docs_df = documents(spark, ["\n".join(lines(3000, 0))])
    ((_, _, spans),) = collect_spans(docs_df, ChunkingConfig(min_lines).chunks)
    assert [start for start, _ in spans] == [
        0,
        *(start + size for start, size in spans[:-1]),
    ]
    assert min(size for _, size in spans) == min_lines and sum(spans[-1]) == 3000
    assert 3000 / len(spans) == pytest.approx(2 * min_lines - 1, rel=0.1)


def test_removes_interior_of_duplicate_passage_at_any_offset(spark):
    passage = lines(40, "passage")
    contexts = [
        (lines(offset, ("before", offset)), lines(3, ("after", offset)))
        for offset in range(6)
    ]
    texts = ["\n".join(before + passage + after) for before, after in contexts]
    first, *others = deduplicate_texts(spark, texts)
    assert first == texts[0]
    for text, (before, after) in zip(others, contexts[1:]):
        assert [
            line for line in text.split("\n") if line not in passage
        ] == before + after
        assert not set(text.split("\n")) & set(passage[6:-6])


def test_removes_short_duplicate_passage_entirely_in_different_contexts(spark):
    rng, texts, expected = Random(0), [], []
    word_count_cases = [
        [25, 26],
        [50, 1],
        [1, 50],
        [30, 30, 5],
        [2, 60, 2],
        [60, 0, 0, 60],
        [1] * 51,
    ]
    for n_lines in [*range(2, 10)] * 10:
        word_count_cases.append(
            [rng.randint(50 // n_lines + 1, 50) for _ in range(n_lines)]
        )
    for seed, word_counts in enumerate(word_count_cases):
        passage = [
            prose(size, (seed, "passage", i)) for i, size in enumerate(word_counts)
        ]
        for occurrence in range(2):
            before, after = (
                lines(rng.randint(0, 4), (seed, occurrence, side)) for side in range(2)
            )
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if occurrence else texts[-1])
    assert deduplicate_texts(spark, texts) == expected


def test_passage_removal_matches_brute_force_over_all_line_spans(spark):
    rng = Random(1)
    seen = set()
    texts = []
    expected = []
    line_pool = [
        prose(size, size) for size in (0, 0, 1, 5, 10, 20, 25, 30, 50, 51, 120)
    ] + [" \t"]
    for _ in range(200):
        doc_lines, removed = rng.choices(line_pool, k=rng.randint(1, 20)), set()
        for first, last in combinations_with_replacement(range(len(doc_lines)), 2):
            passage = "\n".join(doc_lines[first : last + 1])
            if (
                doc_lines[first].strip()
                and doc_lines[last].strip()
                and len(passage.split()) > 50
            ):
                removed.update(range(first, last + 1) if passage in seen else ())
                seen.add(passage)
        texts.append("\n".join(doc_lines))
        expected.append(
            "\n".join(line for i, line in enumerate(doc_lines) if i not in removed)
        )
    passages_only_config = ChunkingConfig(min_chars=10**6)
    result_df = remove_repeated_chunks(documents(spark, texts), passages_only_config)
    assert rows(result_df) == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    pair = "\n".join(lines(2, "pair"))
    paragraph = prose(51, "paragraph")
    unchanged = [None, "", "\n\n\n\n\n", "}\n}", prose(50, "single line")] * 2
    texts = [
        *unchanged,
        pair,
        pair,
        pair.upper(),
        f"a\n{paragraph}",
        f"b\n{paragraph}\nc",
    ]
    assert deduplicate_texts(spark, texts) == [
        *unchanged,
        pair,
        "",
        pair.upper(),
        texts[-2],
        "b\nc",
    ]
    assert deduplicate_texts(spark, []) == []


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text_a, text_b = ("\n".join(lines(2, seed)) for seed in range(2))
    data = [
        (None, text_a),
        (1, text_a),
        (2, text_b),
        (2, text_b),
        (3, text_b),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, data, "doc_id long, text string")
    )
    result_df = remove_repeated_chunks(docs_df, drop_emptied=True)
    assert rows(result_df, "doc_id", "text") == [
        (None, text_a),
        (2, text_b),
        (2, text_b),
        (4, None),
    ]
    assert result_df.columns == docs_df.columns and preserves_conflicting_columns(
        result_df
    )


def test_removes_duplicates_within_long_document(spark):
    (text,) = deduplicate_texts(spark, ["\n".join(lines(100, "refrain") * 500)])
    assert text.startswith("\n".join(lines(100, "refrain"))) and text.count("\n") < 120


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: original_hash(value).bitwiseAND(3))
    texts = ["\n".join(lines(Random(seed).randint(2, 9), seed)) for seed in range(30)]
    assert deduplicate_texts(spark, texts) == texts


def reference_chunks(doc_lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in doc_lines]
    rolling_hashes = [
        (prev << 1 | prev >> 63) ^ curr for prev, curr in pairwise(hashes)
    ]
    gap_hash = {
        i: (value + 2**63) % 2**64 - 2**63 for i, value in enumerate(rolling_hashes, 1)
    }
    boundaries = [
        n
        for n in range(2, len(doc_lines) - 1)
        if gap_hash[n] < min(gap_hash[n - 1], gap_hash[n + 1])
    ]
    for start, end in pairwise([0, *boundaries, len(doc_lines)]):
        non_blank_lines = [
            line for line in doc_lines[start:end] if re.search(r"(?a)\S", line)
        ]
        if len(non_blank_lines) >= 2 and len("\n".join(doc_lines[start:end])) >= 32:
            yield start, end - start


def reference_passages(doc_lines):
    word_counts = [len(re.findall(r"(?a)\S+", line)) for line in doc_lines]
    non_blank_indices = [i for i, count in enumerate(word_counts) if count]
    for pos, anchor in enumerate(non_blank_indices):
        for scan_order in (non_blank_indices[pos:], non_blank_indices[pos::-1]):
            running_totals = accumulate(word_counts[i] for i in scan_order)
            endpoint = next(
                (i for i, total in zip(scan_order, running_totals) if total > 50), None
            )
            if endpoint is not None:
                yield min(anchor, endpoint), abs(anchor - endpoint) + 1
    for index, next_index in pairwise(non_blank_indices):
        if word_counts[index] > 50 and next_index > index + 1:
            yield index, next_index - index + 1


def test_sample_documents_match_reference(spark, sample_dir):
    seen, expected = set(), []
    for doc_id, text in rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        doc_lines, removed = text.split("\n"), set()
        for start, size in sorted(
            {*reference_chunks(doc_lines), *reference_passages(doc_lines)}
        ):
            chunk = tuple(doc_lines[start : start + size])
            removed.update(range(start, start + size) if chunk in seen else ())
            seen.add(chunk)
        retained_lines = [line for i, line in enumerate(doc_lines) if i not in removed]
        expected.append((doc_id, "\n".join(retained_lines), len(removed)))
    assert sum(n_removed for *_, n_removed in expected) > 100
    assert rows(queries.deduplicated_lines(spark, sample_dir)) == expected
