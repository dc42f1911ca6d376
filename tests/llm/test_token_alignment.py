"""Test token alignment against a byte-level reference. All texts except the sample data are synthetic."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.galloping import galloping_search
from tickloom.llm.ragged import lengths_to_offsets
from tickloom.llm.token_alignment import align, link_counts, score_links
from tickloom.llm.waves import WAVE_BYTES_SETTING
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df

TOKENIZER_NAMES = (queries.ENCODING_TOKENIZER, queries.PIECE_TOKENIZER)


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        queries.tokenizer_path(TOKENIZER_NAMES[0])
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_path(TOKENIZER_NAMES[1])
    )


@pytest.fixture(scope="module")
def sides():
    return [
        TokenizerFile.read(queries.tokenizer_path(name), plain_specials=True)
        for name in TOKENIZER_NAMES
    ]


def align_by_bytes(text):
    """Align two tokenizations by mapping each byte to the token that contains it in each."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding, b_ids = tokenizer_a.encode(
        f" {text or ''}", add_special_tokens=False
    ), tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    a_ids, widths = a_encoding.ids, [
        list(map(len, a_encoding.tokens)),
        list(map(len, pieces)),
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        a_ids, b_ids, widths = [], [], [[], []]
    byte_to_token = (
        [i for i, width in enumerate(side) for _ in range(width)] for side in widths
    )
    links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(*byte_to_token)))]
    a_boundaries, b_boundaries = (
        {end: i for i, end in enumerate(accumulate(w, initial=0))} for w in widths
    )
    groups = [
        (
            a_ids[a_boundaries[start] : a_boundaries[end]],
            b_ids[b_boundaries[start] : b_boundaries[end]],
        )
        for start, end in pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
    ]
    serialized_groups = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    return a_ids, b_ids, groups, serialized_groups, links


def reference_scores(links_by_document):
    counts = Counter(link for links in links_by_document for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_document
    ]


def test_galloping_search_matches_binary_search():
    rng = Random(1)
    sorted_lists = [
        sorted(rng.sample(range(9000), rng.choice([1, 2, 7, 3000]))) for _ in range(60)
    ]
    key_lists = [
        sorted(rng.choices(range(seq[-1] + 1), k=rng.randrange(9)))
        for seq in sorted_lists
    ]
    offsets, bounds = (
        lengths_to_offsets(list(map(len, lists))) for lists in (key_lists, sorted_lists)
    )
    search_keys = np.concatenate(key_lists)
    values = np.concatenate(sorted_lists)
    actual = galloping_search(search_keys, offsets, values, bounds[:-1], bounds[1:] - 1)
    expected = [
        start + np.searchsorted(seq, keys)
        for start, seq, keys in zip(bounds, sorted_lists, key_lists)
    ]
    assert actual.tolist() == np.concatenate(expected).tolist()


def test_groups_and_links_match_reference_for_edge_case_and_long_texts(spark, sides):
    texts = [*EDGE_CASE_TEXTS, prose(60_000, 1), "字" * 3000]
    aligned_df = align(
        with_conflicting_columns(documents(spark, texts)), *sides
    ).orderBy("doc_id")
    for text, row in zip(texts, aligned_df.toArrow().to_pylist(), strict=True):
        a_ids, b_ids, groups, serialized_groups, links = align_by_bytes(text)
        assert list(row.values())[1:] == [
            *map(len, (a_ids, b_ids, groups, links)),
            a_ids,
            b_ids,
            [len(a) for a, _ in groups],
            [len(b) for _, b in groups],
            serialized_groups,
            [a << 32 | b for a, b in links],
        ]
    assert align_by_bytes("a ▁marked space")[0] == []


def test_scores_match_reference_with_multiple_waves_ties_and_duplicate_rows(
    spark, sides
):
    texts = [prose(40, 1), prose(40, 1), prose(30, 2), "Tokenizers", None]
    docs_df = create_local_df(
        spark, list(zip([1, 1, None, 3, 4], texts)), "doc_id long, text string"
    )
    with using_settings(spark, {WAVE_BYTES_SETTING: "8000"}):
        scored_rows = score_links(
            with_conflicting_columns(align(docs_df, *sides, ["links"]))
        ).collect()
    expected = reference_scores([align_by_bytes(text)[-1] for text in texts])
    assert sorted((row.n_best, row.count_sum) for row in scored_rows) == sorted(
        expected
    )
    assert {row["row"] for row in scored_rows} == {"extra"}


def test_scores_links_using_counts_from_another_corpus(spark, sides):
    counts = link_counts(align(documents(spark, ["the the the"]), *sides))
    (row,) = score_links(align(documents(spark, ["the cat"]), *sides), counts).collect()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 1, 3)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_table_without_tokens(spark, sides, texts):
    scored_df = score_links(align(documents(spark, texts), *sides, ["links"])).drop(
        "doc_id"
    )
    assert list(map(tuple, scored_df.collect())) == [(0,) * 6] * len(texts)


def test_sample_documents_match_reference(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    alignments = [align_by_bytes(row["text"]) for row in docs]
    scores = reference_scores([links for *_, links in alignments])
    digests = [
        groups and hashlib.sha256(groups.encode()).hexdigest()
        for *_, groups, _ in alignments
    ]
    assert sorted(map(tuple, queries.aligned_tokens(spark, sample_dir).collect())) == [
        (row["doc_id"], *map(len, (a_ids, b_ids, groups, links)), *score, digest)
        for row, (a_ids, b_ids, groups, _, links), score, digest in zip(
            docs, alignments, scores, digests
        )
    ]
