"""Test the BPE transducers against the `tokenizers` library. Edge-case texts are synthetic."""

import hashlib
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import bpe, queries
from tickloom.llm.transducers import (
    TOKEN_ID,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    sufficient_lookahead,
)
from tickloom.sources.tables import create_local_df

TOKENIZER_PATH = queries.tokenizer_path(queries.ENCODING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"'srelv 1\n\t!é中😀\u0558\x1c\x85",
    "'ll",
    "   ",
    "aaaa",
    "<|endoftext|>",
    "<|endof",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


def encode_in_chunks(encoder, text, chunk_size):
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(
        b"".join([*encoded_chunks, encoder.feed("", final=True)]), TOKEN_ID
    ).tolist()


@settings(max_examples=500, deadline=None)
@given(text=TEXT_STRATEGY, size=st.integers(1, 20))
def test_encoding_matches_library_for_any_chunk_size(vocabulary, library, text, size):
    assert (
        encode_in_chunks(StreamEncoder(vocabulary), text, size)
        == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoin", "-=", " ", "\n ", "01", "ÃÂ", "中文"]
)
def test_lookahead_bounds_buffer_for_long_pretoken(vocabulary, library, alphabet):
    text = "".join(Random(0).choices(alphabet, k=5000))
    encoder = StreamEncoder(vocabulary)
    assert encode_in_chunks(encoder, text, 37) == library.encode(text).ids
    encoder.feed(text)
    assert encoder.held < 3 * vocabulary.lookahead


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(vocabulary, seed):
    random = Random(seed)
    tokens = [b"\0", b"\1"]
    merges = []
    while len(merges) < 10:
        left, right = random.choices(
            range(len(tokens)), [1 / len(t) ** 2 for t in tokens], k=2
        )
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    small_vocabulary = replace(
        vocabulary, byte_ids=[0, 1], ranks=ranks, merged_ids=range(2, len(tokens))
    )
    lookahead = sufficient_lookahead(merges, list(map(len, tokens)))

    text = bytes(random.choices([0, 1], k=200))
    expected_ids = small_vocabulary.merge(text)
    end_offsets = np.cumsum([len(tokens[token_id]) for token_id in expected_ids])
    for prefix_length in range(len(text)):
        stable_count = (end_offsets <= prefix_length - lookahead).sum()
        assert (
            small_vocabulary.merge(text[:prefix_length])[:stable_count]
            == expected_ids[:stable_count]
        )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError):
        sufficient_lookahead([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])
    with pytest.raises(ValueError):
        Vocabulary.from_file(queries.tokenizer_path(queries.COUNTING_TOKENIZER))


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_library_on_invalid_utf8(vocabulary, library, ids):
    decoded_chunks = StreamDecoder(vocabulary.token_bytes).decode(
        np.array([token_id]) for token_id in ids
    )
    assert "".join(decoded_chunks) == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip_exactly(spark, vocabulary, library):
    texts = [
        None,
        "",
        "same",
        "same",
        "a<|endoftext|>\0",
        "long 😀 text's " * 90_000,
        "x" * 40_000,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    docs = docs.withColumns({"token_ids": docs.doc_id, "decoded": docs.doc_id})
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert rows(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert preserves_conflicting_columns(result)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = create_local_df(
        spark, [(None,), ([-1],), ([None, 64, 10**6],)], "token_ids array<int>"
    )
    assert rows(bpe.decode(encoded, vocabulary), "decoded") == [("",), ("",), ("a",)]


def test_sample_document_digests_match_library(spark, sample_dir, library):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = library.encode(doc["text"]).ids
        contents = (
            np.array(ids, TOKEN_ID),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.token_round_trip(spark, sample_dir)) == sorted(expected)
