"""Test the batch encoders against the tokenizer libraries. All texts are synthetic."""

import json
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tickloom.llm.encoders import TokenizerFile
from tickloom.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    PIECE_TOKENIZER,
    tokenizer_path,
)
from tickloom.llm.segments import LETTERS

WORDWISE_CASES = [
    (ENCODING_TOKENIZER, True),
    (COUNTING_TOKENIZER, False),
    (PIECE_TOKENIZER, True),
]
FRAGMENTS = [*" \n\t.,;:!?'s1é ́▁字", "The", " the", "<|endoftext|>", "  "]


@cache
def both(name, plain_specials):
    """Return the batch encoder and a reference function that encodes one text with the library."""
    path = tokenizer_path(name)
    encoder = TokenizerFile.read(path, plain_specials).encoder()
    if name.endswith(".model"):
        return encoder, sentencepiece.SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = plain_specials
    return (
        encoder,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def check(name, plain_specials, texts):
    encoder, reference_encode = both(name, plain_specials)
    encoded = encoder.encode(pa.array(["sliced away", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [reference_encode(text or "") for text in texts]


@pytest.mark.parametrize(
    ("name", "plain"), [*WORDWISE_CASES, (ENCODING_TOKENIZER, False)]
)
def test_token_ids_match_library(name, plain):
    assert both(name, plain)[0].wordwise == ((name, plain) in WORDWISE_CASES)
    for texts in (EDGE_CASE_TEXTS, [prose(20_000, 1)], [None], []):
        check(name, plain, texts)


@pytest.mark.parametrize(("name", "plain"), WORDWISE_CASES)
def test_fast_path_matches_library_for_every_letter(name, plain):
    check(
        name,
        plain,
        [f"{char} a{char} {char}b{char}{char}, A{char}." for char in LETTERS],
    )


@pytest.mark.parametrize(("name", "plain"), WORDWISE_CASES)
@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), min_size=20)
)
def test_segmentation_preserves_token_ids(name, plain, texts):
    check(name, plain, texts)


def test_text_is_not_split_when_tokens_span_spaces(tmp_path):
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    (tmp_path / "crossing.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    encoder = TokenizerFile.read(str(tmp_path / "crossing.json")).encoder()
    assert encoder.encode(pa.array(["a a"])).to_pylist() == [[2, 0]]


def test_rejects_unsupported_file_types():
    with pytest.raises(ValueError):
        TokenizerFile.read("vocabulary.txt")
