"""Batch tokenization that returns the same token ids as `tokenizers` and `sentencepiece`.

Those libraries encode about 1 MB/s. When a tokenizer's config guarantees that no token crosses a
word boundary, the words in a batch are deduplicated and encoded once, and each text's ids are
reassembled with Arrow. All other tokenizers fall back to encoding whole texts.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tickloom.llm.frames import slice_by_size
from tickloom.llm.segments import SPLIT_POINT_PATTERN, SPACE_MARK, Segments
from tickloom.llm.token_counts import discards_whitespace
from tickloom.llm.transducers import is_plain_byte_level, spelled_bytes
from tickloom.llm.word_merges import WordMerges
from tickloom.llm.workers import worker_cache

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Keep batches small: the libraries' output uses over 100x the memory of their input.
_LIBRARY_BATCH_BYTES = 1 << 16
# Serialized `normalizer_spec { add_dummy_prefix: false }`. Later protobuf fields override earlier
# ones, so it can be appended to a model file.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


class Encoder(ABC):
    """A loaded tokenizer that does not add special tokens, truncate or pad.

    `wordwise` is true if texts can be split into `Segments`. `adds_space` is true if the tokenizer
    prepends a space to every text, in which case `encode_segments` expects segments of texts that
    already have that prefix.
    """

    wordwise: bool
    adds_space: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        segments = Segments.cut(
            prepend_space(texts) if self.adds_space else texts, self.wordwise
        )
        return segments.chain(self.encode_segments(segments.distinct))

    @abstractmethod
    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment."""

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""


class _TokenizersEncoder(Encoder):
    adds_space = False

    def __init__(self, model: bytes, plain_specials: bool):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        config = json.loads(self._tokenizer.to_str())
        added_tokens = config["added_tokens"]
        matchable_tokens = [
            token["content"]
            for token in added_tokens
            if not (plain_specials and token["special"])
        ]
        if discards_whitespace(config):
            self.wordwise = _splits_after_letters(config) and not any(
                map(SPLIT_POINT_PATTERN.search, matchable_tokens)
            )
        else:
            # An added token terminates the preceding text, which changes how its whitespace is split.
            self.wordwise = is_plain_byte_level(config) and not matchable_tokens
        self._merges = WordMerges.from_settings(config) if self.wordwise else None

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        if self._merges is None:
            return _encode_in_slices(self._ask_library, segments)
        is_word = self._merges.covers(segments)
        word_ids = self._merges.encode(segments.filter(is_word))
        fallback_ids = _encode_in_slices(self._ask_library, segments.filter(~is_word))
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, fallback_ids]).take(indices)

    @cached_property
    def token_bytes(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [
                spelled_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def _ask_library(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceEncoder(Encoder):
    def __init__(self, model: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.get_piece_size()))
        self._pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)

        probe = "a  " + "".join(map(chr, range(0x21, 0x2500)))
        normalized = processor.normalize(probe).replace(SPACE_MARK, " ")
        self.wordwise = (
            normalized == " " * self.adds_space + probe
            # Integer scores are BPE merge ranks, and byte fallback rules out unknown tokens.
            and all(score.is_integer() for score in processor.get_score(ids))
            and any(processor.is_byte(ids))
            and not any(map(SPLIT_POINT_PATTERN.search, self._pieces))
        )
        if self.wordwise:
            self._processor = sentencepiece.SentencePieceProcessor(
                model_proto=model + _NO_DUMMY_PREFIX_PROTO
            )

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        if self.adds_space and not self.wordwise:
            segments = pc.utf8_slice_codeunits(segments, 1)
        return _encode_in_slices(
            lambda texts: self._processor.encode(texts, num_threads=1), segments
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        return pa.array(
            [
                (
                    bytes.fromhex(piece[3:5])
                    if self._processor.is_byte(token_id)
                    else piece.encode()
                )
                for token_id, piece in enumerate(self._pieces)
            ]
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer that can be shipped to executors.

    If `plain_specials` is set, special token strings in the input are encoded as ordinary text.
    `sentencepiece` always behaves this way.
    """

    suffix: str
    model: bytes
    plain_specials: bool

    @classmethod
    def read(cls, path: str, plain_specials: bool = False) -> "TokenizerFile":
        """Read a `tokenizers` `.json` file or a `sentencepiece` `.model` file."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer: {path}")
        return cls(file.suffix, file.read_bytes(), plain_specials)

    def encoder(self) -> Encoder:
        """Return the loaded tokenizer, cached per worker across tasks."""
        return _load(self.suffix, self.model, self.plain_specials)


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prefix each text with a space. Null and empty texts become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


@worker_cache(2)
def _load(suffix: str, model: bytes, plain_specials: bool) -> Encoder:
    if suffix == ".model":
        return _SentencePieceEncoder(model)
    return _TokenizersEncoder(model, plain_specials)


def _splits_after_letters(config: dict) -> bool:
    """Return whether a tokenizer that discards whitespace also splits after every run of letters."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"]
    uses_nfd = {"type": "NFD"} in normalizer.get("normalizers", [normalizer])
    return (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]["type"] == "Split"
        and not uses_nfd
    )


def _encode_in_slices(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.ListArray:
    batches = (
        batch.to_numpy(zero_copy_only=False).tolist()
        for batch in slice_by_size(texts, _LIBRARY_BATCH_BYTES)
    )
    return pa.concat_arrays(
        [
            pa.array([], _TOKEN_IDS_TYPE),
            *(pa.array(encode(batch), _TOKEN_IDS_TYPE) for batch in batches),
        ]
    )
