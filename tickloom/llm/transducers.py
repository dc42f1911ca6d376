"""Byte-level BPE encoding and decoding as constant-memory streaming transducers.

For a proof that a merge list needs only bounded lookahead, see Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023).
"""

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tokenizers

from tickloom.llm.memory import releasing_memory

TOKEN_ID = np.dtype("<u4")

_NO_MERGE = 1 << 30
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 32
# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE |= {
    chr(256 + offset): byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and patterns for encoding and decoding, loaded from a tokenizer file.

    `basic_piece_pattern` is a much faster equivalent of `piece_pattern` for text within the Basic
    Multilingual Plane (BMP).
    """

    token_bytes: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    piece_pattern: str
    basic_piece_pattern: str
    lookahead: int

    @classmethod
    @releasing_memory
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` file, raising ValueError unless it is plain byte-level BPE."""
        config = json.loads(tokenizers.Tokenizer.from_file(path).to_str())
        if not is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (1 + max((ids | special_ids).values()))
        for token, token_id in (ids | special_ids).items():
            token_bytes[token_id] = spelled_bytes(token)
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in config["model"]["merges"]]
        return cls(
            token_bytes,
            byte_ids=[
                ids[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
            ],
            ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            merged_ids=[merged for _, _, merged in merges],
            special_ids=special_ids,
            # The first four Unicode planes contain all letters, numbers and whitespace.
            piece_pattern=_pretokenizer_pattern(planes=4),
            basic_piece_pattern=_pretokenizer_pattern(planes=1),
            lookahead=sufficient_lookahead(merges, list(map(len, token_bytes))),
        )

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a complete piece by repeatedly merging the lowest-rank pair, leftmost first."""
        ids = [self.byte_ids[byte] for byte in data]
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(rank)
            ids[i] = token = self.merged_ids[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], token), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((token, ids[i + 1]), _NO_MERGE)
        return ids


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    `merges` lists (left, right, merged) in rank order. Future input may merge with the last token,
    which may change whether that token later merges with its predecessor, and so on leftwards, one
    token per merge. `reach[t]` bounds how many bytes such a change has propagated when it arrives
    at the start of token `t`. The bound requires every token to be created before it is used.
    """
    reach, used_tokens = [0] * len(lengths), set()
    for left, right, merged in merges:
        if merged in used_tokens:
            raise ValueError("the merge list makes a token after a merge that uses it")
        used_tokens.update((left, right))
        reach[left] = max(reach[left], reach[right] + lengths[left])
        reach[merged] = max(reach[merged], reach[left])
    return max(reach, default=0)


class StreamEncoder:
    """Streaming encoder that emits token ids as little-endian 32-bit integers once they are stable.

    Between chunks it buffers a few characters not yet assigned to a piece, plus the bytes of the
    current piece that are within the lookahead. The ids do not depend on chunk boundaries.
    """

    def __init__(self, vocabulary: Vocabulary):
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._vocabulary = vocabulary
        self._pieces = re.compile(vocabulary.piece_pattern)
        self._basic_pieces = re.compile(vocabulary.basic_piece_pattern)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._longest_special = max(map(len, special_tokens), default=0)
        self._short_piece = lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: _pack_ids(vocabulary.merge(piece.encode()))
        )
        self._undecided, self._window = "", b""

    @property
    def held(self) -> int:
        """The amount of buffered input that has not been emitted yet."""
        return len(self._undecided) + len(self._window)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume `chunk` and return the newly stable ids. `final` flushes and resets the state."""
        *segments, text = self._split_specials(self._undecided + chunk)
        output = []
        for segment, special_token in zip(segments[::2], segments[1::2]):
            output.append(self._close(self._find_pieces(segment)))
            output.append(_pack_ids([self._vocabulary.special_ids[special_token]]))
        if final:
            self._undecided = ""
            return b"".join([*output, self._close(self._find_pieces(text))])

        # The tail may be a special token prefix, and a piece is only final once two characters
        # follow it. Matching can safely resume from the last two characters of a run.
        safe_end = max(0, len(text) - self._longest_special)
        pieces = self._find_pieces(text[:safe_end])
        trailing_char = pieces.pop() if pieces and len(pieces[-1]) == 1 else ""
        last_piece = pieces.pop() if pieces else ""
        output.append(self._close(pieces))
        if len(last_piece) > len("'ll"):
            output.append(self._extend(last_piece[:-2]))
            last_piece = last_piece[-2:]
        self._undecided = last_piece + trailing_char + text[safe_end:]
        return b"".join(output)

    def _find_pieces(self, text: str) -> list[str]:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_pieces if is_bmp else self._pieces).findall(text)

    def _close(self, pieces: list[str]) -> bytes:
        """Encode complete pieces. The first one completes the buffered piece, if any."""
        if (
            not self._window
            and max(map(len, pieces), default=0) <= _MAX_CACHED_PIECE_LENGTH
        ):
            return b"".join(map(self._short_piece, pieces))
        return b"".join(map(self._close_one, pieces))

    def _close_one(self, piece: str) -> bytes:
        if not self._window and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            return self._short_piece(piece)
        stable_ids = self._extend(piece)
        remainder, self._window = self._window, b""
        return stable_ids + _pack_ids(self._vocabulary.merge(remainder))

    def _extend(self, text: str) -> bytes:
        """Append `text` to the buffered piece and emit the tokens outside the lookahead window."""
        vocabulary = self._vocabulary
        data = text.encode()
        stable_ids = []
        step = vocabulary.lookahead + 1
        for start in range(0, len(data), step):
            window = self._window + data[start : start + step]
            consumed = 0
            for token in vocabulary.merge(window) if len(window) >= step else ():
                end = consumed + len(vocabulary.token_bytes[token])
                if len(window) - end < vocabulary.lookahead:
                    break
                stable_ids.append(token)
                consumed = end
            self._window = window[consumed:]
        return _pack_ids(stable_ids)


class StreamDecoder:
    """Streaming token id decoder that buffers at most three bytes of an incomplete character.

    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: list[bytes]):
        self._table = pa.array(token_bytes, pa.binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any incomplete character."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            tokens = self._table.take(ids[ids < len(self._table)])
            yield utf8_decoder.decode(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.decode(b"", final=True)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def spelled_bytes(entry: str) -> bytes:
    """Convert a byte-level vocabulary entry to the raw bytes it represents."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, entry))
        if _CHAR_TO_BYTE.keys() >= set(entry)
        else entry.encode()
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a `tokenizers` config describes byte-level BPE with no extra options."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        )
    )


def _pretokenizer_pattern(planes: int) -> str:
    """Build the regex that splits text into contractions, words, numbers, symbols and spaces."""
    # Replace surrogates: they cannot be encoded as UTF-8 and belong to none of the classes.
    characters = (
        "".join(map(chr, range(planes << 16))).encode(errors="replace").decode()
    )
    letter, number, space = (
        _unicode_class_ranges(name, characters) for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _unicode_class_ranges(unicode_class: str, characters: str) -> str:
    """Return a class's character ranges per `tokenizers`, as Python's Unicode version differs."""
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(f"{unicode_class}+"), "removed", True
    )
    return "".join(
        f"{run[0]}-{run[-1]}" for run, _ in splitter.pre_tokenize_str(characters)
    )
