"""Split texts at word boundaries so expensive work runs once per distinct word in a batch."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
)

# Letters encoded as one or two bytes in UTF-8: Latin, Greek, Cyrillic, Hebrew, Arabic and more.
# Two are excluded: lowercase U+0130 ends with a combining mark, and NFC changes U+0374.
LETTERS = re.sub(
    "[\u0130\u0374]", "", "".join(filter(str.isalpha, map(chr, range(0x800))))
)
# The character `sentencepiece` uses to represent a space.
SPACE_MARK = "▁"
_SPACE_MARK_BYTES = SPACE_MARK.encode()
_PUNCTUATION = ".,;:!?\n"
# Matches two adjacent characters between which a text can be split.
SPLIT_POINT_PATTERN = re.compile(f"[^ ] |[{LETTERS}][{_PUNCTUATION}]|\n\\S")

_IS_LETTER = np.isin(np.arange(0x800), list(map(ord, LETTERS)))
_IS_SEPARATOR = np.isin(np.arange(256), list(f" {_PUNCTUATION}".encode()))
# Bytes that never start a whitespace character: visible ASCII and all but four UTF-8 lead bytes.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded text segments.

    Text i consists of the `distinct` segments at indices `order[offsets[i] : offsets[i + 1]]`.
    """

    distinct: pa.Array
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, split_words: bool) -> "Segments":
        """Split texts at word boundaries, or keep them whole. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if split_words:
            is_boundary[_word_boundaries(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            to_binary_array(boundaries, data).view(pa.string()).dictionary_encode()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def total(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum values per text, given one value per distinct segment."""
        return np.diff(lengths_to_offsets(segment_values[self.order])[self.offsets])

    def chain(self, segment_values: pa.Array) -> pa.Array:
        """Concatenate lists or strings per text, given one value per distinct segment."""
        parts = segment_values.take(self.order)
        if pa.types.is_list(parts.type):
            return to_list_array(parts.offsets.to_numpy()[self.offsets], parts.values)
        data, offsets = flatten_bytes(parts)
        return to_binary_array(offsets[self.offsets], data).view(parts.type)

    def split(self, chunk_sizes: Iterable[int]) -> Iterator["Segments"]:
        """Yield consecutive chunks of texts with the given sizes, all sharing one dictionary."""
        for start, end in pairwise(accumulate(chunk_sizes, initial=0)):
            offsets = self.offsets[start : end + 1]
            order = self.order[offsets[0] : offsets[-1]]
            yield Segments(self.distinct, order, offsets - offsets[0])

    def only(self, keep_mask: np.ndarray) -> "Segments":
        """Filter the distinct segments. Any text containing a dropped segment becomes empty."""
        lengths = np.diff(self.offsets)
        is_complete = self.total(~keep_mask) == 0
        order = lengths_to_offsets(keep_mask)[
            self.order[np.repeat(is_complete, lengths)]
        ]
        return Segments(
            self.distinct.filter(keep_mask),
            order,
            lengths_to_offsets(lengths * is_complete),
        )


def _word_boundaries(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    These fall before a single space, between a letter and punctuation, and after a single newline.
    """
    positions = np.flatnonzero(_IS_SEPARATOR[data])
    positions = positions[
        ~is_text_boundary[positions] & ~is_text_boundary[positions + 1]
    ]
    lead, before, separator, after = (
        data[positions + delta].astype(np.int16) for delta in (-2, -1, 0, 1)
    )
    code_point = np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | before & 0x3F, 0)
    follows_letter = _IS_LETTER[np.where(before < 0x80, before, code_point)]
    is_space = separator == ord(" ")
    is_newline = separator == ord("\n")
    follows_space = (before == ord(" ")) | (lead == _SPACE_MARK_BYTES[-2]) & (
        before == _SPACE_MARK_BYTES[-1]
    )
    split_before = np.where(
        is_space, ~follows_space & _IS_VISIBLE[after], follows_letter
    )
    split_after = is_newline & _IS_VISIBLE[before] & _IS_VISIBLE[after]
    return np.concatenate([positions[split_before], positions[split_after] + 1])
