"""Vectorized byte-level BPE for alphabetic words, about 10x faster than encoding word by word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.ragged import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.segments import LETTERS
from tickloom.llm.transducers import is_plain_byte_level, spelled_bytes

_MAX_WORD_LENGTH = 32
_NO_MERGE = 1 << 24
_PLAIN_WORD = f"^ ?[{LETTERS}]+$"


@dataclass(frozen=True)
class WordMerges:
    """BPE merge table for a tokenizer that treats a run of letters as a single pre-token.

    `pairs` and `merged_ids` are indexed by merge rank. If the model has an end-of-word suffix, the
    last byte of a word uses separate token IDs.
    """

    pairs: pa.Array
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    keeps_space: bool
    lower_case: bool

    @classmethod
    def from_settings(cls, settings: dict) -> "WordMerges | None":
        """Load a word-splitting `tokenizers` config, or return None if not standard byte-level BPE."""
        model = settings["model"]
        pre_tokenizer = settings["pre_tokenizer"]
        *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            (model["type"], last_step["type"]) != ("BPE", "ByteLevel")
            or len(split_steps) > 1
            or last_step["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(token["content"].isalpha() for token in settings["added_tokens"])
        ):
            return None
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = sorted(
            (token for token in vocab if len(token) == 1), key=spelled_bytes
        )
        if len(alphabet) != 256 or any(
            token + suffix not in vocab for token in alphabet
        ):
            return None
        normalizer = settings["normalizer"] or {}
        return cls(
            pairs=pa.array(
                [vocab[a] << 32 | vocab[b] for a, b in model["merges"]], pa.int64()
            ),
            merged_ids=np.array([vocab[a + b] for a, b in model["merges"]], np.int32),
            byte_ids=np.array([vocab[token] for token in alphabet], np.int32),
            last_byte_ids=np.array(
                [vocab[token + suffix] for token in alphabet], np.int32
            ),
            keeps_space=is_plain_byte_level(settings),
            lower_case={"type": "Lowercase"}
            in normalizer.get("normalizers", [normalizer]),
        )

    def covers(self, segments: pa.Array) -> np.ndarray:
        """Return a mask of segments that are short alphabetic words with an optional leading space."""
        is_short = pc.less_equal(pc.binary_length(segments), _MAX_WORD_LENGTH)
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD)
        return pc.and_(is_short, is_word).to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. All words must satisfy `covers`.

        Words with the same token count form the columns of a matrix. Each iteration applies the
        lowest-ranked merge to every word, then adds the words that started out one token shorter.
        """
        words = words if self.keeps_space else pc.ascii_ltrim(words, " ")
        data, offsets = flatten_bytes(
            pc.utf8_lower(words) if self.lower_case else words
        )
        tokens = self.byte_ids[data]
        lengths = np.diff(offsets)
        tokens[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        initial_ranks = self._ranks(tokens[:-1], tokens[1:])

        max_length = lengths.max(initial=1)
        active = np.empty(0, np.int64)
        ids = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            rows = np.arange(length, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(lengths == length)
            active = np.concatenate([active, new_words])
            ids = np.hstack([ids, tokens[offsets[new_words] + rows]])
            ranks = np.hstack([ranks, initial_ranks[offsets[new_words] + rows[:-1]]])
            min_keys = (ranks * _MAX_WORD_LENGTH + rows[:-1]).min(
                0, initial=_NO_MERGE * _MAX_WORD_LENGTH
            )
            can_merge = min_keys < _NO_MERGE * _MAX_WORD_LENGTH
            tokens[offsets[active[~can_merge]] + rows] = ids.compress(~can_merge, 1)
            lengths[active[~can_merge]], active = length, active[can_merge]
            best_ranks, positions = np.divmod(min_keys[can_merge], _MAX_WORD_LENGTH)
            ids, ranks = self._merge(
                ids.compress(can_merge, 1),
                ranks.compress(can_merge, 1),
                best_ranks,
                positions,
            )
        return to_list_array(
            lengths_to_offsets(lengths), tokens[concat_ranges(offsets[:-1], lengths)]
        )

    def _merge(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        best_ranks: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at `positions` in each column and update the adjacent pair ranks."""
        rows = np.arange(len(ids) - 1, dtype=np.int32)[:, None]
        ids = np.where(rows < positions, ids[:-1], ids[1:])
        ranks = np.where(rows[:-1] < positions, ranks[:-1], ranks[1:])
        width = ids.shape[1]
        flat_indices = positions * width + np.arange(width)
        ids.put(flat_indices, self.merged_ids[best_ranks])
        changed = np.concatenate(
            [flat_indices[positions > 0] - width, flat_indices[positions < len(ranks)]]
        )
        ranks.put(changed, self._ranks(ids.take(changed), ids.take(changed + width)))
        return ids, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(left):
            return left
        ranks = pc.index_in(left.astype(np.int64) << 32 | right, value_set=self.pairs)
        return ranks.fill_null(_NO_MERGE).to_numpy()
