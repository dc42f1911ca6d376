"""A gap-weighted subsequence kernel (Lodhi et al., 2002) between sentences.

Two sentences are similar if they contain the same letters in the same order, even when separated by
other letters or spaces. Subsequences of any length count, but only if they span from the start of a
word to the end of a word. Short inner subsequences occur in so many benign words that they would
mask the signal from an insult obfuscated with an inserted letter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from tickloom.llm.workers import worker_cache

_SENTENCE_BATCH_SIZE = 256
_MAX_WORD_LENGTH = 32
_MAX_SENTENCE_LENGTH = 32
# Base of the polynomial hash over a subsequence's letters, computed modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_POWERS = np.array(
    [pow(_HASH_BASE, n, 2**64) for n in range(2 * _MAX_WORD_LENGTH)], np.uint64
)


class Sentences(NamedTuple):
    """Texts tokenized into sentences: sentence i is `words[word_ids[starts[i] : starts[i + 1]]]`."""

    words: list[str]
    word_ids: np.ndarray
    starts: np.ndarray
    text_ids: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray) -> "Sentences":
        """Tokenize on whitespace, ending sentences at a newline or a trailing `.`, `!` or `?`.

        Words are lowercased and stripped of non-letters, so inserted symbols have no effect. Runs of
        three or more single letters are also read as one word. Nothing is truncated: long words are
        split into overlapping chunks, and long sentences into several sentences.
        """
        tokens = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", ". "))
        text_ids = tokens.value_parent_indices().to_numpy()
        tokens = tokens.flatten()
        vocab = tokens.dictionary_encode()
        token_ids = vocab.indices.to_numpy()
        vocab = vocab.dictionary
        ends_sentence = np.asarray(pc.match_substring_regex(vocab, r"[.!?]$"))[
            token_ids
        ]
        normalized = pc.replace_substring_regex(pc.utf8_lower(vocab), r"\PL+", "")
        is_single_letter = (pc.utf8_length(normalized).to_numpy() == 1)[token_ids]
        normalized = normalized.dictionary_encode()
        words, word_ids = (
            normalized.dictionary.to_pylist(),
            normalized.indices.to_numpy()[token_ids],
        )

        starts_text = np.diff(text_ids, prepend=-1) != 0
        continues_run = np.append(
            is_single_letter & np.roll(is_single_letter, 1) & ~starts_text, False
        )
        for first, last in (
            np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).tolist()
        ):
            if last - first >= 2:
                words.append("".join(words[i] for i in word_ids[first : last + 1]))
                word_ids[first] = len(words) - 1

        lengths = np.fromiter(map(len, words), np.intp, len(words))
        chunk_starts = np.arange(len(words))
        chunk_counts = np.sign(lengths)
        for word_id in np.flatnonzero(lengths > _MAX_WORD_LENGTH):
            chunks = _pieces(words[word_id])
            chunk_starts[word_id], chunk_counts[word_id], words[word_id] = (
                len(words),
                len(chunks),
                "",
            )
            words += chunks
        token_indices, word_ids = _expand_ranges(
            chunk_starts[word_ids], chunk_counts[word_ids]
        )
        sentence_ids = np.cumsum(starts_text | np.roll(ends_sentence, 1))[token_indices]
        starts = np.flatnonzero(np.diff(sentence_ids, prepend=-1))
        part_counts = -(-np.diff(starts, append=len(word_ids)) // _MAX_SENTENCE_LENGTH)
        sentence_indices, part_indices = _expand_ranges(
            np.zeros_like(starts), part_counts
        )
        starts = starts[sentence_indices] + part_indices * _MAX_SENTENCE_LENGTH
        return cls(words, word_ids, starts, text_ids[token_indices[starts]])

    def sizes(self) -> np.ndarray:
        """Return the number of words in each sentence."""
        return np.diff(self.starts, append=len(self.word_ids))

    @classmethod
    def of(cls, sentences: list[list[str]]) -> "Sentences":
        """Build from pre-tokenized sentences, treating each as a separate text."""
        words = [word for sentence in sentences for word in sentence]
        starts = lengths_to_offsets(list(map(len, sentences)))[:-1]
        return cls(words, np.arange(len(words)), starts, np.arange(len(sentences)))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel that multiplies a subsequence's weight by `decay` for each skipped letter or space.

    A subsequence may skip up to `max_gaps` letters in a word, or as many spaces between whole words.
    """

    decay: float = 0.3
    max_gaps: int = 1

    def within_words(
        self, words: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word indices, subsequence hashes and column weights for each word length.

        The hash matrix has one row per word, and its first column is the hash of the whole word.
        """
        lengths = np.fromiter(map(len, words), np.intp, len(words))
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        starts = lengths_to_offsets(lengths)
        for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
            indices = np.flatnonzero(lengths == length)
            coefficients, gaps = _omissions(length, self.max_gaps)
            char_matrix = code_points[starts[indices, None] + np.arange(length)]
            yield indices, char_matrix @ coefficients, self.decay**gaps

    def across_spaces(
        self, sentences: Sentences, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield start indices in `word_ids`, hashes and weight for each number of skipped spaces."""
        lengths = np.fromiter(map(len, sentences.words), np.intp, len(sentences.words))
        token_hashes = word_hashes[sentences.word_ids]
        powers = _HASH_POWERS[lengths][sentences.word_ids]
        sentence_ids = parent_indices(lengths_to_offsets(sentences.sizes()))
        ngram_hashes = token_hashes
        for gaps in range(1, self.max_gaps + 1):
            ngram_hashes = ngram_hashes[:-1] * powers[gaps:] + token_hashes[gaps:]
            indices = np.flatnonzero(sentence_ids[:-gaps] == sentence_ids[gaps:])
            yield indices, ngram_hashes[indices], self.decay**gaps

    def features(
        self, sentences: list[list[str]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sentence index, hash and weight of every subsequence occurrence."""
        batch = Sentences.of(sentences)
        sentence_ids = parent_indices(lengths_to_offsets(batch.sizes()))
        word_hashes = np.zeros(len(batch.words), np.uint64)
        parts = [(sentence_ids[:0], word_hashes[:0], np.zeros(0))]
        for indices, hashes, weights in self.within_words(batch.words):
            word_hashes[indices] = hashes[:, 0]
            parts.append(
                np.broadcast_arrays(sentence_ids[indices, None], hashes, weights)
            )
        for indices, hashes, weight in self.across_spaces(batch, word_hashes):
            parts.append(np.broadcast_arrays(sentence_ids[indices], hashes, weight))
        return tuple(np.concatenate(column, axis=None) for column in zip(*parts))


class Landmarks:
    """Landmark sentences for a Nyström approximation of the kernel."""

    def __init__(self, sentences: list[list[str]], kernel: SubsequenceKernel):
        self.sentences, self.kernel = sentences, kernel
        columns, hashes, weights = kernel.features(sentences)
        order, (self._codes, counts) = np.argsort(hashes), np.unique(
            hashes, return_counts=True
        )
        # Inverted index: the postings for each hash lie between two consecutive offsets.
        self._offsets = lengths_to_offsets(counts)
        self._columns = columns[order]
        self._weights = weights[order]

    def similarities(self, sentences: list[list[str]]) -> np.ndarray:
        """Compute the kernel matrix between the sentences and the landmarks."""
        result = np.zeros((len(sentences), len(self.sentences)), np.float32)
        index = pd.Index(self._codes)
        for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
            rows, hashes, weights = self.kernel.features(
                sentences[start:][:_SENTENCE_BATCH_SIZE]
            )
            positions = index.get_indexer(hashes)
            counts = np.append(np.diff(self._offsets), 0)[positions]
            postings = concat_ranges(self._offsets[positions], counts)
            cells = start + rows.repeat(counts), self._columns[postings]
            np.add.at(result, cells, weights.repeat(counts) * self._weights[postings])
        return result

    def whitening(self) -> np.ndarray:
        """Return the whitening projection under which inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.sentences).astype(float)
        )
        return eigenvectors / np.sqrt(eigenvalues.clip(min=1e-3))

    def project(self, sentences: Sentences, weights: np.ndarray) -> np.ndarray:
        """Return each word's contribution to the weighted sum of kernels over all landmarks.

        Landmarks are pre-aggregated into one weight per subsequence, so the cost per word does not
        depend on their number. A subsequence spanning several words is attributed to the first.
        """
        terms = self._weights * weights[self._columns]
        index = pd.Index(self._codes)
        # Hashes absent from the landmarks map to index -1, which holds a zero.
        hash_weights = np.bincount(
            parent_indices(self._offsets), terms, len(self._codes) + 1
        )
        word_hashes = np.zeros(len(sentences.words), np.uint64)
        word_scores = np.zeros(len(sentences.words))
        for indices, hashes, decays in self.kernel.within_words(sentences.words):
            word_hashes[indices] = hashes[:, 0]
            word_scores[indices] = (
                hash_weights[index.get_indexer(hashes.ravel())].reshape(hashes.shape)
                @ decays
            )
        contributions = word_scores[sentences.word_ids]
        for indices, hashes, decay in self.kernel.across_spaces(sentences, word_hashes):
            contributions[indices] += decay * hash_weights[index.get_indexer(hashes)]
        return contributions


@worker_cache(4 * _MAX_WORD_LENGTH)
def _omissions(length: int, max_gaps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each subsequence's column of hash coefficients (0 if skipped) and its gap count."""
    sizes = range(length, max(length - max_gaps, 1) - 1, -1)
    patterns = [
        positions for size in sizes for positions in combinations(range(length), size)
    ]
    coefficients = np.zeros((length, len(patterns)), np.uint64)
    for column, positions in enumerate(patterns):
        coefficients[list(reversed(positions)), column] = _HASH_POWERS[: len(positions)]
    return coefficients, np.array([length - len(positions) for positions in patterns])


def _pieces(word: str) -> list[str]:
    step = _MAX_WORD_LENGTH // 2
    return [
        word[start : start + _MAX_WORD_LENGTH]
        for start in range(0, len(word) - step, step)
    ]


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges, returning each element's range index and value."""
    return parent_indices(lengths_to_offsets(counts)), concat_ranges(starts, counts)
