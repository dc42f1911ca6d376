"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_SHINGLE_BATCH_SIZE = 256
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their `shingle_words`-word shingle
    sets is at least `min_percent`. They are a candidate pair if at least `min_shared_bands` of their
    `bands` match, where each band has `band_rows` MinHash samples. The samples are also hashed into
    an odd sketch, a parity bitmap of `sketch_bits` bits in which shared samples cancel under XOR.
    With the defaults, the false negative rate is about one in a million at the threshold, and one
    in a billion at 80 percent similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 64
    band_rows: int = 4
    min_shared_bands: int = 5
    sketch_bits: int = 1024

    @property
    def samples(self) -> int:
        """The number of MinHash samples in a signature."""
        return self.bands * self.band_rows

    @property
    def max_odd_bits(self) -> int:
        """The maximum sketch Hamming distance for near duplicates, with a five-sigma margin."""
        max_distance = 1 - self.min_percent / 100
        unshared = 2 * self.samples * max_distance
        variance = 4 * self.samples * max_distance * (1 - max_distance)
        bits = self.sketch_bits
        parity_bias = math.exp(-2 * unshared / self.sketch_bits)
        collision_variance = bits / 4 * (1 - parity_bias**2 * (1 + 4 * unshared / bits))
        stddev = math.sqrt(variance * parity_bias**2 + max(0, collision_variance))
        return math.ceil(bits / 2 * (1 - parity_bias) + 5 * stddev)

    def estimate_similarity(self, odd_bits: int) -> float:
        """Estimate the Jaccard similarity of two texts whose sketches differ in `odd_bits` bits."""
        parity_bias = max(1e-9, 1 - 2 * odd_bits / self.sketch_bits)
        return max(
            0.0, 1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A short text forms a single shingle."""
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        count = max(1, len(word_hashes) - self.shingle_words + 1)
        hashes = np.sort(
            _combine_hashes(
                [
                    word_hashes[i : i + count]
                    for i in range(len(word_hashes) - count + 1)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum shingle hash under each permutation."""
        values = shingles.astype(np.uint32)[:, None] | np.uint32(1)
        min_hashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per band for each signature."""
        by_band = self._elements(signatures).reshape(-1, self.bands, self.band_rows)
        return _combine_hashes(list(by_band.transpose(2, 0, 1)))

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the odd sketch of each signature by flipping one bit per sample."""
        bits = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        rows = np.arange(len(signatures))
        for positions in (self._elements(signatures) % self.sketch_bits).T:
            bits[rows, positions] ^= 1
        return np.packbits(bits, axis=1).view(np.uint64)

    def _elements(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each sample together with its position in the signature."""
        return _combine_hashes(
            [np.arange(1, self.samples + 1, dtype=np.uint64), signatures]
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            _combine_hashes([np.arange(1, self.samples + 1, dtype=np.uint64)]).astype(
                np.uint32
            )
            | 1
        )


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Compute an element-wise, order-sensitive hash of the arrays."""
    state = np.uint64(0)
    for values in arrays:
        state = (state ^ values) * _GOLDEN_RATIO
        state = (state ^ (state >> 32)) * _GOLDEN_RATIO
        state ^= state >> 29
    return state
