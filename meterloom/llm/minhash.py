"""MinHash signatures of word n-grams, reduced to locality-sensitive hashing (LSH) band hashes."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from meterloom.llm import arrays


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a signature has ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            collision_prob = min(max(similarity**rows, 1e-12), 1 - 1e-12)
            bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(f"a recall of {recall} takes more than {max_hashes} hashes")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a hash per set and band for a ragged array of non-empty sets of 64-bit hashes."""
        high_bits = (elements >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            arrays.splitmix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        )
        hashes = np.tile(
            arrays.splitmix64(np.arange(self.bands)), (len(offsets) - 1, 1)
        )
        for row in multipliers.reshape(self.rows, self.bands):
            min_hashes = [
                np.minimum.reduceat(high_bits * multiplier, offsets[:-1])
                for multiplier in row
            ]
            hashes = arrays.splitmix64(hashes ^ np.column_stack(min_hashes))
        return hashes.view(np.int64)


def ngram_layout(
    words: arrays.TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids, n-gram start indices into them, and per-text offsets into those indices.

    A text with fewer than ``size`` words is padded with a reserved id, so it yields one n-gram.
    """
    pad_lengths = np.maximum(size - np.diff(words.offsets), 0)
    ids = np.insert(
        words.ids, np.repeat(words.offsets[1:], pad_lengths), len(words.vocabulary)
    )
    offsets = words.offsets + arrays.lengths_to_offsets(pad_lengths)
    counts = np.diff(offsets) - size + 1
    return (
        ids,
        arrays.concat_ranges(offsets[:-1], counts),
        arrays.lengths_to_offsets(counts),
    )


SKETCH_SCHEMA = "wording binary, bands array<long>"


def sketch(size: int, banding: Banding, texts: pa.Array) -> list:
    """Compute a 128-bit digest of the word sequence and the LSH band hashes for each text."""
    words = arrays.split_words(texts)
    ids, starts, offsets = ngram_layout(words, size)
    vocabulary = np.append(words.vocabulary.to_numpy(zero_copy_only=False), " ")
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[ids]
    ngrams = np.zeros(len(starts), np.uint64)
    for position in range(size):
        ngrams = arrays.splitmix64(ngrams ^ word_hashes[starts + position])
    spans = pairwise(offsets.tolist())
    digests = [hashlib.blake2b(ngrams[a:b], digest_size=16).digest() for a, b in spans]
    bands = banding.band_hashes(ngrams, offsets).ravel()
    return [
        digests,
        pa.ListArray.from_arrays(np.arange(len(offsets)) * banding.bands, bands),
    ]
