"""Flat NumPy representations of text, for kernels vectorized over many documents.

A ragged array is a flat array plus ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as a ragged array of indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(np.minimum(logits, 0)) / (1 + np.exp(-np.abs(logits)))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of ``texts``, which must not contain nulls."""
    joined = str(utf8_bytes(texts)[0].data, "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of a ragged array to binary strings that Arrow can hash and compare."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unique_segments(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the unique segments of a ragged array, their offsets and the inverse indices."""
    encoded = to_binary_array(flat, offsets).dictionary_encode()
    data, byte_offsets = utf8_bytes(encoded.dictionary)
    return (
        data.view(flat.dtype),
        byte_offsets // flat.itemsize,
        encoded.indices.to_numpy(),
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    encoded = tokens.dictionary_encode()
    # Arrow emits an empty token for leading or trailing whitespace.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[offsets],
        encoded.dictionary,
    )


def window_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """Assign an ID to each sliding window of ``size`` elements. Only equal windows share an ID.

    Uses prefix doubling: the IDs of two overlapping windows of equal width identify a wider one.
    """
    width = 1
    while width < size:
        step = min(width, size - width)
        ids = pair_ids(ids[:-step], ids[step:])
        width += step
    return ids


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize pairs of non-negative 32-bit integers into zero-based IDs, in first-seen order."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]
