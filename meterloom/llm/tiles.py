"""Candidate pair verification per tile: a block of an LSH bucket against itself or another block.

Pairs are only materialized as a matrix of bounded size. Each task emits one row per matched text.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from meterloom.llm import arrays
from meterloom.llm.minhash import ngram_layout

TILE_SCHEMA = "node long, root long, links long"

_SLAB_COLUMNS = 2048


def verify_tile(
    tile: pa.Table, is_diagonal: bool, ngram_size: int, threshold: Fraction
) -> pa.Table:
    """Return each matched ``node``, its component ``root`` and similar document count (``links``).

    Each input row has a ``node``, ``block``, ``text``, duplicate count (``copies``) and the hashes
    of its ``earlier`` bands. A pair matches if its Jaccard similarity is at least ``threshold``,
    and is counted only in the first band where it collides.
    """
    nodes, blocks, duplicate_counts = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = left if is_diagonal else np.flatnonzero(blocks != blocks.min())
    is_match = (
        left[:, None] < right if is_diagonal else np.ones((len(left), len(right)), bool)
    )
    earlier_bands = (
        tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    for band in earlier_bands.T:
        is_match &= band[left, None] != band[right]
    if is_match.any():
        set_sizes, intersection = _compute_ngram_intersections(
            tile["text"].combine_chunks(), ngram_size, left, right
        )
        union = set_sizes[left, None] + set_sizes[right] - intersection
        is_match &= intersection * threshold.denominator >= union * threshold.numerator

    rows, columns = np.nonzero(is_match)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(match_counts, src, duplicate_counts[dst])
    roots = nodes[_find_component_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "links": match_counts}).filter(
        match_counts > 0
    )


def _compute_ngram_intersections(
    texts: pa.Array, ngram_size: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the exact intersection size per left-right pair."""
    ids, starts, offsets = ngram_layout(arrays.split_words(texts), ngram_size)
    entries = np.sort(
        arrays.window_ids(ids, ngram_size)[starts] * len(texts)
        + arrays.offsets_to_segment_ids(offsets)
    )
    ngrams, text_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], len(texts))
    set_sizes = np.bincount(text_ids)

    # Only n-grams found in multiple texts get a matrix column. Columns are processed in chunks.
    is_shared = np.bincount(ngrams)[ngrams] > 1
    text_ids = text_ids[is_shared]
    columns = np.cumsum(np.diff(ngrams[is_shared], prepend=-1) > 0)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(1, columns.max(initial=0) + 1, _SLAB_COLUMNS):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + _SLAB_COLUMNS])
        )
        incidence = np.zeros(
            (len(texts), columns[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[text_ids[chunk], columns[chunk] - chunk_start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return set_sizes, intersection


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component. Edges must be symmetric."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src[is_unmerged]], roots[dst[is_unmerged]])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
