"""BPE token counting with a deterministic finite-state transducer.

Each state holds the pending bytes whose tokenization could still change with more input. BPE never
merges across a boundary of its final output, so for any continuation, the output starts with the
tokens of one of a few prefixes: those whose remainder could begin a token. Boundaries common to all
these prefixes are final, and a transition emits the tokens up to the last one. See Berglund and
van der Merwe, "Formalizing BPE Tokenization" (2023), for why finite lookahead is sufficient.

The full transducer is large and a corpus visits few of its states, so transitions are compiled
lazily on first use, as in regex engines.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd

from meterloom.llm.arrays import lengths_to_offsets, concat_ranges

_START_STATE = 0
_CHUNK = 32
# Reset the cache once it exceeds this many transitions (about 100 MB). Results are unaffected.
_TRANSITIONS = 400_000


class MergeTransducer:
    """Counts BPE tokens per word, given a list of merges with the highest priority first."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._table: _TransitionTable | None = None

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each word of a ragged byte array. Words must be non-empty.

        Words are split into chunks, which are processed in lockstep. Each chunk maps an entry
        state to an exit state and a token count. The mapping is computed for the start state and
        each possible exit state of the previous chunk. A prefix scan composes each word's mappings.
        """
        chunks_per_word = -(-np.diff(offsets) // _CHUNK)
        chunk_offsets = lengths_to_offsets(chunks_per_word)
        starts = np.repeat(offsets[:-1], chunks_per_word) + _CHUNK * concat_ranges(
            0, chunks_per_word
        )
        lengths = np.diff(starts, append=len(data))
        n_chunks = len(starts)
        is_last = np.zeros(n_chunks, bool)
        is_last[chunk_offsets[1:] - 1] = True

        # Entries are keyed by state * n_chunks + chunk ID. A word's last chunk has successor -1.
        entries = successors = counts = np.zeros(0, np.int64)
        frontier = np.arange(n_chunks)
        while len(frontier):
            states, chunk_ids = np.divmod(frontier, n_chunks)
            states, emitted = self._run(
                data, starts[chunk_ids], lengths[chunk_ids], states
            )
            is_word_end = is_last[chunk_ids]
            emitted[is_word_end] += self._table.flushed(states[is_word_end])
            next_entries = np.where(is_word_end, -1, states * n_chunks + chunk_ids + 1)
            entries = np.append(entries, frontier)
            successors = np.append(successors, next_entries)
            counts = np.append(counts, emitted)
            frontier = np.setdiff1d(next_entries[~is_word_end], entries)

        if len(self._table or ()) > _TRANSITIONS:
            self._table = None
        return _count_remaining_tokens(entries, successors, counts)[chunk_offsets[:-1]]

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks in lockstep from ``states`` and return their exit states and token counts."""
        if self._table is None:
            self._table = _TransitionTable(self._ranks)
        emitted = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for pos in range(lengths.max()):
            active = active[lengths[active] > pos]
            transitions = _lookup_transitions(
                self._table, states[active] << 8 | data[starts[active] + pos]
            )
            states[active] = transitions >> 16
            emitted[active] += transitions & 0xFFFF
        return states, emitted


class _TransitionTable(dict):
    """Lazily maps ``state << 8 | byte`` to ``next state << 16 | emitted token count``."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]) -> None:
        tokens = [left + right for left, right in ranks]
        self._ranks = ranks
        self._openings = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._known_boundaries: dict[bytes, int] = {}
        self._states = {b"": _START_STATE}
        self._pending = [b""]
        self._at_end = [0]

    def __missing__(self, key: int) -> int:
        text = self._pending[key >> 8] + bytes([key & 0xFF])
        final_boundaries = all_boundaries = self._boundaries(text)
        for split in range(len(text)):
            if text[split:] in self._openings:
                final_boundaries &= self._boundaries(text[:split])
        pending = text[final_boundaries.bit_length() - 1 :]
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._at_end.append(
                all_boundaries.bit_count() - final_boundaries.bit_count()
            )
        self[key] = state << 16 | final_boundaries.bit_count() - 1
        return self[key]

    def flushed(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens each state emits at the end of a word."""
        return _lookup_transitions(self._at_end, states)

    def _boundaries(self, text: bytes) -> int:
        """Return a bitmask of the token boundaries in a short text, including both ends."""
        if text not in self._known_boundaries:
            tokens = [text[pos : pos + 1] for pos in range(len(text))]
            while len(tokens) > 1:
                ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]
                if (min_rank := min(ranks)) == math.inf:
                    break
                pos = ranks.index(min_rank)
                tokens[pos] += tokens.pop(pos + 1)
            ends = accumulate(map(len, tokens), initial=0)
            self._known_boundaries[text] = sum(1 << end for end in ends)
        return self._known_boundaries[text]


def _lookup_transitions(
    table: dict[int, int] | list[int], keys: np.ndarray
) -> np.ndarray:
    codes, unique_keys = pd.factorize(keys)
    return np.fromiter(
        map(table.__getitem__, unique_keys.tolist()), np.int64, len(unique_keys)
    )[codes]


def _count_remaining_tokens(
    entries: np.ndarray, successors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Count the tokens from each entry to the end of its word, using pointer doubling."""
    sort_order = np.argsort(entries)
    active = np.flatnonzero(successors >= 0)
    pointers = np.full(len(entries), -1)
    pointers[active] = sort_order[
        np.searchsorted(entries, successors[active], sorter=sort_order)
    ]
    while len(active):
        counts[active] += counts[pointers[active]]
        pointers[active] = pointers[pointers[active]]
        active = active[pointers[active] >= 0]
    return counts
