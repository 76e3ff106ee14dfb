"""Vectorized BPE merging for a batch of words stored in one flat symbol array."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from meterloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Each round applies one merge per word, so n symbols cost O(n^2). Longer words use a heap.
_ROUND_SYMBOLS = 128


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules. Both arrays end in a sentinel for pairs with no rule."""

    _pairs: pd.Index
    _ranks: np.ndarray
    _results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left, right, rank, result) rules. Lower ranks merge first."""
        left, right, ranks, results = np.array(rules, np.int64).reshape(-1, 4).T
        return cls(
            pd.Index(left << 32 | right),
            np.append(ranks, _NO_MERGE_RANK),
            np.append(results, -1),
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to each word of a ragged array, merging the leftmost lowest-rank pair first."""
        # A merged symbol is stored at its first constituent's position; the others hold -1.
        merged = np.full(len(symbols), -1, np.int64)
        lengths = np.diff(offsets)
        is_long = lengths > _ROUND_SYMBOLS
        places = np.flatnonzero(np.repeat(~is_long, lengths))
        self._merge_in_rounds(
            symbols[places], places, lengths[~is_long & (lengths > 0)], merged
        )
        for word in np.flatnonzero(is_long):
            span = slice(offsets[word], offsets[word + 1])
            merged[span] = self._merge_by_heap(symbols[span])
        return merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        places: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Apply one merge per word per round, writing words with no merges left to ``merged``."""
        # Rule index for each symbol and its successor; -1 if there is no rule or the word ends.
        rule_ids = self._rules_for(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            rule_ids[offsets[1:] - 1] = -1
            # Pack the position into the low bits so the minimum is the leftmost lowest-rank pair.
            keys = self._ranks[rule_ids] << 32 | np.arange(len(rule_ids))
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            has_merge = min_keys >> 32 < _NO_MERGE_RANK
            merge_positions = min_keys[has_merge] & 0xFFFFFFFF

            is_active = has_merge[offsets_to_segment_ids(offsets)]
            merged[places[~is_active]] = symbols[~is_active]
            symbols[merge_positions] = self._results[rule_ids[merge_positions]]
            is_active[merge_positions + 1] = False
            lengths = lengths[has_merge] - 1
            merge_positions += (
                lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            )
            symbols = symbols[is_active]
            places = places[is_active]
            rule_ids = rule_ids[is_active]

            changed = np.concatenate([merge_positions - 1, merge_positions])
            next_symbols = symbols.take(changed + 1, mode="wrap")
            rule_ids[changed] = self._rules_for(symbols[changed], next_symbols)

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs, zip(self._ranks.tolist(), self._results.tolist())))

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE to one long word using a heap and a linked list. The sentinel -1 never merges."""
        symbols = [*word.tolist(), -1]
        rules = self._by_pair
        heap = []
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(symbols)), -1]

        def get_rule(pos: int) -> tuple[int, int] | None:
            return rules.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, rule[0] << 32 | pos)

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if (rule := get_rule(pos)) and rule[0] == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = rule[1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]
