"""Generate candidate PII segments and extract their segment-level features.

A token is a run of letters and digits, or any other visible character. Every run of up to
``MAX_TOKENS`` tokens within a line is a candidate. Inference prunes only candidates that are ruled
out by an upper bound on their score, so pruning never changes the result.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import regex

from meterloom.llm import arrays
from meterloom.llm.semi_crf import FEATURE_BITS, Candidates, SemiCrf

# English, Spanish, German and French honorifics, written with and without a trailing period.
SHORT_TITLES = "Mr Mrs Ms Dr Prof Sr Sra".split()
FULL_TITLES = "Señor Señora Herr Frau Monsieur Madame Mme".split()
# Match public cloud access keys by prefix, since they don't always contain a digit.
_API_KEY_PATTERN = r"(?:AKIA|ASIA|AIza)[A-Za-z0-9]{16}"
MAX_TOKENS = 16

# Common given names, street types, German street name suffixes, and month names.
GIVEN_NAMES = """
    Ahmed Alice Ana Anna Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima
    Hans Ivan James Jane Javier Jean Jennifer John José Julia Klaus Laura Linda Luis Maria Marie
    Mary Michael Mohammed Olga Paul Peter Pierre Priya Robert Sarah Sophie Susan Thomas Wei William
""".split()
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Place Way".split()
)
STREET_SUFFIXES = ("straße", "strasse", "weg", "gasse", "platz", "allee")
MONTHS = """
    January February March April May June July August September October November December
""".split()

_CONTEXT_TOKENS = 4
_ENTITY_PUNCTUATION = "@.-+:()[]_"
# Maximum number of candidates featurized at once, regardless of text length.
_BATCH = 1 << 14
# Bin count for each segment measure: width, digits, gaps, plain words, at signs and unexpected
# punctuation. The bins are coarse, so they generalize to segments with unseen forms.
_MEASURE_BIN_COUNTS = (7, 25, MAX_TOKENS, 4, 4, 4)
# The first feature id in each feature group.
_LENGTH = 0
_MEASURES = 2
_FORMS = 8
_LEADING = 11
_TRAILING = 18
# A quarter of the weight table is shared. In the rest, each form feature (token shape sequence) has
# its own range per segment length, so the maximum weight in that range is a tight upper bound.
_SHARED_SLOTS = 1 << FEATURE_BITS - 2
_FORM_SLOTS = _SHARED_SLOTS // MAX_TOKENS
# Tolerance that exceeds the floating-point error from summing a score's terms in another order.
_ROUNDING = 1e-2
_GAZETTEER = (
    dict.fromkeys([*GIVEN_NAMES, *map(str.upper, GIVEN_NAMES)], "given")
    | dict.fromkeys([*STREET_WORDS, "rue", "Calle"], "street")
    | dict.fromkeys(MONTHS, "month")
    | {"at": "at", "AT": "at", "dot": "dot", "DOT": "dot"}
    | dict.fromkeys([*SHORT_TITLES, *FULL_TITLES], "title")
)
_is_api_key = regex.compile(_API_KEY_PATTERN).match


class Tokens:
    """A tokenized text with precomputed token features.

    Attributes:
        starts: Start offset of each token, in code points.
        ends: Exclusive end offset of each token.
    """

    def __init__(self, text: str) -> None:
        self.starts, self.ends, vocabulary, token_ids = _tokenize(text)
        word_hashes = np.array(
            [zlib.crc32(t.lower().encode()) for t in vocabulary], np.int64
        )[token_ids]
        shape, coarse_shape, digits, is_word, is_newline = _build_token_feature_matrix(
            vocabulary
        ).take(token_ids, axis=1)
        is_adjacent = self.starts == np.roll(self.ends, 1)
        is_adjacent &= (is_newline | np.roll(is_newline, 1)) == 0
        self._shapes = 2 * shape + is_adjacent
        self._outlines = 2 * coarse_shape + is_adjacent
        self._breaks = arrays.lengths_to_offsets(is_newline)

        is_plain_word = _matches_token_shapes(shape, "word") & ~is_adjacent
        is_at_sign = (
            _matches_token_shapes(shape, "@")
            | _matches_token_shapes(shape, "at") & is_adjacent
        )
        is_unexpected_punct = (is_word == 0) & ~_matches_token_shapes(
            shape, *_ENTITY_PUNCTUATION
        )
        cumulative_counts = np.cumsum(
            [~is_adjacent, is_plain_word, is_at_sign, is_unexpected_punct], axis=1
        )
        cumulative_digits = arrays.lengths_to_offsets(digits)
        self._from = np.vstack(
            [self.starts, cumulative_digits[:-1], cumulative_counts], dtype=np.int32
        )
        self._until = np.vstack(
            [self.ends, cumulative_digits[1:], cumulative_counts], dtype=np.int32
        )

        leading, trailing = self._edge_features(word_hashes, is_word)
        self._cues = leading[0]
        self._edges = _hash_features(leading, _LEADING), _hash_features(
            trailing, _TRAILING
        )

    def candidates(self, bound: "ScoreBound | None" = None) -> Iterator[Candidates]:
        """Yield candidate segments in batches of limited size, pruned by ``bound`` if given."""
        for low in range(0, len(self.starts), _BATCH):
            high = min(low + _BATCH + MAX_TOKENS - 1, len(self.starts))
            token_shapes = np.vstack([self._shapes[low:high], self._outlines[low:high]])
            forms = token_shapes // 2
            if bound:
                leading, trailing = (
                    bound.total(edge[:, low:high]) for edge in self._edges
                )
            for length in range(1, min(MAX_TOKENS, high - low) + 1):
                count = min(_BATCH, high - low - length + 1)
                first = slice(count)
                last = slice(length - 1, length - 1 + count)
                forms = forms[:, first]
                if length > 1:
                    forms = forms * 1_000_003 + token_shapes[:, last]
                measures = _bin_measures(
                    self._until[:, low:][:, last] - self._from[:, low:][:, first]
                )
                keep_mask = self._breaks[low:][first] == self._breaks[low + 1 :][last]
                if bound:
                    keep_mask &= bound.admits(
                        length, measures, leading[:, first] + trailing[:, last]
                    )
                if len(indices := np.flatnonzero(keep_mask)):
                    yield self._described(
                        low + indices, length, measures[:, indices], forms[:, indices]
                    )

    def _described(
        self, starts: np.ndarray, length: int, measures: np.ndarray, forms: np.ndarray
    ) -> Candidates:
        """Build candidates with hashed segment-level, boundary and context features."""
        lengths, (shapes, coarse_shapes) = np.full_like(starts, length), forms
        slots = [
            _hash_length_features(lengths),
            *_hash_measure_features(*measures),
            _hash_form_features(
                [
                    shapes,
                    coarse_shapes,
                    _combine_hashes(coarse_shapes, self._cues[starts]),
                ],
                length,
            ),
            self._edges[0][:, starts],
            self._edges[1][:, starts + length - 1],
        ]
        return Candidates(starts, lengths, np.vstack(slots).T)

    def _edge_features(
        self, word_hashes: np.ndarray, is_word: np.ndarray
    ) -> tuple[list, list]:
        """Return the boundary features for segments that start, and that end, at each token."""
        idx = np.arange(len(word_hashes))
        line_ids = self._breaks[1:] + self._breaks[:-1]

        def gather(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
            in_range = (
                (positions >= 0)
                & (positions < len(word_hashes))
                & (abs(positions - idx) <= _CONTEXT_TOKENS)
            )
            positions = np.where(in_range, positions, idx)
            return np.where(
                in_range & (line_ids[positions] == line_ids), values[positions], 0
            )

        # The cue is the preceding word, skipping any punctuation, as in: password = "...".
        cue_idx = np.insert(np.maximum.accumulate(np.where(is_word, idx, -1)), 0, -1)[
            :-1
        ]
        shapes = self._shapes
        coarse_shapes = self._outlines
        next_shapes = _combine_hashes(
            gather(coarse_shapes, idx + 1), gather(coarse_shapes, idx + 2)
        )
        leading = [
            *(
                gather(word_hashes, cue_idx),
                gather(word_hashes, np.where(cue_idx >= 0, cue_idx[cue_idx], -1)),
                word_hashes,
                shapes,
            ),
            _combine_hashes(gather(coarse_shapes, idx - 1), coarse_shapes),
            _combine_hashes(gather(shapes, cue_idx) // 2, shapes // 2),
            # The punctuation after a cue distinguishes "name: Orla" from "name, Orla".
            _combine_hashes(
                gather(word_hashes, cue_idx), gather(coarse_shapes, idx - 1)
            ),
        ]
        trailing = [
            word_hashes,
            shapes,
            gather(word_hashes, idx + 1),
            next_shapes,
            gather(shapes, idx + 1),
        ]
        return leading, trailing


class ScoreBound:
    """An upper bound on segment scores, used to prune candidates.

    Each form feature is bounded by the maximum weight in its range. All others use exact weights.
    """

    def __init__(self, crf: SemiCrf) -> None:
        self._field = crf
        num_labels = len(crf.transitions)
        bin_grid = np.ix_(*map(np.arange, _MEASURE_BIN_COUNTS))
        measure_weights = (
            crf.weights.T[:, slots]
            for slots in reversed(_hash_measure_features(*bin_grid))
        )
        self._by_measures = np.ascontiguousarray(sum(measure_weights)).reshape(
            num_labels, -1
        )
        form_weights = crf.weights[_SHARED_SLOTS:].reshape(
            -1, MAX_TOKENS, _FORM_SLOTS, num_labels
        )
        self._by_length = self.total(
            _hash_length_features(np.arange(1, MAX_TOKENS + 1))
        )
        self._by_length += form_weights.max(axis=2).sum(axis=0).T

    def total(self, slots: np.ndarray) -> np.ndarray:
        """Sum the feature weights in each column of ``slots``, returning one row per label."""
        return np.ascontiguousarray(self._field.scores(slots.T).T)

    def admits(
        self, length: int, measures: np.ndarray, boundary_scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of segments whose upper bound exceeds the score threshold for any label."""
        flat_idx = measures[0]
        for measure, num_bins in zip(
            measures[1:], _MEASURE_BIN_COUNTS[1:], strict=True
        ):
            flat_idx = flat_idx * num_bins + measure
        upper_bound = self._by_measures.take(flat_idx, axis=1, mode="clip")
        upper_bound += boundary_scores
        upper_bound += self._by_length[:, length - 1, None]
        return upper_bound.max(axis=0) > self._field.floor - _ROUNDING


def _bin_measures(measures: np.ndarray) -> np.ndarray:
    """Bin widths in steps of eight characters and clip each measure to its last bin."""
    measures[0] >>= 3
    return np.minimum(measures, np.array(_MEASURE_BIN_COUNTS, np.int32)[:, None] - 1)


def _hash_length_features(lengths: np.ndarray) -> np.ndarray:
    return _hash_features([np.zeros_like(lengths), lengths], _LENGTH)


def _hash_measure_features(*measures: np.ndarray) -> list[np.ndarray]:
    width, digits, gaps, *token_counts = (
        measure.astype(np.int64) for measure in measures
    )
    features = digits, 32 * width + gaps, np.minimum(gaps, 3), *token_counts
    return [
        _hash_feature(values, feature_id)
        for feature_id, values in enumerate(features, _MEASURES)
    ]


def _hash_form_features(forms: list[np.ndarray], length: int) -> np.ndarray:
    range_starts = _SHARED_SLOTS * np.arange(1, len(forms) + 1) + _FORM_SLOTS * (
        length - 1
    )
    return _hash_features(forms, _FORMS) % _FORM_SLOTS + range_starts[:, None].astype(
        np.int32
    )


def _hash_features(features: list[np.ndarray], first_id: int) -> np.ndarray:
    return np.vstack(
        [
            _hash_feature(values, feature_id)
            for feature_id, values in enumerate(features, first_id)
        ]
    )


def _hash_feature(values: np.ndarray, feature_id: int) -> np.ndarray:
    """Hash a feature's values to indices in the weight table."""
    return (_combine_hashes(values, feature_id) & (_SHARED_SLOTS - 1)).astype(np.int32)


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Return token start and end offsets, the vocabulary, and each token's vocabulary index."""
    characters = np.frombuffer(text.encode("utf-32-le"), "U1")
    code_points = characters.view(np.uint32)
    in_word = np.strings.isalnum(characters)
    is_token = ~np.strings.isspace(characters) | (code_points == ord("\n"))
    is_continuation = np.zeros(len(characters) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    starts = np.flatnonzero(is_token & ~is_continuation[:-1])
    ends = np.flatnonzero(is_token & ~is_continuation[1:]) + 1
    flat, offsets, token_ids = arrays.unique_segments(
        code_points[is_token], arrays.lengths_to_offsets(ends - starts)
    )
    vocab_text = flat.tobytes().decode("utf-32-le")
    return (
        starts,
        ends,
        [vocab_text[a:b] for a, b in pairwise(offsets.tolist())],
        token_ids,
    )


def _build_token_feature_matrix(tokens: list[str]) -> np.ndarray:
    """Build a matrix with one row per feature and one column per token.

    Most tokens are lowercase words outside the gazetteer, which share the same default features.
    """
    features = np.tile(
        np.array(_extract_token_features("word"), np.int64), (len(tokens), 1)
    )
    non_default_indices = [
        i
        for i, t in enumerate(tokens)
        if not (t.islower() and t.isalpha()) or t in _GAZETTEER
    ]
    if non_default_indices:
        features[non_default_indices] = [
            _extract_token_features(tokens[i]) for i in non_default_indices
        ]
    return features.T


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's fine and coarse shape hashes, digit count, and word and newline flags."""
    digits = 0
    if _is_api_key(token):
        shape = coarse_shape = "key"
    elif token.istitle() and token.endswith(STREET_SUFFIXES):
        shape, coarse_shape = "street name", "Aa"
    elif token.isalpha():
        coarse_shape = (
            "Aa"
            if token.istitle() and len(token) > 1
            else "A" if token.isupper() else "a"
        )
        if coarse_shape == "a" and token != token.lower():
            coarse_shape = "aA"
        shape = _GAZETTEER.get(
            token, f"A{min(len(token), 3)}" if coarse_shape == "A" else coarse_shape
        )
    elif token.isdigit():
        digits, coarse_shape = len(token), "0"
        shape = f"0{min(digits, 20)}{'+' if digits == 3 and token > '255' else ''}"
    elif token.isalnum():
        shape = coarse_shape = (
            "a0" if len(token) <= 4 else "a0a0" if len(token) < 20 else "a0a0a0"
        )
    else:
        shape = coarse_shape = token
    hashes = zlib.crc32(shape.encode()), zlib.crc32(coarse_shape.encode())
    return *hashes, digits, token.isalnum(), token == "\n"


def _matches_token_shapes(shapes: np.ndarray, *tokens: str) -> np.ndarray:
    return np.isin(shapes, [_extract_token_features(token)[0] for token in tokens])


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return arrays.splitmix64(left * 1_000_003 + right).view(np.int64)
