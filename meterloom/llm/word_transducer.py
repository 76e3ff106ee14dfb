r"""A deterministic transducer that pre-tokenizes text into words for byte-level BPE.

It is equivalent to this regex, using nine states and no backtracking::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Where the regex needs lookahead, the transducer emits the word boundary one character late.

Instead of being scanned sequentially, the text is split into chunks, and all chunks are run at once
from every state. That gives each chunk a map from entry state to exit state, and a parallel prefix
scan composes the maps to find each chunk's actual entry state. See Mytkowicz et al.,
"Data-Parallel Finite-State Machines" (2014).
"""

import sys
from enum import IntEnum

import numpy as np
from tokenizers import Regex, normalizers

_CHUNK = 256
_NO_CUT, _CUT, _LATE_CUT = 0, 1, 2

# Character classes. Those used in contractions are named after the letters they contain.
_Kind = IntEnum("_Kind", "OTHER NUMBER SPACE BLANK QUOTE LETTER STMD RV E L", start=0)
_State = IntEnum(
    "_State",
    "BETWEEN OTHERS NUMBERS SPACE BLANK QUOTE LETTERS QUOTE_RV QUOTE_L",
    start=0,
)

_CHAR_CLASS_PATTERNS = {
    _Kind.LETTER: r"\p{L}",
    _Kind.NUMBER: r"\p{N}",
    _Kind.BLANK: r"\s",
}
_LITERAL_CHARS = {
    _Kind.SPACE: " ",
    _Kind.QUOTE: "'",
    _Kind.STMD: "stmd",
    _Kind.RV: "rv",
    _Kind.E: "e",
    _Kind.L: "l",
}
_RUN_STATES = {
    _Kind.OTHER: _State.OTHERS,
    _Kind.QUOTE: _State.OTHERS,
    _Kind.NUMBER: _State.NUMBERS,
    _Kind.SPACE: _State.SPACE,
    _Kind.BLANK: _State.BLANK,
}


class WordTransducer:
    """Compiled transition tables. An input symbol is a character class and a start-of-text flag."""

    def __init__(self) -> None:
        transitions = [
            _transition(state, char_class, is_text_start)
            for is_text_start in (False, True)
            for char_class in _Kind
            for state in _State
        ]
        self._next, self._output = np.array(transitions, np.uint8).T.copy()
        # Symbols are stored as row offsets into the transition tables.
        self._symbols = _classify_code_points() * np.uint8(len(_State))

    def word_starts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that start a word in a batch of texts."""
        symbols = np.zeros((len(code_points) // _CHUNK + 1) * _CHUNK, np.uint8)
        symbols[: len(code_points)] = self._symbols[code_points]
        symbols[np.unique(offsets)] += len(_Kind) * len(_State)
        columns = symbols.reshape(-1, _CHUNK).T.copy()

        states = self._entry_states(columns)
        output = np.empty_like(columns)
        for position, column in enumerate(columns):
            transitions = column + states
            states, output[position] = self._next.take(transitions), self._output.take(
                transitions
            )
        output = output.T.ravel()
        return (
            output[: len(code_points)] & _CUT
            | output[1 : len(code_points) + 1] & _LATE_CUT
        ) > 0

    def _entry_states(self, columns: np.ndarray) -> np.ndarray:
        state_maps = np.arange(len(_State), dtype=np.uint8)[:, None]
        for column in columns:
            state_maps = self._next.take(column + state_maps)
        stride = 1
        while stride < state_maps.shape[1]:
            state_maps[:, stride:] = np.take_along_axis(
                state_maps[:, stride:], state_maps[:, :-stride], axis=0
            )
            stride *= 2
        return np.insert(state_maps[_State.BETWEEN, :-1], 0, _State.BETWEEN)


def _transition(
    state: _State, char_class: _Kind, is_text_start: bool
) -> tuple[_State, int]:
    """Return the next state and flags for boundaries before the current and previous characters."""
    run_state = _RUN_STATES.get(char_class, _State.LETTERS)
    start_state = _State.QUOTE if char_class == _Kind.QUOTE else run_state
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        if not is_text_start and char_class == (
            _Kind.E if state == _State.QUOTE_RV else _Kind.L
        ):
            return _State.BETWEEN, _NO_CUT
        # Not a contraction: the quote is its own word, and the previous letter started a new one.
        next_state, boundary_flags = _transition(
            _State.LETTERS, char_class, is_text_start
        )
        return next_state, boundary_flags | _LATE_CUT
    if is_text_start:
        return start_state, _CUT
    if state in (_State.SPACE, _State.BLANK):
        if char_class in (_Kind.SPACE, _Kind.BLANK):
            return run_state, _NO_CUT
        # Split off the last whitespace: a space prefixes the next word, any other is its own word.
        return (
            (run_state, _LATE_CUT)
            if state == _State.SPACE
            else (start_state, _CUT | _LATE_CUT)
        )
    if state == _State.QUOTE:
        suffix_states = {
            _Kind.STMD: _State.BETWEEN,
            _Kind.RV: _State.QUOTE_RV,
            _Kind.L: _State.QUOTE_L,
        }
        return (
            (suffix_states[char_class], _NO_CUT)
            if char_class in suffix_states
            else _transition(_State.OTHERS, char_class, False)
        )
    return (run_state, _NO_CUT) if run_state == state else (start_state, _CUT)


def _classify_code_points() -> np.ndarray:
    """Return every code point's character class, using the Unicode tables of ``tokenizers``."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matched = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = char_class
    for char_class, characters in _LITERAL_CHARS.items():
        char_classes[list(map(ord, characters))] = char_class
    return char_classes
