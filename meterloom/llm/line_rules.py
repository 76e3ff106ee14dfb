"""Line-level cleaning: remove lines that violate a rule, then flag documents by content lost.

An article with a menu and a footer keeps its prose, while a boilerplate-only page is rejected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterloom.llm import arrays
from meterloom.llm.tasks import annotate

_SYMBOLS = b"#*$%&|<>"
_NOISE_CHARS = b"#*$%&<>!?{}=~^\\_"
_SEPARATORS = ["|", ">", ">>", "/", "::", "»", "›", "·", "•"]
# Sentence-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
_SENTENCE_END = (
    r"[.!?:\x{2026}\x{061F}\x{0964}][\p{Pf}\p{Pi}\p{Pe}\x22']*(\s|$)|[。！？]"
)

_MENU_PATTERN = (
    "home|menu|search|next|previous|back to top|skip to (main )?content|read more|share|print"
    "|log ?in|log ?out|sign (in|up|out)|register|about( us)?|contact( us)?|sitemap"
)
_NOTICE_PATTERN = (
    r"all rights reserved|copyright (\x{00A9}|\(c\)|\d{4})|\x{00A9} ?\d{4}"
    "|(licensed|released) under|privacy policy|terms of (use|service)|cookie policy|uses? cookies"
    "|enable javascript|subscribe to our newsletter|lorem ipsum"
)

_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    lost_chars long, clean_text string
"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds and patterns for line-level and document-level filters.

    Attributes:
        max_noise: Punctuation: maximum fraction of a line's characters that are noise, like ``#*!``.
        min_fragment_words: Punctuation: minimum word count for a line with no sentence ending.
        max_separators: Navigation: maximum fraction of a line's words that are separators, like
            ``|`` or ``>``.
        menu_entries: Navigation: regex for the phrases that make up a menu line.
        notices: Boilerplate: regex for legal and technical notices.
        max_notice_words: Boilerplate: maximum word count of a notice. Longer lines count as prose.
        max_echoes: Boilerplate: maximum fraction of a line's words that repeat the previous word.
            Duplicates of an earlier line also count as boilerplate.
        max_loss: Maximum fraction of a document's word characters that cleaning may remove.
        min_words: Minimum document word count before cleaning.
        window_words: Window size, in words, for detecting repeated passages.
        max_repeat_percent: Maximum percentage of words in repeated passages before cleaning.
    """

    max_noise: float = 0.2
    min_fragment_words: int = 12
    max_separators: float = 0.2
    menu_entries: str = _MENU_PATTERN
    notices: str = _NOTICE_PATTERN
    max_notice_words: int = 30
    max_echoes: float = 0.5
    max_loss: float = 0.5
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and keep decision to each document.

    Texts are split on line feeds, and lines without words are preserved. Null or empty texts have
    zero counts and fail the minimum word count. Long texts are measured in full, and a ratio
    exactly at its threshold passes. Rows are evaluated independently, including duplicates. Input
    columns are preserved unless they share a name with one below. Empty input returns no rows.

    Returns:
        The input rows with added columns. Original text metrics: ``n_words``, ``word_chars``,
        ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. Violations per rule:
        ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines``. Results:
        ``lost_chars``, ``clean_text``, ``base_failed`` (the original text is too short or too
        repetitive) and ``kept`` (it passes both checks and stays within ``max_loss``).
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_loss_limit = col("lost_chars") <= rules.max_loss * col("word_chars")
    annotated = annotate(docs, partial(_clean_texts, rules), _SCHEMA)
    return annotated.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


class _LineBatch:
    """A batch of texts split into lines. Each metric has one value per line."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts, self.offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
        self.words = arrays.split_words(self.texts)
        self.n_words = np.diff(self.words.offsets)
        self.word_chars = self.total(pc.utf8_length(self.words.vocabulary))
        line_ids = self.texts.dictionary_encode().indices.to_numpy()
        doc_line_ids = arrays.pair_ids(
            arrays.offsets_to_segment_ids(self.offsets), line_ids
        )
        self.is_repeat = self.n_words > 0
        self.is_repeat[np.unique(doc_line_ids, return_index=True)[1]] = False

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum over each line's words, given one value per vocabulary entry."""
        values = vocab_values.to_numpy(zero_copy_only=False)
        return arrays.segment_sums(values[self.words.ids], self.words.offsets)

    def count(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        data, offsets = arrays.utf8_bytes(self.texts)
        is_target_byte = np.isin(np.arange(256), list(characters))
        return np.diff(
            np.searchsorted(np.flatnonzero(is_target_byte.take(data)), offsets)
        )

    def echoes(self) -> np.ndarray:
        """Count the words in each line that repeat the previous word."""
        word_ids = self.words.ids
        offsets = self.words.offsets
        repeats_previous = np.zeros(len(word_ids) + 1, bool)
        repeats_previous[1:-1] = word_ids[1:] == word_ids[:-1]
        repeats_previous[offsets] = False
        return arrays.segment_sums(repeats_previous, offsets)

    def match(self, pattern: str, mask: np.ndarray) -> np.ndarray:
        """Return whether each line is selected by ``mask`` and contains the pattern, ignoring case."""
        masked_matches = pc.match_substring_regex(
            self.texts.filter(mask), pattern, ignore_case=True
        )
        matches = np.zeros(len(mask), bool)
        matches[mask] = masked_matches.to_numpy(zero_copy_only=False)
        return matches


def _violates_punctuation_rule(lines: _LineBatch, rules: LineRules) -> np.ndarray:
    is_short = (lines.n_words > 0) & (lines.n_words < rules.min_fragment_words)
    # Ignore one noise character so that short questions aren't flagged.
    is_noisy = lines.count(_NOISE_CHARS) - 1 > rules.max_noise * lines.word_chars
    return is_noisy | is_short & ~lines.match(_SENTENCE_END, is_short)


def _is_navigation(lines: _LineBatch, rules: LineRules) -> np.ndarray:
    n_separators = lines.total(pc.is_in(lines.words.vocabulary, pa.array(_SEPARATORS)))
    is_menu = lines.match(
        rf"^[^\pL\pN]*(({rules.menu_entries})[^\pL\pN]*)+$", lines.n_words > 0
    )
    return is_menu | (n_separators > rules.max_separators * lines.n_words)


def _is_boilerplate(lines: _LineBatch, rules: LineRules) -> np.ndarray:
    is_notice = lines.match(rules.notices, lines.n_words <= rules.max_notice_words)
    return (
        is_notice
        | lines.is_repeat
        | (lines.echoes() > rules.max_echoes * lines.n_words)
    )


def _clean_texts(rules: LineRules, texts: pa.Array) -> list:
    lines = _LineBatch(texts)
    violations = [
        rule(lines, rules)
        for rule in (_violates_punctuation_rule, _is_navigation, _is_boilerplate)
    ]
    is_dropped = np.logical_or.reduce(violations)
    retained_lines = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(~is_dropped)[lines.offsets],
        lines.texts.filter(~is_dropped),
    )

    def sum_per_text(*metrics: np.ndarray) -> list[np.ndarray]:
        return [arrays.segment_sums(metric, lines.offsets) for metric in metrics]

    return [
        *sum_per_text(
            lines.n_words, lines.word_chars, lines.count(_SYMBOLS), lines.is_repeat
        ),
        _count_repeated_words(
            lines.words.ids, lines.words.offsets[lines.offsets], rules.window_words
        ),
        *sum_per_text(*violations, lines.word_chars * is_dropped),
        pc.binary_join(retained_lines, pa.scalar("\n", lines.texts.type)),
    ]


def _count_repeated_words(
    word_ids: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    # Scope word IDs to their text so windows from different texts, or spanning two, never match.
    windows = arrays.window_ids(
        arrays.pair_ids(arrays.offsets_to_segment_ids(offsets), word_ids), window_size
    )
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for position in range(window_size):
        is_covered[starts + position] = True
    return arrays.segment_sums(is_covered, offsets)
