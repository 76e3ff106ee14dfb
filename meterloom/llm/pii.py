"""Detect and mask PII using regexes and a semi-Markov conditional random field (CRF).

Regexes detect well-formed email and IP addresses, card numbers and international phone numbers. The
model adds entities that depend on context or have no fixed format: obfuscated email addresses,
local phone numbers, account numbers, secrets, names, street addresses and dates of birth.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from meterloom.llm import arrays
from meterloom.llm.corpus import sample_at_most
from meterloom.llm.pii_examples import AnnotatedExample, generate_synthetic_examples
from meterloom.llm.pii_features import ScoreBound, Tokens
from meterloom.llm.pii_patterns import (
    PATTERN_ENTITY_TYPES,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from meterloom.llm.semi_crf import Candidates, Lattice, SemiCrf
from meterloom.llm.tasks import annotate, share, sanitized_text

ENTITY_TYPES = (
    *PATTERN_ENTITY_TYPES,
    "account",
    "national_id",
    "secret",
    "name",
    "address",
    "birth_date",
)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_PASSAGE_CHARS = 160


class PiiModel:
    """A semi-Markov CRF over ``ENTITY_TYPES``, with a score bound for pruning candidates."""

    def __init__(self, crf: SemiCrf) -> None:
        self.field, self.bound = crf, ScoreBound(crf)

    @classmethod
    def fit(cls, examples: Iterable[AnnotatedExample]) -> "PiiModel":
        """Train on short single-line examples in which every PII span is annotated."""
        return cls(
            SemiCrf.fit(list(_build_lattices(list(examples))), len(ENTITY_TYPES))
        )

    def model_spans(self, text: str) -> list[Span]:
        """Return the spans of the most likely segmentation of the text."""
        tokens = Tokens(text)
        return [
            Span(
                ENTITY_TYPES[label],
                int(tokens.starts[start]),
                int(tokens.ends[end - 1]),
            )
            for start, end, label in self.field.decode(tokens.candidates(self.bound))
        ]

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's ``(kind, start, end, by_pattern)`` spans, sorted by type and start."""
        # Spans never cross a newline, so the batch can be processed as one newline-joined string.
        texts = texts.fill_null("")
        joined = "\n".join(texts.to_pylist())
        offsets = arrays.lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + 1
        ).tolist()

        regex_spans = list(_find_regex_spans(texts))
        is_covered = np.zeros(len(joined), bool)
        for span in regex_spans:
            is_covered[span.start : span.end] = True
        crf_spans = [
            s for s in self.model_spans(joined) if not is_covered[s.start : s.end].all()
        ]
        spans = [(*span, True) for span in regex_spans] + [
            (*span, False) for span in crf_spans
        ]

        spans_by_text: list[list] = [[] for _ in range(len(texts))]
        for entity_type, start, end, by_pattern in sorted(
            spans, key=lambda s: (ENTITY_TYPES.index(s[0]), s[1:])
        ):
            text_idx = bisect_right(offsets, start) - 1
            spans_by_text[text_idx].append(
                (
                    entity_type,
                    start - offsets[text_idx],
                    end - offsets[text_idx],
                    by_pattern,
                )
            )
        return spans_by_text


def fit_pii(
    docs: DataFrame, num_examples: int = 4000, max_passages: int = 2000
) -> PiiModel:
    """Train a model without labeled data by inserting synthetic entities into corpus passages.

    Args:
        docs: DataFrame with a ``text`` column. If no text is usable, built-in English text is used.
        num_examples: Number of single-line training examples to generate.
        max_passages: Maximum number of documents to sample a short random passage from.
    """
    text = col("text")
    start = pmod(F.hash(text), greatest(length(text) - _PASSAGE_CHARS, lit(1))) + 1
    passages_df = docs.select(sanitized_text().alias("text")).select(
        substring(text, start, _PASSAGE_CHARS).alias("passage"),
        xxhash64(text).alias("origin"),
    )
    # Drop passages with a digit or an at sign: they may contain real PII, which would be unlabeled.
    filtered_df = sample_at_most(passages_df, max_passages, "origin").filter(
        "passage not rlike '[0-9@]'"
    )
    passages = sorted(row.passage for row in filtered_df.collect())
    return PiiModel.fit(generate_synthetic_examples(passages, num_examples))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` and ``masked``, the text with each span replaced by its type, e.g. ``<IP>``.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and ``by_pattern``.
    Spans are sorted in ``ENTITY_TYPES`` order, then by start. All regex spans are kept, even where
    entity types overlap; model spans are added unless regex spans fully cover them.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, including duplicates. Existing ``spans`` and ``masked`` columns are overwritten
    and all others are preserved. Empty input produces empty output.
    """
    shared_model = share(docs.sparkSession, model)

    def detect_and_mask(texts: pa.Array) -> list:
        spans_by_text = shared_model.value.find(texts)
        masked = [
            _mask_spans(t.as_py(), s) if s else None
            for t, s in zip(texts, spans_by_text, strict=True)
        ]
        return [spans_by_text, pc.coalesce(pa.array(masked, texts.type), texts)]

    return annotate(docs, detect_and_mask, f"{_SPANS_SCHEMA}, masked string")


def _find_regex_spans(texts: pa.Array) -> Iterator[Span]:
    """Yield regex spans with offsets relative to the newline-joined texts."""
    lines = pc.split_pattern(texts, "\n").flatten()
    line_indices = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    line_lengths = pc.utf8_length(lines).to_numpy() + 1
    filtered_offsets = arrays.lengths_to_offsets(line_lengths[line_indices])
    shifts = (
        arrays.lengths_to_offsets(line_lengths)[line_indices] - filtered_offsets[:-1]
    ).tolist()
    for entity_type, start, end in find_pattern_spans(
        "\n".join(lines.take(line_indices).to_pylist())
    ):
        shift = shifts[filtered_offsets.searchsorted(start, side="right") - 1]
        yield Span(entity_type, start + shift, end + shift)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace spans with entity type placeholders.

    Overlapping spans are merged and take the type of the earliest span, or the longest on a tie.
    """
    parts, cursor = [], 0
    for entity_type, start, end, _ in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{entity_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _build_lattices(examples: list[AnnotatedExample]) -> Iterator[Lattice]:
    """Yield each example's labeled candidates. Spans that aren't candidates can't be learned."""
    tokens = Tokens("\n".join(text for text, _ in examples))
    if not any(text.strip() for text, _ in examples):
        return
    starts, lengths, features = map(
        np.concatenate, zip(*tokens.candidates(), strict=True)
    )
    order = np.argsort(starts, kind="stable")
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) + 1 for text, _ in examples])
    )
    bounds = np.searchsorted(tokens.starts[starts[order]], offsets)
    for (_, spans), offset, (low, high) in zip(
        examples, offsets, pairwise(bounds), strict=False
    ):
        if low == high:
            continue
        indices = order[low:high]
        char_starts = tokens.starts[starts[indices]] - offset
        char_ends = tokens.ends[starts[indices] + lengths[indices] - 1] - offset
        labels = np.full(len(indices), -1)
        for span in spans:
            labels[(char_starts == span.start) & (char_ends == span.end)] = (
                ENTITY_TYPES.index(span.kind)
            )
        yield Lattice(
            Candidates(
                starts[indices] - starts[indices[0]],
                lengths[indices],
                features[indices],
            ),
            labels,
        )
