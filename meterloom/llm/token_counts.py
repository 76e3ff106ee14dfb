"""Exact token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

One transducer pre-tokenizes texts into words and a second counts the tokens in each word. Token ids
are never generated.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterloom.llm import arrays
from meterloom.llm.merge_transducer import MergeTransducer
from meterloom.llm.tasks import annotate, share
from meterloom.llm.word_transducer import WordTransducer

# Bytes that map to their own code point in a vocabulary file. The rest map in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class TokenCounter:
    """A compiled tokenizer. Each of the ``special_strings`` counts as one token."""

    words: WordTransducer
    merges: MergeTransducer
    special_strings: tuple[str, ...]

    @classmethod
    def compile(cls, tokenizer_file: str | Path) -> "TokenCounter":
        """Compile a ``tokenizers`` JSON file, raising ``ValueError`` if it is unsupported."""
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{tokenizer_file} isn't a plain byte-level BPE tokenizer")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in p)
            for p in pairs
        ]
        special_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(WordTransducer(), MergeTransducer(merges), special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.special_strings:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special_strings, key=len, reverse=True)
        pattern = "|".join(
            "".join(rf"\x{{{ord(c):x}}}" for c in s) for s in longest_first
        )
        segments, offsets = arrays.flatten_lists(pc.split_pattern_regex(texts, pattern))
        return arrays.segment_sums(self._count_ordinary(segments) + 1, offsets) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.utf8_bytes(texts)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        word_starts = char_starts[self.words.word_starts(*arrays.code_points(texts))]
        words, word_offsets, word_ids = arrays.unique_segments(
            data, np.append(word_starts, len(data))
        )
        token_counts = self.merges.count(words, word_offsets)[word_ids]
        return arrays.segment_sums(token_counts, np.searchsorted(word_starts, offsets))


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special string inside a text counts as one token. Null and empty texts have zero tokens, and
    no truncation is applied. Rows are counted independently, including duplicates. An existing
    ``n_tokens`` column is replaced and all others are preserved. Empty input gives empty output.
    """
    counter = share(docs.sparkSession, TokenCounter.compile(tokenizer_file))
    return annotate(docs, lambda texts: [counter.value.count(texts)], "n_tokens long")


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )
