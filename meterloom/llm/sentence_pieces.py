"""Vectorised SentencePiece BPE encoding and decoding that exactly matches the library's output.

The library is only used to load the model file. Texts are split between characters that are never
adjacent in a piece. BPE merges run once per distinct word in a batch, and the results are gathered.
"""

import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from meterloom.llm import arrays
from meterloom.llm.merge_rounds import MergeTable
from meterloom.llm.tasks import annotate, share

_SPACE_MARK = "▁"
_NEIGHBOUR_BITS = 20
_TRIAL_PIECES, _TRIAL_STRIDE = 500, 40
# Any normalisation or trimming would change this text.
_NORMALISATION_PROBE = "  Ａ\tÅÅ  ﬁ "


class PieceEncoder:
    """Encodes with a BPE model that has byte fallback, a dummy prefix and no normalisation."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._size = len(model)
        self._end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(_byte_piece(b)) for b in range(256)]
        )
        vocab = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if _is_normal_piece(model, i)
        }

        def to_symbol(part: str) -> int | None:
            return vocab.get(part, self._size + ord(part) if len(part) == 1 else None)

        # Out-of-vocabulary characters get symbols above the id range and later fall back to bytes.
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        for character in (piece for piece in vocab if len(piece) == 1):
            self._symbols[ord(character)] = vocab[character]
        self._symbols[ord(" ")] = to_symbol(_SPACE_MARK)

        ranks = np.unique(
            [-model.get_score(i) for i in range(len(model))], return_inverse=True
        )[1]
        merge_rules = (
            (
                to_symbol(piece[:split]),
                to_symbol(piece[split:]),
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
        )
        self._merges = MergeTable.of(
            [rule for rule in merge_rules if None not in rule[:2]]
        )
        bigrams = {
            (to_symbol(a), to_symbol(b)) for piece in vocab for a, b in pairwise(piece)
        }
        self._may_join = np.zeros(1 << _NEIGHBOUR_BITS, bool)
        self._may_join[_hash_adjacent_pairs(*np.array(list(bigrams), np.int32).T)] = (
            True
        )

        # The library doesn't expose the model type or user-defined pieces, so compare on a sample.
        sample = "".join([*list(vocab)[:_TRIAL_PIECES], *list(vocab)[::_TRIAL_STRIDE]])
        if self.encode(pa.array([sample])).to_pylist() != model.encode(
            [sample], add_eos=True
        ):
            raise ValueError("the model doesn't encode by plain BPE merges")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids followed by the EOS id."""
        code_points, offsets = arrays.code_points(texts)
        is_nonempty = np.diff(offsets) > 0
        symbols = self._symbols[
            np.insert(code_points, offsets[:-1][is_nonempty], ord(" "))
        ]
        offsets = offsets + arrays.lengths_to_offsets(is_nonempty)

        # Hash collisions are harmless: they only make a word longer than necessary.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[
            _hash_adjacent_pairs(symbols[:-1], symbols[1:])
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_offsets, inverse = arrays.unique_segments(symbols, boundaries)
        ids, id_offsets = self._spell_unknown(*self._merges.merge(words, word_offsets))

        word_tokens = pa.ListArray.from_arrays(id_offsets, ids.astype(np.int32)).take(
            inverse
        )
        text_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        ids_with_eos = np.insert(
            word_tokens.values.to_numpy(), text_offsets[1:], self._end_id
        )
        return pa.ListArray.from_arrays(
            text_offsets + np.arange(len(text_offsets)), ids_with_eos
        )

    def _spell_unknown(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype(np.uint32)
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._size] = self._byte_ids[fallback_bytes]
        return ids, arrays.lengths_to_offsets(widths)[offsets]


class PieceDecoder:
    """Decodes token ids to text, skipping control ids and replacing invalid UTF-8 with U+FFFD."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._size = len(model)
        self._bytes = np.full(len(model), -1, np.int16)
        self._bytes[[model.piece_to_id(_byte_piece(b)) for b in range(256)]] = range(
            256
        )
        self._is_visible = np.array(
            [not model.is_control(i) for i in range(len(model))]
        )

        def decode_piece(piece_id: int, is_first: bool) -> bytes:
            if model.is_byte(piece_id):
                return bytes([self._bytes[piece_id]])
            if not _is_normal_piece(model, piece_id):
                return model.decode([piece_id]).encode()
            text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            return (text.removeprefix(" ") if is_first else text).encode()

        # Lookup table layout: mid-text forms by id, then start-of-text forms by id, then U+FFFD.
        forms = [
            decode_piece(i, is_first)
            for is_first in (False, True)
            for i in range(len(model))
        ]
        self._surfaces = pa.array([*forms, "�".encode()], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids, offsets = arrays.flatten_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy().astype(np.int32)
        if ((ids < 0) | (ids >= self._size)).any():
            raise ValueError(f"piece ids have to lie between 0 and {self._size - 1}")
        invalid_positions = self._stray_bytes(ids, offsets)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += self._size
        ids[invalid_positions] = 2 * self._size
        data, byte_offsets = arrays.utf8_bytes(self._surfaces.take(ids))
        return arrays.to_binary_array(data, byte_offsets[offsets]).cast(pa.string())

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        positions = np.flatnonzero(self._bytes[ids] >= 0x80)
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
        )
        runs = np.insert(
            self._bytes[ids[positions]].astype(np.uint8), run_starts, 0
        ).tobytes()
        # Each invalid byte decodes to a lone surrogate, which is re-encoded as a question mark.
        marked = runs.decode("utf-8", "surrogateescape").encode("utf-8", "replace")
        return positions[
            np.frombuffer(marked.replace(b"\0", b""), np.uint8) == ord("?")
        ]


def encode_texts(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add ``ids``: each text's token ids followed by EOS, without truncation or sampling.

    Null and empty texts encode to just the EOS id. Rows are encoded independently, including
    duplicates. An existing ``ids`` column is replaced and all others are preserved. Empty input
    produces empty output.
    """
    encoder = share(docs.sparkSession, PieceEncoder(load_model(model_file)))
    return annotate(docs, lambda texts: [encoder.value.encode(texts)], "ids array<int>")


def decode_ids(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null lists count as empty; unknown ids raise an error."""
    decoder = share(df.sparkSession, PieceDecoder(load_model(model_file)))
    return annotate(
        df, lambda ids: [decoder.value.decode(ids)], "decoded string", col("ids")
    )


def round_trip(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""
    model = load_model(model_file)
    codec = share(docs.sparkSession, (PieceEncoder(model), PieceDecoder(model)))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return annotate(docs, encode_and_decode, "ids array<int>, decoded string")


def load_model(model_file: str | Path) -> SentencePieceProcessor:
    """Load a BPE model, raising ``ValueError`` if the encoder doesn't support its settings."""
    model = SentencePieceProcessor(model_file=str(model_file))
    is_verbatim = model.normalize(
        _NORMALISATION_PROBE
    ) == f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
    has_byte_fallback = model.is_byte(model.piece_to_id(_byte_piece(0)))
    if (
        not is_verbatim
        or not has_byte_fallback
        or any(map(model.is_unused, range(len(model))))
    ):
        raise ValueError(
            f"{model_file} has to keep texts verbatim and fall back on bytes"
        )
    return model


def _byte_piece(byte: int) -> str:
    return f"<0x{byte:02X}>"


def _is_normal_piece(model: SentencePieceProcessor, piece_id: int) -> bool:
    return not (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_byte(piece_id)
    )


def _hash_adjacent_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.int32(40503) + right) & ((1 << _NEIGHBOUR_BITS) - 1)
