from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from meterloom.llm import merge_rounds
from meterloom.llm.presets import piece_model_file
from meterloom.llm.queries import piece_round_trip
from meterloom.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_ids,
    encode_texts,
    load_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.documents import make_edge_case_rows, generate_edge_case_texts


@pytest.fixture(scope="module")
def library():
    return load_model(piece_model_file())


@pytest.fixture(scope="module")
def encoder(library):
    return PieceEncoder(library)


@pytest.fixture(scope="module")
def decoder(library):
    return PieceDecoder(library)


def test_encode_and_decode_match_sentencepiece(library, encoder, decoder, sample_texts):
    texts = [
        *generate_edge_case_texts(5000),
        *(" " * num_spaces + "x" for num_spaces in range(140)),
        *sample_texts,
    ]
    ids = encoder.encode(pa.array(texts))
    expected = library.encode(texts, add_eos=True)
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == library.decode(expected)


def test_heap_merge_for_long_words_matches_round_based_merge(
    encoder, sample_texts, monkeypatch
):
    texts = pa.array([*generate_edge_case_texts(500), *sample_texts[:20]])
    round_based_ids = encoder.encode(texts)
    monkeypatch.setattr(merge_rounds, "_ROUND_SYMBOLS", 0)
    assert encoder.encode(texts) == round_based_ids


def test_decoding_arbitrary_id_sequences_matches_sentencepiece(library, decoder):
    pieces = ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁a", "in"]
    pieces += [
        f"<0x{byte:02X}>" for byte in b" ?\xc3\xa9\xe2\x96\x81\xf0\x9f\x98\x80\xed\xa0"
    ]
    rng, ids = Random(0), library.piece_to_id(pieces)
    sequences = [rng.choices(ids, k=rng.randrange(7)) for _ in range(5000)]
    assert decoder.decode(pa.array(sequences)).to_pylist() == list(
        map(library.decode, sequences)
    )
    assert decoder.decode(pa.array([None, [264]])).to_pylist() == ["", "a"]
    with pytest.raises(ValueError, match="between 0 and"):
        decoder.decode(pa.array([[len(library)]]))


def test_round_trip_preserves_edge_case_rows(odd_docs):
    decoded_df = decode_ids(
        encode_texts(odd_docs, piece_model_file()), piece_model_file()
    )
    assert sorted(decoded_df.columns) == sorted([*odd_docs.columns, "decoded"])
    matches_input = col("decoded") == coalesce("text", lit(""))
    assert decoded_df.filter(matches_input).count() == len(make_edge_case_rows())


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, library):
    # The text is deliberately corrupted.
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    (row,) = encode_texts(invalid_df, piece_model_file()).select("ids").collect()
    assert row.ids == library.encode("a�b", add_eos=True)


def test_round_trip_digests_match_sentencepiece(spark, odd_dir, library):
    def build_expected_row(doc_id, text, _):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result = collect_sorted_rows(piece_round_trip(spark, odd_dir))
    assert sorted(result, key=str) == sorted(
        (build_expected_row(*row) for row in make_edge_case_rows()), key=str
    )
